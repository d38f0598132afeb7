import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from verbaspark.llm.whitening import bit_planes, product_sums, whiten, whitened_embeddings


@pytest.mark.parametrize("high,rows", [(1, 3), (1200, 200), (1 << 40, 65)])
def test_bit_planes_give_exact_product_sums(high, rows):
    x = np.random.default_rng(3).integers(0, high, size=(rows, 5), endpoint=True)
    want = x.astype(object).T @ x.astype(object)
    assert (product_sums(bit_planes(x, high.bit_length())) == np.triu(want)).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_match_plain_whitening(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    usable = {r.vec_id: r.embedding for r in table if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)}
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in usable.values()], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(usable, ((n * x - sums) ** 2).sum(axis=1)))
    centred = (x - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    rows = whitened_embeddings(spark, data_dir(folder)).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 8 * n and (rows.n == n).all() and rows.identity_error.max() < 1e-9
    assert all(deviation[r.vec_id] == r.deviation for r in rows.itertuples())
    got = rows.whitened.to_numpy().reshape(n, 8)
    want = want[np.argsort(list(usable))]
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-6)
    assert np.allclose(rows.explained.to_numpy()[:8], values[::-1][:8] / values.sum(), rtol=1e-9)


def test_odd_vectors(spark):
    """Unusable vectors are left out; a direction without variance gives 0; repeated rows count."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 5), (1, [1.0, 0.0], 5), (2, [3.0, 0.0], None), (None, [5.0, 0.0], 0), (3, None, 0), (4, [], 0),
            (5, [1.0, None], 0), (6, [nan, 1.0], 0), (7, [-inf, 1.0], 0), (8, [1.0, 2.0, 3.0], 0)]
    table = spark.createDataFrame(rows, "key long, vector array<float>, n long")
    got = whiten(table, "key", "vector").collect()
    assert sorted((r.id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in got} == {4}
    assert all(r.whitened == r.explained == 0 for r in got if r.component == 2)
    assert {round(r.explained, 9) for r in got if r.component == 1} == {1.0} and got[0].identity_error < 1e-12
    equal = whiten(table.where("key = 1"), "key", "vector").collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in equal] == [(0, 0, 0)] * 4
    assert whiten(table.where(F.lit(False)), "key", "vector").collect() == []
