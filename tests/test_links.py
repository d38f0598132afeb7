"""Influence against the direct solution of its equations."""

import re

import numpy as np
import pytest

from tests.conftest import data_dir
from verbaspark.plans.tweets import mentions, tweets_mention_influence


def solved(nodes: list, links: set) -> dict:
    """Influence by solving the linear equations, even spreading included."""
    place, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[place[b], place[a]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_that_mention_each_other(spark, folder):
    posts = {(r.user_handle.lower(), r.tweet or "") for r in spark.read.parquet(f"{data_dir(folder)}/tweets.parquet").select("user_handle", "tweet").collect()}
    links = {(author, name.lower()) for author, text in posts for name in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text)}
    links = {(a, b) for a, b in links if a != b}
    want = solved(sorted({a for a, _ in posts} | {b for _, b in links}), links)
    rows = tweets_mention_influence(spark, data_dir(folder)).collect()
    assert len(rows) == len(want) and {r.handle: r.influence for r in rows} == pytest.approx(want, rel=1e-6)
    assert sum(r.influence for r in rows) == pytest.approx(1, abs=1e-9)
    assert sum(r.mentioned_by for r in rows) == len(links)


def test_what_counts_as_a_mention(spark):
    """The posts are made up for the test."""
    posts = spark.createDataFrame([("Ann", "hi @bob, @BOB and @ann"), ("bob", "mail a@cat or @@dan_1! @é @eve@fay"), ("Cy", None)], "user_handle string, tweet string")
    assert {tuple(r) for r in mentions(posts).collect()} == {("ann", "bob"), ("bob", "dan_1"), ("bob", "eve")}
