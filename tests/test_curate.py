"""Keeping the newest version per key, and merging later rows into a table."""

import datetime as dt
import tempfile

from verbaspark.operators.curate import latest_per_key, upsert_latest, write_table

T0 = dt.datetime(2026, 9, 1)


def rows(spark, data):
    return spark.createDataFrame(data, "id long, c string, v timestamp, likes long, day date")


def test_latest_per_key(spark):
    data = [(1, "a", T0, 1, T0.date()), (1, "a", T0 + dt.timedelta(hours=1), 5, T0.date()),
            (1, "b", T0, 2, T0.date()), (1, "a", T0, 1, T0.date())]
    got = {(r.id, r.c): r.likes for r in latest_per_key(rows(spark, data), ["id", "c"], "v").collect()}
    assert got == {(1, "a"): 5, (1, "b"): 2}


def test_upsert_keeps_newest_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    day2 = (T0 + dt.timedelta(days=1)).date()
    first = [(1, "a", T0, 1, T0.date()), (2, "a", T0, 3, day2)]
    later = [(1, "a", T0 + dt.timedelta(days=3), 9, T0.date()), (3, "a", T0 + dt.timedelta(days=4), 4, day2),
             (2, "a", T0 - dt.timedelta(days=1), 0, day2)]  # older than the stored version: ignored
    write_table(rows(spark, first), f"{root}/t", "day")
    for n in range(2):
        upsert_latest(spark, f"{root}/t", rows(spark, later), ["id", "c"], "v", "day", f"{root}/s{n}")
        got = {r.id: r.likes for r in spark.read.parquet(f"{root}/t").collect()}
        assert got == {1: 9, 2: 3, 3: 4}


def test_a_rerun_leaves_exactly_the_rows_of_its_input(spark):
    path = tempfile.mkdtemp(prefix="curate-") + "/t"
    data = [(i, "a", T0, 1, (T0 + dt.timedelta(days=i)).date()) for i in range(4)]
    for part in (data, data[:2]):
        write_table(rows(spark, part), path, "day", whole=True)
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == [r[0] for r in part]
