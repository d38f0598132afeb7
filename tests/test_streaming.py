"""Streaming jobs over small feeds built here, stopped and restarted between two waves of files."""

import datetime as dt
import glob
import os
import tempfile

from verbaspark.operators.lexicon import ContentLexicon
from verbaspark.operators.sentiment import PolarityLexicon
from verbaspark.sources.tables import SIGNALS_SCHEMA, TWEETS_SCHEMA
from verbaspark.streaming.posts import hourly_tone_counts, ingest_posts, read_hourly_tone
from verbaspark.streaming.signals import read_validated, validate_signals

T0 = dt.datetime(2026, 10, 1, 12, 0)
_clock = [1_000_000]


def land(spark, rows, schema, landing):
    """Write rows as one Parquet file into the landing folder, newer than any before."""
    tmp = tempfile.mkdtemp(prefix="feed-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/f")
    os.makedirs(landing, exist_ok=True)
    for src in glob.glob(tmp + "/f/*.parquet"):
        _clock[0] += 10
        dst = os.path.join(landing, f"{_clock[0]}.parquet")
        os.link(src, dst)
        os.utime(dst, (_clock[0], _clock[0]))


def post(tid, campaign, created_h, collected_h, text, likes=0):
    return (tid, T0 + dt.timedelta(hours=created_h), T0 + dt.timedelta(hours=collected_h), campaign, text,
            likes, 0, None, 7, "someone", 1, None, "en")


def test_ingest_writes_each_distinct_row_once_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    a1 = post(1, "maple", 0, 1, "first")
    a2 = post(1, "maple", 0, 30, "first", likes=5)
    b1 = post(2, "cedar", 2, 3, None)
    land(spark, [a1, a1, b1], TWEETS_SCHEMA, landing)
    ingest_posts(spark, landing, table, ckpt)
    late = post(3, "maple", -40, -30, "first seen long after newer posts")
    land(spark, [a1, a2, a2, b1, late, late], TWEETS_SCHEMA, landing)  # late repeats of earlier deliveries
    ingest_posts(spark, landing, table, ckpt)
    got = sorted((r.tweet_id, r.campaign, r.collected_at, r.likes) for r in spark.read.parquet(table).collect())
    assert got == sorted([(1, "maple", a1[2], 0), (1, "maple", a2[2], 5), (2, "cedar", b1[2], 0), (3, "maple", late[2], 0)])


def test_hourly_tone_counts_each_post_once_and_keeps_late_posts(spark):
    root = tempfile.mkdtemp(prefix="tone-")
    landing = f"{root}/landing"
    content = ContentLexicon(("good", "awful", "movie"))
    polarity = PolarityLexicon({"good": 0.6, "awful": -0.8}, {}, [])
    land(spark, [post(1, "maple", 0.5, 1, "good movie"), post(2, "maple", 0.7, 1.5, "awful movie"),
                 post(3, "cedar", 0.2, 2, "x y")], TWEETS_SCHEMA, landing)
    hourly_tone_counts(spark, landing, f"{root}/out", f"{root}/ckpt", content, polarity)
    land(spark, [post(1, "maple", 0.5, 40, "good movie", likes=3),  # a re-collection: counts nothing
                 post(4, "maple", 0.9, 24 * 8, "good good"),          # eight days late: still counts
                 post(5, "cedar", 30, 31, "movie")], TWEETS_SCHEMA, landing)
    hourly_tone_counts(spark, landing, f"{root}/out", f"{root}/ckpt", content, polarity)
    got = {(r.window_start, r.campaign, r.tone): r.posts for r in read_hourly_tone(spark, f"{root}/out").collect()}
    assert got == {(T0, "maple", "positive"): 2, (T0, "maple", "negative"): 1,
                   (T0 + dt.timedelta(hours=30), "cedar", "neutral"): 1}


def reading(sid, sensor, rec_h, recv_h, x, y=1.0, z=1.0, cls=1):
    return (sid, sensor, T0 + dt.timedelta(hours=rec_h), T0 + dt.timedelta(hours=recv_h), x, y, z, cls)


def test_signal_validation_drops_resends_within_and_across_batches(spark):
    root = tempfile.mkdtemp(prefix="sig-")
    landing = f"{root}/landing"
    nan = float("nan")
    land(spark, [reading(1, 9, 0, 1, 0.5), reading(2, 9, 0, 2, 0.5),        # 2 re-sends 1 in the same file
                 reading(3, 9, 1, 2, None), reading(4, 9, 1, 3, None),      # null equals null
                 reading(5, 8, 1, 2, nan), reading(6, 8, 2, 3, 1.0, cls=2)], SIGNALS_SCHEMA, landing)
    validate_signals(spark, landing, f"{root}/out", f"{root}/ckpt")
    land(spark, [reading(7, 8, 1, 30, nan),                                  # NaN equals NaN: a re-send
                 reading(8, 9, 0, 50, 0.5), reading(9, 9, 0, 51, 0.75)], SIGNALS_SCHEMA, landing)
    validate_signals(spark, landing, f"{root}/out", f"{root}/ckpt")
    got = {r.signal_id: r.status for r in read_validated(spark, f"{root}/out").collect()}
    assert got == {1: "valid", 3: "missing_value", 5: "non_finite", 6: "bad_class", 9: "valid"}
