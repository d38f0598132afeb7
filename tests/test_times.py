from tests.conftest import data_dir
from verbaspark.plans import tweets


def test_distinct_user_estimate_is_near_the_exact_count(spark):
    from pyspark.sql import functions as F
    got = tweets.tweets_approx_distinct_users(spark, data_dir("sf0.01")).collect()
    exact = {(r.day, r.campaign): r.n for r in spark.read.parquet(data_dir("sf0.01") + "/tweets.parquet")
             .groupBy(F.to_date("created_at").alias("day"), "campaign").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert len(got) == len(exact) and all(abs(r.users - exact[r.day, r.campaign]) <= max(1, 0.05 * exact[r.day, r.campaign]) for r in got)
