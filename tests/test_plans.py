"""Physical plans: no row-at-a-time Python, pruned scans, no repeated shuffles."""

import pytest

from tests.conftest import data_dir
from verbaspark.plans import labelled_posts, statements, tweets


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    tweets.tweets_polarity, tweets.top_content_words_by_campaign, statements.statements_content_words,
    statements.statements_pos_filter, labelled_posts.labelled_posts_stem_normalize,
    tweets.tweets_daily_campaign_sentiment,
])
def test_no_python_evaluation(spark, job):
    plan = physical(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_post_scoring_reads_only_needed_columns_and_shuffles_once_per_key(spark):
    plan = physical(tweets.tweets_polarity(spark, data_dir("sf0.01")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    for unused in ("user_location", "retweet_count", "likes", "source", "lang"):
        assert unused not in scan
    assert plan.count("Exchange hashpartitioning") == 1
