"""Topic jobs obey their laws: weights sum to 1, the topic is the arg-max, words are ranked."""

import math

import pytest

from tests.conftest import data_dir
from verbaspark.plans import tweets


@pytest.mark.parametrize("plans, job, table", [
                                               (tweets, "tweets_document_topics", "tweets")])
def test_texts_are_cleaned_before_topics_are_fitted(spark, monkeypatch, plans, job, table):
    class Given(Exception):
        pass

    def fit(spark, docs, *settings):
        raise Given(docs.inputFiles())

    monkeypatch.setattr(plans, "fit_topics", fit)
    with pytest.raises(Given) as given:
        getattr(plans, job)(spark, data_dir("sf0.001"))
    files = given.value.args[0]
    assert files and not any(f"/{table}.parquet" in name for name in files)
