from math import isfinite

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from verbaspark.plans import labelled_posts
from verbaspark.plans.common import table


def test_every_stem_gets_a_vector_also_when_posts_are_trained_in_parts(spark, monkeypatch):
    monkeypatch.setattr(labelled_posts, "POSTS_PER_PART", 40)
    folder = data_dir("sf0.001")
    posts = table(spark, folder, "labelled_posts").where("split = 'train' AND text IS NOT NULL")
    assert labelled_posts.word2vec(posts).getNumPartitions() == posts.count() // 40 + 1 > 1
    vectors = labelled_posts.labelled_posts_word2vec(spark, folder).collect()
    stems = labelled_posts.stemmed(spark, folder, posts).select(F.explode("stems").alias("stem")).distinct().collect()
    assert sorted(r.word for r in vectors) == sorted(r.stem for r in stems)
    assert all(len(r.vector) == 500 and all(map(isfinite, r.vector)) for r in vectors)
