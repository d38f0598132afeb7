"""CSV files keep every value: newlines, quotes, commas, spaces, null versus empty."""

import tempfile

from pyspark.sql import types as T

from verbaspark.sources.csv import read_csv, write_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
VALUES = [None, "", " ", "  lead and trail  ", 'say "hi", then\nleave', "a\r\nb\rc", "tab\there",
          "naïve café 東京 🙂", "#not a comment", '"', "\\N", "null", "NULL", ",", "line\n"]


def test_round_trip_keeps_every_value(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    df = spark.createDataFrame(list(enumerate(VALUES)), SCHEMA).repartition(3)
    write_csv(df, path)
    back = {r.id: r.text for r in read_csv(spark, path, SCHEMA).collect()}
    assert back == dict(enumerate(VALUES))
