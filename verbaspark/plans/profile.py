"""Table profile: columns and row count of each data table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.plans.common import table
from verbaspark.sources.tables import DATA_TABLES


def table_profile(spark: SparkSession, folder: str, names: tuple[str, ...] = DATA_TABLES) -> DataFrame:
    """One row per table: name, number of columns, column names in schema order, rows.

    Counting reads no column data; Parquet answers it from row-group metadata.
    """
    parts = []
    for name in names:
        df = table(spark, folder, name)
        cols = df.columns
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(cols)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in cols]).alias("columns"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql() -> str:
    from verbaspark.sources.tables import STATEMENTS_SCHEMA, TWEETS_SCHEMA, SIGNALS_SCHEMA
    cols = {
        "tweets": [f.name for f in TWEETS_SCHEMA.fields],
        "labelled_posts": ["post_id", "keyword", "location", "text", "target", "split"],
        "statements": [f.name for f in STATEMENTS_SCHEMA.fields],
        "articles": ["article_id", "source_id", "source_name", "author", "title", "description", "url",
                     "published_at", "content", "top_article", "engagement_count"],
        "signals": [f.name for f in SIGNALS_SCHEMA.fields],
    }
    parts = [f"SELECT '{t}' AS table_name, {len(c)} AS n_columns, "
             f"[{', '.join(repr(x) for x in c)}] AS columns, count(*) AS n_rows FROM {t}" for t, c in cols.items()]
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB): the expected columns of each table and its row count.
TABLE_PROFILE_SQL = _profile_sql()
