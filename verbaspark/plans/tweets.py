"""Campaign-post jobs: cleaning, curation, sentiment, word statistics, the
two-corpus classifier and topics.

A *post* is a distinct (tweet_id, campaign): the same post may be collected
several times (later versions carry higher counts) and some deliveries are
exact copies.  Post-level jobs reduce the table to one row per post first,
with a partial + final aggregate keyed by (tweet_id, campaign); the jobs that
follow group by the same key, so Spark reuses that partitioning and adds no
further shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.functions.hashing import composite_key, in_sample, train_part
from verbaspark.functions.times import utc_day
from verbaspark.functions.text import (basic_tokens, keep_alnum, lower_split, min_length,
                                       plain_tokenize, punct_to_space, strip_digits, strip_urls)
from verbaspark.operators.classify import compare_models
from verbaspark.operators.features import HASH_BUCKETS, fit_hashed_tfidf
from verbaspark.operators.curate import latest_per_key, upsert_latest, write_table
from verbaspark.operators.links import link_influence
from verbaspark.operators.lexicon import token_filter, top_words, with_content_words, with_value
from verbaspark.operators.sampling import weighted_sample
from verbaspark.operators.sentiment import tone, with_polarity
from verbaspark.operators.sketches import approx_distinct, heavy_hitters
from verbaspark.operators.topics import dominant_topic, fit_topics, topic_terms
from verbaspark.operators.word_polarity import spread_polarity
from verbaspark.plans import sql_fragments as _q
from verbaspark.plans.common import content_lexicon, polarity_lexicon, table, word_list
from verbaspark.session import stored, table_dir, work_dir

POST_KEY = ["tweet_id", "campaign"]
CAMPAIGN_LABELS = {"maple": 0, "cedar": 1}
SAMPLE_FRACTION = 0.2
TRAIN_FRACTION = 0.8
SEED = 100
MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
UPSERT_CUTOFF = "2026-11-15 00:00:00+00:00"


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "tweets")


def _row_view(df: DataFrame, text: F.Column, name: str = "text") -> DataFrame:
    return df.select("tweet_id", "collected_at", "campaign", text.alias(name))


def campaign_label(campaign: F.Column) -> F.Column:
    expr = None
    for name, value in CAMPAIGN_LABELS.items():
        expr = (F.when(campaign == name, F.lit(value)) if expr is None
                else expr.when(campaign == name, F.lit(value)))
    return expr


def distinct_posts(df: DataFrame, *more: str) -> DataFrame:
    """One row per (tweet_id, campaign) with the text, time and ``more`` columns of its newest version."""
    return (df.groupBy(*POST_KEY).agg(F.max_by(F.struct("tweet", "created_at", *more),
                                               F.col("collected_at")).alias("v"))
            .select(*POST_KEY, "v.*"))


def scored_posts(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Every post with its content words, polarity and tone (null when it has no content words)."""
    posts = distinct_posts(tweets(spark, folder), *more)
    posts = with_content_words(posts, basic_tokens(F.col("tweet")), content_lexicon(spark, folder), "words")
    scored = with_polarity(posts, "words", polarity_lexicon(spark, folder), "polarity")
    return scored.withColumn("tone", tone(F.col("polarity")))


def content_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with non-null text and content words."""
    return with_value(scored_posts(spark, folder), "words")


def sampled_posts(posts: DataFrame) -> DataFrame:
    return posts.where(in_sample(composite_key(*[F.col(c) for c in POST_KEY]), SAMPLE_FRACTION))


# -- row-level cleaning ------------------------------------------------------

def tweets_tag_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus label per collected row: 0 for the maple campaign, 1 for cedar."""
    t = tweets(spark, folder)
    return t.select("tweet_id", "collected_at", "campaign", campaign_label(F.col("campaign")).alias("label"))


def tweets_strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), strip_urls(F.col("tweet")))


def tweets_punct_to_space(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), punct_to_space(F.col("tweet")))


def tweets_keep_alnum(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), keep_alnum(F.col("tweet")))


def tweets_strip_digits(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), strip_digits(F.col("tweet")))


def tweets_lower_split(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), lower_split(F.col("tweet")), "tokens")


def tweets_remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, "stop_words")
    t = _row_view(tweets(spark, folder), lower_split(F.col("tweet")), "tokens")
    return token_filter(t, "tokens", "tokens", drop=[stop])


def tweets_min_token_length(spark: SparkSession, folder: str) -> DataFrame:
    return _row_view(tweets(spark, folder), min_length(lower_split(F.col("tweet")), 4), "tokens")


def tweets_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    t = tweets(spark, folder).where(F.col("tweet").isNotNull())
    return _row_view(t, plain_tokenize(F.col("tweet")), "tokens")


def tweets_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 20% sample keyed on tweet_id, so all versions of a post go together."""
    t = tweets(spark, folder)
    return t.where(in_sample(F.col("tweet_id"), SAMPLE_FRACTION)).select("tweet_id", "campaign", "collected_at")


# -- curation ------------------------------------------------------------------

def tweets_curate_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table: the newest collected version of each post, written and read back."""
    t = tweets(spark, folder)
    out = table_dir(spark, "tweets_curated", folder)
    curated = latest_per_key(t, POST_KEY, "collected_at")
    write_table(curated.withColumn("created_day", utc_day(F.col("created_at"))), out, "created_day", whole=True)
    cols = ["tweet_id", "campaign", "created_at", "collected_at", "tweet", "likes", "retweet_count",
            "source", "user_id", "user_handle", "user_followers", "user_location", "lang"]
    return spark.read.parquet(out).select(*cols)


def tweets_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load collections before the cut-off, then merge the later ones (twice: the second is a no-op)."""
    t = tweets(spark, folder).withColumn("created_day", utc_day(F.col("created_at")))
    cols = ["tweet_id", "campaign", "collected_at", "likes", "retweet_count", "tweet", "created_day"]
    t = t.select(*cols)
    root = work_dir(spark, "tweets_upsert_merge")
    path = f"{root}/table"
    cutoff = F.to_timestamp(F.lit(UPSERT_CUTOFF))
    write_table(latest_per_key(t.where(F.col("collected_at") < cutoff), POST_KEY, "collected_at"),
                path, "created_day")
    later = t.where(F.col("collected_at") >= cutoff)
    upsert_latest(spark, path, later, POST_KEY, "collected_at", "created_day", f"{root}/staging1")
    upsert_latest(spark, path, later, POST_KEY, "collected_at", "created_day", f"{root}/staging2")
    return spark.read.parquet(path).select(*cols[:-1])


# -- post-level statistics ---------------------------------------------------

def tweets_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity and tone of each post's content words."""
    return content_posts(spark, folder).select(*POST_KEY, "polarity", "tone")


def campaign_tone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (content_posts(spark, folder).groupBy("campaign", "tone")
            .agg(F.count(F.lit(1)).alias("posts")))


def tweets_daily_campaign_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily posts, scored posts and mean polarity per campaign (UTC days of created_at)."""
    posts = scored_posts(spark, folder)
    return (posts.groupBy(utc_day(F.col("created_at")).alias("day"), "campaign")
            .agg(F.count(F.lit(1)).alias("posts"), F.count("polarity").alias("scored"),
                 F.avg("polarity").alias("mean_polarity")))


def _campaign_words(spark: SparkSession, folder: str) -> DataFrame:
    return content_posts(spark, folder).select("campaign", F.explode("words").alias("word"))


def top_content_words_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    counts = _campaign_words(spark, folder).groupBy("campaign", "word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return top_words(counts, "campaign", "word", "occurrences", 20).select(
        "campaign", F.col("rank").cast("int"), "word", "occurrences")


def tweets_approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(_campaign_words(spark, folder), "campaign", "word", 50)


def tweets_approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts (HyperLogLog++) and exact distinct posts per campaign and day."""
    t = tweets(spark, folder).withColumn("day", utc_day(F.col("created_at")))
    groups = ["day", "campaign"]
    posts = t.groupBy(*groups).agg(F.countDistinct("tweet_id").alias("posts"))
    users = approx_distinct(t, groups, "user_id").withColumnRenamed("approx", "users")
    return users.join(posts, groups).select(*groups, "users", "posts")


# -- models and topics -------------------------------------------------------

def tweets_document_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Six EM topics over the sampled posts; each post with its dominant topic's top words."""
    sample = sampled_posts(content_posts(spark, folder)).select(*POST_KEY, "words")
    return _topics_for(spark, stored(sample, "sampled_posts"), 6)  # cleaned once for all passes


def _topics_for(spark: SparkSession, sample: DataFrame, k: int) -> DataFrame:
    cv, _, lda, feats = fit_topics(spark, sample, "words", k, SEED)
    try:
        terms = topic_terms(spark, lda, cv, 5)
        per_topic = terms.groupBy("topic").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("terms"))
        docs = dominant_topic(lda, feats).select(*POST_KEY, "topic")
        result = docs.join(F.broadcast(per_topic), "topic", "left").select(*POST_KEY, "topic", "terms")
        path = work_dir(spark, "topics")
        result.write.mode("overwrite").parquet(path)
    finally:
        feats.unpersist()
    return spark.read.parquet(path)


def two_corpus_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the two campaigns apart from content-word TF-IDF (naive Bayes, random forest).

    Also writes polarity and tone for every post and, for every sampled post,
    its dominant topic of six with the topic's five words.
    """
    out = work_dir(spark, "two_corpus_analysis")
    posts = content_posts(spark, folder).withColumn("label", campaign_label(F.col("campaign")).cast("double"))
    posts = stored(posts.select(*POST_KEY, "words", "polarity", "tone", "label"), "content_posts")  # cleaned once for all that follows
    posts.select(*POST_KEY, "polarity", "tone").write.mode("overwrite").parquet(f"{out}/post_tone")
    sample = sampled_posts(posts).withColumn(
        "train", train_part(composite_key(*[F.col(c) for c in POST_KEY]), TRAIN_FRACTION))
    sample = sample.select(*POST_KEY, "words", "label", "train")
    _topics_for(spark, sample.select(*POST_KEY, "words"), 6).write.mode("overwrite").parquet(f"{out}/topics")
    estimators = {"naive_bayes": NaiveBayes(smoothing=1.0),
                  "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=SEED)}
    return compare_models(spark, sample.where("train"), sample.where("not train"), estimators,
                          fit_features=lambda train: fit_hashed_tfidf(train, "words", "features", HASH_BUCKETS, 3))


def campaign_shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with posts in both campaigns: their posts and mean polarity in each."""
    posts = with_value(scored_posts(spark, folder, "user_id"), "words").where(F.col("user_id").isNotNull())
    figures = []
    for name in CAMPAIGN_LABELS:
        polarity = F.when(F.col("campaign") == name, F.col("polarity"))
        figures += [F.count(polarity).alias(f"{name}_posts"), F.round(F.avg(polarity), 6).alias(f"{name}_polarity")]
    return (posts.groupBy("user_id").agg(*figures).where(" AND ".join(f"{name}_posts > 0" for name in CAMPAIGN_LABELS))
            .select("user_id", "maple_posts", "cedar_posts", "maple_polarity", "cedar_polarity"))


def campaign_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per content word: the posts of each campaign that use it and how unevenly they do.

    ``score`` is the log-likelihood ratio of campaign by use of the word.  Every post
    also counts once under the empty word, which gives the totals in the same pass.
    """
    words = content_posts(spark, folder).select(
        "campaign", F.explode(F.concat(F.array_distinct("words"), F.array(F.lit("")))).alias("word"))
    out = work_dir(spark, "campaign_distinctive_words")
    words.groupBy("word").agg(F.count_if(F.col("campaign") == "maple").alias("maple_posts"),
                              F.count_if(F.col("campaign") == "cedar").alias("cedar_posts")).write.parquet(out)
    counts = spark.read.parquet(out)
    totals = counts.where("word = ''").first() or {"maple_posts": 0, "cedar_posts": 0}
    every = totals["maple_posts"] + totals["cedar_posts"]
    using = F.col("maple_posts") + F.col("cedar_posts")
    score = F.lit(0.0)
    for name in ("maple_posts", "cedar_posts"):
        total = F.lit(totals[name]).cast("double")
        for seen, row in ((F.col(name), using), (total - F.col(name), every - using)):
            score += F.when(seen > 0, seen * F.log(seen * F.lit(float(every)) / (row * total))).otherwise(0.0)
    wide = lambda value: value.cast("decimal(19,0)")  # products of two counts can exceed a long
    maple = wide(F.col("maple_posts")) * wide(F.lit(totals["cedar_posts"]))
    cedar = wide(F.col("cedar_posts")) * wide(F.lit(totals["maple_posts"]))
    return counts.where("word <> ''").select(
        "word", "maple_posts", "cedar_posts", F.when(maple > cedar, "maple").when(maple < cedar, "cedar").alias("favours"),
        F.round(2 * score, 6).alias("score"))


def tweets_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity of every word of the posts; words that the lexicon lacks take theirs from the posts they stand in."""
    latest = tweets(spark, folder).groupBy("tweet_id").agg(F.max_by("tweet", "collected_at").alias("tweet"))
    dropped = [word_list(spark, folder, name) for name in ("stop_words", "modifiers")]
    split = token_filter(latest.where("tweet IS NOT NULL"), basic_tokens(strip_urls(F.col("tweet"))), "words", drop=dropped)
    words = split.select(F.col("tweet_id").alias("post"), F.explode(F.array_distinct("words")).alias("word"))
    listed = (table(spark, folder, "sentiment_lexicon").where("word IS NOT NULL AND polarity IS NOT NULL")
              .groupBy("word").agg(F.avg("polarity").alias("polarity")))
    return spread_polarity(words, listed)


def tweets_review_sample(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Exactly ``size`` posts for people to read, drawn with chances that grow with how often a post was shared."""
    posts = latest_per_key(tweets(spark, folder).select("tweet_id", "collected_at", "retweet_count", "tweet"), ["tweet_id"], "collected_at")
    posts = posts.where(F.col("tweet").rlike(r"(?U)\S"))
    weighted = posts.select("tweet_id", (1 + F.greatest("retweet_count", F.lit(0))).alias("weight"), "tweet")
    return weighted_sample(weighted, "tweet_id", "weight", size, "review").select("rank", "tweet_id", "weight", "tweet")


def mentions(posts: DataFrame) -> DataFrame:
    """(source, target): every account and each other account it mentions, lower-cased, once."""
    author = F.lower("user_handle")
    named = F.explode(F.regexp_extract_all(F.lower("tweet"), F.lit(MENTION), F.lit(1)))
    return posts.select(author.alias("source"), named.alias("target")).where("source <> target").distinct()


def tweets_mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every account that posts or is mentioned, in the network of mentions; adds up to 1."""
    posts = tweets(spark, folder).select("user_handle", "tweet")
    links = stored(mentions(posts), "mentions")
    accounts = posts.select(F.lower("user_handle").alias("handle")).union(links.select("target")).distinct()
    return link_influence(accounts, links).withColumnRenamed("linked_by", "mentioned_by")


# -- reference SQL (DuckDB) ----------------------------------------------------

_ROW = "SELECT tweet_id, collected_at, campaign, {expr} AS {name} FROM tweets"
TAG_CAMPAIGN_SQL = ("SELECT tweet_id, collected_at, campaign, "
                    "CASE campaign WHEN 'maple' THEN 0 WHEN 'cedar' THEN 1 END AS label FROM tweets")
STRIP_URLS_SQL = _ROW.format(expr=f"regexp_replace(tweet, 'http[^{_q.ASCII_SPACE}]+', '', 'g')", name="text")
PUNCT_TO_SPACE_SQL = _ROW.format(expr=f"regexp_replace(tweet, '{_q.PUNCT}', ' ', 'g')", name="text")
KEEP_ALNUM_SQL = _ROW.format(expr=f"regexp_replace(tweet, '[^{_q.ASCII_SPACE}a-zA-Z0-9]', '', 'g')", name="text")
STRIP_DIGITS_SQL = _ROW.format(expr="regexp_replace(tweet, '[0-9]', '', 'g')", name="text")
LOWER_SPLIT_SQL = _ROW.format(expr=_q.lower_split("tweet"), name="tokens")
MIN_TOKEN_LENGTH_SQL = _ROW.format(expr=f"list_filter({_q.lower_split('tweet')}, lambda t: length(t) >= 4)",
                                   name="tokens")
REMOVE_STOPWORDS_SQL = (
    f"SELECT tweet_id, collected_at, campaign, list_filter({_q.lower_split('tweet')}, "
    f"lambda t: NOT list_contains(stop.words, t)) AS tokens "
    f"FROM tweets, (SELECT list(word) AS words FROM stop_words) AS stop")
SAMPLE_SQL = (f"SELECT tweet_id, campaign, collected_at FROM tweets "
              f"WHERE {_q.unit_hash('tweet_id', 'sample')} < 0.2")
CURATE_LATEST_SQL = """
SELECT tweet_id, campaign, created_at, collected_at, tweet, likes, retweet_count, source, user_id,
       user_handle, user_followers, user_location, lang
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id, campaign ORDER BY collected_at DESC) AS rn FROM tweets)
WHERE rn = 1"""
UPSERT_MERGE_SQL = """
SELECT tweet_id, campaign, collected_at, likes, retweet_count, tweet
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id, campaign ORDER BY collected_at DESC) AS rn FROM tweets)
WHERE rn = 1"""
STREAM_INGEST_SQL = """
SELECT DISTINCT tweet_id, campaign, collected_at, created_at, tweet, likes, user_id FROM tweets"""
_POSTS = f"""
    posts AS (SELECT tweet_id, campaign, tweet, created_at,
                     tweet_id::VARCHAR || ':' || campaign AS id
              FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id, campaign ORDER BY collected_at DESC) AS rn
                    FROM tweets) WHERE rn = 1){_q.content_words_cte('posts', 'id', 'tweet')}"""
_POST_SCORES = f"""
WITH {_q.CONTENT_VOCABULARY.strip()},
{_POSTS.strip()},
{_q.POLAR.strip()},
content_toks AS (SELECT id, words AS toks FROM content){_q.polarity_cte('content_toks')}"""
POLARITY_SQL = _POST_SCORES + f"""
SELECT p.tweet_id, p.campaign, s.polarity, {_q.tone('s.polarity')} AS tone
FROM posts p JOIN scores s ON p.id = s.id"""
CAMPAIGN_TONE_COUNTS_SQL = _POST_SCORES + f"""
SELECT p.campaign, {_q.tone('s.polarity')} AS tone, count(*) AS posts
FROM posts p JOIN scores s ON p.id = s.id GROUP BY 1, 2"""
DAILY_CAMPAIGN_SENTIMENT_SQL = _POST_SCORES + """
SELECT CAST(p.created_at AS DATE) AS day, p.campaign, count(*) AS posts, count(s.polarity) AS scored,
       avg(s.polarity) AS mean_polarity
FROM posts p LEFT JOIN scores s ON p.id = s.id GROUP BY 1, 2"""
TOP_CONTENT_WORDS_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()},
{_POSTS.strip()},
counts AS (SELECT p.campaign, w AS word, count(*) AS occurrences
           FROM content c JOIN posts p ON p.id = c.id, unnest(c.words) AS u(w) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY occurrences DESC, word) AS rank FROM counts)
SELECT campaign, rank::INTEGER AS rank, word, occurrences FROM ranked WHERE rank <= 20"""
APPROX_TOP_TERMS_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()},
{_POSTS.strip()},
counts AS (SELECT p.campaign, w AS word, count(*) AS est_count
           FROM content c JOIN posts p ON p.id = c.id, unnest(c.words) AS u(w) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY est_count DESC, word) AS rn FROM counts)
SELECT campaign, word, est_count FROM ranked WHERE rn <= 50"""
SHARED_ACCOUNTS_SQL = _POST_SCORES + """,
per_post AS (SELECT t.user_id, p.campaign, s.polarity
             FROM posts p JOIN scores s ON p.id = s.id
             JOIN (SELECT DISTINCT tweet_id, campaign, user_id FROM tweets) t
               ON t.tweet_id = p.tweet_id AND t.campaign = p.campaign WHERE t.user_id IS NOT NULL)
SELECT user_id, count_if(campaign = 'maple') AS maple_posts, count_if(campaign = 'cedar') AS cedar_posts,
       round(avg(polarity) FILTER (campaign = 'maple'), 6) AS maple_polarity,
       round(avg(polarity) FILTER (campaign = 'cedar'), 6) AS cedar_polarity
FROM per_post GROUP BY user_id HAVING maple_posts > 0 AND cedar_posts > 0"""
REVIEW_SAMPLE_SQL = f"""
WITH posts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) AS rn FROM tweets) WHERE rn = 1),
weighted AS (SELECT tweet_id, 1 + greatest(retweet_count, 0) AS weight, tweet FROM posts WHERE len({_q.lower_split('tweet')}) > 0),
ranked AS (SELECT row_number() OVER (ORDER BY ln({_q.unit_hash('tweet_id', 'review')} + 0.5 / 4294967296) / weight DESC, tweet_id) AS rank, * FROM weighted)
SELECT rank::INTEGER AS rank, tweet_id, weight, tweet FROM ranked WHERE rank <= 1000"""
DISTINCTIVE_WORDS_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()},
{_POSTS.strip()},
used AS (SELECT DISTINCT p.id, p.campaign, w AS word FROM content c JOIN posts p ON p.id = c.id, unnest(c.words) AS u(w)),
totals AS (SELECT count_if(p.campaign = 'maple')::DOUBLE AS m, count_if(p.campaign = 'cedar')::DOUBLE AS c
           FROM content JOIN posts p ON p.id = content.id),
counts AS (SELECT word, count_if(campaign = 'maple') AS a, count_if(campaign = 'cedar') AS b FROM used GROUP BY word),
cells AS (SELECT word, a, b, m, c, unnest([[a, a + b, m], [b, a + b, c], [m - a, m + c - a - b, m], [c - b, m + c - a - b, c]]) AS cell
          FROM counts, totals)
SELECT word, a AS maple_posts, b AS cedar_posts,
       CASE WHEN a * c > b * m THEN 'maple' WHEN a * c < b * m THEN 'cedar' END AS favours,
       round(2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * (m + c) / (cell[2] * cell[3])) ELSE 0 END), 6) AS score
FROM cells GROUP BY word, a, b, m, c"""
