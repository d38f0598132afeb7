"""Labelled short-post jobs: label handling, social-text cleaning, stemming,
the 20-bucket tree classifiers, word vectors with a perceptron, and CSV
validation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbaspark.functions.hashing import train_part
from verbaspark.functions.stemming import porter_stem, porter_stem_tokens
from verbaspark.functions.text import (basic_tokens, is_blank, keep_alnum, lower_split, normalize_space,
                                       punct_to_space, strip_digits, strip_tags, strip_urls)
from verbaspark.operators.classify import AUC_SCHEMA, compare_models, probability_of_one
from verbaspark.operators.evaluate import auc_value
from verbaspark.operators.lexicon import token_filter
from verbaspark.operators.word_vectors import WordVectors
from verbaspark.plans import sql_fragments as _q
from verbaspark.plans.common import binary_target, table, word_list
from verbaspark.session import stored, work_dir
from verbaspark.sources.csv import read_csv
from verbaspark.sources.tables import LABELLED_POSTS_CSV_SCHEMA

SEED = 100
TREE_TRAIN_FRACTION = 0.7
EMBED_TRAIN_FRACTION = 0.8
TF_BUCKETS = 20
MAX_CATEGORIES = 20
EMBED_SIZE = 500
POSTS_PER_PART = 100_000  # posts whose word vectors are trained in one task


def labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labelled_posts")


def social_tokens(spark: SparkSession, folder: str, df: DataFrame, out: str = "tokens",
                  dictionary: str = "keep") -> DataFrame:
    """Links, symbols and digits removed, lower-cased tokens without stop words,
    then dictionary words kept (``keep``) or dropped (``drop``)."""
    text = strip_digits(keep_alnum(strip_urls(F.col("text"))))
    stop = word_list(spark, folder, "stop_words")
    english = word_list(spark, folder, "english_words")
    lists = {"keep": ([english], [stop]), "drop": ([], [stop, english])}[dictionary]
    return token_filter(df, lower_split(text), out, keep=lists[0], drop=lists[1])


def stem_input_tokens(spark: SparkSession, folder: str, df: DataFrame, out: str = "tokens") -> DataFrame:
    """Tags stripped, punctuation runs to spaces, spaces collapsed, digits deleted,
    lower-cased tokens without stop words and of at least 3 characters."""
    text = strip_digits(normalize_space(punct_to_space(strip_tags(F.col("text")), runs=True)))
    stop = word_list(spark, folder, "stop_words")
    return token_filter(df, lower_split(text), out, drop=[stop], min_chars=3)


def stemmed(spark: SparkSession, folder: str, df: DataFrame, out: str = "stems") -> DataFrame:
    tokens = stem_input_tokens(spark, folder, df, "_stem_in")
    return tokens.withColumn(out, porter_stem_tokens(F.col("_stem_in"))).drop("_stem_in")


def tree_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training posts with text and a '0'/'1' target, cleaned, with label and split flag."""
    lp = labelled_posts(spark, folder).where((F.col("split") == "train") & F.col("text").isNotNull())
    lp = lp.withColumn("label_text", F.trim("target")).where(F.col("label_text").isin("0", "1"))
    rows = social_tokens(spark, folder, lp).withColumn(
        "train", train_part(F.col("post_id"), TREE_TRAIN_FRACTION))
    return rows.select("post_id", "tokens", "label_text", "train")


def tree_feature_stages() -> list:
    """Label index, 20 hashed TF buckets, IDF, and low-cardinality features recoded as categories."""
    return [StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TF_BUCKETS),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorIndexer(inputCol="tfidf", outputCol="features", maxCategories=MAX_CATEGORIES,
                          handleInvalid="keep")]


def forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=20, maxDepth=5, seed=SEED)


# -- labels and splits -------------------------------------------------------

def labelled_posts_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_posts(spark, folder).groupBy("target").agg(F.count(F.lit(1)).alias("rows"))


def labelled_posts_keep_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_posts(spark, folder).where(F.col("target").isNotNull()).select("post_id", "target")


def labelled_posts_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 parts from a hash of post_id, independent of the source's split column."""
    lp = labelled_posts(spark, folder)
    part = F.when(train_part(F.col("post_id"), 0.8), F.lit("train")).otherwise(F.lit("test"))
    return lp.select("post_id", part.alias("part"))


def labelled_posts_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct text of the labelled training posts with its status: kept, conflict or in_test.

    Texts with the same words in the same order are the same.  Writes the kept posts as the table
    ``training_set`` (post_id, text, label) and the others as ``left_out`` (post_id, text, status).
    """
    target = binary_target(F.col("target"))
    posts = labelled_posts(spark, folder).where("text IS NOT NULL")
    known = (F.col("split") == "train") & target.isNotNull()
    words = posts.select("post_id", "text", F.when(known, target).alias("label"), (F.col("split") == "test").alias("test"),
                         F.array_join(basic_tokens(strip_urls(F.col("text"))), " ").alias("words"))
    texts = (words.where("words <> '' AND (test OR label IS NOT NULL)").groupBy(F.sha2("words", 256).alias("words"))
             .agg(F.min(F.when(F.col("label").isNotNull(), F.struct("post_id", "text"))).alias("first"), F.count("label").alias("copies"),
                  F.min("label").alias("low"), F.max("label").alias("high"), F.max("test").alias("test")).where("copies > 0"))
    status = F.when(F.col("test"), "in_test").when(F.col("low") != F.col("high"), "conflict").otherwise("kept")
    result = stored(texts.select("first.post_id", "first.text", "copies", F.when(F.col("low") == F.col("high"), F.col("low")).alias("label"),
                                 status.alias("status")), "labelled_texts")
    result.where("status = 'kept'").select("post_id", "text", "label").write.parquet(work_dir(spark, "training_set"))
    result.where("status <> 'kept'").select("post_id", "text", "status").write.parquet(work_dir(spark, "left_out"))
    return result.drop("text")


def labelled_posts_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label indices by falling frequency, ties by label text (as a string indexer orders them)."""
    counts = (labelled_posts(spark, folder).where(F.col("target").isNotNull())
              .groupBy("target").agg(F.count(F.lit(1)).alias("rows")))
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("target").asc())) - 1
    return counts.select("target", "rows", rank.cast("double").alias("label_index"))


def posts_corpus_union(spark: SparkSession, folder: str) -> DataFrame:
    """Short posts and statements appended into one corpus tagged by origin."""
    posts = labelled_posts(spark, folder).select(F.lit("labelled_posts").alias("origin"),
                                                 F.col("post_id").alias("id"), "text")
    stmts = table(spark, folder, "statements").select(F.lit("statements").alias("origin"),
                                                      F.col("statement_id").alias("id"), "text")
    return posts.unionByName(stmts)


# -- cleaning ----------------------------------------------------------------

def labelled_posts_clean_social(spark: SparkSession, folder: str) -> DataFrame:
    lp = labelled_posts(spark, folder).where(F.col("text").isNotNull())
    return social_tokens(spark, folder, lp).select("post_id", "tokens")


def labelled_posts_dictionary_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The literal behaviour of dropping dictionary words after social cleaning."""
    lp = labelled_posts(spark, folder).where(F.col("text").isNotNull())
    return social_tokens(spark, folder, lp, dictionary="drop").select("post_id", "tokens")


def labelled_posts_stem_normalize(spark: SparkSession, folder: str) -> DataFrame:
    lp = labelled_posts(spark, folder).where(F.col("text").isNotNull())
    return stemmed(spark, folder, lp).select("post_id", "stems")


def vocabulary_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct word that reaches stemming, with its Porter stem."""
    lp = labelled_posts(spark, folder).where(F.col("text").isNotNull())
    words = stem_input_tokens(spark, folder, lp).select(F.explode("tokens").alias("word")).distinct()
    return words.select("word", porter_stem(F.col("word")).alias("stem"))


# -- tree classifiers --------------------------------------------------------

def tweet_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest and boosted trees on 20 hashed TF-IDF buckets, compared by AUC.

    Writes the target counts (null group included) and the decoded predicted
    label of every test row for each model.
    """
    out = work_dir(spark, "tweet_classification")
    labelled_posts(spark, folder).where(F.col("split") == "train").groupBy("target").count() \
        .write.mode("overwrite").parquet(f"{out}/target_counts")
    rows = tree_rows(spark, folder).persist()
    train, test = rows.where("train"), rows.where("not train")
    features = Pipeline(stages=tree_feature_stages()).fit(train)
    labels = features.stages[0].labels
    estimators = {"random_forest": forest(),
                  "gradient_boosted_trees": GBTClassifier(maxIter=20, maxDepth=5, seed=SEED)}
    ftrain, ftest = features.transform(train).persist(), features.transform(test).persist()
    try:
        n_train, n_test = ftrain.count(), ftest.count()
        result = []
        for name, est in estimators.items():
            scored = est.fit(ftrain).transform(ftest)
            decoded = IndexToString(inputCol="prediction", outputCol="predicted_target", labels=labels)
            decoded.transform(scored).select("post_id", "label_text", "predicted_target") \
                .write.mode("overwrite").parquet(f"{out}/predictions/{name}")
            auc, _, _ = auc_value(scored, probability_of_one(), "label")
            result.append((name, auc, n_train, n_test))
    finally:
        ftrain.unpersist()
        ftest.unpersist()
        rows.unpersist()
    return spark.createDataFrame(result, AUC_SCHEMA)


def labelled_posts_score_test(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled test posts with a forest fitted on every eligible training post.

    The fitted pipeline is saved and loaded back, then the scores are written.
    """
    out = work_dir(spark, "labelled_posts_score_test")
    rows = tree_rows(spark, folder).persist()
    model = Pipeline(stages=[*tree_feature_stages(), forest()]).fit(rows)
    rows.unpersist()
    model.write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    test = labelled_posts(spark, folder).where((F.col("split") == "test") & F.col("text").isNotNull())
    test = social_tokens(spark, folder, test).withColumn("label_text", F.lit("0"))
    scored = model.transform(test).select(
        "post_id", probability_of_one().alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def posts_tf_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the 20 hashed TF-IDF features are recoded as categories, and their values.

    One row per feature: whether it is categorical (at most 20 distinct values
    on the training rows), how many values it has, and the values in category
    order (0.0 first, then ascending).
    """
    rows = tree_rows(spark, folder).where("train").persist()
    features = Pipeline(stages=tree_feature_stages()).fit(rows)
    rows.unpersist()
    maps = features.stages[-1].categoryMaps
    data = []
    for f in range(TF_BUCKETS):
        cats = maps.get(f)
        values = [v for v, _ in sorted(cats.items(), key=lambda kv: kv[1])] if cats else None
        data.append((f, cats is not None, len(cats) if cats else None, values))
    schema = T.StructType([T.StructField("feature", T.IntegerType()), T.StructField("categorical", T.BooleanType()),
                           T.StructField("n_categories", T.IntegerType()),
                           T.StructField("categories", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(data, schema)


# -- embeddings --------------------------------------------------------------

def word2vec(posts: DataFrame, vector_size: int = EMBED_SIZE) -> WordVectors:
    """Skip-gram, window 5, every word kept, seed 100, for a corpus of the size of ``posts``.

    Each POSTS_PER_PART posts are trained in a task of their own and the parts' vectors are merged.
    """
    return WordVectors("stems", "embedding", size=vector_size, window=5, seed=SEED, parts=posts.count() // POSTS_PER_PART + 1)


def labelled_posts_word2vec(spark: SparkSession, folder: str) -> DataFrame:
    """500-dimension skip-gram vectors for every stem of the training posts."""
    lp = labelled_posts(spark, folder).where((F.col("split") == "train") & F.col("text").isNotNull())
    model = word2vec(lp).fit(stemmed(spark, folder, lp).select("stems"))
    return model.getVectors()


def embedding_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed posts embedded as mean word vectors, classified by a multilayer perceptron."""
    out = work_dir(spark, "embedding_classification")
    lp = labelled_posts(spark, folder).where((F.col("split") == "train") & F.col("text").isNotNull())
    lp.groupBy("target").count().write.mode("overwrite").parquet(f"{out}/target_counts")
    lp = lp.withColumn("label", binary_target(F.coalesce(F.col("target"), F.lit("0")))).where(
        F.col("label").isNotNull())
    rows = stemmed(spark, folder, lp).select(
        "post_id", "stems", F.col("label").cast("double").alias("label"),
        train_part(F.col("post_id"), EMBED_TRAIN_FRACTION).alias("train"))
    mlp = MultilayerPerceptronClassifier(layers=[EMBED_SIZE, 250, 250, 2], maxIter=100, blockSize=128,
                                         seed=SEED, featuresCol="embedding")
    return compare_models(spark, rows.where("train"), rows.where("not train"),
                          {"multilayer_perceptron": mlp}, feature_stages=[word2vec(lp)])


# -- validation ----------------------------------------------------------------

def post_status(split: F.Column, text: F.Column, target: F.Column) -> F.Column:
    """missing_text, then (training rows only) unlabelled or bad_target, else valid."""
    is_train = split == "train"
    return (F.when(is_blank(text), F.lit("missing_text"))
            .when(is_train & target.isNull(), F.lit("unlabelled"))
            .when(is_train & ~F.trim(target).isin("0", "1"), F.lit("bad_target"))
            .otherwise(F.lit("valid")))


def validate_labelled_posts_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read labelled posts from header CSV (all columns text), write valid and
    quarantined rows to separate tables and return (post_id, split, status)."""
    raw = read_csv(spark, csv_path, LABELLED_POSTS_CSV_SCHEMA)
    judged = raw.withColumn("status", post_status(F.col("split"), F.col("text"), F.col("target")))
    judged.where(F.col("status") == "valid").drop("status").write.mode("overwrite").parquet(f"{out_dir}/valid")
    judged.where(F.col("status") != "valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = spark.read.parquet(f"{out_dir}/valid").select("post_id", "split", F.lit("valid").alias("status"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("post_id", "split", "status")
    return valid.unionByName(bad).select(F.col("post_id").cast("long").alias("post_id"), "split", "status")


# -- reference SQL (DuckDB) ----------------------------------------------------

CLASS_DISTRIBUTION_SQL = "SELECT target, count(*) AS rows FROM labelled_posts GROUP BY target"
KEEP_LABELLED_SQL = "SELECT post_id, target FROM labelled_posts WHERE target IS NOT NULL"
SPLIT_SQL = (f"SELECT post_id, CASE WHEN {_q.unit_hash('post_id', 'split')} < 0.8 THEN 'train' ELSE 'test' END "
             f"AS part FROM labelled_posts")
LABEL_INDEX_SQL = """
SELECT target, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, target) - 1)::DOUBLE AS label_index
FROM labelled_posts WHERE target IS NOT NULL GROUP BY target"""
CORPUS_UNION_SQL = """
SELECT 'labelled_posts' AS origin, post_id AS id, text FROM labelled_posts
UNION ALL SELECT 'statements', statement_id, text FROM statements"""
_SOCIAL = (f"regexp_extract_all(lower(regexp_replace(regexp_replace(regexp_replace(text, "
           f"'http[^{_q.ASCII_SPACE}]+', '', 'g'), '[^{_q.ASCII_SPACE}a-zA-Z0-9]', '', 'g'), '[0-9]', '', 'g')), "
           f"'{_q.TOKEN}')")
_SOCIAL_KEPT = f"""
WITH docs AS (SELECT post_id, {_SOCIAL} AS toks FROM labelled_posts WHERE text IS NOT NULL),
ex AS (SELECT post_id, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM docs),
kept AS (SELECT post_id, list(w ORDER BY pos) AS tokens FROM ex
         WHERE w NOT IN (SELECT word FROM stop_words) AND @dictionary GROUP BY post_id)
SELECT d.post_id, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM docs d LEFT JOIN kept k USING (post_id)"""
CLEAN_SOCIAL_SQL = _SOCIAL_KEPT.replace("@dictionary", "w IN (SELECT word FROM english_words)")
DICTIONARY_DROP_SQL = _SOCIAL_KEPT.replace("@dictionary", "w NOT IN (SELECT word FROM english_words)")
VALIDATE_SQL = f"""
SELECT post_id, split,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[{_q.UNICODE_SPACE}]*') THEN 'missing_text'
            WHEN split = 'train' AND target IS NULL THEN 'unlabelled'
            WHEN split = 'train' AND trim(target, ' ') NOT IN ('0', '1') THEN 'bad_target'
            ELSE 'valid' END AS status
FROM labelled_posts"""

TRAINING_SET_SQL = f"""
WITH posts AS (
    SELECT post_id, split, CASE WHEN split = 'train' AND trim(target) IN ('0', '1') THEN trim(target)::INT END AS label,
           array_to_string({_q.basic_tokens(f"regexp_replace(text, 'http[^{_q.ASCII_SPACE}]+', '', 'g')")}, ' ') AS words
    FROM labelled_posts WHERE text IS NOT NULL),
texts AS (
    SELECT min(post_id) FILTER (label IS NOT NULL) AS post_id, count(label) AS copies, min(label) AS low, max(label) AS high,
           bool_or(split = 'test') AS test
    FROM posts WHERE words <> '' GROUP BY words)
SELECT post_id, copies, CASE WHEN low = high THEN low END AS label,
       CASE WHEN test THEN 'in_test' WHEN low <> high THEN 'conflict' ELSE 'kept' END AS status
FROM texts WHERE copies > 0"""
