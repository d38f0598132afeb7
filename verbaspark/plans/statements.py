"""Statement jobs: cleaning long claims, content words, TF-IDF features and the
authenticity classifiers.

*Basic tokens*: each ASCII punctuation mark and each run of Unicode digits
becomes a space, then the text is lower-cased and split at white-space runs.
*Content words*: basic tokens that are not stop words, are dictionary words,
have at least 4 characters and whose most frequent tag is a noun, adjective
or verb tag.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, NaiveBayes, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbaspark.functions.hashing import train_part
from verbaspark.functions.text import basic_tokens, digits_to_space, join_tokens, normalize_space
from verbaspark.operators.classify import calibrated, compare_models, model_scores, probability_of_one
from verbaspark.operators.evaluate import roc_auc
from verbaspark.operators.features import (HASH_BUCKETS, fit_hashed_tfidf, hashed_term_counts,
                                           naive_bayes_table, term_counts, term_idf, vocabulary)
from verbaspark.operators.intervals import auc_intervals
from verbaspark.operators.lexicon import token_filter, with_content_words, with_value
from verbaspark.operators.sentiment import with_polarity
from verbaspark.plans import sql_fragments as _q
from verbaspark.plans.common import (binary_target, content_lexicon, non_content_list, parse_int_label, polarity_lexicon,
                                     table, word_list)
from verbaspark.session import stored, work_dir
from verbaspark.sources.csv import read_csv, write_csv
from verbaspark.sources.tables import STATEMENTS_SCHEMA

TRAIN_FRACTION = 0.8
SEED = 100
MIN_DOC_FREQ = 3
AUTHENTICITY_MODELS = ("naive_bayes", "random_forest", "gradient_boosted_trees")


def statements(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "statements")


def add_content_words(spark: SparkSession, folder: str, df: DataFrame, text: str = "text",
                      out: str = "words") -> DataFrame:
    """Adds the content-word array (null when none are left)."""
    return with_content_words(df, basic_tokens(F.col(text)), content_lexicon(spark, folder), out)


def content_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(statement_id, words, target, split) for statements with content words."""
    st = statements(spark, folder).where(F.col("text").isNotNull())
    return (with_value(add_content_words(spark, folder, st), "words")
            .select("statement_id", "words", "target", "split"))


def labelled_documents(spark: SparkSession, folder: str, label_counts_dir: str | None = None) -> DataFrame:
    """Training statements with content words and a 0/1 label.

    A missing target counts as 1 (authentic); other targets are parsed as
    integers and rows that are not 0 or 1 are dropped.  With
    ``label_counts_dir`` the label counts before and after filling are written.
    The cleaned rows are stored, so that texts are cleaned once per job.
    """
    docs = stored(content_documents(spark, folder).where(F.col("split") == "train"), "content_statements")
    filled = F.coalesce(parse_int_label(F.col("target")), F.when(F.col("target").isNull(), F.lit(1)))
    labelled = docs.withColumn("label", filled)
    if label_counts_dir:
        docs.groupBy("target").count().write.mode("overwrite").parquet(f"{label_counts_dir}/before_fill")
        labelled.groupBy("label").count().write.mode("overwrite").parquet(f"{label_counts_dir}/after_fill")
    return (labelled.where(F.col("label").isin(0, 1))
            .withColumn("label", F.col("label").cast("double"))
            .withColumn("train", train_part(F.col("statement_id"), TRAIN_FRACTION)))


def fit_tfidf(train: DataFrame):
    """Content-word counts in hashed buckets times IDF, fitted on training rows."""
    return fit_hashed_tfidf(train, "words", "features", HASH_BUCKETS, MIN_DOC_FREQ)


def text_models(which: tuple[str, ...]):
    all_models = {
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial"),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=SEED),
        "gradient_boosted_trees": GBTClassifier(maxIter=20, maxDepth=5, seed=SEED),
    }
    return {k: all_models[k] for k in which}


def classify_statements(spark: SparkSession, folder: str, which: tuple[str, ...],
                        label_counts_dir: str | None = None) -> DataFrame:
    docs = labelled_documents(spark, folder, label_counts_dir).select("statement_id", "words", "label", "train")
    return compare_models(spark, docs.where("train"), docs.where("not train"), text_models(which),
                          fit_features=fit_tfidf)


# -- registered jobs ---------------------------------------------------------

def statements_drop_null_text(spark: SparkSession, folder: str) -> DataFrame:
    return statements(spark, folder).where(F.col("text").isNotNull()).select("statement_id", "text")


def statements_fill_label(spark: SparkSession, folder: str) -> DataFrame:
    """A missing target becomes '1' (authentic); other values stay as they are."""
    st = statements(spark, folder)
    return st.select("statement_id", F.coalesce(F.col("target"), F.lit("1")).alias("target"))


def statements_cast_label(spark: SparkSession, folder: str) -> DataFrame:
    st = statements(spark, folder)
    return st.select("statement_id", parse_int_label(F.col("target")).alias("label"))


def statements_digits_to_space(spark: SparkSession, folder: str) -> DataFrame:
    st = statements(spark, folder)
    return st.select("statement_id", digits_to_space(F.col("text")).alias("text"))


def statements_normalize_space(spark: SparkSession, folder: str) -> DataFrame:
    st = statements(spark, folder)
    return st.select("statement_id", normalize_space(F.col("text")).alias("text"))


def statements_dictionary_keep(spark: SparkSession, folder: str) -> DataFrame:
    words = word_list(spark, folder, "english_words")
    st = statements(spark, folder)
    return token_filter(st, basic_tokens(F.col("text")), "tokens", keep=[words]).select("statement_id", "tokens")


def statements_pos_filter(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, "stop_words")
    non_content = non_content_list(spark, folder)
    st = statements(spark, folder)
    return token_filter(st, basic_tokens(F.col("text")), "tokens",
                        drop=[stop, non_content]).select("statement_id", "tokens")


def statements_content_words(spark: SparkSession, folder: str) -> DataFrame:
    docs = content_documents(spark, folder)
    return docs.select("statement_id", F.array_join("words", " ").alias("content"))


def cleaned_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Statements per raw target once cleaned text (no stop words, 4+ characters) is non-empty."""
    stop = word_list(spark, folder, "stop_words")
    st = statements(spark, folder).where(F.col("text").isNotNull())
    cleaned = token_filter(st, basic_tokens(F.col("text")), "kept", drop=[stop], min_chars=4)
    return (cleaned.where(join_tokens(F.col("kept")).isNotNull())
            .groupBy("target").agg(F.count(F.lit(1)).alias("rows")))


def statements_hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    docs = content_documents(spark, folder)
    return hashed_term_counts(docs, "statement_id", "words")


def statements_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    docs = content_documents(spark, folder)
    return vocabulary(docs, "statement_id", "words").select("term", "corpus_count", "doc_count", "term_index")


def statements_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement's content-word counts over the learned vocabulary.

    One row per (statement_id, term) with the term's vocabulary index: the
    sparse count vector that topic models are fitted on, in table form.
    """
    docs = content_documents(spark, folder)
    vocab = vocabulary(docs, "statement_id", "words", max_size=None).select("term", "term_index")
    counts = term_counts(docs, "statement_id", "words")
    return counts.join(vocab, "term").select("statement_id", "term_index", "term", "count")


def statements_term_idf(spark: SparkSession, folder: str) -> DataFrame:
    docs = content_documents(spark, folder)
    return term_idf(docs, "statement_id", "words", MIN_DOC_FREQ)


def statements_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form naive Bayes log priors and log term weights on training TF-IDF."""
    docs = labelled_documents(spark, folder).where("train")
    return naive_bayes_table(docs, "statement_id", "words", "label", MIN_DOC_FREQ)


def authenticity_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes, random forest and boosted trees on content-word TF-IDF, by AUC."""
    out = work_dir(spark, "authenticity_classification")
    return classify_statements(spark, folder, AUTHENTICITY_MODELS, label_counts_dir=out)


def authenticity_auc_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How far the AUC of each authenticity classifier could be off by chance of the test rows, and how often it is the best."""
    docs = labelled_documents(spark, folder).select("statement_id", "words", "label", "train")
    scores = model_scores(docs.where("train"), docs.where("NOT train"), text_models(AUTHENTICITY_MODELS), "statement_id", fit_features=fit_tfidf)
    return auc_intervals(scores, "statement_id")


def statements_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return classify_statements(spark, folder, ("random_forest",))


def statements_polarity_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Does lexicon polarity of the content words rank authentic statements higher?"""
    docs = labelled_documents(spark, folder)
    scored = with_polarity(docs, "words", polarity_lexicon(spark, folder), "score")
    return roc_auc(scored, "score", "label")


def statements_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write statements as header CSV and read them back with a declared schema."""
    out = work_dir(spark, "statements_csv_round_trip")
    src = statements(spark, folder).select(*[f.name for f in STATEMENTS_SCHEMA.fields])
    write_csv(src, f"{out}/csv")
    return read_csv(spark, f"{out}/csv", STATEMENTS_SCHEMA)


def statements_held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out naive Bayes probability of authenticity per labelled statement.

    Uses the rows, labels, split and features of the authenticity classifier;
    one row per test statement: (statement_id, label, probability).
    """
    docs = labelled_documents(spark, folder)
    train = docs.where("train")
    features = fit_tfidf(train)
    model = NaiveBayes(smoothing=1.0).fit(features.transform(train))
    scored = model.transform(features.transform(docs.where("not train")))
    return scored.select("statement_id", "label", probability_of_one().alias("probability"))


def statements_score_test(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of authenticity for every test statement, by naive Bayes trained on all labelled ones.

    Test rows never influence the model.  The AUC over those that carry a target is written beside the scores.
    """
    train = labelled_documents(spark, folder).select("words", "label").persist()
    try:
        features = fit_tfidf(train)
        model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(features.transform(train))
    finally:
        train.unpersist()
    tests = content_documents(spark, folder).where(F.col("split") == "test")
    out = work_dir(spark, "statements_score_test")
    (model.transform(features.transform(tests)).select("statement_id", "target", probability_of_one().alias("probability"))
     .write.parquet(f"{out}/scores"))
    scores = spark.read.parquet(f"{out}/scores")
    roc_auc(scores, "probability", binary_target(F.col("target"))).write.parquet(f"{out}/auc")
    return scores.select("statement_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def statements_calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes probabilities of the test statements, raw and corrected.

    Naive Bayes is overconfident.  The labelled statements held out from its training show
    how often a raw probability comes true, which isotonic regression turns into a
    probability that never falls as the raw one rises.  Without such statements the raw
    probabilities stay.
    """
    docs = labelled_documents(spark, folder)
    train, held_out = docs.where("train"), docs.where("NOT train AND target IS NOT NULL")
    features = fit_tfidf(train)
    model = text_models(("naive_bayes",))["naive_bayes"].fit(features.transform(train))
    score = lambda rows: model.transform(features.transform(rows)).withColumn("raw_probability", probability_of_one()).drop("features", "probability", "prediction")
    tests = score(content_documents(spark, folder).where(F.col("split") == "test")).select("statement_id", "raw_probability")
    return calibrated(score(held_out), tests, "raw_probability", "label", "probability")


def statements_prediction_reasons(spark: SparkSession, folder: str, reasons: int = 5) -> DataFrame:
    """The words that speak most for (positive) or against each test statement being authentic.

    A word contributes its count times its IDF times the difference of its log weights under naive Bayes.
    """
    out = work_dir(spark, "statements_prediction_reasons")
    labelled_documents(spark, folder).where("train").select("statement_id", "words", "label").write.parquet(f"{out}/train")
    train = spark.read.parquet(f"{out}/train")
    sign = F.when(F.col("label") == 1, F.col("log_weight")).otherwise(-F.col("log_weight"))
    weights = (naive_bayes_table(train, "statement_id", "words", "label", MIN_DOC_FREQ).groupBy("term").agg(F.sum(sign).alias("weight"))
               .join(term_idf(train, "statement_id", "words", MIN_DOC_FREQ), "term"))
    tests = content_documents(spark, folder).where(F.col("split") == "test")
    contribution = F.round(F.col("count") * F.col("idf") * F.col("weight"), 6)
    found = (term_counts(tests, "statement_id", "words").join(weights, "term")
             .select("statement_id", F.col("term").alias("word"), contribution.alias("contribution")).where("contribution <> 0"))
    strongest = Window.partitionBy("statement_id").orderBy(F.abs("contribution").desc(), "word")
    return (found.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= reasons)
            .select("statement_id", "rank", "word", "contribution"))


# -- reference SQL (DuckDB) ----------------------------------------------------

DROP_NULL_TEXT_SQL = "SELECT statement_id, text FROM statements WHERE text IS NOT NULL"
FILL_LABEL_SQL = "SELECT statement_id, coalesce(target, '1') AS target FROM statements"
CAST_LABEL_SQL = """
SELECT statement_id,
       CASE WHEN regexp_full_match(trim(target, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(target, ' ') AS INTEGER)
       END AS label
FROM statements"""
DIGITS_TO_SPACE_SQL = r"SELECT statement_id, regexp_replace(text, '\p{Nd}+', ' ', 'g') AS text FROM statements"
NORMALIZE_SPACE_SQL = (f"SELECT statement_id, trim(regexp_replace(text, '[{_q.UNICODE_SPACE}]+', ' ', 'g'), ' ') "
                       f"AS text FROM statements")
DICTIONARY_KEEP_SQL = f"""
WITH docs AS (SELECT statement_id, {_q.basic_tokens('text')} AS toks FROM statements),
ex AS (SELECT statement_id, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM docs),
kept AS (SELECT statement_id, list(w ORDER BY pos) AS tokens FROM ex
         WHERE w IN (SELECT word FROM english_words) GROUP BY statement_id)
SELECT d.statement_id,
       CASE WHEN d.toks IS NULL THEN NULL ELSE coalesce(k.tokens, []::VARCHAR[]) END AS tokens
FROM docs d LEFT JOIN kept k USING (statement_id)"""
POS_FILTER_SQL = f"""
WITH {_q.WORD_TAGS.strip()},
docs AS (SELECT statement_id, {_q.basic_tokens('text')} AS toks FROM statements),
ex AS (SELECT statement_id, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM docs),
kept AS (SELECT statement_id, list(w ORDER BY pos) AS tokens FROM ex
         WHERE w NOT IN (SELECT word FROM stop_words)
           AND w NOT IN (SELECT word FROM word_tags WHERE substr(tag, 1, 1) NOT IN ('N', 'J', 'V'))
         GROUP BY statement_id)
SELECT d.statement_id,
       CASE WHEN d.toks IS NULL THEN NULL ELSE coalesce(k.tokens, []::VARCHAR[]) END AS tokens
FROM docs d LEFT JOIN kept k USING (statement_id)"""
CONTENT_WORDS_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')}
SELECT id AS statement_id, array_to_string(words, ' ') AS content FROM content"""
CLEANED_CLASS_DISTRIBUTION_SQL = f"""
WITH docs AS (SELECT statement_id, target, {_q.basic_tokens('text')} AS toks FROM statements WHERE text IS NOT NULL),
stop AS (SELECT list(word) AS words FROM stop_words),
kept AS (SELECT statement_id, target,
                list_filter(toks, lambda t: length(t) >= 4 AND NOT list_contains(stop.words, t)) AS k
         FROM docs, stop)
SELECT target, count(*) AS rows FROM kept WHERE len(k) > 0 GROUP BY target"""
TERM_IDF_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
n AS (SELECT count(*) AS n FROM content),
df AS (SELECT term, count(DISTINCT id) AS doc_freq FROM (SELECT id, unnest(words) AS term FROM content) GROUP BY term)
SELECT term, doc_freq, CASE WHEN doc_freq >= 3 THEN ln((n.n + 1.0) / (doc_freq + 1.0)) ELSE 0.0 END AS idf
FROM df, n"""
_LABELLED_TRAIN = f"""
labelled AS (
    SELECT c.id, c.words,
           CASE WHEN s.target IS NULL THEN 1
                WHEN regexp_full_match(trim(s.target, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(s.target, ' ') AS INTEGER) END AS label
    FROM content c JOIN statements s ON s.statement_id = c.id WHERE s.split = 'train'),
train AS (SELECT id, words, label FROM labelled
          WHERE label IN (0, 1) AND {_q.unit_hash('id', 'split')} < 0.8)"""
NAIVE_BAYES_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
{_LABELLED_TRAIN.strip()},
n AS (SELECT count(*) AS n FROM train),
tc AS (SELECT id, label, term, count(*) AS cnt FROM (SELECT id, label, unnest(words) AS term FROM train)
       GROUP BY id, label, term),
idf AS (SELECT term, CASE WHEN count(*) >= 3 THEN ln((n.n + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
        FROM tc, n GROUP BY term, n.n),
v AS (SELECT count(*) AS v FROM idf),
labels AS (SELECT unnest([0, 1]) AS label),
tcw AS (SELECT label, term, sum(cnt * idf) AS t_cw FROM tc JOIN idf USING (term) GROUP BY label, term),
grid AS (SELECT label, term FROM labels, idf),
full_grid AS (SELECT g.label, g.term, coalesce(t.t_cw, 0.0) AS t_cw FROM grid g LEFT JOIN tcw t USING (label, term)),
tot AS (SELECT label, sum(t_cw) AS t_c FROM full_grid GROUP BY label),
nc AS (SELECT l.label, count(t.id) AS n_c FROM labels l LEFT JOIN train t USING (label) GROUP BY l.label)
SELECT f.label, f.term, ln((nc.n_c + 1.0) / (n.n + 2.0)) AS log_prior,
       ln((f.t_cw + 1.0) / (tot.t_c + v.v)) AS log_weight
FROM full_grid f JOIN tot USING (label) JOIN nc USING (label), n, v"""
POLARITY_AUC_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
{_q.POLAR.strip()},
labelled AS (
    SELECT c.id, c.words AS toks,
           CASE WHEN s.target IS NULL THEN 1
                WHEN regexp_full_match(trim(s.target, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(s.target, ' ') AS INTEGER) END AS label
    FROM content c JOIN statements s ON s.statement_id = c.id WHERE s.split = 'train'),
rows_ AS (SELECT id, toks, label FROM labelled WHERE label IN (0, 1)){_q.polarity_cte('rows_')},
ranked AS (SELECT r.label, rank() OVER (ORDER BY sc.polarity)
                  + (count(*) OVER (PARTITION BY sc.polarity) - 1) / 2.0 AS rk
           FROM rows_ r JOIN scores sc USING (id))
SELECT (sum(CASE WHEN label = 1 THEN rk END) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0)
         / (count_if(label = 1) * count_if(label = 0)) AS auc,
       count_if(label = 1) AS n_pos, count_if(label = 0) AS n_neg
FROM ranked"""
VOCABULARY_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
stats AS (SELECT term, count(*) AS corpus_count, count(DISTINCT id) AS doc_count
          FROM (SELECT id, unnest(words) AS term FROM content) GROUP BY term)
SELECT term, corpus_count, doc_count,
       (row_number() OVER (ORDER BY corpus_count DESC, term) - 1)::INTEGER AS term_index
FROM stats QUALIFY term_index < 262144"""
TERM_COUNTS_SQL = f"""
WITH {_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
stats AS (SELECT term, count(*) AS corpus_count FROM (SELECT id, unnest(words) AS term FROM content) GROUP BY term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY corpus_count DESC, term) - 1)::INTEGER AS term_index FROM stats),
counts AS (SELECT id, term, count(*) AS count FROM (SELECT id, unnest(words) AS term FROM content) GROUP BY id, term)
SELECT c.id AS statement_id, v.term_index, c.term, c.count FROM counts c JOIN vocab v USING (term)"""
CSV_ROUND_TRIP_SQL = "SELECT statement_id, title, text, author, target, split FROM statements"
PREDICTION_REASONS_SQL = f"""
WITH bayes AS ({NAIVE_BAYES_SQL}),
{_q.CONTENT_VOCABULARY.strip()}{_q.content_words_cte('statements', 'statement_id', 'text')},
{_LABELLED_TRAIN.strip()},
df AS (SELECT term, count(DISTINCT id) AS d FROM (SELECT id, unnest(words) AS term FROM train) GROUP BY term),
weights AS (SELECT term, sum(CASE WHEN label = 1 THEN log_weight ELSE -log_weight END) AS weight FROM bayes GROUP BY term),
counts AS (SELECT id, term, count(*) AS cnt FROM (SELECT c.id, unnest(c.words) AS term FROM content c
           JOIN statements s ON s.statement_id = c.id WHERE s.split = 'test') GROUP BY id, term),
found AS (SELECT id AS statement_id, term AS word,
                 round(cnt * ln(((SELECT count(*) FROM train) + 1.0) / (d + 1.0)) * weight, 6) AS contribution
          FROM counts JOIN df USING (term) JOIN weights USING (term) WHERE d >= 3)
SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY abs(contribution) DESC, word)::INTEGER AS rank, word, contribution
FROM found WHERE contribution <> 0 QUALIFY rank <= 5"""
