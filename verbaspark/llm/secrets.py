"""Credentials in documents: candidate strings judged by a random forest.

Any long run of letters, digits and key characters is a candidate, and after a word that
names a credential any string, however short and whatever its characters.  Most are harmless
(digests, ids, words), so a forest trained on labelled findings decides from the
candidate's length, how often its characters change class, how much of it is made of
dictionary words, the path it was found under and the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbaspark.llm.common import saved, small_side
from verbaspark.llm.decontamination import row_key

MAX_FINDINGS = 20_000  # labelled findings used for training, at most
BROADCAST_ROWS = 1_000_000
NEIGHBOURS = 60  # characters before a candidate that are looked at

CLASS_CHANGE = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z0-9])(?=[+/_-])"
# Words that name a credential, that name a digest or id, and parts of paths that hold examples.
CREDENTIAL_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|auth|bearer)"
# A string after a credential word and white space, '=', ':' or '=>'; the first test rules out most places at once.
NAMED = r"(?<=[\s=:>\"'])(?<=" + CREDENTIAL_WORDS + r"""["']?\s{0,2}[=:]{0,2}>?\s{0,2}["']?)(?![\s=:>"'])[^\s"']{3,}(?<![.,;)])"""
LONG = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_-]{16,}+={0,2}(?![\p{L}\p{N}])"
CANDIDATE = f"{NAMED}|{LONG}"
KEY_FORMAT = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)"  # how access keys of well-known services begin
HARMLESS_WORDS = r"(?i)(?:sha\d*|md5|digest|checksum|hash|commit|revision|uuid|guid|version|order|invoice|isbn)"
EXAMPLE_PATH = r"(?i)(?:test|example|sample|mock|fixture|docs?)(?:[/_.-]|$)"
FEATURES = ["length", "changes", "digits", "capitals", "dictionary", "example_path", "credential_word", "harmless_word", "assigned", "quoted",
            "symbols", "key_format"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id, key, place, path, before, candidate, after): every candidate and the text beside it; null text has none."""
    text = F.col(text_col)
    named = text.rlike(CREDENTIAL_WORDS)  # few texts hold such a word; in the others only long strings can match
    search = lambda find: F.when(named, find(CANDIDATE)).otherwise(find(LONG))
    found = docs.where(named | text.rlike(LONG)).select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(path_col).cast("string").alias("path"),
        search(lambda p: F.regexp_extract_all(text, F.lit(p), F.lit(0))).alias("found"), search(lambda p: F.split(text, p)).alias("between"))
    sides = F.transform("between", lambda s: F.struct(
        F.substring(s, F.greatest(F.length(s) - NEIGHBOURS, F.lit(0)) + 1, F.lit(NEIGHBOURS)).alias("end"),
        F.substring(s, 1, 2).alias("start")))
    rows = found.withColumn("sides", sides).select("id", "key", "path", F.posexplode(F.arrays_zip(
        "found", F.col("sides.end").alias("before"), F.slice(F.col("sides.start"), F.lit(2), F.size("found")).alias("after"))).alias("place", "hit"))
    return rows.where("hit.found IS NOT NULL").select("id", "key", "place", "path", "hit.before", F.col("hit.found").alias("candidate"), "hit.after")


def features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's features to rows with path, before, candidate and after.  ``dictionary`` has one column of words."""
    text = F.col("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    known = small_side(dictionary.select(F.lower(dictionary.columns[0]).alias("word")).where("length(word) >= 3").distinct(), BROADCAST_ROWS)
    runs = findings.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(
        F.regexp_replace("candidate", r"(?<=[a-z])(?=[A-Z])", " "), F.lit("[A-Za-z]{3,}"), F.lit(0))).alias("run"))
    covered = (runs.join(known, F.lower("run") == F.col("word")).groupBy("candidate").agg(F.sum(F.length("run")).alias("covered")))
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return (findings.join(covered, "candidate", "left")
            .withColumn("length", F.length(text).cast("double")).withColumn("changes", share(CLASS_CHANGE))
            .withColumn("digits", share("[0-9]")).withColumn("capitals", share("[A-Z]"))
            .withColumn("symbols", share("[^A-Za-z0-9]")).withColumn("key_format", flag(text.rlike(KEY_FORMAT)))
            .withColumn("dictionary", F.coalesce(F.col("covered") / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))
            .withColumn("example_path", flag(F.col("path").rlike(EXAMPLE_PATH)))
            .withColumn("credential_word", flag(F.col("before").rlike(CREDENTIAL_WORDS + r"\P{L}{0,8}$")))
            .withColumn("harmless_word", flag(F.col("before").rlike(HARMLESS_WORDS + r"\P{L}{0,8}$")))
            .withColumn("assigned", flag(F.col("before").rlike(r"""[=:]\s*["']?$""")))
            .withColumn("quoted", flag(F.col("before").rlike(r"""["']$""") & F.col("after").rlike(r"""^["']"""))).drop("covered"))


def train(findings: DataFrame, dictionary: DataFrame, trees: int = 30, depth: int = 8, seed: int = 100) -> PipelineModel:
    """Fit the forest on labelled findings (path, before, candidate, after, label); beyond MAX_FINDINGS, on those first by hash."""
    chosen = findings.orderBy(F.xxhash64("candidate", "before"), "candidate").limit(MAX_FINDINGS)
    rows = saved(features(chosen, dictionary).select(*FEATURES, F.col("label").cast("double").alias("label")), "findings")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def probability() -> Column:
    return vector_to_array("probability")[1]


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id, place, candidate, probability, is_secret) for every candidate of every document."""
    found = saved(candidates(docs, id_col, text_col, path_col), "candidates")
    return (model.transform(features(found, dictionary))
            .select(F.col("id").alias(id_col), "place", "candidate", probability().alias("probability"))
            .withColumn("is_secret", F.col("probability") > 0.5))
