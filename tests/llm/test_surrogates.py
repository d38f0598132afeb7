import re

from pyspark.sql import functions as F

from verbaspark.llm.surrogates import assign, replace_personal_data

# Made-up people, addresses and numbers.
TEXTS = ["Write to ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, call +1 (555) 123-4567.",
         "Call 1-555-123-4567? No: +1 (555) 123-4567; host 10.20.30.40, card 4111 1111 1111 1111 and 4111111111111111.",
         "Frau Anna Keller met Herr Otto Braun. Frau Keller left. Госпожа Иванова stayed.",
         "Version 1.2.3 of 2024-01-02 has 12345 items at 3.5.7.9.1 and no personal data."]


def replaced(spark, texts, secret="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.text for r in replace_personal_data(docs, secret).collect()}


def test_surrogates_keep_kind_format_and_identity(spark):
    got = replaced(spark, TEXTS)
    assert got[3] == TEXTS[3]
    mail = re.search(r"to (\S+@\S+) or (\S+@\S+), call (\+\d \(\d{3}\) \d{3}-\d{4})\.$", got[0])
    assert mail[1].upper() == mail[2] and "ann.lee" not in mail[1]
    assert mail[3] in got[1] and "555" not in mail[3]
    spaced, plain = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) and (\d{16})", got[1]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and "10.20.30.40" not in got[1]
    given, family, man, again, other = re.match(
        r"Frau (\w+) (\w+) met Herr (\w+ \w+)\. Frau (\w+) left\. Госпожа ([а-яА-Я]+) stayed", got[2]).groups()
    assert family == again and given.endswith("a") and given[0].isupper() and man.split()[0].endswith("n") and other != "Иванова"
    assert replaced(spark, TEXTS) == got != replaced(spark, TEXTS, "another key")


def test_whole_names_and_their_later_mentions_are_replaced(spark):
    # Made-up people.
    got = replaced(spark, ["Frau Anna Maria Keller came. Anna spoke, KELLER too.", "Mr John Smith left. Smith returned; Smithson's car and Smith's.",
                           "Mr Smith-Jones met Mrs O'Neill. O'Neill and Jones", "Mr J. Smith and Herr Otto von der Heide Frau Keller"])
    anna, keller, again, last = re.fullmatch(r"Frau (\w+) \w+ (\w+) came\. (\w+) spoke, (\w+) too\.", got[0]).groups()
    assert (again, last) == (anna, keller.upper()) and not re.search("Anna|Maria|Keller", got[0], re.I)
    smith = re.fullmatch(r"Mr \w+ (\w+) left\. \1 returned; Smithson's car and \1's\.", got[1])[1]
    assert smith != "Smith" and re.fullmatch(rf"Mr {smith}-(\w+) met Mrs (\w+)\. \2 and \1", got[2]) and "Neill" not in got[2]
    assert re.fullmatch(rf"Mr [A-Z]\. {smith} and Herr \w+ von der \w+ Frau {keller}", got[3]) and "Heide" not in got[3]


def test_distinct_values_never_share_a_surrogate(spark):
    names = spark.range(40_000).select(F.lit("family").alias("kind"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("value"))
    got = assign(names, "k")
    assert got.count() == 40_000 == got.select("surrogate").distinct().count()
    assert got.join(names.select(F.col("value").alias("surrogate")), "surrogate").isEmpty()


def test_texts_of_any_length_are_searched(spark):
    got = replaced(spark, ["Mr " + "Anna " * 100_000 + "left", "a@b" + ".c" * 100_000 + " wrote", "Mr " + " ".join(f"A{'b' * (i % 40)}{'c' * (i // 40)}" for i in range(800))])
    assert "Anna" not in got[0] and got[0].endswith(" left") and len(set(got[0].split()[1:-1])) <= 2
    assert got[1].endswith(" wrote") and len(got[1]) < 100 and "Abbb" not in got[2]


def test_short_numbers_run_out_but_stay_distinct(spark):
    """More than half of all numbers of three digits are taken."""
    numbers = spark.range(100, 700).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("value"))
    got = {r.value: r.surrogate for r in assign(numbers, "k").collect()}
    assert len(set(got.values())) == 600 and not set(got) & set(got.values())
    assert replaced(spark, ["+12345 points"]) == {0: "+12345 points"}


def test_odd_rows(spark, odd_documents):
    got = replace_personal_data(odd_documents, "k")
    assert sorted(map(str, got.drop("n_replaced").collect())) == sorted(map(str, odd_documents.collect()))
    twice = odd_documents.limit(1).withColumn("text", F.lit("a@b.example a@b.example"))
    row = replace_personal_data(twice.union(twice), "k").collect()
    assert len(row) == 2 and row[0] == row[1] and row[0].n_replaced == 2 and len(set(row[0].text.split())) == 1
    assert replace_personal_data(odd_documents.limit(0), "k").collect() == []
