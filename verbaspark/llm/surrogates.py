"""Personal data replaced by keyed surrogates of the same kind and format.

The same value always gets the same surrogate, in every document and however it is
written, so mentions still refer to one another; different values never share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, saved
from verbaspark.llm.decontamination import row_key

# Forms of address, by the gender they state.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"),
          "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")}
# Groups repeat possessively throughout: other repetitions take stack space for every turn, which long texts exhaust.
TITLE = rf"(?<!\p{{L}})(?:{'|'.join(TITLES['f'] + TITLES['m'])})\.? "
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ADDRESS = r"(?<![\p{N}.])\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}(?!\.?\p{N})"
ACCOUNT = r"(?<!\p{N})\p{Nd}{4}(?:[ -]?\p{Nd}{4}){2}[ -]?\p{Nd}{1,7}(?!\p{N})"
PHONE = r"(?<!\p{N})(?:\+\p{Nd}{1,3}[ .-]?)?(?:\(\p{Nd}{2,4}\)|\p{Nd}{3})[ .-]?\p{Nd}{3}[ .-]\p{Nd}{4}(?!\p{N})"
INTERNATIONAL = r"(?<!\p{N})\+(?=(?:[ .()-]{0,3}\p{Nd}){7})\p{Nd}{1,3}(?:[ .-]?\(?\p{Nd}{2,4}\)?){2,5}(?!\p{N})"
# Names of any number of words: initials, hyphens, apostrophes before a capital, and particles, which stay as they are.
PARTICLES = r"(?:(?:von|vom|van|der|den|ten|zu|zur|zum|de|del|della|di|da|do|dos|du|des|la|le|las|los|y|e|bin|ibn|al|el) |[dl]['’])*+"
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+"
LEAD = TITLE + PARTICLES
NAME = LEAD + WORD + rf"(?:(?:-|(?: |(?<=[ .]\p{{Lu}})\. ?){PARTICLES})(?!{TITLE}){WORD})*+"
GIVEN = r"^.*[ .]"  # what stands before the family name
ENTITY = "|".join(f"(?:{p})" for p in (EMAIL, ADDRESS, ACCOUNT, PHONE, INTERNATIONAL, NAME))

SPACIOUS = 4  # attempts before the surrogate of a number may be longer than the number

# Latin letters and the letters that stand for them in surrogate names of other scripts.
LATIN, CYRILLIC, GREEK = "abdeiklmnorstuvz", "абдеиклмнорстувз", "αβδεικλμνορστυφζ"
ONSETS, VOWELS = "bdklmnrstvz", "aeiou"


def all_words(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(WORD), F.lit(0))


def known_names(text: Column) -> Column:
    """Struct of a text's entity pattern, which also finds its titled names where they stand alone, and the family and female names."""
    strip = lambda name: F.regexp_replace(name, "^" + LEAD, "")
    joined = lambda names: F.array_join(names, " ")
    lower = lambda names: F.array_distinct(F.transform(all_words(joined(names)), F.lower))

    def known(full: Column) -> Column:
        found = F.array_distinct(F.filter(all_words(joined(F.transform(full, strip))), lambda word: F.length(word) > 1))
        alone = F.array_join(F.concat(found, F.transform(found, F.upper)), "|")
        pattern = F.when(alone == "", ENTITY).otherwise(F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), alone, F.lit(r")(?![\p{L}\p{N}])")))
        women = F.filter(full, lambda name: F.regexp_extract(name, r"^\p{L}+", 0).isin(*TITLES["f"]))
        return F.struct(pattern.alias("pattern"), lower(F.transform(full, lambda name: F.regexp_replace(strip(name), GIVEN, ""))).alias("family"),
                        lower(F.transform(women, strip)).alias("female"))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(NAME), F.lit(0))), known)[0]


def mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, place, part, kind, value, written): every word of every entity, stored once.

    ``value`` is what different spellings have in common: the digits of a number, the
    lower-case address or name.  Names are taken word by word, so that a family name
    alone refers to the same person as the full name, also where it has no title.
    ``gap`` is what stands between a word of a name and the next.
    """
    found = (docs.where(F.col(text_col).rlike(ENTITY)).select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
             .dropDuplicates(["key"]).select("key", "text", known_names(F.col("text")).alias("known"))
             .select("key", "known.family", "known.female", F.posexplode(F.regexp_extract_all("text", F.col("known.pattern"), F.lit(0))).alias("place", "entity")))
    alone = F.lower("entity")
    found = found.select("key", "place", "entity", F.when(F.array_contains("family", alone), "family")
                         .when(F.array_contains("female", alone), "female").otherwise("male").alias("alone"))
    title = F.regexp_extract("entity", "^" + LEAD, 0)
    name = F.regexp_replace("entity", "^" + LEAD, "")
    parts = F.when(title != "", F.arrays_zip(all_words(name).alias("written"), F.slice(F.split(name, WORD), F.lit(2), F.length(name)).alias("gap"))
                   ).otherwise(F.array(F.struct(F.col("entity").alias("written"), F.lit("").alias("gap"))))
    n_given = F.size(all_words(F.regexp_extract(name, GIVEN, 0)))
    # computed before the words are taken apart, not once for each of them
    found = found.select("key", "place", "alone", title.alias("title"), n_given.alias("n_given"), parts.alias("parts"))
    words = (found.select("key", "place", "alone", "title", "n_given", F.posexplode("parts").alias("part", "word"))
             .select("*", "word.written", "word.gap"))
    gender = F.when(F.regexp_extract("title", r"^\p{L}+", 0).isin(*TITLES["f"]), "female").otherwise("male")
    kind = (F.when(F.col("title") != "", F.when(F.col("part") >= F.col("n_given"), "family").otherwise(gender))
            .when(F.contains("written", F.lit("@")), "email")
            .when(F.col("written").rlike(f"^{ADDRESS}$"), "address")
            .when(~F.col("written").rlike(r"^\p{L}"), "number")
            .otherwise(F.col("alone")))
    value = F.when(F.col("kind") == "number", F.regexp_replace("written", r"\P{Nd}", "")).otherwise(F.lower("written"))
    return saved(words.withColumn("kind", kind).select("key", "place", "part", "title", "gap", "kind", value.alias("value"), "written"), "mentions")


def name_like(digest: Column, attempt: Column) -> Column:
    """A pronounceable name in the value's script, longer with each attempt.

    Female given names end in a, male ones in n.
    """
    def letter(number: int, letters: str) -> Column:
        drawn = F.pmod(F.conv(F.substring(digest, 4 * number + 1, 4), 16, 10).cast("int"), F.lit(len(letters)))
        return F.substring(F.lit(letters), drawn + 1, F.lit(1))

    letters = F.concat(*[letter(i, VOWELS if i % 2 else ONSETS) for i in range(15)])
    kind, value = F.col("kind"), F.col("value")
    latin = F.concat(F.substring(letters, F.lit(1), 5 + 2 * attempt), F.when(kind == "female", "a").when(kind == "male", "an").otherwise("er"))
    return (F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC))
            .when(value.rlike(r"\p{IsGreek}"), F.translate(latin, LATIN, GREEK)).otherwise(latin))


def surrogate(secret: str, attempt: Column) -> Column:
    """A surrogate for (kind, value), derived from the secret key; another for each attempt."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, value, attempt.cast("string"), F.lit(secret)), 256)
    octets = F.concat_ws(".", *[(F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)])
    digits = F.substring(F.translate(digest, "abcdef", "024689"), F.lit(1), F.length(value) + F.greatest(attempt - SPACIOUS, F.lit(0)))
    email = F.concat(F.translate(F.substring(digest, 1, 12), "0123456789", "ghijkmnpqr"), F.lit("@example."), F.substring_index(value, ".", -1))
    return F.when(kind == "number", digits).when(kind == "address", octets).when(kind == "email", email).otherwise(name_like(digest, attempt))


def assign(values: DataFrame, secret: str) -> DataFrame:
    """(kind, value, surrogate) with no surrogate used twice within a kind and none that is itself a value.

    Where surrogates meet, the smallest value keeps its one and the others try again.  If
    there are more short numbers than unused ones of the same length, some become longer.
    """
    tried = saved(values.distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(secret, F.col("attempt"))), "surrogates")
    while True:
        taken = tried.select("kind", F.col("value").alias("surrogate"), F.lit("").alias("owner"))
        owners = taken.union(tried.select("kind", "surrogate", "value")).groupBy("kind", "surrogate").agg(F.min("owner").alias("owner"), F.count("*").alias("n"))
        clashes = saved(owners.where("n > 1"), "clashes")
        if clashes.isEmpty():
            return tried.select("kind", "value", "surrogate")
        again = F.col("owner").isNotNull() & (F.col("owner") != F.col("value"))
        tried = saved(tried.join(clashes.drop("n"), ["kind", "surrogate"], "left")
                      .select("kind", "value", (F.col("attempt") + again.cast("int")).alias("attempt"))
                      .withColumn("surrogate", surrogate(secret, F.col("attempt"))), "surrogates")


def as_written(surrogate: Column, written: Column) -> Column:
    """The surrogate with the separators of a number or the capitals of a word."""
    start = F.struct(F.lit("").alias("text"), surrogate.alias("rest"))
    digits = F.aggregate(
        F.split(written, ""), start,
        lambda done, char: F.when(char.rlike(r"\p{Nd}"), F.struct(
            F.concat(done.text, F.substring(done.rest, 1, 1)).alias("text"), F.substring(done.rest, F.lit(2), F.length(done.rest)).alias("rest")))
        .otherwise(F.struct(F.concat(done.text, char).alias("text"), done.rest.alias("rest"))),
        lambda done: F.concat(done.text, done.rest))
    capitals = (F.when(F.length(written) == 1, F.upper(F.substring(surrogate, 1, 1))).when(written == F.lower(written), surrogate).when(written == F.upper(written), F.upper(surrogate))
                .otherwise(F.initcap(surrogate)))
    return F.when(F.col("kind") == "number", digits).otherwise(capitals)


def replace_personal_data(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for e-mail and network addresses, phone and account numbers and names after a title,
    with every other mention of these names in the same text.

    Adds ``n_replaced``.  The same ``secret`` gives the same surrogates for the same
    corpus.  Texts without personal data, and nulls, come back as they are and are
    never shuffled.
    """
    found = mentions(docs, id_col, text_col)
    chosen = assign(found.select("kind", "value"), secret)
    entities = (found.join(chosen, ["kind", "value"])
                .select("key", "place", "part", "title", "gap", as_written(F.col("surrogate"), F.col("written")).alias("new"))
                .groupBy("key", "place").agg(F.first("title").alias("title"), F.array_sort(F.collect_list(F.struct("part", F.concat("new", "gap").alias("new")))).alias("parts"))
                .select("key", "place", F.concat("title", F.array_join("parts.new", "")).alias("new"))
                .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("entities")))
    private = F.coalesce(F.col(text_col).rlike(ENTITY), F.lit(False))
    rows = (docs.where(private).select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(entities, "key"))
    between = F.split(F.col("row")[text_col], known_names(F.col("row")[text_col])["pattern"])
    text = F.array_join(F.zip_with(between, F.concat("entities.new", F.array(F.lit(""))), lambda kept, new: F.concat(kept, new)), "")
    replaced = rows.select(*[(text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns],
                           F.size("entities").cast("long").alias("n_replaced"))
    return docs.where(~private).withColumn("n_replaced", F.lit(0).cast("long")).union(replaced)


def documents_with_surrogates(spark: SparkSession, folder: str, secret: str = "verbaspark") -> DataFrame:
    """Every document with its personal data replaced.  Pass a key of your own for data that leaves your hands."""
    return replace_personal_data(documents(spark, folder), secret).withColumn("n_chars", F.length("text").cast("long"))
