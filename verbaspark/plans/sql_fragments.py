"""Pieces of DuckDB SQL shared by the jobs' reference queries.

DuckDB's regular expressions follow RE2: ``\\s`` there omits vertical tab, so
ASCII and Unicode white space are spelled out as character classes.
"""

# The 32 ASCII punctuation characters, ASCII white space, Unicode white space.
PUNCT = r"[!-/:-@\[-`{-~]"
ASCII_SPACE = r"\t\n\x0B\f\r "
UNICODE_SPACE = r"\t\n\x0B\f\r \x{85}\p{Z}"
TOKEN = f"[^{UNICODE_SPACE}]+"


def basic_tokens(col: str) -> str:
    return (f"regexp_extract_all(lower(regexp_replace(regexp_replace({col}, '{PUNCT}', ' ', 'g'), "
            rf"'\p{{Nd}}+', ' ', 'g')), '{TOKEN}')")


def lower_split(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{TOKEN}')"


def unit_hash(key: str, salt: str) -> str:
    return f"(('0x' || substr(md5('{salt}:' || ({key})::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"


VALID_SIGNAL = ("x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND class IN (0, 1) "
                "AND NOT isnan(x) AND NOT isinf(x) AND NOT isnan(y) AND NOT isinf(y) "
                "AND NOT isnan(z) AND NOT isinf(z)")

WORD_TAGS = """
    word_tag_counts AS (SELECT word, tag, count(*) AS n FROM tagged_words GROUP BY word, tag),
    word_tags AS (
        SELECT word, tag, n AS observations, total FROM (
            SELECT word, tag, n, sum(n) OVER (PARTITION BY word) AS total,
                   row_number() OVER (PARTITION BY word ORDER BY n DESC, tag) AS rn
            FROM word_tag_counts) WHERE rn = 1)"""

CONTENT_VOCABULARY = WORD_TAGS + """,
    content_vocabulary AS (
        SELECT DISTINCT word FROM english_words
        WHERE length(word) >= 4
          AND word NOT IN (SELECT word FROM stop_words)
          AND word NOT IN (SELECT word FROM word_tags WHERE substr(tag, 1, 1) NOT IN ('N', 'J', 'V')))"""

POLAR = """
    polar AS (SELECT word, avg(polarity) AS p FROM sentiment_lexicon
              WHERE word NOT IN (SELECT word FROM modifiers) GROUP BY word),
    intensifier AS (SELECT word, intensity FROM modifiers WHERE kind = 'intensifier' AND intensity IS NOT NULL),
    negator AS (SELECT word FROM modifiers WHERE kind = 'negator')"""


def content_words_cte(source: str, key: str, text: str) -> str:
    """CTEs ``docs`` (key, toks) and ``content`` (key, words): content words in order."""
    return f""",
    docs AS (SELECT {key} AS id, {basic_tokens(text)} AS toks FROM {source} WHERE {text} IS NOT NULL),
    exploded AS (SELECT id, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM docs),
    content AS (
        SELECT id, list(w ORDER BY pos) AS words FROM exploded
        WHERE w IN (SELECT word FROM content_vocabulary) GROUP BY id)"""


def polarity_cte(tokens_source: str) -> str:
    """CTE ``scores`` (id, polarity) over a relation (id, toks) of token lists."""
    return f""",
    tok_pos AS (SELECT id, toks, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM {tokens_source}),
    polar_tokens AS (
        SELECT t.id,
               CASE WHEN i1.word IS NOT NULL THEN
                        greatest(-1.0, least(1.0, p.p * i1.intensity))
                        * CASE WHEN n2.word IS NOT NULL THEN -0.5 ELSE 1.0 END
                    WHEN n1.word IS NOT NULL THEN p.p * -0.5
                    ELSE p.p END AS v
        FROM tok_pos t JOIN polar p ON t.w = p.word
        LEFT JOIN intensifier i1 ON i1.word = t.toks[t.pos - 1]
        LEFT JOIN negator n1 ON n1.word = t.toks[t.pos - 1]
        LEFT JOIN negator n2 ON n2.word = t.toks[t.pos - 2]),
    scores AS (
        SELECT s.id, round(coalesce(avg(v), 0.0), 6) AS polarity
        FROM {tokens_source} s LEFT JOIN polar_tokens pt ON s.id = pt.id GROUP BY s.id)"""


def tone(col: str) -> str:
    return (f"CASE WHEN {col} >= 0.1 THEN 'positive' WHEN {col} <= -0.1 THEN 'negative' "
            f"WHEN {col} IS NOT NULL THEN 'neutral' END")
