"""Token counts of whole texts with a given tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbaspark.llm.common import documents, ship, texts

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
TOKEN_LIMIT = 1024
# One space between two ASCII letters: byte-level tokenizers always start a token there.
BOUNDARY = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")

ship(__name__)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text before single spaces, each piece reaching the first safe place after ``size`` characters.

    The pieces' token counts add up to the whole text's; a text without a safe place stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def byte_batches(values: Iterator[bytes], limit: int = BATCH_BYTES) -> Iterator[list[tuple[int, str]]]:
    """(row, piece) lists of about ``limit`` bytes each."""
    batch, held = [], 0
    for row, value in enumerate(values):
        for piece in pieces(value.decode()):
            batch.append((row, piece))
            held += len(piece)
            if held >= limit:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


def token_counts(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row; ``tokenizer`` is the content of a byte-level tokenizer's JSON file.

    No begin or end token is added and nothing is cut off; null text counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_buffer(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            totals = [0] * batch.num_rows
            for part in byte_batches(texts(batch.column(1))):
                encoded = encoder.encode_batch_fast([piece for _, piece in part], add_special_tokens=False)
                for (row, _), found in zip(part, encoded):
                    totals[row] += len(found)
            sizes = [len(v) for v in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in ``tokenizer_dir`` ($TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        counted = token_counts(documents(spark, folder), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
