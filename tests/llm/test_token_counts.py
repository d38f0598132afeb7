import os

from tokenizers import Tokenizer

from verbaspark.llm.token_counts import document_tokens, pieces, token_counts
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_count(text: str | None) -> int:
    return len(Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids)


def test_documents_match_whole_text_encoding(spark):
    folder = data_dir("sf0.001")
    encoder = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in document_tokens(spark, folder).collect():
        assert row.n_tokens == len(encoder.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.n_bytes == len(texts[row.doc_id].encode()) and row.over_limit == (row.n_tokens > 1024)


def test_pieces_join_to_the_text_and_keep_its_tokens():
    text = "it's 12 tokens  here,\n\n and éa ü <|endoftext|> x y" * 60
    cut = list(pieces(text, size=50))
    assert len(cut) > 20 and "".join(cut) == text
    assert sum(map(whole_count, cut)) == whole_count(text)
    assert list(pieces("x" * 500, size=50)) == ["x" * 500]


def test_odd_rows(spark, odd_documents):
    with open(PATH, "rb") as file:
        got = token_counts(odd_documents, file.read())
    want = sorted(((r.doc_id, len((r.text or "").encode()), whole_count(r.text)) for r in odd_documents.collect()), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want
