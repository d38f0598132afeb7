import pytest

from tests.conftest import data_dir, spark


@pytest.fixture
def odd_documents(spark):
    """Documents with nulls, repeated rows and ids, blank and long texts, and columns the operators also use."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    rows = [(1, "Plain words in one short line.", "en", "a", 7), (1, "Plain words in one short line.", "en", "a", 7),
            (2, None, None, None, None), (None, "No id on this row at all.", "en", "b", 1), (3, "", "de", "b", 0),
            (4, " \n\t ", "de", "b", 0), (5, long_text, "fr", "c", 0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key long")
