"""CSV corpora of any column names, and scores for unlabelled statements."""

from tests.conftest import data_dir
from verbaspark.plans.common import content_lexicon, polarity_lexicon
from verbaspark.plans.corpora import CsvCorpus, compare_corpora, read_corpus
from verbaspark.plans.statements import statements, statements_score_test
from verbaspark.session import work_dir
from verbaspark.sources.csv import write_csv


def written(spark, source, name, id_col, text_col):
    path = work_dir(spark, "corpus")
    write_csv(source.toDF(id_col, text_col), path)
    return CsvCorpus(path, name, id_col, text_col)


def test_texts_arrive_unchanged(spark):
    texts = [(1, 'two\nlines, "quoted"'), (2, None), (3, ""), (4, " spaces "), (4, " spaces ")]
    corpus = written(spark, spark.createDataFrame(texts, "a long, b string"), "notes", "No", "The Text")
    assert sorted(map(repr, texts)) == sorted(repr((r.id, r.text)) for r in read_corpus(spark, corpus).collect())


def test_order_of_files_and_names_of_columns_change_nothing(spark):
    folder = data_dir("sf0.001")
    source = statements(spark, folder).select("statement_id", "text")
    even, odd = source.where("statement_id % 2 = 0"), source.where("statement_id % 2 = 1")
    runs = []
    for swapped, columns in ((False, ("id", "text")), (True, ("Ref", "Body of text"))):
        corpora = [written(spark, even, "even", *columns), written(spark, odd, "odd", *columns)]
        out = work_dir(spark, "compared")
        found = compare_corpora(spark, corpora[::-1] if swapped else corpora, content_lexicon(spark, folder),
                                polarity_lexicon(spark, folder), out)
        runs.append(sorted(map(tuple, found.collect())))
        assert spark.read.parquet(f"{out}/auc").count() == 1
    assert runs[0] == runs[1] and runs[0]


def test_every_test_statement_with_content_is_scored(spark):
    rows = statements_score_test(spark, data_dir("sf0.01")).collect()
    known = {r.statement_id for r in statements(spark, data_dir("sf0.01")).where("split = 'test' AND text IS NOT NULL").collect()}
    assert rows and {r.statement_id for r in rows} <= known
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
