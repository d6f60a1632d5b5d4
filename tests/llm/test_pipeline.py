"""The corpus pipeline: what a stage decides takes effect, and columns stay as they were."""

import pytest

import corpus_pipeline

PASSAGE = "the same long passage of words, made up for the test, stands in two of these texts é"


def test_new_passages_keep_columns_and_cut_text(spark):
    rows = [(1, f"first {PASSAGE}", "en", "a", 0, "x"), (2, f"{PASSAGE} second", "en", None, None, None), (3, None, None, "b", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    found = corpus_pipeline.new_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [
        (1, f"first {PASSAGE}", "en", "a", len(f"first {PASSAGE}"), "x"), (2, " second", "en", None, 7, None), (3, "", None, "b", 0, "")]


def test_documents_without_labels_are_an_error(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "The river runs past the old mill.", None), (2, "Der Mond scheint hell.", None)], schema)
    with pytest.raises(ValueError, match="no document has both"):
        corpus_pipeline.known_language(spark, docs, "")
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0
