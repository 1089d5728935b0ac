"""Operators on empty tables, without labels and with columns named like their own. Secrets are made up."""

import pytest

import corpus_pipeline
from quotelens.llm import queries

DOCS = "doc_id long, text string, lang string, source string"


def store(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("docs, labels, scores", [
    ([], [], []),
    ([(1, "A text.", "en", "s"), (2, None, None, None)], [], [0.5, 0.5]),
    ([(1, "A text.", "en", "s"), (2, "", "en", "s")], [(5, 0, 0)], [0.5, 0.5]),
    ([(i, "A text.", "en", "s") for i in range(9)], [(i, 0, None) for i in range(9)], [0.0] * 9),
])
def test_quality_scores_without_both_labels(spark, tmp_path, docs, labels, scores):
    store(spark, tmp_path, docs, labels)
    assert [r.score for r in queries.quality_scores(spark, str(tmp_path)).collect()] == scores


def test_secrets_are_hidden_whatever_the_other_columns_are_called(spark, tmp_path):
    rows = [(1, "password = abcdefgh1 end", 5, "f"), (1, "password = abcdefgh1 end", 5, "f"), (None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, row int, found string").repartition(2).write.parquet(str(tmp_path / "d"))
    clean = corpus_pipeline.hide_secrets(spark, spark.read.parquet(str(tmp_path / "d")), "")
    assert clean.columns == ["doc_id", "text", "row", "found"]
    assert sorted(map(tuple, clean.collect()), key=str) == [(1, "[secret] end", 5, "f")] * 2 + [(None, None, None, None)]
