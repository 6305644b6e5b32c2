"""Language identification with few labelled documents, or none."""

from __future__ import annotations

from lotwise.llm.languages import identify, train

ROWS = "doc_id long, text string, lang string"


def test_languages_of_a_few_very_long_documents_are_learned(spark):
    # Made-up letters, so that only these documents can teach them.
    rows = [(k, "abc bca cab " * 150_000, "long") for k in range(3)] + [(10 + k, "xyz zyx yxz " * 40, "short") for k in range(300)]
    table = spark.createDataFrame([*rows, (999, "xxyyzz zyx", "one"), (1000, None, "none")], ROWS)
    model = train(table, characters=20_000)
    assert model.languages == ["long", "one", "short"]
    found = {r.doc_id: r.lang_pred for r in identify(table.where("doc_id IN (0, 1, 2, 10, 1000)").drop("lang"), model).collect()}
    assert found == {0: "long", 1: "long", 2: "long", 10: "short", 1000: "und"}


def test_no_labels(spark):
    for rows in ([], [(1, "some text", None), (2, None, "en")]):
        table = spark.createDataFrame(rows, ROWS)
        found = identify(table, train(table)).collect()
        assert [(r.lang_pred, r.score, r.accepted) for r in found] == [("und", 0.0, False)] * len(rows)
