"""How words of documents are brought together; all texts are made up for the tests."""

from __future__ import annotations

from wordmill.operators import phrases, words


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_texts_move_instead_of_words(spark):
    documents = spark.createDataFrame([(1, "To be or not to be"), (2, None)], "doc_id long, text string")
    lists = phrases.word_lists(documents)
    plan = plan_of(lists)
    assert "hashpartitioning(doc_id" in plan and "hashpartitioning(word" not in plan
    assert {r["word"]: r["positions"] for r in lists.collect()} == {"to": [0, 4], "be": [1, 5], "or": [2], "not": [3]}


def test_keywords_of_common_and_rare_words(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, "a b d"), (4, "")], "doc_id long, text string")
    expected = sorted(map(tuple, words.keywords(documents, "doc_id").collect()))
    assert (1, 1, "b", 1, 2, 0.405465) in expected and len(expected) == 7
    for most in (0, 1, 2):
        monkeypatch.setattr(words.common_from, "__defaults__", (most,))
        assert sorted(map(tuple, words.keywords(documents, "doc_id").collect())) == expected


def test_common_words_are_bounded(spark):
    spread = spark.createDataFrame([("a", 9), ("b", 8), ("c", 3), ("d", 1), ("e", 1)], "word string, df long")
    assert [words.common_from(spread, most) for most in (0, 1, 2, 3, 4, 5)] == [16, 16, 4, 2, 2, 1]
