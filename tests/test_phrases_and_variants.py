"""Phrase search, stock phrases and spelling variants against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import regex

from wordmill.operators import phrases as P
from wordmill.operators.priority import priority_sample
from wordmill.operators.variants import one_edit_pairs
from wordmill.plans import corpus
from wordmill.session import fresh_folder
from pyspark.sql import functions as F


def words_of(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def documents_of(spark, folder):
    return dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


def places(texts, phrases):
    found = set()
    for phrase in phrases:
        asked = words_of(phrase)
        for doc, text in texts.items():
            own = words_of(text)
            found |= {(phrase, doc, i) for i in range(len(own)) if asked and own[i:i + len(asked)] == asked}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phrase_search(spark, data_dir, scale):
    found = [tuple(r) for r in corpus.phrase_search(spark, f"{data_dir}/{scale}").collect()]
    want = places(documents_of(spark, f"{data_dir}/{scale}"), corpus.SEARCHED_PHRASES)
    assert len(found) == len(want) and set(found) == want


def test_one_index_serves_any_phrase(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["a", "A,", "b", "É", "c\n", "."], k=rng.randint(0, 40))) for i in range(50)} | {98: None, 99: ""}
    path = fresh_folder(spark, "index")
    P.write_word_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path)
    phrases = ["a", "a a", "A b a", "é-a", "...", "", "b zz", "a a a a"]
    found = [tuple(r) for r in P.find_phrases(spark, path, phrases).collect()]
    assert len(found) == len(set(found)) and set(found) == places(texts, phrases)


def stock_phrases(texts):
    rows = [w for w in map(words_of, texts) if w]
    found, size = {}, 1
    while True:
        size += 1
        docs, n = Counter(), Counter()
        for own in rows:
            grams = [tuple(own[i:i + size]) for i in range(len(own) - size + 1)]
            n.update(grams)
            docs.update(set(grams))
        level = {p: (docs[p], n[p]) for p in docs if docs[p] >= 2 and docs[p] * 100 >= 2 * len(rows)}
        if not level:
            break
        found |= level
    inside = {q for p in found for q in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), d, n, p not in inside) for p, (d, n) in found.items()}


def test_frequent_phrases_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = [tuple(r) for r in corpus.frequent_phrases(spark, folder).collect()]
    want = stock_phrases(documents_of(spark, folder).values())
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("texts", [
    ["a a a a b", "b a a a", "c a", None, "", "so it goes on and on", "And on, it goes on"], ["x y"], [], [None, " . "]])
def test_frequent_phrases_of_small_tables(spark, texts):
    found = P.frequent_phrases(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert found.columns == ["phrase", "words", "docs", "n", "is_longest"]
    assert sorted(map(tuple, found.collect())) == sorted(stock_phrases(texts))


def edit_pairs(counts):
    """Pairs of words one edit apart, through every word that one edit can give."""
    letters = {c for w in counts for c in w}
    by_shape, found = defaultdict(set), set()
    for word in counts:
        for i in range(len(word)):
            by_shape[word[:i], word[i + 1:]].add(word)
    for (start, end), own in by_shape.items():
        found |= {frozenset((a, b)) for a in own for b in own if a != b}
        if start + end in counts:
            found |= {frozenset((a, start + end)) for a in own}
    assert letters or not found
    return {(a, b, counts[a], counts[b]) for pair in found for a, b in [sorted(pair, key=lambda w: (-counts[w], w.encode()))]}


def test_variants_of_small_vocabularies(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(150)} | {"ab", "ba", "aab", "x" * 300, "x" * 301}
    counts = {w: rng.randint(1, 4) for w in words}
    found = [tuple(r) for r in one_edit_pairs(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]
    assert len(found) == len(set(found)) and set(found) == edit_pairs(counts)


def test_variants_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = Counter(w for text in documents_of(spark, folder).values() for w in words_of(text))
    found = [tuple(r) for r in corpus.spelling_variants(spark, folder).collect()]
    want = edit_pairs(counts)
    assert len(found) == len(want) and set(found) == want


def test_weighted_samples_estimate_totals(spark):
    """Over many seeds, estimates scatter around the true total by their stated error."""
    rows = [(i % 700, i % 3, i, float(1 + i * 7919 % 1000) ** 2) for i in range(4000)] + [(1, 1, 0, 0.0), (2, 1, 0, None), (3, 1, 0, float("nan"))]
    lines = spark.createDataFrame(rows, "o long, l int, x int, price double").cache()
    group = F.col("x") % 4 == 0
    total = sum(p for _, _, x, p in rows[:4000] if x % 4 == 0)
    off = []
    for seed in range(25):
        found = priority_sample(lines, "price", ["o", "l"], 300, seed=seed)
        estimate, variance = found.where(group).agg(F.sum("price_estimate"), F.sum("variance")).first()
        off.append((estimate - total) / variance ** 0.5)
    assert sum(abs(x) < 2 for x in off) >= 21 and abs(sum(off)) / 25 < 0.7
    assert priority_sample(lines, "price", ["o", "l"], 5000).agg(F.sum("price_estimate")).first()[0] == pytest.approx(sum(r[3] for r in rows[:4000]))


def test_rests_of_words_are_not_sent_to_every_task(spark):
    """They are many times the size of the vocabulary that they are estimated by."""
    counts = spark.createDataFrame([("cat", 3), ("cut", 2), ("cats", 1)], "word string, n long")
    pairs = one_edit_pairs(counts)
    assert {(r["word"], r["variant"]) for r in pairs.collect()} == {("cat", "cut"), ("cat", "cats")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
