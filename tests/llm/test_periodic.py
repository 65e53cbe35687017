"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from wordmill.llm import jobs, periodic


def slow_runs(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def slow_left(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng, words):
    """Words of which some stretches are repeated."""
    for _ in range(rng.randint(0, 4)):
        at, size = rng.randint(0, len(words)), rng.randint(1, 60)
        words = words[:at] + (words[at:at + size] * rng.randint(2, 6))[:rng.randint(0, 200)] + words[at + rng.randint(0, size):]
    return words


@pytest.mark.parametrize("letters", ["ab", "abcdef", "abcdefghijklmnopqrstuvwxyz"])
def test_runs_of_random_texts(spark, letters):
    rng = random.Random(letters)
    texts = [looped(rng, rng.choices(letters, k=rng.randint(0, 150))) for _ in range(150)]
    rows = [(i, rng.choice([" ", "\n \t"]).join(t), "x") for i, t in enumerate(texts)] + [(500, None, "x"), (None, " ", "x"), (0, "a " * 40, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic.collapse_runs(documents, min_words=8)
    assert found.columns == ["doc_id", "runs", "text"]
    got = {(r["doc_id"], tuple(map(tuple, r["runs"])), r["text"]) for r in found.collect()}
    want = set()
    for key, text, _ in rows:
        words = (text or "").split()
        runs = slow_runs(words, 8)
        want.add((key, tuple(runs), slow_left(words, runs)))
    assert got == want


def test_long_texts(spark):
    period = [f"w{i}" for i in range(5000)]
    texts = ["so " * 100_000, " ".join(period * 7 + period[:100]), " ".join(["a"] * 30_000 + ["b"] + ["a"] * 30_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(map(tuple, r["runs"])) for r in periodic.collapse_runs(documents).orderBy("doc_id").collect()]
    assert found == [((0, 100_000, 1),), ((0, 35_100, 5000),), ((0, 30_000, 1), (30_001, 30_000, 1))]


def test_no_documents(spark):
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_runs(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_runs(spark, folder).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) > 3000:
            continue  # the plain search takes too long
        runs = slow_runs(words)
        longest = min(((-n, start, period) for start, n, period in runs), default=None)
        best = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4
        assert found[key] == (len(runs), *best, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(slow_left(words, runs)))
