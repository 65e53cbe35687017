"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from wordmill.llm import collocations, jobs


def expected(rows, min_count=30, top=2000):
    counts, totals, found = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = [p for p, n in f.items() if len(p) > 1 and n >= min_count]
        covered = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scores = []
        for p in candidates:
            if p not in covered:
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scores.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scores)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def rows_of(frame):
    assert frame.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize("buffered", [collocations.BUFFERED, 50])
def test_phrases_of_small_tables(spark, monkeypatch, buffered):
    monkeypatch.setattr(collocations, "BUFFERED", buffered)
    rng = random.Random(4)
    words = "New york york city É\x1f a b c b\xa0 the of".split(" ")
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))) + rng.choice(["", ".", ", the\tend  of", "\nthe end of it\r\n"]),
             rng.choice(["en", "en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), (" \t. ", None), ("so " * 3000, "de"), *[("all rights reserved here", "en")] * 35]
    documents = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "text string, lang string, phrase string, n int, part int")
    assert rows_of(collocations.collocations(documents.repartition(3), min_count=5, top=40)) == expected(rows, 5, 40)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(2)
    stream = np.concatenate((rng.integers(100, 5000, 20_000), np.repeat(np.arange(20), 100))).astype(np.uint64)
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 100 + 1)
    for part in np.array_split(stream, 40):
        summary.merge(*np.unique(part, return_counts=True))
    assert len(summary.hashes) <= summary.capacity and set(range(20)) <= set(summary.frequent(100).tolist())
    assert 0 < summary.missing < 100


def test_four_bytes_are_sent_for_a_phrase(spark, monkeypatch):
    sent = []

    def noted(frame, label, materialise=collocations.materialise):
        written = materialise(frame, label)
        if label == "phrase-counts":
            sent.append(written.selectExpr("sum(length(hashes))").first()[0])
        return written
    monkeypatch.setattr(collocations, "materialise", noted)
    documents = spark.createDataFrame([(" ".join(f"w{i}" for i in range(1000)), "en")], "text string, lang string").coalesce(1)
    collocations.frequent(documents, (1,), 1, {})
    assert sent == [4000]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_document_phrases(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    assert rows_of(jobs.document_phrases(spark, folder)) == expected(rows)
