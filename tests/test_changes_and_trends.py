"""File comparisons, keywords, trends and snapshots against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from math import log

import pytest
import regex

from tests import brute
from wordmill.plans import corpus, feed, files


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


def letter_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def ranked(scores: dict[str, float], k: int) -> list[str]:
    return sorted(scores, key=lambda w: (-scores[w], w.encode()))[:k]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicate_contents(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    listing = brute.table(folder, "text_files") + brute.table(folder, "backup_files")
    current = brute.readable(brute.current_files(listing))
    digests = {f["path"]: hashlib.md5(f["content"]).hexdigest() for f in current}
    copies = Counter(digests.values())
    want = sorted((f["path"], f["file_id"], digests[f["path"]], len(f["content"]), copies[digests[f["path"]]])
                  for f in current if copies[digests[f["path"]]] > 1)
    assert want and rows_of(files.file_duplicate_content(spark, folder)) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_version_changes(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    versions = defaultdict(list)
    for f in brute.readable(brute.distinct_files(brute.table(folder, "text_files"))):
        versions[f["path"]].append(f)
    want = []
    for path, found in versions.items():
        found.sort(key=lambda f: (f["modified_at"], f["file_id"]))
        for old, new in zip(found, found[1:]):
            before, now = (Counter(brute.lines(brute.decode(f["content"]))) for f in (old, new))
            want.append((new["file_id"], old["file_id"], path, (now - before).total(), (before - now).total(), (now & before).total()))
    assert want and rows_of(files.file_version_changes(spark, folder)) == sorted(want)


def test_unreadable_current_versions(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(1, "a", at, None), (2, "b", at, None), (3, "b", at, bytearray(b"x")), (4, "_c", at, None), (1, "a", at, None)]
    listing = spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content binary")
    assert rows_of(files.unreadable_paths(listing)) == [("a", 1)]


def test_keywords(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    terms = {d["doc_id"]: Counter(letter_words(d["text"])) for d in brute.table(folder, "documents")}
    spread = Counter(word for words in terms.values() for word in words)
    total = sum(bool(words) for words in terms.values())
    want = {}
    for doc, words in terms.items():
        scores = {w: round(n * log(total / spread[w]), 6) for w, n in words.items()}
        want |= {(doc, i): (w, words[w], spread[w], scores[w]) for i, w in enumerate(ranked(scores, 10), 1)}
    found = {(r["doc_id"], r["rank"]): r for r in corpus.document_keywords(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, (word, tf, df, score) in want.items():
        assert (found[key]["word"], found[key]["tf"], found[key]["df"]) == (word, tf, df)
        assert found[key]["score"] == pytest.approx(score, abs=2e-6)


def test_trending_words(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    daily = defaultdict(Counter)
    for m in brute.messages(brute.table(folder, "text_lines")):
        if m["event_time"] is not None:
            daily[m["event_time"].date()].update(letter_words(m["line"]))
    want = {}
    for day, now in daily.items():
        before = sum((daily[d] for d in list(daily) if 1 <= (day - d).days <= 7), Counter())
        n_all, b_all = now.total(), before.total()
        scores = {}
        for word, n in now.items():
            b = before[word]
            if n * b_all > b * n_all:
                share = (n + b) / (n_all + b_all)
                scores[word] = round(2 * (n * log(n / (n_all * share)) + (b * log(b / (b_all * share)) if b else 0)), 6)
        want |= {(day, i): (w, now[w], before[w]) for i, w in enumerate(ranked(scores, 20), 1)}
    found = feed.trending_words_daily(spark, folder).collect()
    assert want and {(r["day"], r["rank"]): (r["word"], r["n"], r["n_before"]) for r in found} == want


def test_snapshots_by_hand(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 5)]
    # A correction on the third takes the word "b" back; nothing was added on the fifth.
    added = spark.createDataFrame([(days[0], "a", 2), (days[0], "b", 1), (days[1], "b", -1), (days[1], "a", 1), (None, "a", 9)],
                                  "day date, word string, n long")
    found = feed.daily_snapshots(added, spark.createDataFrame([(d,) for d in days], "day date"))
    assert rows_of(found) == [(days[0], "a", 2), (days[0], "b", 1), (days[1], "a", 3), (days[2], "a", 3)]
