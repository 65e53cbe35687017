"""Stretches of text that repeat themselves, such as the loops of a stuck generator.

A run is a stretch of words with a period: words that many places apart are equal, for
two periods or more, and the stretch can't be made longer.  Each run begins with a
square, a sequence of words that follows itself.

Squares are caught at every size by blocks.  A block of ``2 ** k`` words that is complete
catches periods from twice to four times its length: the words after it are compared with
it as they come in, and where it reappears, the comparison is carried on to both sides.
Any square with such a period has a whole block in its first half, so none is missed.
Squares with the same period that touch make one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.wordarrays import Words, lots
from wordmill.llm.wordhash import mix, spans

MIN_WORDS = 12

# Up to this length, periods are compared word by word.
SHORT_PERIOD = 7

SPACES = b" \t\n\x0b\x0c\r"

RUNS = "starts array<long>, lengths array<long>, periods array<long>, text string"


def extended(at: np.ndarray, period: np.ndarray, blocks: dict[int, np.ndarray], step: int) -> np.ndarray:
    """Move places ``at`` forwards (``step`` 1) or backwards (-1) as long as the words
    passed equal those a period later.  ``blocks`` has hashes of stretches by length."""
    at = at.copy()
    for size in sorted(blocks, reverse=True):
        own = blocks[size]
        moving = np.arange(len(at))
        while len(moving):
            first = at[moving] - (size if step < 0 else 0)
            moving = moving[(first >= 0) & (first + period[moving] < len(own))]
            first = at[moving] - (size if step < 0 else 0)
            moving = moving[own[first] == own[first + period[moving]]]
            at[moving] += step * size
    return at


def caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words reappear two to four times their length later: the
    first and the last of neighbouring blocks that do so at one distance, and the distance."""
    whole = len(hashes) // size * size
    rows, heads = hashes[:whole].reshape(-1, size), hashes[:whole:size]
    found = [np.nonzero(rows[apart:] == heads[:max(len(heads) - apart, 0), None]) for apart in (2, 3)]
    block = np.concatenate([b for b, _ in found])
    period = np.concatenate([apart * size + place for apart, (_, place) in zip((2, 3), found)])
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    new = np.concatenate(([True], (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)))[:len(block)]
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:] - 1, [len(block) - 1]))[:len(first)]
    return block[first] * size, (block[last] + 1) * size, period[first]


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of ``start, length, period`` for a sequence of word hashes, sorted.

    ``longest`` is the greatest length that a run can have.
    """
    found = []
    for period in range(1, min(SHORT_PERIOD, longest // 2) + 1):
        start, end = spans(words[period:] == words[:-period])
        found.append((start, end - start, np.full(len(start), period)))
    size, hashes, blocks = 1, words, {1: words}
    while 4 * size <= longest:
        if 2 * size > SHORT_PERIOD:
            first, last, period = caught(hashes, size)
            start = extended(first, period, blocks, -1)
            found.append((start, extended(last, period, blocks, 1) - start, period))
        hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
        if size.bit_length() % 3 == 1:
            blocks[size] = hashes
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    start, same, period = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    length = same + period
    keep = length >= np.maximum(2 * period, min_words)
    runs = np.column_stack((start, length, period))[keep]
    # Multiples of a run's period give the same stretch again: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[str | None], min_words: int) -> pd.DataFrame:
    """The columns of ``RUNS`` for each text."""
    words = Words(texts, SPACES)
    counts = np.bincount(words.text, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    # Words of different texts are never equal, so that no run goes over a text's end.
    runs = find_runs(mix(words.hashes() + words.text.astype(np.uint64)), int(counts.max(initial=0)), min_words)
    owner = words.text[runs[:, 0]]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    dropped = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    rows = []
    for text, whole in enumerate(texts):
        own, left = runs[edges[text]:edges[text + 1]], (whole or "").encode().split()
        if len(own):
            left = [w for w, k in zip(left, kept[firsts[text]:firsts[text] + counts[text]].tolist()) if k]
        rows.append((own[:, 0] - firsts[text], own[:, 1], own[:, 2], b" ".join(left).decode()))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``key, runs, text`` of every document: its runs, and what is left when only the first
    period of each run stays.

    ``runs`` holds ``(start, length, period)``, sorted by start and period, with words
    counted from 0.  Only runs of ``min_words`` and two periods count; ``period`` is the
    smallest.  Words are runs of characters other than ASCII white space, and those left
    are joined by single spaces.  Null and empty texts have no runs and an empty text.
    Rows that repeat a key are each judged alone; other columns are not looked at.
    """
    @F.pandas_udf(RUNS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [runs_of_texts(batch.iloc[lot].tolist(), min_words) for lot in lots(batch)]
            yield pd.concat(parts, ignore_index=True) if parts else runs_of_texts([], min_words)

    runs = F.arrays_zip(F.col("f.starts").alias("start"), F.col("f.lengths").alias("length"), F.col("f.periods").alias("period"))
    return documents.select(F.col(key), found(F.col(text)).alias("f")).select(key, runs.alias("runs"), "f.text")


def run_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of its runs, its longest run (the first of equally long
    ones), and checksums of all runs and of the text without repetitions."""
    runs = F.col("runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                             r["period"].cast("string")), F.lit("\n")))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                               (-r["period"]).alias("shorter"))))
    found = collapse_runs(documents, key, text).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
