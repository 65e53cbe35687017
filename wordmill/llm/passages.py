"""Removal of passages that an earlier document already holds.

A word goes if it lies in a run of ``WINDOW_WORDS`` words that also starts in a
document with a smaller key.  The corpus is its own reference, so its suffix
automata can't all be sent to every task.  Hashed windows first tell which earlier
passages each document repeats.  Those passages are the document's shard of the
reference: a suffix automaton is built from them, the document streams through it,
and where the longest match spans a window, the matched words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.components import materialise, sent_to_all
from wordmill.llm.wordhash import hash_spans, run_hashes, word_spans

WINDOW_WORDS = 50

# The marks of anchors that several documents share are kept in a table of so many
# bits (16 MB).  Two anchors on one bit cost time, not correctness.
ANCHOR_BITS = 27


def word_hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    return hash_spans(data, *word_spans(data))


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among its runs of half the length.

    Equal windows have equal anchors, and neighbouring windows mostly share one.
    """
    runs = run_hashes(words, max(window // 2, 1))
    per_window = window - max(window // 2, 1) + 1
    if len(runs) < per_window:
        return np.empty(0, dtype=np.uint64)
    return np.lib.stride_tricks.sliding_window_view(runs, per_window).min(axis=1)


def shared_anchors(documents: DataFrame, window: int) -> np.ndarray:
    """A bit table of the anchors that occur in at least two documents."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(word_hashes(text), window)) for text in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64) if found else [],
                                "key": np.repeat(batch["key"].to_numpy(), [len(x) for x in found])})

    pairs = documents.mapInPandas(find, "anchor long, key long").groupBy("anchor")
    shared = pairs.agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    place = F.col("anchor").bitwiseAND(F.lit((1 << ANCHOR_BITS) - 1))
    bits = (shared.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << (ANCHOR_BITS - 6), dtype=np.uint64)
    table[bits["at"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """``key, start, first_key, first_start`` of windows that occur in a document
    with a smaller key; ``first`` is their first place in the one with the smallest."""
    marks = documents.sparkSession.sparkContext.broadcast(shared_anchors(documents, window))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, starts = [], []
            for text in batch["text"]:
                words = word_hashes(text)
                own = anchors(words, window)
                place = own & np.uint64((1 << ANCHOR_BITS) - 1)
                marked = (marks.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)
                start = np.flatnonzero(marked)
                starts.append(start)
                hashes.append(run_hashes(words, window)[start] if len(start) else own[:0])
            if starts:
                yield pd.DataFrame({"hash": np.concatenate(hashes).view(np.int64),
                                    "key": np.repeat(batch["key"].to_numpy(), [len(s) for s in starts]),
                                    "start": np.concatenate(starts).astype(np.int32)})

    places = materialise(documents.mapInPandas(find, "hash long, key long, start int"), "windows")
    first = (places.groupBy("hash").agg(F.min(F.struct("key", "start")).alias("first"), F.max("key").alias("last"))
             .where("first.key < last")
             .select("hash", F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start")))
    # Written out, so that Spark can split the join where one window is very common.
    return places.join(materialise(first, "first"), "hash").where("first_key < key").drop("hash")


def repeated_passages(documents: DataFrame, window: int) -> DataFrame:
    """``key, first_key, first_start, words``: runs of repeated windows, each by the
    earlier passage that it repeats."""
    found = repeated_windows(documents, window).withColumn("shift", F.col("start") - F.col("first_start"))
    order = Window.partitionBy("key", "first_key", "shift").orderBy("start")
    return (found.withColumn("run", F.col("start") - F.row_number().over(order))
            .groupBy("key", "first_key", "shift", "run")
            .agg(F.min("first_start").alias("first_start"), (F.count("*") + window - 1).cast("int").alias("words"))
            .select("key", "first_key", "first_start", "words"))


class SuffixAutomaton:
    """All runs of words of some passages."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def add(self, words: list[bytes]) -> None:
        """Add a passage; no run goes from one passage into the next."""
        self.last = 0
        for word in words:
            self.last = self._extend(word)

    def _split(self, before: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is one longer than ``before``'s."""
        after = self.next[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._state(self.length[before] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = copy
        while before >= 0 and self.next[before].get(word) == after:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, word: bytes) -> int:
        at = self.last
        if word in self.next[at]:
            return self._split(at, word)
        new = self._state(self.length[at] + 1, {}, 0)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


def whole_copies(documents: DataFrame) -> DataFrame:
    """The keys of documents whose whole text a document with a smaller key has."""
    digests = documents.where("text is not null").select("key", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    return digests.join(first, "digest").where("first < key").select("key").distinct()


def remove_known(text: str | None, known: list[str] | None, is_copy: bool, window: int) -> tuple[int, int, str]:
    """Number of words, number of removed words, and the text that is left."""
    words = (text or "").encode().split()
    if is_copy and len(words) >= window:
        return len(words), len(words), ""
    if known is None or not len(known):
        return len(words), 0, b" ".join(words).decode()
    automaton = SuffixAutomaton()
    for passage in known:
        automaton.add(passage.encode().split())
    removed = np.zeros(len(words) + 1, dtype=np.int64)
    for end, length in enumerate(automaton.matches(words), 1):
        if length >= window:
            removed[end - length] += 1
            removed[end] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    return len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``key, n_words, n_removed, text`` of every document.

    Keys are whole numbers, and rows that repeat a key hold the same text.  Words are runs of characters other than ASCII white
    space; those left are joined by single spaces.  All windows are judged on the
    texts as given.  Null and empty texts have no words.
    """
    own = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    copies = sent_to_all(whole_copies(own))
    # A copy holds no passage that its original lacks, so only originals are compared.
    originals = own.join(copies, "key", "left_anti")
    passages = materialise(repeated_passages(originals, window), "passages")
    wanted = passages.select("first_key", "first_start", "words").distinct()
    asked = sent_to_all(wanted.groupBy("first_key").agg(F.collect_list(F.struct("first_start", "words")).alias("asked")))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.Series:
        out = []
        for whole, places in zip(texts, lists):
            words = whole.encode().split()
            out.append([b" ".join(words[p["first_start"]:p["first_start"] + p["words"]]).decode() for p in places])
        return pd.Series(out, dtype=object)

    texts = (own.join(asked, F.col("key") == F.col("first_key"))
             .select("first_key", F.explode(F.arrays_zip("asked", cut("text", "asked").alias("passage"))).alias("p"))
             .select("first_key", "p.asked.first_start", "p.asked.words", "p.passage"))
    known = (passages.join(texts, ["first_key", "first_start", "words"])
             .groupBy("key").agg(F.collect_set("passage").alias("known")))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def left(texts: pd.Series, lists: pd.Series, is_copy: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove_known(*row, window) for row in zip(texts, lists, is_copy)],
                            columns=["n_words", "n_removed", "text"])

    # Only the texts of documents with known passages move to where the passages are.
    touched = sent_to_all(passages.select("key").distinct())
    changed = own.join(touched, "key", "left_semi").join(known, "key").select("key", "text", "known", F.lit(False).alias("is_copy"))
    others = (own.join(touched, "key", "left_anti").join(copies.withColumn("copy", F.lit(True)), "key", "left")
              .select("key", "text", F.lit(None).cast("array<string>").alias("known"), F.coalesce("copy", F.lit(False)).alias("is_copy")))
    return changed.unionByName(others).select("key", left("text", "known", "is_copy").alias("left")).select(
        F.col("key").alias(key), "left.*")
