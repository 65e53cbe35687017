"""Phrases whose words stand together more often than apart.

Candidates are phrases of two to ``MAX_WORDS`` words that occur often enough in one
language.  They are found without keeping a count for every phrase: phrases are dealt
to hash partitions, and each partition keeps a Misra-Gries summary with more counters
than its occurrences divided by the least count, so that no frequent phrase can drop
out.  Longer phrases are only looked at where all their pairs of neighbours are frequent.
A second pass counts what is left exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.components import materialise
from wordmill.llm.wordarrays import Words, lots
from wordmill.llm.wordhash import mix
from wordmill.session import small_batches

MAX_WORDS = 4
MIN_COUNT = 30
UNKNOWN = "und"

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

# Counters of a summary, as a multiple of the fewest that keep every frequent phrase.  With
# more of them, counts are nearly exact, and few other phrases are left for the second pass.
SPARE = 4

# A task adds up so many occurrences before it sends their counts on.
BUFFERED = 1 << 20

# Phrases are dealt to so many hash partitions for each of Spark's, and a task takes as many
# of them as hold about so many bytes of hashes.
PARTS_PER_TASK = 4
TASK_BYTES = 4 << 20

# What has passed is marked in a table of bits that goes to every task: 16 bits for each
# phrase, within these bounds (128 kB to 128 MB).  Two phrases on one bit cost time only.
LEAST_BITS, MOST_BITS = 20, 30


def phrase_hashes(words: Words, languages: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the phrases' hashes, and the places of their first words.

    Equal phrases of two languages have different hashes.  No phrase goes over a break.
    """
    known = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]) for lang in set(languages)}
    own = words.hashes()
    breaks = np.zeros(256, dtype=bool)
    breaks[list(BREAKS)] = True
    piece = np.searchsorted(np.flatnonzero(breaks[words.bytes]), words.start)
    hashes = mix(own ^ np.array([known[lang] for lang in languages], dtype=np.uint64)[words.text])
    at = np.arange(len(own))
    for length in range(1, MAX_WORDS + 1):
        yield hashes, at
        last = at + length
        inside = last < len(own)
        inside[inside] = piece[at[inside]] == piece[last[inside]]
        at = at[inside]
        hashes = mix(hashes[inside] * np.uint64(0x9E3779B97F4A7C15) + own[at + length])


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have their bit set in ``table``."""
    place = hashes & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, with the sum of its counts."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.empty(0, dtype=int)
    return hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Summary:
    """Misra-Gries counters: counts are too low by up to ``missing``, which is less than all
    occurrences / ``capacity``."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.missing = capacity, 0
        self.hashes, self.counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes, self.counts = summed(np.concatenate((self.hashes, hashes)), np.concatenate((self.counts, counts)))
        if len(self.counts) > self.capacity:
            surplus = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.counts -= surplus
            self.missing += surplus
            left = self.counts > 0
            self.hashes, self.counts = self.hashes[left], self.counts[left]

    def frequent(self, min_count: int) -> np.ndarray:
        """All hashes that can have occurred ``min_count`` times, and some others."""
        return self.hashes[self.counts + self.missing >= min_count]


def allowed_phrases(words: Words, languages: list[str], allowed: dict[int, np.ndarray],
                    longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, hashes and first words of the phrases whose parts, and which themselves,
    are marked in ``allowed``; lengths that it lacks are not looked up."""
    good = np.ones(len(words.start) + 1, dtype=bool)
    for length, (hashes, at) in enumerate(phrase_hashes(words, languages), 1):
        if length > longest:
            return
        if length > 1:
            keep = good[at] & good[at + 1]
            hashes, at = hashes[keep], at[keep]
        if length in allowed:
            keep = marked(allowed[length], hashes)
            hashes, at = hashes[keep], at[keep]
        yield length, hashes, at
        good[:] = False
        good[at] = True


def frequent(documents: DataFrame, lengths: tuple[int, ...], min_count: int, allowed: dict[int, np.ndarray]) -> np.ndarray:
    """Bits of the phrases of ``lengths`` words that may occur ``min_count`` times.

    Only phrases are looked at whose parts are marked in ``allowed``, by their length.
    Inside a hash partition, the lower 32 bits tell phrases apart, and ``bit_table`` needs no
    others.  The few that share them count together, so that no frequent one is lost.
    """
    spark = documents.sparkSession
    parts = PARTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = spark.sparkContext.broadcast(allowed)

    def counted(found: list[np.ndarray]) -> pd.DataFrame:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        part = (hashes >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        rows = [(p, int(counts[order[a:b]].sum()), hashes[order[a:b]].astype(np.uint32).tobytes(), counts[order[a:b]].astype(np.int32).tobytes())
                for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return pd.DataFrame(rows, columns=["part", "mass", "hashes", "counts"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[np.ndarray] = []
        for batch in batches:
            for lot in lots(batch["text"]):
                words = Words(batch["text"][lot].tolist(), SPACES + BREAKS, lower=True)
                phrases = allowed_phrases(words, batch["lang"][lot].tolist(), tables.value, max(lengths))
                found += [hashes for length, hashes, _ in phrases if length in lengths]
                if sum(map(len, found)) >= BUFFERED:
                    yield counted(found)
                    found = []
        if found:
            yield counted(found)

    counts = materialise(documents.mapInPandas(count, "part int, mass long, hashes binary, counts binary"), "phrase-counts")
    sizes = counts.groupBy("part").agg(F.sum("mass").alias("mass"), F.sum(F.length("hashes")).alias("bytes")).collect()
    masses = {row["part"]: row["mass"] for row in sizes}
    tasks = min(sum(row["bytes"] for row in sizes) // TASK_BYTES + 1, parts)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, summary = None, Summary(0)
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    yield pd.DataFrame({"hash": summary.frequent(min_count).view(np.int64)})
                    part, summary = row.part, Summary(SPARE * (masses[row.part] // min_count + 1))
                summary.merge(np.frombuffer(row.hashes, np.uint32), np.frombuffer(row.counts, np.int32))
        yield pd.DataFrame({"hash": summary.frequent(min_count).view(np.int64)})

    ordered = counts.select("part", "hashes", "counts").repartition(tasks, "part").sortWithinPartitions("part")
    return bit_table(materialise(ordered.mapInPandas(summarise, "hash long"), "frequent"))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with the bit of each ``hash`` set, as 64-bit words."""
    bits = min(max((16 * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))

    # Each row holds a stretch of the table, so that its size is known and few rows reach the driver.
    stretch = 1 << 14
    words = (hashes.select(F.shiftright(place, 6).cast("int").alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(stretch, dtype=np.int64)
        own[group["word"].to_numpy() % stretch] = group["bits"]
        return pd.DataFrame({"stretch": [group["word"].iloc[0] // stretch], "words": [own.tobytes()]})

    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    packed = words.groupBy(F.floor(F.col("word") / stretch).alias("stretch")).applyInPandas(pack, "stretch int, words binary")
    for row in packed.toLocalIterator():
        table[row["stretch"] * stretch:(row["stretch"] + 1) * stretch] = np.frombuffer(row["words"], dtype=np.uint64)
    return table


def counted_phrases(documents: DataFrame, allowed: dict[int, np.ndarray], min_count: int) -> DataFrame:
    """``lang, words, phrase, n`` with exact counts from ``min_count`` on.

    The row of each language with ``words`` 0 counts all its words.
    """
    tables = documents.sparkSession.sparkContext.broadcast(allowed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names: dict[int, tuple[str, int, str]] = {}
        hashes, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

        def named() -> pd.DataFrame:
            rows = pd.DataFrame([names[h] for h in hashes.tolist()], columns=["lang", "words", "phrase"])
            return rows.assign(n=counts)

        for batch in batches:
            for lot in lots(batch["text"]):
                words, languages = Words(batch["text"][lot].tolist(), SPACES + BREAKS, lower=True), batch["lang"][lot].tolist()
                totals = pd.Series(languages, dtype=object)[words.text].value_counts()
                yield pd.DataFrame({"lang": totals.index.astype(object), "words": 0, "phrase": "", "n": totals.to_numpy()})
                for length, own, at in allowed_phrases(words, languages, tables.value, MAX_WORDS):
                    different, first, n = np.unique(own, return_index=True, return_counts=True)
                    for h, place in zip(different.tolist(), at[first].tolist()):
                        if h not in names:
                            spans = zip(words.start[place:place + length], words.end[place:place + length])
                            names[h] = languages[words.text[place]], length, b" ".join([words.data[a:b] for a, b in spans]).decode()
                    hashes, counts = summed(np.concatenate((hashes, different)), np.concatenate((counts, n)))
                if len(hashes) >= BUFFERED // 4:
                    yield named()
                    names, hashes, counts = {}, hashes[:0], counts[:0]
        yield named()

    found = documents.mapInPandas(count, "lang string, words int, phrase string, n long")
    return (found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def part_of(phrase: str, start: str, words: str) -> str:
    """SQL for the part of ``phrase`` (an array) from word ``start`` (from 1) on."""
    return f"array_join(slice({phrase}, {start}, {words}), ' ')"


def scored(counts: DataFrame, cover_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases that no longer one stands for."""
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    known = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    cuts = (phrases.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr(part_of("w", "1", "k")).alias("first"),
                    F.expr(part_of("w", "k + 1", "size(w)")).alias("rest")))
    cuts = (cuts.join(known.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    # Decimals of whole numbers: products may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    lowest = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min("cut").alias("cut")))
    inner = (phrases.where("words > 2").select("lang", "a", "w", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("lang", "a", "w", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("start"))
             .groupBy("lang", F.expr(part_of("w", "start", "size")).alias("phrase")).agg(F.max("a").alias("longer")))
    stands_alone = F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * cover_percent, F.lit(True))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return (lowest.join(inner, ["lang", "phrase"], "left").where(stands_alone).join(F.broadcast(totals), "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 cover_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces
    and tabs; A-Z count as a-z.  A phrase of two to four words within a piece that occurs
    ``a >= min_count`` times in its language is scored by its weakest cut into two parts,
    which occur ``l`` and ``r`` times: ``floor(2000000 a / (l + r))``, 1000000 if they are never
    apart.  A phrase is left out if a longer one holds it in ``cover_percent`` of its
    occurrences.  ``n`` counts the language's words.

    Ties go to the commoner phrase, then to the first in byte order.  A null language
    counts as ``und``, null and empty texts have no words, and rows that repeat a document
    count again.  Other columns are not looked at.
    """
    own = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    allowed: dict[int, np.ndarray] = {}
    with small_batches(documents.sparkSession):
        for lengths in ((1,), (2,), tuple(range(3, MAX_WORDS + 1))):
            allowed |= dict.fromkeys(lengths, frequent(own, lengths, min_count, allowed))
        counts = materialise(counted_phrases(own, allowed, min_count), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(counts, cover_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
