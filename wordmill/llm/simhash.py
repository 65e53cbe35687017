"""Near-duplicate documents by SimHash.

Documents whose 64-bit fingerprints differ in at most ``MAX_BITS`` bits are
linked, and linked documents form a group.  Fingerprints are looked up in an
inverted index of their bytes and the bytes' positions: two fingerprints with at
most four differing bits agree in at least four of eight bytes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import connected_components, materialise, sent_to_all

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Longer lists of the index are compared in blocks of this many fingerprints.
BLOCK = 1024

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text with fewer words than a shingle is one shingle, and a text
    without words has fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    shingles = zip(starts[:len(words) - span].tolist(), ends[span:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in shingles]), dtype=np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``simhash``."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("simhash", of_texts(F.col(text)))


def byte_triples() -> list[tuple[int, int, int]]:
    """Triples of the byte positions 0 to 7 such that any four positions contain
    one of them.

    The positions are dealt into three classes; a triple counts if it lies in one
    class, or has two positions in a class and one in the next.  These 20 triples
    are the fewest possible.
    """
    classes = (0, 0, 0, 1, 1, 1, 2, 2)
    kinds = {(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2)}
    return [t for t in combinations(range(8), 3) if tuple(classes[i] for i in t) in kinds]


def link_forest(members: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Link each fingerprint to the first one of its group within ``members``.

    Pairs that share fewer bytes at equal positions than ``max_bits`` differing
    bits leave are dropped by their tally; the others are verified bit by bit.
    """
    values = np.unique(members)
    differing = values[:, None] ^ values[None, :]
    shared = np.zeros(differing.shape, dtype=np.int8)
    for i in range(8):
        shared += (differing >> np.int64(8 * i)) & np.int64(0xFF) == 0
    linked = shared >= 8 - max_bits
    linked[linked] = np.bitwise_count(differing[linked].view(np.uint64)) <= max_bits
    first = np.arange(len(values))
    while True:
        lower = np.where(linked, first[None, :], len(values)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    others = np.flatnonzero(first != np.arange(len(values)))
    return values[others].tolist(), values[first[others]].tolist()


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at up to ``max_bits`` bits.

    ``prints`` has one distinct ``simhash`` per row.  The result connects what
    the full set of pairs would connect, with fewer rows than postings.  Lists of
    over ``block`` fingerprints are split into blocks, and every two blocks are
    compared, so no task holds a long list.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("four of eight bytes are only sure to agree for 0 to 4 differing bits")
    keys = []
    for number, triple in enumerate(byte_triples()):
        mask = sum(0xFF << (8 * i) for i in triple)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.struct(F.lit(number).cast("byte").alias("triple"),
                             F.col("simhash").bitwiseAND(F.lit(mask).cast("long")).alias("bytes")))
    postings = prints.select("simhash", F.inline(F.array(*keys)))
    lengths = postings.groupBy("triple", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("simhash"), blocks).cast("int")
    pairs = (postings.join(lengths, ["triple", "bytes"])
             .select("triple", "bytes", "simhash", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .groupBy("triple", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("simhash").alias("members")))

    @F.pandas_udf("a array<long>, b array<long>")
    def forest(lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([link_forest(np.asarray(x, dtype=np.int64), max_bits) for x in lists], columns=["a", "b"])

    found = pairs.select(forest("members").alias("f"))
    return found.select(F.inline(F.arrays_zip(F.col("f.a").alias("a"), F.col("f.b").alias("b")))).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key, simhash, component_id`` for every row.

    ``component_id`` is the smallest key that can be reached over links, the
    row's own key included.  Null texts and texts without words have fingerprint
    zero and are linked like any others; rows with equal texts are in one group.
    A repeated key alone links nothing.
    """
    own = materialise(fingerprints(documents.select(key, text), text, shingle_words).select(key, "simhash"), "simhash")
    prints = own.groupBy("simhash").agg(F.min(key).alias("first"))
    roots = connected_components(near_links(prints.select("simhash"), max_bits))
    groups = (prints.join(roots, F.col("simhash") == F.col("node"), "left")
              .select("simhash", "first", F.coalesce("root", "simhash").alias("root")))
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(lowest, "root").select("simhash", "component_id")
    return own.join(groups, "simhash").select(key, "simhash", "component_id")


def keep_first(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One row of each group in ``documents``: the one with the smallest key.

    Rows without a key come last, and of rows with equal keys the first one read is
    kept.  Rows are numbered and written out first, so that each is told from the others.
    """
    place = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = materialise(documents.withColumn("_place", place), "rows")
    later = near_duplicates(rows, "_place", **options).where("_place.row != component_id.row").select(F.col("_place.row").alias("_row"))
    return rows.join(sent_to_all(later), F.col("_place.row") == F.col("_row"), "left_anti").drop("_place")
