"""Benchmark items that occur in documents.

An item is looked for as windows of ``WINDOW_WORDS`` consecutive words.  As a
document must hold every word of a window, it is enough to look up the window's
rarest word; each place where that word stands is then compared with the whole
window.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import materialise

WINDOW_WORDS = 10

# What separates words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Windows are sent to every task in lots of this many, about 200 bytes each.
# A larger benchmark takes one more scan of the documents for each lot.
WINDOWS_PER_LOT = 100_000


def plain_words(text: Column) -> Column:
    """The words of ``text``, case kept; none for null."""
    return F.coalesce(F.array_remove(F.split(text, SEPARATORS), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """``window, items, word, offset``: each distinct window with the ids of its
    items, its rarest word in full lower case, and that word's place from 0.

    Rarity is counted over all items; of equally rare words the longest counts.
    An item with fewer words than a window is one window; an item without words
    has none.
    """
    own = (items.select(F.col(item).cast("string").alias("item"), plain_words(lower_ascii(F.col(text))).alias("w"))
           .where(F.size("w") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - words + 1, F.lit(1)))
    windows = (own.select("item", "w", F.explode(starts).alias("at"))
               .groupBy(F.slice("w", F.col("at"), words).alias("window")).agg(F.collect_set("item").alias("items")))
    counts = own.select(F.explode("w").alias("word")).groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    placed = (windows.select("window", F.posexplode("window").alias("offset", "word"))
              .withColumn("word", F.lower("word")).join(counts, "word"))
    rarest = (placed.groupBy("window").agg(F.min(F.struct("n", -F.length("word"), "word", "offset")).alias("r"))
              .select("window", "r.word", "r.offset"))
    return windows.join(rarest, "window")


def occurrences(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                item: str = "item_id", item_text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """``key, n_words, start, end, items`` for each place where a window occurs.

    ``start`` and ``end`` (exclusive) count words of the document from 0.  Each
    document also has at least one row without a place (``start`` is null).
    """
    windows = materialise(item_windows(items, item, item_text, words), "windows")
    lots = max(1, -(-windows.count() // WINDOWS_PER_LOT))
    places = (documents.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("words"))
              .select("key", "words", F.posexplode_outer("words").alias("at", "token")))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    inside = (start >= 0) & (start + length <= F.size("words"))
    # No lambda here: the join must compile, or each word's row would hold a copy of the document.
    here = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, length), " ")
    same = F.when(inside, lower_ascii(here) == F.array_join("window", " "))
    found = None
    for lot in range(lots):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(lots)) == lot)
        hits = (places.join(F.broadcast(own), (F.lower("token") == F.col("word")) & same, "left")
                .where(F.col("window").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
                .select("key", F.size("words").alias("n_words"), start.alias("start"), (start + length).alias("end"), "items"))
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``key, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` holds
    the ids (as strings, sorted) of the items that occur.  Null and empty texts
    have no words; an item without an id marks words but isn't listed.  Rows that
    repeat a key give one row.
    """
    hits = occurrences(documents, items, key, text, item, item_text, words)
    spans = F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(x["end"] - F.greatest(x["start"], seen["reach"]), F.lit(0))).alias("n"),
            F.greatest(seen["reach"], x["end"]).alias("reach")),
        lambda seen: seen["n"])
    return (hits.groupBy("key")
            .agg(F.max("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("key").alias(key), "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated")))
