"""Tokenization, word counts and top-k rankings.

Counting is an explode followed by a grouped count: Spark counts each
partition's tokens first (partial aggregation), so a very frequent word is
collapsed to one row per partition before the shuffle and does not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.tokens import TOKEN_PATTERN, casefold_words, tokens
from wordmill.sources.tables import written

# So many words are sent to every task with their counts.
COMMON_WORDS = 200_000


def _words(text: str | Column, pattern: str | None, words: Column | None) -> Column:
    if words is not None:
        return words
    text_col = F.col(text) if isinstance(text, str) else text
    return tokens(text_col, pattern or TOKEN_PATTERN)


def tokenize(df: DataFrame, text_col: str = "text", pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per token: the other columns, ``pos`` (zero-based) and ``word``.

    The text column itself is dropped so that a document is not repeated once
    per token.  Null, empty and blank text give no rows.
    """
    others = [c for c in df.columns if c != text_col]
    exploded = df.select(*others, F.posexplode(tokens(F.col(text_col), pattern)).alias("pos", "word"))
    return exploded.select(*others, F.col("pos").cast("long").alias("pos"), "word")


def word_count(df: DataFrame, text_col: str | Column = "text", pattern: str | None = None,
               by: Sequence[str] = (), words: Column | None = None) -> DataFrame:
    """``(*by, word, n)``: occurrences of each word, optionally per group.

    ``words`` may supply an array-of-words expression instead of a pattern.
    Group columns are taken as stored; a null group value is its own group.
    """
    exploded = df.select(*by, F.explode(_words(text_col, pattern, words)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int, by: Sequence[str] = (), count_col: str = "n",
          word_col: str = "word") -> DataFrame:
    """The ``k`` highest counts (per group), ranked 1..k.

    Ties are broken by the word in binary (UTF-8 byte) order, so ranks are
    unique.  The ``row_number() <= k`` filter lets Spark insert a partial
    group limit before the shuffle: each task forwards at most ``k`` rows per
    group, so even a group holding most of the rows stays small.
    """
    ranking = [F.col(count_col).desc(), F.col(word_col).asc()]
    if not by:  # the window below would take all words to one task
        counts = counts.orderBy(*ranking).limit(k)
    order = Window.partitionBy(*by).orderBy(*ranking)
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        *by, F.col("rank").cast("int").alias("rank"), word_col, count_col)


def bigram_count(df: DataFrame, text_col: str = "text", pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``(first, second, n)``: adjacent token pairs within each text.

    Pairs are built per row by shifting the token array against itself, they never span two texts and no join is needed.
    """
    tokenized = df.where(F.col(text_col).isNotNull()).select(tokens(F.col(text_col), pattern).alias("_words"))
    pair_count = F.greatest(F.size("_words") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("_words", 1, pair_count).alias("first"), F.slice("_words", 2, pair_count).alias("second"))
    exploded = tokenized.select(F.inline(pairs))
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def word_doc_frequency(df: DataFrame, doc_col: str, text_col: str = "text",
                       pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``(word, docs, n)``: documents containing each word and its occurrences.

    Counted in two steps, per (document, word) and then per word, instead of
    a distinct count, so both steps combine partial results before shuffling.
    """
    per_doc = word_count(df, text_col, pattern, by=[doc_col])
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


def word_length_profile(df: DataFrame, text_col: str = "text",
                        pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``(length, tokens, distinct_words)`` per token length in code points."""
    counts = word_count(df, text_col, pattern)
    return (counts.groupBy(F.length("word").cast("int").alias("length"))
            .agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")))


def by_document(texts: DataFrame, doc_col: str) -> DataFrame:
    """``texts`` with the rows of a document in one task, before they are cut into words.

    The number of tasks is given, as Spark would else choose few, by the size of the texts.
    """
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), doc_col)


def common_from(spread: DataFrame, most: int = COMMON_WORDS) -> int:
    """The smallest power of two that at most ``most`` words reach with their ``df``."""
    sizes = {row["size"]: row["count"] for row in spread.groupBy(F.length(F.bin("df")).alias("size")).count().collect()}
    size, words = max(sizes, default=0) + 1, 0
    while size > 1 and words + sizes.get(size - 1, 0) <= most:
        size -= 1
        words += sizes.get(size, 0)
    return 2 ** (size - 1)


def keywords(df: DataFrame, doc_col: str, text_col: str = "text", k: int = 10) -> DataFrame:
    """``(doc_col, rank, word, tf, df, score)``: the ``k`` lower-cased letter words of
    each document with the highest TF-IDF, ``tf * ln(documents / df)``.

    Documents without words count nowhere.  Ties go to the word that is smaller in
    binary order.

    Texts move once, to bring the rows of a document together.  The document counts of
    common words go to every task, so that only rare words are sent to theirs.
    """
    texts = by_document(df.select(doc_col, F.col(text_col).alias("_text")), doc_col)
    terms = word_count(texts, words=casefold_words(F.col("_text")), by=[doc_col])
    spread = written(terms.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "document-counts")
    documents = terms.agg(F.count_distinct(F.struct(doc_col))).scalar()
    looked_up = terms.join(F.broadcast(spread.where(F.col("df") >= common_from(spread))), "word", "left")
    rare = looked_up.where("df IS NULL").drop("df").join(spread, "word")
    scored = looked_up.where("df IS NOT NULL").unionByName(rare).withColumn("documents", documents).withColumn(
        "score", F.round(F.col("n") * F.log(F.col("documents") / F.col("df")), 6))
    order = Window.partitionBy(doc_col).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(doc_col, "rank", "word", F.col("n").alias("tf"), "df", "score")
