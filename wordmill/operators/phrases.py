"""Phrases of a corpus: a positional index to look them up in, and those that are common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.tokens import casefold_words
from wordmill.operators.words import by_document
from wordmill.sources.tables import written

INDEX_SCHEMA = "word STRING, doc_id BIGINT, positions ARRAY<INT>"


def word_lists(documents: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, doc_id, positions`` of lower-cased letter words, counted from 0.

    Whole texts move, not a row for every word, as a document's lists are made in one place.
    """
    texts = by_document(documents.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "doc_id")
    placed = texts.select("doc_id", F.posexplode(casefold_words(F.col("text"))).alias("pos", "word"))
    return placed.groupBy("word", "doc_id").agg(F.sort_array(F.collect_list("pos")).alias("positions"))


def write_word_index(documents: DataFrame, path: str, doc_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ``word_lists`` of ``documents`` to the new folder ``path``.

    Rows are in order of word and document over all files, so a look-up reads only the
    row groups that can hold its words, and the list of a very common word is spread over
    many files.
    """
    lists = word_lists(documents, doc_col, text_col)
    # Written once before it is put in order, as finding the ranges takes a pass of its own.
    written(lists, "postings").repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase, doc_id, pos`` for every place where one of ``phrases`` stands, overlapping
    ones included, from the index at ``path``.

    Phrases are cut into words like the texts; one without words stands nowhere.
    """
    asked = (spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
             .select("phrase", casefold_words(F.col("phrase")).alias("w"))
             .select("phrase", F.size("w").alias("length"), F.posexplode("w").alias("offset", "word")))
    words = [row["word"] for row in asked.select("word").distinct().collect()]
    index = spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word").isin(words))
    starts = F.transform("positions", lambda p: p - F.col("offset"))
    lists = index.join(F.broadcast(asked), "word").select("phrase", "doc_id", "length", starts.alias("starts"))
    # A document's lists for one phrase meet in one place; they are no longer than the document.
    together = lists.groupBy("phrase", "doc_id", "length").agg(F.collect_list("starts").alias("lists")).where(F.size("lists") == F.col("length"))
    shared = F.aggregate(F.slice("lists", 2, F.size("lists")), F.element_at("lists", 1), F.array_intersect)
    return together.select("phrase", "doc_id", F.explode(shared.cast("array<bigint>")).alias("pos"))


def frequent_phrases(documents: DataFrame, text_col: str = "text", min_docs: int = 2, min_percent: int = 2) -> DataFrame:
    """``phrase, words, docs, n, is_longest``: sequences of two or more lower-cased letter
    words that at least ``min_docs`` documents and ``min_percent`` % of those with words hold.

    A phrase can only be frequent if it is without its first and without its last word, so
    each round joins neighbouring places of frequent phrases to phrases of one word more.
    As every document holds a bounded number of words, a fixed percentage bounds the number
    of frequent phrases whatever the size of the corpus.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), casefold_words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    total = rows.count()

    def common(docs: Column) -> Column:
        return (docs >= min_docs) & (docs * 100 >= F.lit(total) * min_percent)

    single = rows.select(F.explode(F.array_distinct("w")).alias("phrase")).groupBy("phrase").agg(F.count("*").alias("docs"))
    known = written(single.where(common(F.col("docs"))).select(F.monotonically_increasing_id().alias("id"), "phrase",
                                                              F.col("phrase").alias("last")), "words")
    places = (rows.select("row", F.posexplode("w").alias("pos", "phrase")).join(known.select("phrase", "id"), "phrase")
              .select("row", "pos", "id"))
    found, size = None, 1
    while True:
        following = Window.partitionBy("row").orderBy("pos")
        pairs = written(places.select("row", "pos", F.col("id").alias("a"), F.lead("id").over(following).alias("b"),
                                      F.lead("pos").over(following).alias("next")).where("next = pos + 1").drop("next"), "places")
        counts = (pairs.groupBy("a", "b", "row").agg(F.count("*").alias("n"))
                  .groupBy("a", "b").agg(F.count("*").alias("docs"), F.sum("n").alias("n")).where(common(F.col("docs"))))
        longer = written(counts.join(known.select(F.col("id").alias("a"), F.col("phrase").alias("start")), "a")
                         .join(known.select(F.col("id").alias("b"), "last"), "b")
                         .select(F.monotonically_increasing_id().alias("id"), F.concat_ws(" ", "start", "last").alias("phrase"), "last",
                                 "docs", "n", "a", "b"), "phrases")
        if size > 1:
            inner = longer.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("inside", F.lit(True))
            own = known.join(inner, "id", "left").select("phrase", F.lit(size).alias("words"), "docs", "n",
                                                         F.col("inside").isNull().alias("is_longest"))
            found = own if found is None else found.unionByName(own)
        if longer.isEmpty():
            return found if found is not None else longer.select("phrase", F.lit(size).alias("words"), "docs", "n", F.lit(True).alias("is_longest"))
        places = pairs.join(longer.select("a", "b", "id"), ["a", "b"]).select("row", "pos", "id")
        known, size = longer, size + 1
