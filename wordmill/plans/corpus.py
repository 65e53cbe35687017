"""Reports over the document corpus (``documents``) and chat turns
(``conversations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.estimates import distinct_estimate, distinct_sketch, proportion
from wordmill.functions.tokens import WORD_PATTERN, casefold_words, tokens
from wordmill.operators import phrases as P
from wordmill.operators import words as W
from wordmill.operators.sampling import sample_rows
from wordmill.operators.variants import one_edit_pairs
from wordmill.session import fresh_folder
from wordmill.sources.tables import read_table
from wordmill.sources.text import read_text_lines, write_text

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

# Wording of licences, to find out where text is reused, and a very common pair of words.
SEARCHED_PHRASES = ("all rights reserved", "licensed under", "of the")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of the corpus: ``(rank, word, n)``."""
    return W.top_k(W.word_count(_docs(spark, folder)), k)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: ``(doc_id, lang, source, n_chars, pos, word)``."""
    docs = _docs(spark, folder).select("doc_id", "lang", "source", "n_chars", "text")
    return W.tokenize(docs, "text")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)``: occurrences of each token, case and punctuation kept."""
    return W.word_count(_docs(spark, folder))


def word_count_letters(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over runs of letters, marks and digits (punctuation stripped)."""
    return W.word_count(_docs(spark, folder), pattern=WORD_PATTERN)


def word_count_casefold(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over lower-cased letter words."""
    return W.word_count(_docs(spark, folder), words=casefold_words(F.col("text")))


def word_count_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """``(lang, word, n)``; summing over ``lang`` gives ``word_count``."""
    return W.word_count(_docs(spark, folder), by=["lang"])


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, n)``; summing over ``source`` gives ``word_count``."""
    return W.word_count(_docs(spark, folder), by=["source"])


def top_words_per_lang(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(lang, rank, word, n)``: the ``k`` most frequent tokens per language."""
    return W.top_k(W.word_count(_docs(spark, folder), by=["lang"]), k, by=["lang"])


def word_doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, docs, n)``: documents containing each token, and occurrences."""
    return W.word_doc_frequency(_docs(spark, folder), "doc_id")


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(first, second, n)``: adjacent token pairs within documents."""
    return W.bigram_count(_docs(spark, folder))


def word_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """``(length, tokens, distinct_words)`` per token length in code points."""
    return W.word_length_profile(_docs(spark, folder))


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``(documents, lines, tokens, distinct_words)``.

    Per-document sizes are summed in one aggregation and the vocabulary is
    counted by a grouped count; the two one-row results are combined by a
    union and a sum, not a join.
    """
    docs = _docs(spark, folder)
    text = F.col("text")
    sizes = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(text.isNotNull(), F.size(F.split(text, "\n", -1)))).cast("long").alias("lines"),
        F.sum(F.size(tokens(text))).cast("long").alias("tokens"))
    vocabulary = W.word_count(docs).agg(F.count(F.lit(1)).alias("distinct_words"))
    parts = sizes.withColumn("distinct_words", F.lit(None).cast("long")).unionByName(
        vocabulary.select(*[F.lit(None).cast("long").alias(c) for c in ("documents", "lines", "tokens")],
                          "distinct_words"))
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                       for c in ("documents", "lines", "tokens", "distinct_words")])


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(lang, tokens, distinct_estimate)`` from a HyperLogLog sketch.

    Each task builds a fixed-size sketch per language and only sketches are
    shuffled, so a language holding most of the corpus costs one sketch per
    task.  With 2**14 buckets the relative standard error is about 0.8%, so
    a 5% error is some six standard errors away.
    """
    exploded = _docs(spark, folder).select("lang", F.explode(tokens(F.col("text"))).alias("word"))
    return exploded.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tokens"),
        distinct_estimate(distinct_sketch(F.col("word"))).alias("distinct_estimate"))


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    return sample_rows(_docs(spark, folder), "doc_id", SAMPLE_FRACTION, SAMPLE_SEED)


def sampled_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n_sample, n_estimate)`` from a 10% document sample."""
    counts = W.word_count(sampled_documents(spark, folder))
    return counts.select("word", F.col("n").alias("n_sample"),
                         (F.col("n") / F.lit(SAMPLE_FRACTION)).alias("n_estimate"))


def word_share_estimate(spark: SparkSession, folder: str, word: str = "the") -> DataFrame:
    """``(word, n, hits, estimate, std_error)``: share of documents that contain
    ``word`` as a token, from the 10% sample."""
    sample = sampled_documents(spark, folder)
    counts = sample.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.array_contains(tokens(F.col("text")), word), F.lit(1))).alias("hits"))
    estimate, std_error = proportion(F.col("hits"), F.col("n"))
    return counts.select(F.lit(word).alias("word"), "n", "hits", estimate, std_error)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's text as text files and read them back: ``(line)``.

    The files go to a fresh folder below ``spark.checkpoint.dir``.  The reader
    splits on LF only, so each text comes back as its LF-separated pieces
    (one text "a\\n" is written as "a\\n\\n" and reads back as "a", "").
    """
    out = fresh_folder(spark, "document-lines")
    write_text(_docs(spark, folder), "text", out)
    return read_text_lines(spark, out, line_sep="\n")


def conversation_word_count_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """``(role, word, n)`` over every conversation turn."""
    return W.word_count(read_table(spark, folder, "conversations"), by=["role"])


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each document from the others, by TF-IDF."""
    return W.keywords(read_table(spark, folder, "documents"), "doc_id")


def phrase_search(spark: SparkSession, folder: str, phrases: tuple[str, ...] = SEARCHED_PHRASES) -> DataFrame:
    """Index all words with their positions, and look up where ``phrases`` stand:
    ``(phrase, doc_id, pos)``."""
    index = fresh_folder(spark, "word-index")
    P.write_word_index(_docs(spark, folder), index)
    return P.find_phrases(spark, index, phrases)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Stock phrases: ``(phrase, words, docs, n, is_longest)`` for word sequences of any
    length that 2% of the documents share."""
    return P.frequent_phrases(_docs(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Likely typing errors: all pairs of words one edit apart, with their counts."""
    return one_edit_pairs(word_count_casefold(spark, folder))


LENGTH_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(lang, q, documents, length_estimate)``: how many words documents have, as
    percentiles whose rank is off by at most 0.1% of a language's documents.

    Each task sums lengths up in a quantile summary per language, and only summaries move.
    """
    length = F.size(tokens(F.col("text")))
    summed = _docs(spark, folder).where("text is not null").groupBy("lang").agg(
        F.count("*").alias("documents"), F.percentile_approx(length, list(LENGTH_QUANTILES), 1000).alias("lengths"))
    qs = F.array(*map(F.lit, LENGTH_QUANTILES))
    return summed.select("lang", "documents", F.inline(F.arrays_zip(qs.alias("q"), F.col("lengths").cast("array<bigint>").alias(
        "length_estimate")))).select("lang", "q", "documents", "length_estimate")
