"""Words that are one edit apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.sources.tables import written


def one_edit_pairs(counts: DataFrame) -> DataFrame:
    """``word, variant, n, variant_n`` for all pairs of words in ``counts`` (``word, n``,
    each word once) that one inserted, deleted or replaced code point turns into each other.

    ``word`` is the commoner one, or the first in binary order.  Words are looked up by
    what is left of them without one character: equal rests at one place mean a
    replacement, and a rest that is a word itself means a deletion.  So only words that
    are likely variants meet.
    """
    counts = written(counts.select("word", "n"), "vocabulary")
    at = F.expr("explode(sequence(1, length(word)))")
    rest = F.expr("concat(substring(word, 1, at - 1), substring(word, at + 1))")
    # Dropping any of several equal neighbours leaves the same rest: the first stands for all.
    first = F.expr("at = 1 or substring(word, at, 1) != substring(word, at - 1, 1)")
    cut = counts.select("word", "n", at.alias("at")).select("word", "n", "at", F.xxhash64(rest).alias("rest"), first.alias("first"))
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    # The planner takes the rests for as small as the vocabulary, of which they are many times
    # the size, so both sides are sorted: neither may be gathered and sent to every task.
    shorter = cut.where("first").join(other.withColumn("rest", F.xxhash64("other")).hint("merge"), "rest")
    replaced = (cut.join(cut.select("at", "rest", F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge"), ["at", "rest"])
                .where("word < other"))
    columns = ["word", "n", "other", "other_n"]
    # Rests are compared by hash, so each pair is checked.
    pairs = shorter.select(*columns).unionByName(replaced.select(*columns)).where(F.levenshtein("word", "other", 1) == 1)
    ahead = F.expr("n > other_n or n = other_n and word < other")
    return pairs.select(*(F.when(ahead, F.col(a)).otherwise(F.col(b)).alias(name) for name, a, b in (
        ("word", "word", "other"), ("variant", "other", "word"), ("n", "n", "other_n"), ("variant_n", "other_n", "n"))))
