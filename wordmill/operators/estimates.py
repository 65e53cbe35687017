"""Estimates of a share of rows, overall, per group and stratified.

Each estimator is one aggregation: counts are combined per partition first,
so only one small row per group and partition is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.draws import DRAW_SCALE, uniform
from wordmill.functions.estimates import proportion
from wordmill.functions.md5_draws import draw_numbers
from wordmill.operators.sampling import SAMPLE_DRAW, check_fraction


def _count_if(predicate: Column) -> Column:
    # A null predicate is not a hit.
    return F.count(F.when(predicate, F.lit(1)))


def estimate_fraction(df: DataFrame, predicate: Column, scale: float = 1.0,
                      by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, hits, estimate, std_error)`` for the share of rows where
    ``predicate`` holds, times ``scale``.

    A null predicate counts towards ``n`` but is not a hit; no rows give
    ``(0, 0, NULL, NULL)`` when ungrouped.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _count_if(predicate).alias("hits"))
    estimate, std_error = proportion(F.col("hits"), F.col("n"), scale)
    return counts.select(*by, "n", "hits", estimate, std_error)


def stratified_estimate(df: DataFrame, stratum: str, predicate: Column, sampled: Column) -> DataFrame:
    """Stratified estimate of the number and share of rows where ``predicate``
    holds, from the rows flagged by ``sampled``.

    One pass counts, per stratum, the population ``N_h`` (``size_h``), the sample size
    ``n_h`` and the sampled hits; a second aggregation over the (few) strata
    combines ``sum N_h p_h`` and ``sqrt(sum N_h^2 p_h (1 - p_h) / n_h)``.
    Strata without sampled rows add nothing to the estimate but count in the
    population.
    """
    strata = df.groupBy(stratum).agg(
        F.count(F.lit(1)).alias("size_h"),
        _count_if(sampled).alias("n_h"),
        _count_if(sampled & predicate).alias("hits_h"))
    p_h = F.try_divide(F.col("hits_h").cast("double"), F.col("n_h").cast("double"))
    term = F.when(F.col("n_h") > 0, F.col("size_h") * p_h)
    var = F.when(F.col("n_h") > 0,
                 F.col("size_h").cast("double") ** 2 * p_h * (F.lit(1.0) - p_h) / F.col("n_h"))
    totals = strata.agg(
        F.sum("size_h").alias("population"),
        F.sum("n_h").alias("n"),
        _count_if(F.col("n_h") > 0).alias("strata"),
        F.sum(term).alias("total_estimate"),
        F.sqrt(F.sum(var)).alias("total_std_error"))
    population = F.col("population").cast("double")
    return totals.select(
        F.coalesce(F.col("population"), F.lit(0)).cast("long").alias("population"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("strata").cast("long").alias("strata"),
        "total_estimate", "total_std_error",
        F.try_divide(F.col("total_estimate"), population).alias("share_estimate"),
        F.try_divide(F.col("total_std_error"), population).alias("share_std_error"))


def estimates_by_fraction(df: DataFrame, key: str | Column, predicate: Column,
                          fractions: Sequence[float], seed: int = 42,
                          name: str = SAMPLE_DRAW) -> DataFrame:
    """``(fraction, n, hits, estimate, std_error)`` for nested samples.

    The draw is computed once per row and every fraction is counted in the
    same aggregation, so the table is scanned once whatever the number of
    fractions.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    fractions = [check_fraction(f) for f in fractions]
    u = uniform(key_col, name, seed)
    drawn = df.select(u.alias("_u"), predicate.alias("_hit"))
    aggs = []
    for i, fraction in enumerate(fractions):
        kept = F.col("_u") < F.lit(fraction)
        aggs += [_count_if(kept).alias(f"n{i}"), _count_if(kept & F.col("_hit")).alias(f"h{i}")]
    wide = drawn.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("fraction"), F.col(f"n{i}").alias("n"),
                              F.col(f"h{i}").alias("hits"))
                     for i, f in enumerate(fractions)])
    long = wide.select(F.inline(rows))
    estimate, std_error = proportion(F.col("hits"), F.col("n"))
    return long.select(F.col("fraction").cast("double"), "n", "hits", estimate, std_error)


# A draw of at least the m-th of these, in steps of 1 / DRAW_SCALE, gives a Poisson(1) number above m.
POISSON_STEPS = [math.ceil(sum(1 / math.factorial(i) for i in range(m + 1)) / math.e * DRAW_SCALE) for m in range(12)]


def poisson_weights(prefix: str, keys: Sequence[np.ndarray]) -> np.ndarray:
    """A Poisson(1) number for each row of the tables of bytes ``keys``, one table after the other."""
    draws = np.concatenate([draw_numbers(prefix.encode(), key) for key in keys])
    weights = np.zeros(len(draws), np.uint8)
    for step in POISSON_STEPS:
        weights += (draws >= np.uint32(step)).view(np.uint8)
    return weights


def replicate_sums(rows: pa.RecordBatch, replicates: int, seed: int) -> pa.RecordBatch:
    """``by, sums`` for rows of ``by, cluster, lines, hits``: the weighted lines and hits of each replicate.

    Replicate 0 is the table itself.
    """
    groups = rows.column(0).dictionary_encode(null_encoding="encode")
    order = np.argsort(groups.indices.to_numpy(), kind="stable")
    rows, codes = rows.take(pa.array(order)), groups.indices.to_numpy()[order]
    texts = [None if key is None else key.encode() for key in rows.column(1).to_pylist()]
    lengths = np.array([-1 if text is None else len(text) for text in texts])
    # Keys of one length make a table of bytes. A cluster without a key has no draw and no weight.
    same = [(length, np.flatnonzero(lengths == length)) for length in np.unique(lengths[lengths >= 0])]
    drawn = np.concatenate([np.empty(0, np.int64), *(at for _, at in same)]).astype(np.int64)
    keys = [np.frombuffer(b"".join(texts[i] for i in at), np.uint8).reshape(len(at), length) for length, at in same]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    values = np.stack([rows.column(i).to_numpy() for i in (2, 3)])
    sums = np.empty((len(starts), replicates + 1, 2), np.int64)
    weights = np.ones(len(codes), np.uint8)
    for replicate in range(replicates + 1):
        if replicate:
            weights = np.zeros(len(codes), np.uint8)
            if keys:
                weights[drawn] = poisson_weights(f"{seed}:boot{replicate}:", keys)
        sums[:, replicate] = np.add.reduceat(values * weights, starts, axis=1).T
    lists = [pa.ListArray.from_arrays(np.arange(0, len(starts) * (replicates + 1) + 1, replicates + 1, dtype=np.int32), sums[:, :, i].ravel())
             for i in (0, 1)]
    return pa.RecordBatch.from_arrays([groups.dictionary.take(pa.array(codes[starts])), *lists], ["by", "lines", "hits"])


def bootstrap_share(rows: DataFrame, by: str, cluster: str, hit: Column, replicates: int = 200, tail: int = 5, seed: int = 42) -> DataFrame:
    """``by, lines, hits, share, low, high``: the share of rows that are a ``hit``, with an interval.

    Each replicate gives every ``cluster`` a Poisson weight that depends on its key only, so
    rows of one cluster stay together wherever they are.  ``low`` and ``high`` are the
    ``tail``-th smallest and greatest of the replicates' shares, null if a replicate has no
    weight at all.  Rows are counted per cluster first.  Those of a group are then brought next
    to each other, a large group over several tasks, and all replicates are summed where they are.
    """
    counts = rows.groupBy(by, cluster).agg(F.count("*").alias("lines"), F.count_if(hit).alias("hits"))
    # An explicit number keeps small tables, which take as much time per row, from ending up in a few tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = counts.repartitionByRange(tasks, by, cluster).sortWithinPartitions(by)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield replicate_sums(batch, replicates, seed)

    kind = rows.select(F.col(by).alias("by")).schema["by"].dataType.simpleString()
    parts = near.select(by, F.col(cluster).cast("string"), "lines", "hits").mapInArrow(summed, f"by {kind}, lines array<bigint>, hits array<bigint>")
    sums = (parts.select(F.col("by").alias(by), F.posexplode(F.arrays_zip("lines", "hits")).alias("replicate", "sums"))
            .groupBy(by, "replicate").agg(F.sum("sums.lines").alias("lines"), F.sum("sums.hits").alias("hits")).where("lines > 0")
            .withColumn("share", F.col("hits") / F.col("lines")))

    def own(column: str) -> Column:
        return F.max(F.when(F.col("replicate") == 0, F.col(column))).alias(column)

    shares = F.sort_array(F.collect_list(F.when(F.col("replicate") > 0, F.col("share"))))
    complete = F.size("shares") == replicates
    return sums.groupBy(by).agg(own("lines"), own("hits"), own("share"), shares.alias("shares")).select(
        by, "lines", "hits", "share", F.when(complete, F.get("shares", F.lit(tail - 1))).alias("low"),
        F.when(complete, F.get("shares", F.lit(replicates - tail))).alias("high"))
