"""Samples drawn by size, from which totals of any group can be estimated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform


def numbered_copies(frame: DataFrame, key: Sequence[str], name: str = "copy") -> DataFrame:
    """Number the rows that share ``key`` from 0, in order of their other columns.

    Rows are numbered within the first of those columns; how many rows come before is
    counted on totals, so that a key with very many rows isn't sorted in one task.
    """
    first, *rest = [c for c in frame.columns if c not in key]
    order = [F.col(c).asc_nulls_last() for c in rest]
    totals = frame.groupBy(*key, first).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*key).orderBy(F.col(first).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*(F.col(c).alias(f"_{c}") for c in (*key, first)), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, first)]
    own = F.row_number().over(Window.partitionBy(*key, first).orderBy(*order)) - 1
    numbers = frame.withColumn("_own", own).join(offsets, same)
    return numbers.select(*frame.columns, (F.col("_own") + F.col("_before")).alias(name))


def priority_sample(frame: DataFrame, weight: str, key: Sequence[str], k: int = 1000, name: str = "weighted", seed: int = 42) -> DataFrame:
    """The ``k`` rows with the greatest ``weight / (1 - draw)``, with ``copy``,
    ``price_estimate`` and ``variance``.

    For any group of rows, the sum of ``price_estimate`` over those in the sample
    estimates its total weight, and the root of the summed ``variance`` is the standard
    error.  Rows without a positive, finite weight are left out.  Draws depend on ``key`` and
    ``copy`` only, so two samples can be merged: of their rows, the ``k`` greatest stay.
    """
    usable = (F.col(weight) > 0) & (F.col(weight) < float("inf"))
    rows = numbered_copies(frame.where(usable), key)
    text = F.concat_ws(":", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*key, "copy")))
    ranked = rows.withColumn("_priority", F.col(weight) / (1 - uniform(text, name, seed)))
    ties = [F.col("_priority").desc(), *(F.col(c).asc_nulls_last() for c in (*key, "copy"))]
    top = ranked.orderBy(*ties).limit(k + 1).withColumn("_rank", F.row_number().over(Window.orderBy(*ties)))
    left_out: Column = F.max(F.when(F.col("_rank") > k, F.col("_priority"))).over(Window.partitionBy())
    threshold = F.coalesce(F.col("_threshold"), F.lit(0.0))
    return top.withColumn("_threshold", left_out).where(F.col("_rank") <= k).select(
        *frame.columns, "copy", F.greatest(F.col(weight), threshold).alias("price_estimate"),
        (threshold * F.greatest(threshold - F.col(weight), F.lit(0.0))).alias("variance"))
