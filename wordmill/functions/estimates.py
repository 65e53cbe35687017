"""Proportion estimates with their standard error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def proportion(hits: Column, n: Column, scale: float = 1.0) -> tuple[Column, Column]:
    """``(estimate, std_error)`` of ``scale * hits / n``.

    ``std_error = |scale| * sqrt(p (1 - p) / n)`` assumes independent rows and
    has no finite-population correction.  Both are null when ``n`` is 0.
    """
    n_double = n.cast("double")
    p = F.try_divide(hits.cast("double"), n_double)
    estimate = F.try_divide(hits.cast("double") * F.lit(float(scale)), n_double)
    std_error = F.lit(abs(float(scale))) * F.sqrt(F.try_divide(p * (F.lit(1.0) - p), n_double))
    return estimate.alias("estimate"), std_error.alias("std_error")


# HyperLogLog sketch size: 2**14 buckets, relative standard error about 0.8%.
SKETCH_LG_K = 14


def distinct_sketch(values: Column) -> Column:
    """Aggregate: a mergeable HyperLogLog sketch (binary) of the values."""
    return F.hll_sketch_agg(values, SKETCH_LG_K)


def distinct_estimate(sketch: Column) -> Column:
    """Estimated number of distinct values in a sketch, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")
