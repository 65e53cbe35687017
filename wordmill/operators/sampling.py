"""Reproducible samples built on keyed uniform draws.

Because a draw depends only on (seed, name, key), a sample is the same on
any partitioning, rows sharing a key are kept or dropped together, and a
smaller fraction always gives a subset of a larger one.  A Bernoulli sample
is a plain filter, so it adds no shuffle; it cannot be pushed into the
Parquet scan, which still reads every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform

SAMPLE_DRAW = "sample"


def _key(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def with_uniform(df: DataFrame, key: str | Column, name: str = "u", seed: int = 42) -> DataFrame:
    """Add column ``name``: the draw of that name for each row's key."""
    return df.withColumn(name, uniform(_key(key), name, seed))


def check_fraction(fraction: float) -> float:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    return float(fraction)


def sample_rows(df: DataFrame, key: str | Column, fraction: float, seed: int = 42,
                name: str = SAMPLE_DRAW) -> DataFrame:
    """Bernoulli sample: keep rows whose draw is below ``fraction``.

    Null keys have no draw and are dropped.  The sample size is approximate.
    """
    fraction = check_fraction(fraction)
    return df.where(uniform(_key(key), name, seed) < F.lit(fraction))


def fixed_size_sample(df: DataFrame, key: str, k: int, seed: int = 42,
                      name: str = SAMPLE_DRAW, draw_col: str = "u") -> DataFrame:
    """The ``k`` rows with the smallest draws (ties by smaller key), plus the draw.

    Planned as a take-ordered: each task keeps its own ``k`` smallest rows and
    only those reach the final merge, so no full sort or shuffle happens.  The
    result agrees with ``sample_rows`` at any fraction above its largest draw.
    """
    keyed = with_uniform(df.where(F.col(key).isNotNull()), key, name, seed)
    keyed = keyed.withColumnRenamed(name, draw_col) if name != draw_col else keyed
    return keyed.orderBy(F.col(draw_col).asc(), F.col(key).asc()).limit(k)
