"""Choosing one row per key.

``first_rows`` keeps the row that sorts first within each key.  It is a
``row_number() = 1`` filter, which Spark plans with a partial group limit
before the shuffle: each task forwards one row per key it holds, so repeated
keys are collapsed map-side and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first by ``order``.

    ``order`` must break every tie that matters; rows tied on all of it are
    interchangeable.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_first", F.row_number().over(window))
    return ranked.where(F.col("_first") == 1).drop("_first")


def first_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """``(*keys, *order, ...)``: per key the row that is smallest by the columns
    ``order``, nulls last in each.

    Because ``min`` is an ordinary aggregate, further aggregates (``extra``, e.g. a
    count of copies) come out of the same shuffle.  Partial aggregation combines
    exact repeats before the shuffle.
    """
    fields = [field for c in order for field in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"), *extra)
    extra_names = [c for c in agg.columns if c not in set(keys) | {"_first"}]
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order], *extra_names)
