"""Which offsets of a numbered feed are still missing, day by day.

The offsets of a source that have arrived are held as ranges, so a long stretch without
losses is one row.  A range never crosses the edge of a block of ``2 ** BLOCK_BITS``
offsets.  Ranges are therefore merged block by block, and no task sorts a whole source,
however much of the feed it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.feed import utc_day

BLOCK_BITS = 20


def block(bits: int = BLOCK_BITS) -> Column:
    return F.shiftright("first", bits).alias("block")


def arrived_ranges(feed: DataFrame) -> DataFrame:
    """``(day, source, first, last)``: ranges of offsets that arrived on the same day.

    Rows without a source, an offset or an arrival time are left out.
    """
    offsets = feed.select(utc_day(F.col("arrival_time")).alias("day"), "source", F.col("seq").alias("first")).dropna().distinct()
    order = Window.partitionBy("day", "source", "block").orderBy("first")
    # Within a range, offsets rise as fast as row numbers.
    numbered = offsets.withColumn("block", block()).withColumn("range", F.col("first") - F.row_number().over(order))
    return (numbered.groupBy("day", "source", "block", "range").agg(F.min("first").alias("first"), F.max("first").alias("last"))
            .select("day", "source", "first", "last"))


def shown_on(ranges: DataFrame, days: Column) -> DataFrame:
    """Each range once for every day of the array ``days`` from its own day on."""
    later = F.filter("days", lambda d: d >= F.col("day"))
    return ranges.withColumn("days", days).select(F.explode(later).alias("day"), "source", "first", "last")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets per day and source in as few ranges as blocks allow."""
    order = Window.partitionBy("day", "source", "block").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("block", block()).withColumn("starts", F.coalesce((F.col("first") - reach > 1).cast("int"), F.lit(1)))
    numbered = starts.withColumn("range", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("day", "source", "block", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("day", "source", "first", "last"))


def missing_ranges(merged: DataFrame) -> DataFrame:
    """``(day, source, first_missing, last_missing, missing)``: what lies between merged ranges.

    Neighbours are looked for within blocks, then between the blocks of a larger block,
    then between all of those, so that each step sorts few rows per group.
    """
    found = []
    for group in (block(), block(2 * BLOCK_BITS), F.lit(0)):
        inside = merged.withColumn("block", group)
        after = F.lead("first").over(Window.partitionBy("day", "source", "block").orderBy("first"))
        found.append(inside.select("day", "source", (F.col("last") + 1).alias("first_missing"), (after - 1).alias("last_missing")))
        merged = inside.groupBy("day", "source", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    gaps = found[0].unionByName(found[1]).unionByName(found[2]).where("last_missing >= first_missing")
    return gaps.withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)
