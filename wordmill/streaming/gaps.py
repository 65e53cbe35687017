"""Missing offsets of the line feed, kept current for every arrival day.

Each epoch takes the ranges that had arrived by the day before its first one, adds its own
and writes the days from there on anew.  Earlier days and earlier rows aren't read again.
A file that comes late changes the days since its rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators import gaps as GP
from wordmill.streaming.jobs import AVAILABLE_NOW, start_query
from wordmill.streaming.sinks import read_epochs, write_epoch

RANGES = "day DATE, source STRING, first BIGINT, last BIGINT"
GAPS = "day DATE, source STRING, first_missing BIGINT, last_missing BIGINT, missing BIGINT"


def latest_epochs(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """``(day, epoch)``: the epoch that wrote each day last; one row per calendar day."""
    log = read_epochs(spark, f"{out}/days", "day DATE")
    return (log if before is None else log.where(F.col("epoch") < before)).groupBy("day").agg(F.max("epoch").alias("epoch"))


def start_gaps(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Write the gaps of each arrival day to ``out/gaps``."""
    def write(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        new = spark.read.parquet(write_epoch(GP.arrived_ranges(rows), f"{out}/arrived", epoch))
        own = {r["day"] for r in new.select("day").distinct().collect()}
        known = {r["day"]: r["epoch"] for r in latest_epochs(spark, out, epoch).collect()} if epoch else {}
        days = sorted(own | {d for d in known if own and d > min(own)})
        ranges = GP.shown_on(new, F.array(*map(F.lit, days)).cast("array<date>"))
        bases = [(day, base, known[base]) for day in days for base in [max((d for d in known if d <= day), default=None)] if base]
        if bases:
            wanted = spark.createDataFrame(bases, "shown DATE, day DATE, epoch BIGINT")
            held = read_epochs(spark, f"{out}/ranges", RANGES).where(
                F.col("epoch").isin({b[2] for b in bases}) & F.col("day").isin({b[1] for b in bases}))
            ranges = ranges.unionByName(held.join(F.broadcast(wanted), ["day", "epoch"]).select(
                F.col("shown").alias("day"), "source", "first", "last"))
        merged = spark.read.parquet(write_epoch(GP.merge_ranges(ranges), f"{out}/ranges", epoch))
        write_epoch(GP.missing_ranges(merged), f"{out}/gaps", epoch)
        write_epoch(spark.createDataFrame([(day,) for day in days], "day DATE"), f"{out}/days", epoch)

    return start_query(feed, checkpoint, "append", trigger, foreach=write)


def read_gaps(spark: SparkSession, out: str) -> DataFrame:
    """``(day, source, first_missing, last_missing, missing)`` as of the end of each day."""
    gaps = read_epochs(spark, f"{out}/gaps", GAPS)
    return gaps.join(F.broadcast(latest_epochs(spark, out)), ["day", "epoch"]).drop("epoch")
