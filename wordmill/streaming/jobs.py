"""Streaming jobs over the line feed.

Each ``start_*`` function wires a query from a feed stream to its sink and
returns the started ``StreamingQuery``; ``read_*`` functions return the
job's current result table.  ``run_until_caught_up`` processes everything
available and stops, which is how a scheduled job or a backfill runs; pass
``trigger=None`` to keep a query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.estimates import distinct_estimate, distinct_sketch
from wordmill.functions.tokens import tokens
from wordmill.operators import feed as FD
from wordmill.operators import words as W
from wordmill.operators.dedup import first_struct
from wordmill.plans.feed import daily_snapshots, quarantined, sampled_feed, source_health, words_by_arrival_day
from wordmill.streaming.sinks import read_epochs, summaries, write_epoch

AVAILABLE_NOW = {"availableNow": True}


def start_query(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, foreach=None,
           path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format("parquet").start(path)


def run_until_caught_up(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Block until available-now queries have processed all input."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


# ---- the message ledger ---------------------------------------------------------

DEDUP_SCHEMA = ("source STRING, seq BIGINT, batch_id BIGINT, event_time TIMESTAMP, "
                "arrival_time TIMESTAMP, line STRING, copies BIGINT")


def messages_so_far(log: DataFrame) -> DataFrame:
    """One row per message from what several epochs hold of it."""
    return first_struct(log, FD.MESSAGE_KEY, FD.MESSAGE_ORDER, extra=[F.sum("copies").alias("copies")])


def changes(touched: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages to count from now on, and those counted so far that they replace.

    ``touched`` has the messages of an epoch and ``log`` those of earlier epochs.  A copy
    that doesn't come before the one already counted changes nothing.
    """
    def ordered(new: bool) -> Column:
        fields = [field for c in FD.MESSAGE_ORDER for field in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
        return F.min(F.when(F.col("_new") == new, F.struct(*fields)))

    again = log.join(touched.select(*FD.MESSAGE_KEY), FD.MESSAGE_KEY, "left_semi")
    both = touched.select(*FD.FEED_COLUMNS, F.lit(True).alias("_new")).unionByName(
        again.select(*FD.FEED_COLUMNS, F.lit(False).alias("_new")))
    pairs = both.groupBy(*FD.MESSAGE_KEY).agg(ordered(True).alias("now"), ordered(False).alias("before")).where(
        "before IS NULL OR now < before")
    now, before = (rows.select(*FD.MESSAGE_KEY, *(F.col(f"{name}.{c}").alias(c) for c in FD.MESSAGE_ORDER)).select(*FD.FEED_COLUMNS)
                   for name, rows in (("now", pairs), ("before", pairs.where("before IS NOT NULL"))))
    return now, before


def start_message_ledger(feed: DataFrame, out: str, checkpoint: str,
                         counted: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                         trigger: dict | None = AVAILABLE_NOW,
                         after: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Keep the message table (first copy plus ``copies``) current.

    Every epoch writes its messages, with the first copy and the number of copies that
    it brought, to ``out/messages``; ``messages_so_far`` puts the epochs together.  Each
    ``counted`` function turns messages into rows with a count ``n``, written to
    ``out/<name>``: those of new messages, and where a late copy comes before the
    one counted so far, the new rows and the old ones with ``-n``.  Each output is written
    once per epoch; a replay keeps a completed write.  ``after`` is called with each
    epoch once its outputs are written.
    """
    # Unlike the session of a micro-batch, this one adapts its plans to the data.
    spark = feed.sparkSession

    def write(rows: DataFrame, epoch_id: int) -> None:
        touched = spark.read.schema(DEDUP_SCHEMA).parquet(write_epoch(FD.messages(rows), f"{out}/messages", epoch_id))
        for name, count in (counted or {}).items():
            if epoch_id:
                log = read_epochs(spark, f"{out}/messages", DEDUP_SCHEMA).where(F.col("epoch") < epoch_id)
                added, dropped = changes(touched, log)
                result = count(added).unionByName(count(dropped).withColumn("n", -F.col("n")))
            else:
                result = count(touched)
            write_epoch(result, f"{out}/{name}", epoch_id)
        if after is not None:
            after(spark, epoch_id)

    return start_query(feed, checkpoint, "append", trigger, foreach=write)


def start_dedup(feed: DataFrame, out: str, checkpoint: str,
                trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """One row per message and epoch that brought copies of it."""
    return start_message_ledger(feed, out, checkpoint, trigger=trigger)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return messages_so_far(read_epochs(spark, f"{out}/messages", DEDUP_SCHEMA)).select(*FD.FEED_COLUMNS, "copies")


# ---- running counts ------------------------------------------------------------

def start_word_count(feed: DataFrame, out: str, checkpoint: str, by: tuple[str, ...] = (),
                     trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Running ``(*by, word, n)`` over messages, each counted once: every
    epoch adds the counts of its new messages."""
    def counts(new: DataFrame) -> DataFrame:
        return W.word_count(new, "line", by=list(by))
    return start_message_ledger(feed, out, checkpoint, counted={"counts": counts}, trigger=trigger)


def read_word_count(spark: SparkSession, out: str, by: tuple[str, ...] = ()) -> DataFrame:
    schema = ", ".join([f"{c} STRING" for c in by] + ["word STRING", "n BIGINT"])
    parts = read_epochs(spark, f"{out}/counts", schema)
    return parts.groupBy(*by, "word").agg(F.sum("n").cast("long").alias("n")).where("n > 0")


def start_daily_snapshots(feed: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two queries on one feed: what each arrival day adds to the word counts, and
    the days on which anything arrived."""
    def days(rows: DataFrame) -> DataFrame:
        return rows.select(FD.utc_day(F.col("arrival_time")).alias("day")).distinct()
    return [start_message_ledger(feed, f"{out}/ledger", f"{checkpoint}/ledger", {"counts": words_by_arrival_day}, trigger),
            start_query(feed, f"{checkpoint}/days", "append", trigger, foreach=summaries(days, f"{out}/days"))]


def write_daily_snapshots(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Write ``(day, word, n)`` as of each day to the new folder ``table``, one part
    per day, and return it."""
    added = read_epochs(spark, f"{out}/ledger/counts", "day DATE, word STRING, n BIGINT").groupBy("day", "word").agg(F.sum("n").alias("n"))
    snapshots = daily_snapshots(added, read_epochs(spark, f"{out}/days", "day DATE"))
    snapshots.write.partitionBy("day").parquet(table)
    return spark.read.schema(snapshots.schema).parquet(table).select("day", "word", "n")


def start_source_health(feed: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the message table current; per-source health is read from it."""
    return start_message_ledger(feed, out, checkpoint, trigger=trigger)


def read_source_health(spark: SparkSession, out: str) -> DataFrame:
    """Per-source rows, messages, repeats, blank/null lines, tokens, lateness."""
    return source_health(read_dedup(spark, out))


def start_distinct_words(feed: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Per-source HyperLogLog sketch of the vocabulary: every epoch adds one
    fixed-size sketch per source, and readers merge them."""
    def sketches(rows: DataFrame) -> DataFrame:
        exploded = rows.select("source", F.explode(tokens(F.col("line"))).alias("word"))
        return exploded.groupBy("source").agg(distinct_sketch(F.col("word")).alias("sketch"))
    return start_query(feed, checkpoint, "append", trigger, foreach=summaries(sketches, out))


def read_distinct_words(spark: SparkSession, out: str) -> DataFrame:
    table = read_epochs(spark, out, "source STRING, sketch BINARY")
    return table.groupBy("source").agg(distinct_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"))


# ---- row-level outputs -------------------------------------------------------------

def start_sample(feed: DataFrame, out: str, checkpoint: str, fraction: float = 0.1,
                 trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Append the rows of sampled messages to a Parquet table (exactly once
    through the file sink's log)."""
    return start_query(sampled_feed(feed, fraction), checkpoint, "append", trigger, path=out)


def start_quarantine(feed: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Write clean rows to ``out/clean`` and quarantined rows, with their
    reason, to ``out/quarantine``, per epoch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_epoch(batch.where(FD.quarantine_reason().isNull()), f"{out}/clean", epoch_id)
            write_epoch(quarantined(batch), f"{out}/quarantine", epoch_id)
        finally:
            batch.unpersist()
    return start_query(feed, checkpoint, "append", trigger, foreach=write)


QUARANTINE_SCHEMA = "source STRING, seq BIGINT, batch_id BIGINT, arrival_time TIMESTAMP, reason STRING"


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("epoch")


# ---- vocabulary growth -----------------------------------------------------------

def start_vocabulary(feed: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two queries on one feed: rows per batch, and each word's first batch.

    Every epoch adds its own words to the set of those seen so far, with the batch
    each was first seen in.
    """
    def rows(feed: DataFrame) -> DataFrame:
        return feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))

    def first_seen(feed: DataFrame) -> DataFrame:
        return (feed.select("batch_id", F.explode(tokens(F.col("line"))).alias("word"))
                .groupBy("word").agg(F.min("batch_id").alias("first_batch")))
    return [start_query(feed, f"{checkpoint}/{name}", "append", trigger, foreach=summaries(of, f"{out}/{name}"))
            for name, of in (("rows", rows), ("words", first_seen))]


def read_vocabulary(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, f"{out}/rows", "batch_id BIGINT, rows BIGINT").groupBy("batch_id").agg(F.sum("rows").alias("rows"))
    words = read_epochs(spark, f"{out}/words", "word STRING, first_batch BIGINT").groupBy("word").agg(F.min("first_batch").alias("first_batch"))
    new_words = words.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("new_words"))
    per_batch = rows.join(new_words, "batch_id", "left").select(
        "batch_id", "rows", F.coalesce(F.col("new_words"), F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("vocabulary", F.sum("new_words").over(running).cast("long"))
