"""Event-time windows over the line feed, each emitted once.

Messages are counted per arrival batch and window as they come in.  A window is emitted
when the watermark, one hour behind the latest event, has passed its end: from then on
every message for it would be dropped, so its counts are final.  What has been emitted is
never written again, also after a restart.

The watermark of a batch depends on all rows of earlier batches.  Files may bring the
batches of one arrival day in any order, so the rows of a day are taken to be complete
when a later day has begun.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.tokens import is_blank, tokens
from wordmill.operators import feed as FD
from wordmill.plans.feed import TEN_MINUTES
from wordmill.streaming.jobs import AVAILABLE_NOW, start_message_ledger, start_query
from wordmill.streaming.sinks import epoch_path, is_complete, read_epochs, summaries, write_epoch

DAY = 86_400_000_000

BATCHES = "batch_id BIGINT, max_event BIGINT, first_arrival BIGINT"


@dataclass(frozen=True)
class Windowed:
    """What is counted per window: the rows that a message adds, by ``keys``, and the
    columns of the result, from those rows and their number ``n``."""

    keys: dict[str, str]
    rows: Callable[[DataFrame], DataFrame]
    by: tuple[str, ...]
    results: Callable[[], dict[str, Column]]

    @property
    def schema(self) -> str:
        return ", ".join(["batch_id BIGINT, window_start TIMESTAMP", *(f"{k} {t}" for k, t in self.keys.items()), "n BIGINT"])

    def counts(self, messages: DataFrame) -> DataFrame:
        """``batch_id, window_start``, the keys and ``n`` of some messages."""
        event = F.unix_micros("event_time")
        start = F.timestamp_micros(event - F.pmod(event, F.lit(TEN_MINUTES)))
        rows = self.rows(messages.where("event_time is not null").withColumn("window_start", start))
        return rows.groupBy("batch_id", "window_start", *self.keys).agg(F.count("*").alias("n"))

    def total(self, counts: DataFrame) -> DataFrame:
        """The result for ``counts`` of rows that are in time."""
        end = F.timestamp_micros(F.unix_micros("window_start") + TEN_MINUTES).alias("window_end")
        # Where a late copy has taken the place of the one counted first, counts can cancel out.
        own = counts.groupBy("window_start", *self.keys).agg(F.sum("n").alias("n")).where("n > 0")
        results = self.results()
        return (own.groupBy("window_start", *self.by).agg(*(value.alias(name) for name, value in results.items()))
                .select("window_start", end, *self.by, *results))


WORDS = Windowed({"word": "STRING"}, lambda m: m.select("batch_id", "window_start", F.explode(tokens(F.col("line"))).alias("word")),
                 ("word",), lambda: {"n": F.sum("n")})
LINES = Windowed({"source": "STRING", "is_blank": "BOOLEAN"},
                 lambda m: m.select("batch_id", "window_start", "source", is_blank(F.col("line")).alias("is_blank")), ("source",),
                 lambda: {"messages": F.sum("n"), "blank": F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(0))})


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """The latest event and the first arrival of each arrival batch so far."""
    return read_epochs(spark, f"{out}/batches", BATCHES).groupBy("batch_id").agg(
        F.max("max_event").alias("max_event"), F.min("first_arrival").alias("first_arrival"))


def timestamp(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def emit_closed(spark: SparkSession, out: str, what: Windowed, epoch: int) -> None:
    """Emit the windows that the watermark has passed since the epoch before.

    The watermark is written first, so that a replay of the epoch emits the same windows.
    """
    marks = f"{out}/watermarks"
    before = spark.read.parquet(epoch_path(marks, epoch - 1)).first() if epoch else None
    closed, seen = (before["closed"], before["seen"]) if before else (0, 0)
    known = is_complete(spark, epoch_path(f"{out}/batches", 0))
    if not is_complete(spark, epoch_path(marks, epoch)):
        arrived = spark.read.parquet(epoch_path(f"{out}/ledger/messages", epoch)).agg(F.max(F.unix_micros("arrival_time"))).first()[0]
        seen, day = max(seen, arrived or 0), 0
        now = closed
        if known:
            batches = read_batches(spark, out)
            day = min(seen, batches.agg(F.max("first_arrival")).first()[0] or 0) // DAY * DAY
            latest = batches.where(F.col("first_arrival") < day).agg(F.max("max_event")).first()[0]
            now = max(closed, (latest or 0) - FD.WATERMARK_DELAY_MICROS)
        write_epoch(spark.createDataFrame([(now, seen, day)], "closed BIGINT, seen BIGINT, day BIGINT"), marks, epoch)
    mark = spark.read.parquet(epoch_path(marks, epoch)).first()
    if mark["closed"] > closed:
        batches = read_batches(spark, out)
        whole = FD.watermarks_from_maxima(batches.where(F.col("first_arrival") < mark["day"]).select("batch_id", "max_event"))
        # The bounds reach the Parquet scan, so counts of windows emitted long ago aren't read again.
        due = read_epochs(spark, f"{out}/ledger/counts", what.schema).where(
            (F.col("window_start") > timestamp(closed - TEN_MINUTES)) & (F.col("window_start") <= timestamp(mark["closed"] - TEN_MINUTES)))
        write_epoch(what.total(in_time(due.where(F.col("epoch") <= epoch).join(whole, "batch_id"))), f"{out}/closed", epoch)


def in_time(counts: DataFrame) -> DataFrame:
    end = F.unix_micros("window_start") + TEN_MINUTES
    return counts.where(F.col("watermark_micros").isNull() | (end > F.col("watermark_micros")))


def start_windows(feed: DataFrame, out: str, checkpoint: str, what: Windowed,
                  trigger: dict | None = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two queries on one feed: the latest event of each arrival batch, over all its rows,
    and the counts of new messages, followed by the windows that have closed."""
    def stats(rows: DataFrame) -> DataFrame:
        return rows.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("max_event"),
                                            F.min(F.unix_micros("arrival_time")).alias("first_arrival"))
    return [start_query(feed, f"{checkpoint}/batches", "append", trigger, foreach=summaries(stats, f"{out}/batches")),
            start_message_ledger(feed, f"{out}/ledger", f"{checkpoint}/ledger",
                                 {"counts": lambda m: what.counts(m).sortWithinPartitions("window_start")}, trigger,
                                 after=lambda spark, epoch: emit_closed(spark, out, what, epoch))]


def read_emitted(spark: SparkSession, out: str) -> DataFrame:
    """All windows emitted so far; none is there twice."""
    return spark.read.parquet(f"{out}/closed").drop("epoch")


def read_windows(spark: SparkSession, out: str, what: Windowed) -> DataFrame:
    """The emitted windows, and the counts so far of those still open."""
    batches = read_batches(spark, out)
    closed = read_epochs(spark, f"{out}/watermarks", "closed BIGINT, seen BIGINT, day BIGINT").agg(F.max("closed")).first()[0] or 0
    counts = read_epochs(spark, f"{out}/ledger/counts", what.schema).where(F.col("window_start") > timestamp(closed - TEN_MINUTES))
    watermarks = FD.watermarks_from_maxima(batches.select("batch_id", "max_event"))
    still_open = what.total(in_time(counts.join(watermarks, "batch_id", "left")))
    return read_emitted(spark, out).unionByName(still_open) if closed else still_open


def start_windowed_word_count(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Word counts per ten-minute window."""
    return start_windows(feed, out, checkpoint, WORDS, trigger)


def read_windowed_word_count(spark: SparkSession, out: str) -> DataFrame:
    return read_windows(spark, out, WORDS)


def start_windowed_line_counts(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Messages and blank messages per source and ten-minute window."""
    return start_windows(feed, out, checkpoint, LINES, trigger)


def read_windowed_line_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_windows(spark, out, LINES)
