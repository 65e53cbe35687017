"""The line feed: an at-least-once stream of text lines.

A feed row is ``(source, seq, batch_id, event_time, arrival_time, line)``;
``(source, seq)`` names one message, which may arrive several times (exact
repeats and later redeliveries).  A message is represented by its first
row: smallest ``arrival_time``, then ``batch_id``, then ``line`` in binary
order, then ``event_time``, with nulls last in each.

Event-time windows close one hour behind the latest event: for a row of
arrival batch ``b`` the watermark is the greatest ``event_time`` over all
rows of earlier batches, minus the delay, and a row whose window ends at or
before it is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.dedup import first_struct

FEED_COLUMNS = ["source", "seq", "batch_id", "event_time", "arrival_time", "line"]
MESSAGE_KEY = ["source", "seq"]
MESSAGE_ORDER = ["arrival_time", "batch_id", "line", "event_time"]
WATERMARK_DELAY_MICROS = 3600 * 1_000_000


def messages(feed: DataFrame) -> DataFrame:
    """One row per message: its first row, unchanged, plus ``copies``.

    A single aggregation keyed on ``(source, seq)``; copies are merged before
    the shuffle, so even a message repeated very many times costs one row per
    task.  On a stream this is a stateful aggregation whose state is the
    message table itself.
    """
    table = first_struct(feed, MESSAGE_KEY, MESSAGE_ORDER, extra=[F.count(F.lit(1)).alias("copies")])
    return table.select(*FEED_COLUMNS, "copies")


def message_key_text(source: Column | None = None, seq: Column | None = None) -> Column:
    """``source:seq``, the text a message's sampling draw is keyed on."""
    source = F.col("source") if source is None else source
    seq = F.col("seq") if seq is None else seq
    return F.concat(source, F.lit(":"), seq.cast("string"))


def delay_micros() -> Column:
    """``arrival_time - event_time`` in microseconds (null without event time)."""
    return F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def batch_watermarks(feed: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """``(batch_id, watermark_micros)``: per arrival batch, the greatest event
    time of all earlier batches minus the delay (null for the first batch)."""
    return watermarks_from_maxima(batch_event_maxima(feed), delay_micros)


def batch_event_maxima(feed: DataFrame) -> DataFrame:
    """``(batch_id, max_event)``: greatest event time (Unix microseconds) per batch."""
    return feed.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("max_event"))


def watermarks_from_maxima(maxima: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Running maximum of earlier batches' event times, minus the delay.

    The window runs over one row per batch.  Batches are time buckets, so this
    table grows with the span of the feed, not its volume.
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return maxima.select("batch_id", (F.max("max_event").over(earlier) - F.lit(delay_micros)).alias("watermark_micros"))


def in_time(rows: DataFrame, watermarks: DataFrame, window_micros: int) -> DataFrame:
    """Rows of ``rows`` that are not late for their event-time window.

    Adds ``window_start`` and ``window_end`` for windows of ``window_micros``
    aligned to the Unix epoch (00:00 UTC).  Rows with null event time are
    dropped, as are rows whose window ends at or before their batch's
    watermark.
    """
    event = F.unix_micros(F.col("event_time"))
    start = event - F.pmod(event, F.lit(window_micros))
    windowed = (rows.where(F.col("event_time").isNotNull())
                .withColumn("_start", start)
                .join(watermarks, "batch_id", "left"))
    kept = windowed.where(F.col("watermark_micros").isNull()
                          | (F.col("_start") + F.lit(window_micros) > F.col("watermark_micros")))
    return (kept.withColumn("window_start", F.timestamp_micros(F.col("_start")))
                .withColumn("window_end", F.timestamp_micros(F.col("_start") + F.lit(window_micros)))
                .drop("_start", "watermark_micros"))


def quarantine_reason() -> Column:
    """Why a feed row is unfit for event-time jobs, or null when it is fit."""
    return (F.when(F.col("event_time").isNull(), "null_event_time")
            .when(F.col("line").isNull(), "null_line")
            .when(F.col("event_time") > F.col("arrival_time"), "event_after_arrival"))
