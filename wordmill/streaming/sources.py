"""Streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = ("source STRING, seq BIGINT, batch_id BIGINT, event_time TIMESTAMP, "
               "arrival_time TIMESTAMP, line STRING")


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The line feed as a stream over the Parquet files of ``landing``.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch.
    """
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))
