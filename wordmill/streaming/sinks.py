"""Idempotent sinks for streaming results.

``summaries`` stores what each epoch adds to a table under ``<path>/epoch=<id>``.  An
epoch replayed after a failure finds the
``_SUCCESS`` marker of its completed earlier write and leaves it alone (a
micro-batch is deterministic, so the rows are the same); a write that never
completed is replaced by this job's new attempt.  Readers put the epochs together
with ``read_epochs`` and an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def epoch_path(path: str, epoch_id: int) -> str:
    return f"{path.rstrip('/')}/epoch={epoch_id}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` has committed."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_epoch(frame: DataFrame, path: str, epoch_id: int) -> str:
    """Write one epoch's rows once; a replay keeps the completed write."""
    target = epoch_path(path, epoch_id)
    if not is_complete(frame.sparkSession, target):
        frame.write.mode("overwrite").parquet(target)
    return target


def summaries(summary: Callable[[DataFrame], DataFrame], path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a ``summary`` of each epoch's rows."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(summary(batch), path, epoch_id)
    return write


def read_epochs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of all epochs, with their ``epoch``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, epoch BIGINT")
    return reader.parquet(path)
