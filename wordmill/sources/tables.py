"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder.

    The scan is lazy: Catalyst prunes it to the columns a query uses and pushes
    filters into the Parquet reader.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it back, so that later steps
    start from files and the planner knows their size."""
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
