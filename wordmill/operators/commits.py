"""Versioned output folders with a commit log, for restartable jobs.

A job that maintains a table writes each new state into a fresh folder
``<root>/v<k>-<id>/<part>`` and then appends ``(k, label, folder)`` to the
log ``<root>/_commits``.  Readers use the highest logged version, so a run
that stops half way leaves only an unlogged folder behind and nothing
written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version BIGINT, label STRING, folder STRING"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def _entry(spark: SparkSession, root: str, version: int | None = None):
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_log(root))
    except AnalysisException:
        return None
    if version is not None:
        log = log.where(F.col("version") == version)
    return log.orderBy(F.col("version").desc()).first()


def last_commit(spark: SparkSession, root: str) -> tuple[int, str | None] | None:
    """``(version, label)`` of the newest commit, or None before the first."""
    row = _entry(spark, root)
    return None if row is None else (int(row["version"]), row["label"])


def committed_labels(spark: SparkSession, root: str) -> list[str]:
    """The labels of all commits, oldest first."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_log(root))
    except AnalysisException:
        return []
    return [row["label"] for row in log.orderBy("version").select("label").collect()]


def read_part(spark: SparkSession, root: str, version: int, part: str) -> DataFrame:
    row = _entry(spark, root, version)
    if row is None:
        raise ValueError(f"no commit {version} under {root}")
    return spark.read.parquet(f"{row['folder']}/{part}")


def commit(spark: SparkSession, root: str, parts: dict[str, DataFrame], label: str | None = None,
           version: int | None = None) -> str:
    """Write ``parts`` as the next version and log it; returns the folder
    holding the parts (``<folder>/<part>``).

    A caller that already knows the last committed version may pass the next
    one as ``version`` to skip reading the log.
    """
    if version is None:
        previous = last_commit(spark, root)
        version = 0 if previous is None else previous[0] + 1
    folder = f"{root.rstrip('/')}/v{version}-{uuid.uuid4().hex}"
    for name, frame in parts.items():
        frame.write.parquet(f"{folder}/{name}")
    entry = spark.createDataFrame([(version, label, folder)], COMMIT_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log(root))
    return folder
