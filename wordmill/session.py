"""Session settings and the shared scratch folder.

Jobs that must materialise data (text files written and read back,
streaming checkpoints, merged tables) write below the folder named by
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so
anything written there survives the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting at run time), UTC for display of timestamps, Arrow for
# the Pandas UDF and a disk-backed state store for streaming.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one entry per message for the message ledger) lives in
    # RocksDB on local disk, checkpointed as changelogs, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wordmill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with ``DEFAULT_CONF`` applied, then ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Texts and hashes reach Python in batches of about so many bytes, or one longer row.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hold ``BATCH_BYTES`` per task in the JVM and in Python, not the session's limit."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_fallback_root: str | None = None


def use_scratch_root_when_unset(path: str) -> None:
    """Name the folder to use when a session has no ``spark.checkpoint.dir``.

    For applications and test runs on one machine; on a cluster set
    ``spark.checkpoint.dir`` to shared storage instead.
    """
    global _fallback_root
    _fallback_root = path


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialised data: ``spark.checkpoint.dir``
    (or the application's fallback when that is unset)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = _fallback_root
        master = spark.sparkContext.master
        if path and not master.startswith("local"):
            raise RuntimeError(f"spark.checkpoint.dir is not set, and executors of {master} may not reach {path}")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return path.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
