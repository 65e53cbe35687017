"""Keeping one current record per key as newer versions arrive.

State is a *ledger* of distinct versions (narrow rows, no payload bytes);
the current table is derived from it.  Merging a batch is a union with the
ledger followed by a deduplication, so merges are idempotent, commutative
and associative: the result does not depend on the order or grouping in
which rows arrive, and an older version can never overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.dedup import first_rows

# ---- file versions, keyed by path -----------------------------------------

FILE_LEDGER_COLUMNS = ["path", "file_id", "modified_at", "size_bytes", "byte_length"]


def file_version_ledger(listing: DataFrame) -> DataFrame:
    """One narrow row per distinct ``file_id``; the bytes become a length."""
    narrow = listing.select("path", "file_id", "modified_at", "size_bytes",
                            F.octet_length("content").cast("long").alias("byte_length"))
    return narrow.dropDuplicates(["file_id"])


def merge_file_ledger(ledger: DataFrame | None, listing: DataFrame) -> DataFrame:
    incoming = file_version_ledger(listing)
    merged = incoming if ledger is None else ledger.select(*FILE_LEDGER_COLUMNS).unionByName(incoming)
    return merged.dropDuplicates(["file_id"])


def current_file_versions(ledger: DataFrame) -> DataFrame:
    """``(path, file_id, modified_at, size_bytes, byte_length, versions)``."""
    latest = ledger.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "size_bytes", "byte_length")).alias("_v"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select("path", "_v.file_id", "_v.modified_at", "_v.size_bytes", "_v.byte_length",
                         F.col("versions").cast("long"))


# ---- Monte Carlo runs, keyed by run_id -------------------------------------

RUN_COLUMNS = ["run_id", "app_name", "slices", "seed", "state", "submitted_at"]


def run_ledger(runs: DataFrame) -> DataFrame:
    """Distinct submissions (exact repeats count once)."""
    return runs.select(*RUN_COLUMNS).dropDuplicates()


def merge_run_ledger(ledger: DataFrame | None, runs: DataFrame) -> DataFrame:
    incoming = run_ledger(runs)
    return incoming if ledger is None else ledger.select(*RUN_COLUMNS).unionByName(incoming).dropDuplicates()


def latest_submissions(ledger: DataFrame, tie_on_state: bool = True) -> DataFrame:
    """The current submission per run: greatest ``submitted_at``; among
    differing rows at that time the smallest ``slices``, then ``seed`` (then
    ``state`` in binary order), nulls last."""
    order = [F.col("submitted_at").desc(), F.col("slices").asc_nulls_last(),
             F.col("seed").asc_nulls_last()]
    if tie_on_state:
        order.append(F.col("state").asc_nulls_last())
    order.append(F.col("app_name").asc_nulls_last())
    return first_rows(ledger, ["run_id"], order)


def current_runs(ledger: DataFrame) -> DataFrame:
    """``(run_id, app_name, slices, seed, state, submitted_at,
    first_submitted_at, submissions)``."""
    history = ledger.groupBy("run_id").agg(
        F.min("submitted_at").alias("first_submitted_at"),
        F.count_distinct("submitted_at").alias("submissions"))
    return (latest_submissions(ledger).join(history, "run_id")
            .select(*RUN_COLUMNS, "first_submitted_at", F.col("submissions").cast("long")))
