"""Monte Carlo job submissions (``trial_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import versions as V
from wordmill.operators.commits import commit, last_commit, read_part
from wordmill.operators.montecarlo import pi_convergence as pi_convergence_of
from wordmill.operators.montecarlo import pi_trials
from wordmill.session import fresh_folder
from wordmill.functions.tokens import strip_space
from wordmill.sources.tables import read_table

DEFAULT_SLICES = 2
DEFAULT_SEED = 42


def run_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, slices_used, seed_used)`` of each run's latest submission; a
    run without slices uses 2 and one without a seed uses 42."""
    runs = V.latest_submissions(V.run_ledger(read_table(spark, folder, "trial_runs")),
                                tie_on_state=False)
    return runs.select(
        "run_id",
        F.coalesce(F.col("slices"), F.lit(DEFAULT_SLICES)).cast("int").alias("slices_used"),
        F.coalesce(F.col("seed"), F.lit(DEFAULT_SEED)).cast("long").alias("seed_used"))


def pi_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Re-run the pi estimate of every run with its own slices and seed:
    ``(run_id, slices_used, seed_used, n, hits, estimate, std_error)``."""
    return pi_trials(run_arguments(spark, folder), int(spark.conf.get("spark.sql.shuffle.partitions")))


def pi_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each run's estimate converges: the estimate and its standard error
    after 1, 2, ... of its slices."""
    return pi_convergence_of(run_arguments(spark, folder), int(spark.conf.get("spark.sql.shuffle.partitions")))


def merge_runs(spark: SparkSession, table_root: str, incoming: DataFrame) -> DataFrame:
    """Merge submissions into the run table at ``table_root`` and commit it.

    The table is never moved back to an older submission: the merge keeps
    every distinct submission in a ledger and derives the current row from it.
    """
    previous = last_commit(spark, table_root)
    ledger = None if previous is None else read_part(spark, table_root, previous[0], "ledger")
    merged = V.merge_run_ledger(ledger, incoming)
    folder = commit(spark, table_root, {"ledger": merged})
    return V.current_runs(spark.read.parquet(f"{folder}/ledger"))


def run_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per run, merged into a fresh run table."""
    return merge_runs(spark, fresh_folder(spark, "run-state"), read_table(spark, folder, "trial_runs"))


def run_failures_by_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures and requested memory per cluster size, each resubmission counted.

    ``memory_mb`` is null where the memory isn't digits followed by m or g; a driver takes
    512 MiB, and every pod 64 MiB more than its memory.
    """
    typed = F.lower(strip_space(F.col("executor_memory")))
    size = F.regexp_extract(typed, "^([0-9]+)[mg]$", 1)
    memory = F.when(size != "", size.try_cast("bigint") * F.when(typed.endswith("g"), 1024).otherwise(1))
    state = F.upper(strip_space(F.col("state")))
    attempts = read_table(spark, folder, "trial_runs").distinct()
    keys = ["driver_cores", "executor_instances", "memory_mb"]
    counts = attempts.withColumn("memory_mb", memory).groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.count_if(state == "COMPLETED").alias("completed"), F.count_if(state == "FAILED").alias("failed"))
    return counts.select(*keys, "attempts", "completed", "failed",
                         F.try_divide(F.col("failed"), F.col("completed") + F.col("failed")).alias("failed_share"),
                         (512 + 64 + F.col("executor_instances") * (F.col("memory_mb") + 64)).alias("requested_mb"))
