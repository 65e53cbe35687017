"""Monte Carlo estimation of pi, one estimate per submitted run.

A run of ``slices`` slices draws ``TRIALS_PER_SLICE`` points per slice.  Trial
``i`` of a run with seed ``s`` is the point ``(2u(s,'x',i) - 1, 2u(s,'y',i) - 1)``
using keyed draws, so every trial can be recomputed on its own and the hit
count does not depend on partitioning.

The work unit is a slice: the plan turns each run into one row per slice,
spreads the slices over the cluster by a hash repartition with an explicit
partition count (so adaptive execution does not coalesce the
tiny slice table into one task), and only then draws the trials of each slice,
thousands at a time.  Only the hits of a slice leave its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.draws import DRAW_SCALE
from wordmill.functions.estimates import proportion
from wordmill.functions.md5_draws import decimals, draw_numbers

TRIALS_PER_SLICE = 100_000


def count_hits(seed: int, start: int, stop: int) -> int:
    """How many of the trials from ``start`` up to ``stop`` lie in the circle."""
    hits = 0
    for trials in decimals(start, stop):
        x, y = (2.0 * (draw_numbers(f"{seed}:{name}:".encode(), trials) / DRAW_SCALE) - 1.0 for name in "xy")
        hits += int((x * x + y * y <= 1.0).sum())
    return hits


def slice_hits(runs: DataFrame, parallelism: int, run_col: str = "run_id",
               slices_col: str = "slices_used", seed_col: str = "seed_used") -> DataFrame:
    """``(run_id, slice, hits)``: hits of each slice of each run."""
    slices = F.col(slices_col)
    with_slices = runs.select(
        run_col, F.col(seed_col).cast("long").alias("_seed"),
        F.explode(F.when(slices > 0, F.sequence(F.lit(0), slices - 1))
                  .otherwise(F.array().cast("array<int>"))).alias("slice"))
    spread = with_slices.repartition(max(int(parallelism), 1), run_col, "slice")
    size = TRIALS_PER_SLICE

    @F.pandas_udf("long")
    def hits(slices: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for seeds, numbers in slices:
            yield pd.Series([count_hits(seed, n * size, (n + 1) * size) for seed, n in zip(seeds.tolist(), numbers.tolist())], dtype="int64")

    return spread.select(run_col, "slice", hits("_seed", "slice").alias("hits"))


def pi_trials(runs: DataFrame, parallelism: int, run_col: str = "run_id",
              slices_col: str = "slices_used", seed_col: str = "seed_used") -> DataFrame:
    """``(run_id, n, hits, estimate, std_error)`` for runs given one per row."""
    slices = F.col(slices_col)
    hits = (slice_hits(runs, parallelism, run_col, slices_col, seed_col)
            .groupBy(run_col).agg(F.sum("hits").alias("hits")))
    n = F.when(slices > 0, slices.cast("long") * F.lit(TRIALS_PER_SLICE)).otherwise(F.lit(0).cast("long"))
    counted = (runs.join(hits, run_col, "left")
               .select(*runs.columns, n.alias("n"), F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")))
    estimate, std_error = proportion(F.col("hits"), F.col("n"), scale=4.0)
    return counted.select(*runs.columns, "n", "hits", estimate, std_error)


def pi_convergence(runs: DataFrame, parallelism: int, run_col: str = "run_id",
                   slices_col: str = "slices_used", seed_col: str = "seed_used") -> DataFrame:
    """``(run_id, slices_done, n, hits, estimate, std_error)``: the estimate of
    every run after its first 1, 2, ... slices.

    Hits are counted per slice in the distributed trial plan; the running sum
    is a window per run over one row per slice.
    """
    per_slice = slice_hits(runs, parallelism, run_col, slices_col, seed_col)
    upto = Window.partitionBy(run_col).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    running = per_slice.select(
        run_col, (F.col("slice") + 1).cast("int").alias("slices_done"),
        F.sum("hits").over(upto).cast("long").alias("hits"))
    n = (F.col("slices_done").cast("long") * F.lit(TRIALS_PER_SLICE)).alias("n")
    counted = running.select(run_col, "slices_done", n, "hits")
    estimate, std_error = proportion(F.col("hits"), F.col("n"), scale=4.0)
    return counted.select(run_col, "slices_done", "n", "hits", estimate, std_error)
