"""Monte Carlo trials of submitted runs."""

from __future__ import annotations

from wordmill.operators import montecarlo


def test_trials_are_not_turned_into_rows(spark):
    runs = spark.createDataFrame([(1, 2, 42)], "run_id long, slices_used int, seed_used long")
    hits = montecarlo.slice_hits(runs, 2)
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1  # runs to slices
    assert [r["slice"] for r in hits.orderBy("slice").collect()] == [0, 1]
