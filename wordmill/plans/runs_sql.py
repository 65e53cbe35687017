"""DuckDB SQL stating what the Monte Carlo run reports return."""

_LATEST = """
SELECT * FROM (SELECT DISTINCT run_id, app_name, slices, seed, state, submitted_at FROM trial_runs)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY submitted_at DESC, slices ASC NULLS LAST,
                           seed ASC NULLS LAST, state ASC NULLS LAST, app_name ASC NULLS LAST) = 1
"""

PI_PER_RUN_SQL = f"""
WITH r AS (SELECT run_id, CAST(coalesce(slices, 2) AS INTEGER) AS slices_used,
                  CAST(coalesce(seed, 42) AS BIGINT) AS seed_used FROM ({_LATEST})),
t AS (SELECT run_id, i,
             2 * ('0x' || substr(md5(seed_used || ':x:' || i), 1, 6))::BIGINT / 16777216.0 - 1 AS x,
             2 * ('0x' || substr(md5(seed_used || ':y:' || i), 1, 6))::BIGINT / 16777216.0 - 1 AS y
      FROM r, range(CAST(100000 * greatest(slices_used, 0) AS BIGINT)) g(i)),
h AS (SELECT run_id, count(*) FILTER (WHERE x * x + y * y <= 1) AS hits FROM t GROUP BY run_id)
SELECT r.run_id, slices_used, seed_used,
       CAST(CASE WHEN slices_used > 0 THEN 100000 * slices_used ELSE 0 END AS BIGINT) AS n,
       coalesce(hits, 0) AS hits,
       CASE WHEN slices_used > 0 THEN 4 * hits / (100000 * slices_used) END AS estimate,
       CASE WHEN slices_used > 0 THEN 4 * sqrt((hits / (100000 * slices_used)) * (1 - hits / (100000 * slices_used))
                                              / (100000 * slices_used)) END AS std_error
FROM r LEFT JOIN h USING (run_id)
"""

RUN_LATEST_STATE_SQL = f"""
SELECT l.run_id, app_name, slices, seed, state, submitted_at, first_submitted_at, submissions
FROM ({_LATEST}) l JOIN (SELECT run_id, min(submitted_at) AS first_submitted_at,
                                count(DISTINCT submitted_at) AS submissions
                         FROM trial_runs GROUP BY run_id) h USING (run_id)
"""

PI_CONVERGENCE_SQL = f"""
WITH r AS (SELECT run_id, CAST(coalesce(slices, 2) AS INTEGER) AS slices_used,
                  CAST(coalesce(seed, 42) AS BIGINT) AS seed_used FROM ({_LATEST})),
t AS (SELECT run_id, i // 100000 AS slice,
             2 * ('0x' || substr(md5(seed_used || ':x:' || i), 1, 6))::BIGINT / 16777216.0 - 1 AS x,
             2 * ('0x' || substr(md5(seed_used || ':y:' || i), 1, 6))::BIGINT / 16777216.0 - 1 AS y
      FROM r, range(CAST(100000 * greatest(slices_used, 0) AS BIGINT)) g(i)),
s AS (SELECT run_id, slice, count(*) FILTER (WHERE x * x + y * y <= 1) AS hits FROM t GROUP BY run_id, slice),
c AS (SELECT run_id, CAST(slice + 1 AS INTEGER) AS slices_done,
             CAST(100000 * (slice + 1) AS BIGINT) AS n,
             sum(hits) OVER (PARTITION BY run_id ORDER BY slice) AS hits FROM s)
SELECT run_id, slices_done, n, CAST(hits AS BIGINT) AS hits, 4 * hits / n AS estimate,
       4 * sqrt((hits / n) * (1 - hits / n) / n) AS std_error
FROM c
"""

FAILURES_BY_RESOURCES_SQL = r"""
WITH attempts AS (
    SELECT *, lower(trim(executor_memory, E' \t\n\r')) AS typed, upper(trim(state, E' \t\n\r')) AS ended FROM (SELECT DISTINCT * FROM trial_runs)
), sized AS (
    SELECT *, CASE WHEN regexp_full_match(typed, '[0-9]+m') THEN typed[:-2]::BIGINT WHEN regexp_full_match(typed, '[0-9]+g') THEN typed[:-2]::BIGINT * 1024
              END AS memory_mb
    FROM attempts
), counts AS (
    SELECT driver_cores, executor_instances, memory_mb, count(*) AS attempts, count(*) FILTER (ended = 'COMPLETED') AS completed,
           count(*) FILTER (ended = 'FAILED') AS failed
    FROM sized GROUP BY ALL
)
SELECT *, failed / nullif(completed + failed, 0) AS failed_share, 576 + executor_instances * (memory_mb + 64) AS requested_mb FROM counts
"""
