"""DuckDB SQL stating what the order-sampling reports return."""

_U = "('0x' || substr(md5('42:{name}:' || {key}), 1, 6))::BIGINT / 16777216.0"
_SAMPLE_U = _U.format(name="sample", key="o_orderkey")

WITH_UNIFORM_SQL = f"SELECT *, {_U.format(name='u', key='o_orderkey')} AS u FROM orders"

SAMPLE_ROWS_SQL = f"SELECT * FROM orders WHERE {_SAMPLE_U} < 0.1"

FINISHED_SHARE_SQL = f"""
SELECT n, hits, hits / n AS estimate, sqrt((hits / n) * (1 - hits / n) / n) AS std_error
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE o_orderstatus = 'F') AS hits FROM ({SAMPLE_ROWS_SQL}))
"""

FINISHED_SHARE_BY_PRIORITY_SQL = f"""
SELECT o_orderpriority, n, hits, hits / n AS estimate, sqrt((hits / n) * (1 - hits / n) / n) AS std_error
FROM (SELECT o_orderpriority, count(*) AS n, count(*) FILTER (WHERE o_orderstatus = 'F') AS hits
      FROM ({SAMPLE_ROWS_SQL}) GROUP BY o_orderpriority)
"""

STRATIFIED_FINISHED_SQL = f"""
WITH s AS (
  SELECT o_orderpriority, count(*) AS big_n,
         count(*) FILTER (WHERE {_SAMPLE_U} < 0.1) AS n_h,
         count(*) FILTER (WHERE {_SAMPLE_U} < 0.1 AND o_orderstatus = 'F') AS hits_h
  FROM orders GROUP BY o_orderpriority),
p AS (SELECT *, CASE WHEN n_h > 0 THEN hits_h / n_h END AS p_h FROM s)
SELECT sum(big_n) AS population, sum(n_h) AS n, count(*) FILTER (WHERE n_h > 0) AS strata,
       sum(big_n * p_h) AS total_estimate,
       sqrt(sum(CASE WHEN n_h > 0 THEN big_n * big_n * p_h * (1 - p_h) / n_h END)) AS total_std_error,
       sum(big_n * p_h) / sum(big_n) AS share_estimate,
       sqrt(sum(CASE WHEN n_h > 0 THEN big_n * big_n * p_h * (1 - p_h) / n_h END)) / sum(big_n) AS share_std_error
FROM p
"""

SMALLEST_100_DRAWS_SQL = f"""
SELECT *, {_SAMPLE_U} AS u FROM orders WHERE o_orderkey IS NOT NULL
ORDER BY u, o_orderkey LIMIT 100
"""

NESTED_SAMPLE_SIZES_SQL = f"""
SELECT f AS fraction, n, hits,
       CASE WHEN n > 0 THEN hits / n END AS estimate,
       CASE WHEN n > 0 THEN sqrt((hits / n) * (1 - hits / n) / n) END AS std_error
FROM (SELECT f, count(*) FILTER (WHERE u < f) AS n, count(*) FILTER (WHERE u < f AND o_orderstatus = 'F') AS hits
      FROM (SELECT {_SAMPLE_U} AS u, o_orderstatus FROM orders WHERE o_orderkey IS NOT NULL),
           (SELECT unnest([0.001, 0.01, 0.05, 0.1, 0.5, 1.0]) AS f)
      GROUP BY f)
"""

RETURNED_LINE_SHARE_SQL = f"""
SELECT orders, n, hits,
       CASE WHEN n > 0 THEN hits / n END AS estimate,
       CASE WHEN n > 0 THEN sqrt((hits / n) * (1 - hits / n) / n) END AS std_error
FROM (SELECT count(DISTINCT l_orderkey) AS orders, count(*) AS n,
             count(*) FILTER (WHERE l_returnflag = 'R') AS hits
      FROM lineitem WHERE {_U.format(name='sample', key='l_orderkey')} < 0.1)
"""

# Drawn with chances that grow with price; the greatest priority left out gives the estimates.
PRICE_SAMPLE_SQL = """
WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_partkey NULLS LAST, l_suppkey NULLS LAST, l_quantity NULLS LAST, l_extendedprice NULLS LAST, l_discount NULLS LAST,
                 l_tax NULLS LAST, l_returnflag NULLS LAST, l_linestatus NULLS LAST, l_shipdate NULLS LAST) - 1 AS copy
    FROM lineitem WHERE l_extendedprice > 0 AND isfinite(l_extendedprice)
), drawn AS (
    SELECT *, l_extendedprice / (1 - ('0x' || substr(md5('42:weighted:' || l_orderkey || ':' || coalesce(l_linenumber::VARCHAR, '') || ':'
                                                         || copy), 1, 6))::BIGINT / 16777216.0) AS priority
    FROM lines
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY priority DESC, l_orderkey, l_linenumber NULLS LAST, copy) AS place FROM drawn
), threshold AS (
    SELECT coalesce(max(priority), 0) AS t FROM ranked WHERE place > 1000
)
SELECT ranked.* EXCLUDE (priority, place), greatest(l_extendedprice, t) AS price_estimate, t * greatest(t - l_extendedprice, 0) AS variance
FROM ranked, threshold WHERE place <= 1000
"""

# Weights are Poisson(1) numbers drawn per order and replicate.
RETURNED_SHARE_INTERVAL_SQL = """
WITH steps AS (
    SELECT m, (SELECT sum(1 / factorial(i::INT)) FROM range(m + 1) t(i)) / exp(1) AS p FROM range(12) s(m)
), counts AS (
    SELECT l_suppkey, l_orderkey, count(*) AS lines, count(*) FILTER (l_returnflag = 'R') AS returned FROM lineitem GROUP BY ALL
), draws AS (
    SELECT l_orderkey, r, ('0x' || substr(md5('42:boot' || r || ':' || l_orderkey), 1, 6))::BIGINT / 16777216.0 AS u
    FROM (SELECT DISTINCT l_orderkey FROM lineitem), range(1, 201) t(r)
), weights AS (
    SELECT l_orderkey, r, (SELECT count(*) FROM steps WHERE p <= u) AS w FROM draws
), replicates AS (
    SELECT l_suppkey, r, sum(w * returned) / nullif(sum(w * lines), 0) AS share FROM counts JOIN weights USING (l_orderkey) GROUP BY ALL
), intervals AS (
    SELECT l_suppkey, CASE WHEN count(share) = 200 THEN list_sort(list(share))[5] END AS low,
           CASE WHEN count(share) = 200 THEN list_sort(list(share))[196] END AS high
    FROM replicates GROUP BY ALL
), totals AS (
    SELECT l_suppkey, sum(lines)::BIGINT AS lines, sum(returned)::BIGINT AS returned FROM counts GROUP BY ALL
)
SELECT t.l_suppkey, lines, returned, returned / lines AS share, low, high
FROM totals t JOIN intervals i ON t.l_suppkey IS NOT DISTINCT FROM i.l_suppkey
"""
