"""Sampling and estimation reports over ``orders`` and ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform
from wordmill.functions.estimates import proportion
from wordmill.operators import estimates as E
from wordmill.operators import sampling as S
from wordmill.operators.priority import priority_sample
from wordmill.sources.tables import read_table

FRACTION = 0.1
SEED = 42


def _finished():
    return F.col("o_orderstatus") == "F"


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "orders")


def with_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Every order plus ``u``, its draw named 'u' keyed on ``o_orderkey``."""
    return S.with_uniform(_orders(spark, folder), "o_orderkey", "u", SEED)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 10% Bernoulli sample of orders."""
    return S.sample_rows(_orders(spark, folder), "o_orderkey", FRACTION, SEED)


def estimate_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Share of finished orders in the 10% sample, with its standard error."""
    return E.estimate_fraction(sample_rows(spark, folder), _finished())


def estimate_fraction_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Share of finished orders per priority, from the 10% sample."""
    return E.estimate_fraction(sample_rows(spark, folder), _finished(), by=["o_orderpriority"])


def stratified_fraction_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of finished orders, stratified by priority."""
    orders = _orders(spark, folder)
    sampled = uniform(F.col("o_orderkey"), S.SAMPLE_DRAW, SEED) < F.lit(FRACTION)
    return E.stratified_estimate(orders, "o_orderpriority", _finished(), sampled)


def fixed_size_sample(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Exactly ``k`` orders (fewer only if the table is smaller), plus ``u``."""
    return S.fixed_size_sample(_orders(spark, folder), "o_orderkey", k, SEED)


def sample_size_by_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Nested samples at several fractions: size and share of finished orders."""
    fractions = [0.001, 0.01, 0.05, 0.1, 0.5, 1.0]
    orders = _orders(spark, folder).where(F.col("o_orderkey").isNotNull())
    return E.estimates_by_fraction(orders, "o_orderkey", _finished(), fractions, SEED)


def lineitem_cluster_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returned lines from a 10% sample of whole orders.

    The draw is keyed on the order, so an order's lines stay together; the
    standard error ignores that clustering.
    """
    lines = S.sample_rows(read_table(spark, folder, "lineitem"), "l_orderkey", FRACTION, SEED)
    counts = lines.agg(
        F.count_distinct("l_orderkey").alias("orders"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("l_returnflag") == "R", F.lit(1))).alias("hits"))
    estimate, std_error = proportion(F.col("hits"), F.col("n"))
    return counts.select(F.col("orders").cast("long"), "n", "hits", estimate, std_error)


def weighted_lineitem_sample(spark: SparkSession, folder: str) -> DataFrame:
    """1,000 order lines drawn by price, from which the total price of any group of lines
    can be estimated with its error."""
    return priority_sample(read_table(spark, folder, "lineitem"), "l_extendedprice", ["l_orderkey", "l_linenumber"])


def bootstrap_share_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returned lines per supplier, with a 95% interval from 200 replicates that
    reweight whole orders."""
    shares = E.bootstrap_share(read_table(spark, folder, "lineitem"), "l_suppkey", "l_orderkey", F.col("l_returnflag") == "R")
    return shares.withColumnRenamed("hits", "returned")
