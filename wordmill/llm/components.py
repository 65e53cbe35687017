"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import fresh_folder

# Narrow tables (a key and a few numbers) of up to so many rows are sent to every task.
BROADCAST_ROWS = 1_000_000


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    planner knows the table's size.
    """
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sent_to_all(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, written out, and marked for broadcast if it has few enough rows.

    A join with more rows than that is left to the planner.
    """
    keys = materialise(keys, "keys")
    return F.broadcast(keys) if keys.count() <= limit else keys


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type, the ends of each link.  Returns
    ``node, root`` with one row for each node that has a link to another.

    Every round hangs each node's larger neighbours below its smallest one, and
    then its smaller neighbours too, so that components become stars within a
    logarithmic number of rounds.  A node with many links costs one row per link
    and task, never a group in memory.  Null ends and self-links are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialise(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
                        "links")
    seen = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
        hung = (both.join(low, "node").where(F.col("other") > F.col("node"))
                .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _smallest(hung)
        moved = (hung.join(low, "node").where(F.col("other") != F.col("low"))
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        links = materialise(moved.unionByName(low.select("node", F.col("low").alias("other"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("root"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
