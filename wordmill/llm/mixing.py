"""Sampling documents so that sources, languages and topics get target shares.

Token counts per cell (a combination of source, language and topic) are raked:
scaled to each set of target shares in turn until all of them hold.  A document is
then drawn with a probability in proportion to its cell's scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform
from wordmill.llm.components import materialise

DIMENSIONS = ("source", "lang", "topic")

# The topic of a text is the first of these whose pattern it holds, else "prose".
TOPIC_PATTERNS = {
    "legal": r"(?i)\b(licen[cs]e|copyright|warranty|all rights reserved)\b",
    "contact": r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[A-Za-z]|https?://",
    "table": r" \| [^|\n]* \| ",
}

# Targets of the default mix: shares in proportion to this power of the tokens,
# so that large sources and languages weigh less than they would.
TARGET_POWER = 0.7
KEEP_SHARE = 0.7
TOLERANCE = 0.001
MAX_SWEEPS = 50


def topic_of(text: Column) -> Column:
    """A coarse topic from the surface of a text; ``prose`` for null."""
    named = F
    for name, pattern in TOPIC_PATTERNS.items():
        named = named.when(text.rlike(pattern), name)
    return named.otherwise("prose")


def token_count(text: Column) -> Column:
    """Tokens by spaces, at least 1, also for null and empty texts."""
    return F.coalesce(F.size(F.split(text, " ")), F.lit(1)).cast("long")


def tempered_targets(cells: DataFrame, dimension: str, power: float = TARGET_POWER) -> DataFrame:
    """``value, share``: shares in proportion to a power of the token counts."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("raw"))
    total = sums.agg(F.sum("raw")).first()[0]
    return materialise(sums.select("value", (F.col("raw") / F.lit(total)).alias("share")), "targets")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         max_sweeps: int = MAX_SWEEPS) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that the weights' sums meet the
    shares in ``targets`` (dimension: ``value, share``) within ``tolerance``.

    A value without a target keeps the share that it has; targets that no cells
    can meet together stay unmet after ``max_sweeps`` sweeps.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension, shares in targets.items():
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("have"))
            scales = (sums.join(shares.withColumnRenamed("value", dimension), dimension, "left")
                      .select(dimension, F.coalesce(F.col("share") * total / F.col("have"), F.lit(1.0)).alias("scale")))
            cells = (cells.join(scales, dimension).withColumn("weight", F.col("weight") * F.col("scale"))
                     .withColumn("off", F.greatest("off", F.abs(F.col("scale") - 1))).drop("scale"))
        cells = materialise(cells, "raked")
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return cells.drop("off")


def keep_rates(cells: DataFrame, keep_share: float) -> DataFrame:
    """Replace ``weight`` by ``rate``: the probability of keeping a document of
    the cell, in proportion to its weight per token.

    Up to ``keep_share`` of all tokens are kept on average, and fewer if a rate would
    pass 1 otherwise: the shares of the sample count more than its size."""
    ratio = F.col("weight") / F.col("tokens")
    tokens, weight, most = cells.agg(F.sum("tokens"), F.sum("weight"), F.max(ratio)).first()
    scale = min(keep_share * (tokens or 0) / (weight or 1.0), 1.0 / (most or 1.0))
    return cells.withColumn("rate", F.least(F.lit(1.0), ratio * scale)).drop("weight", "tokens")


def mix(documents: DataFrame, dimensions: dict[str, Column], targets: dict[str, DataFrame] | None = None,
        key: str = "doc_id", text: str = "text", keep_share: float = KEEP_SHARE, seed: int = 42) -> DataFrame:
    """Add ``keep_rate`` and ``kept`` to every document.

    ``dimensions`` names the columns to balance, and ``targets`` holds their
    shares (``value, share``), else ``tempered_targets``.  A null is a value of
    its own.  The draw depends on the key and the seed only, so rows that repeat a
    key stay or go together.
    """
    names = {f"_{name}": F.coalesce(value.cast("string"), F.lit("(null)")) for name, value in dimensions.items()}
    own = documents.withColumns(names)
    cells = materialise(own.groupBy(*names).agg(F.sum(token_count(F.col(text))).alias("tokens")), "cells")
    shares = {f"_{name}": (targets or {}).get(name) or tempered_targets(cells, f"_{name}") for name in dimensions}
    rates = materialise(keep_rates(rake(cells, shares), keep_share), "rates")
    drawn = own.join(rates, list(names)).drop(*names).withColumnRenamed("rate", "keep_rate")
    return drawn.withColumn("kept", uniform(F.col(key), "mix", seed) < F.col("keep_rate")).select(
        *documents.columns, "keep_rate", "kept")
