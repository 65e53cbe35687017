"""Quality selection by importance resampling.

Two models of hashed word n-grams are learned, one of good (target) text and one of
all (raw) text.  A document's weight is the ratio of its likelihoods under the two.
Documents are sampled without replacement in proportion to their weights, by adding
Gumbel noise to the logarithms of the weights and taking the largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import materialise
from wordmill.llm.wordhash import hash_spans, run_hashes, word_spans

# N-grams of one and two words are hashed into so many buckets.
BUCKETS = 10_000

# The target model learns from at most about so many good documents.
TARGET_DOCUMENTS = 50_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """The buckets of a text's words and word pairs, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    words = hash_spans(data, *word_spans(data))
    return (np.concatenate((words, run_hashes(words, 2))) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the single column ``texts``."""
    name = texts.columns[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch[name]:
                total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(BUCKETS)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gumbel(key: Column, seed: int) -> Column:
    """A standard Gumbel draw that depends on the key and the seed only."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), key.cast("string")), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(draw))


def kth_largest(frame: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting values in ever smaller bins."""
    bins = 1000
    low, high = frame.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = (frame.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for row in sorted(counts, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(documents: DataFrame, good: DataFrame, keep_share: float, key: str = "doc_id", text: str = "text",
             seed: int = 42) -> DataFrame:
    """``key, log_weight, draw, selected`` for every document.

    ``good`` holds keys of documents of the wanted quality.  ``keep_share`` of all
    rows are selected; rows with equal draws at the cut all stay.  Null and empty
    texts have weight 1.  Without good documents the sample is uniform.
    """
    chosen = good.select(F.col(key)).distinct()
    share = F.lit(TARGET_DOCUMENTS / max(chosen.count(), 1)) * 1_000_000
    chosen = chosen.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < share)
    target = bucket_counts(documents.join(F.broadcast(chosen), key, "left_semi").select(text))
    raw = bucket_counts(documents.select(text))
    ratios = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())
    if not target.any():
        ratios[:] = 0.0
    model = documents.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.value[ngram_buckets(t)].sum()) for t in texts], dtype="float64")

    drawn = materialise(documents.select(key, log_weight(F.col(text)).alias("log_weight"))
                        .withColumn("draw", F.col("log_weight") + gumbel(F.col(key), seed)), "draws")
    wanted = round(keep_share * drawn.count())
    cut = kth_largest(drawn, "draw", wanted) if wanted else float("inf")
    return drawn.withColumn("selected", F.col("draw") >= cut)
