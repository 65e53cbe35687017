"""Toxic text by class-conditional Kneser-Ney models.

Two word models are compared, one of toxic and one of ordinary documents.  Both are
interpolated Kneser-Ney models whose context is the class: the number of the class's
documents that hold a word, less a discount, and for the rest a backoff that both
classes share, the number of all documents that hold it.

Every word counts.  What it adds is weighted by how surely its share differs between
the classes, so rare words and the mix of languages and topics weigh little, and no
word is left out for being rare.  Counts of words stay in tables that grow with the
input; only the most common words are also sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import materialise
from wordmill.llm.wordhash import letter_words

DISCOUNT = 0.75

# A word whose share differs by so many standard deviations counts for a quarter of
# its log-likelihood ratio; a surer one for up to all of it.
SURE_DEVIATION = 4.0

# Up to so many of the most common words are looked up within each task, all others by a join.
COMMON_WORDS = 200_000

# The ratio of a whole text is turned into a probability by a curve fitted to at most so many labelled rows.
CALIBRATION_ROWS = 20_000

# Labels up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 5_000_000


def with_labels(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``key, text, toxic`` of all documents; ``toxic`` is null if unlabelled."""
    own = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic"))
    if own.count() <= BROADCAST_LABELS:
        own = F.broadcast(own)
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(own, "key", "left")


def word_counts(rows: DataFrame) -> DataFrame:
    """``word, toxic, ordinary, documents``: how many toxic, ordinary and documents
    of any kind hold each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            words = [np.unique(letter_words(text)) for text in batch["text"]]
            kind = np.repeat(batch["toxic"].to_numpy(dtype=float, na_value=np.nan), [len(w) for w in words])
            word, where = np.unique(np.concatenate(words), return_inverse=True)
            toxic, ordinary = (np.bincount(where, kind == k, len(word)).astype(np.int64) for k in (1, 0))
            yield pd.DataFrame({"word": word.view(np.int64), "toxic": toxic, "ordinary": ordinary,
                                "documents": np.bincount(where, minlength=len(word))})

    schema = "word long, toxic long, ordinary long, documents long"
    return (rows.select("text", "toxic").mapInPandas(count, schema).groupBy("word")
            .agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "documents"))))


def word_evidence(counts: DataFrame) -> DataFrame:
    """``word, documents, unlabelled, toxic, ordinary`` for each word of a labelled document.

    The last three are the weighted log-likelihood ratio, toxic against ordinary, that
    the word adds to a document of that kind; a labelled document's own count is taken
    off first, so it is judged as if its label weren't known.  Words of no labelled
    document would add zero.
    """
    names = ("toxic", "ordinary", "documents")
    sums = counts.agg(*(F.sum(c).cast("double").alias(c) for c in names),
                      *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_held") for c in names[:2])).first().asDict()
    total = {name: value or 0.0 for name, value in sums.items()}
    backoff = F.col("documents") / max(total["documents"], 1.0)
    toxic_share = total["toxic"] / max(total["toxic"] + total["ordinary"], 1.0)

    def likelihood(n: Column, kind: str) -> Column:
        held_back = total[f"{kind}_held"] + DISCOUNT
        return (F.greatest(n - DISCOUNT, F.lit(0.0)) + backoff * held_back) / (total[kind] + DISCOUNT)

    def evidence(toxic: Column, ordinary: Column) -> Column:
        expected = (toxic + ordinary) * toxic_share
        deviation = F.pow(toxic - expected, F.lit(2)) / (expected * (1 - toxic_share) + 1)
        weight = F.pow(deviation / (deviation + SURE_DEVIATION ** 2), F.lit(2))
        return weight * F.log(likelihood(toxic, "toxic") / likelihood(ordinary, "ordinary"))

    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    return counts.where(toxic + ordinary > 0).select(
        "word", "documents", evidence(toxic, ordinary).alias("unlabelled"),
        F.when(toxic > 0, evidence(toxic - 1, ordinary)).otherwise(0.0).alias("toxic"),
        F.when(ordinary > 0, evidence(toxic, ordinary - 1)).otherwise(0.0).alias("ordinary"))


def text_ratios(rows: DataFrame, evidence: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """``key, toxic, ratio, unseen`` for every row: the mean evidence of the text's different
    words, 0 without words.  ``unseen`` leaves a labelled document's own count out; it
    serves to fit the curve, while scores come from ``ratio``, which is the same for equal texts."""
    sizes = evidence.groupBy("documents").count().toPandas().sort_values("documents", ascending=False)
    fitting = sizes["documents"][sizes["count"].cumsum() <= common_words]
    common = evidence.where(F.col("documents") >= int(fitting.min()) if len(fitting) else F.lit(False)).toPandas()
    common = common.assign(word=common["word"].to_numpy(dtype=np.int64).view(np.uint64)).sort_values("word")
    shared = rows.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy(), common[["unlabelled", "toxic", "ordinary"]].to_numpy(dtype=float).T))

    @F.pandas_udf("n long, known double, known_unseen double, others array<long>")
    def look_up(texts: pd.Series, kinds: pd.Series) -> pd.DataFrame:
        words, values = shared.value
        found = []
        for text, kind in zip(texts, kinds):
            own = np.unique(letter_words(text))
            at = np.searchsorted(words, own)
            hit = np.zeros(len(own), dtype=bool)
            inside = at < len(words)
            hit[inside] = words[at[inside]] == own[inside]
            column = 0 if pd.isna(kind) else 1 if kind == 1 else 2
            found.append((len(own), float(values[0][at[hit]].sum()), float(values[column][at[hit]].sum()), own[~hit].view(np.int64)))
        return pd.DataFrame(found, columns=["n", "known", "known_unseen", "others"])

    # Each text's first entry holds its sums; its row number in place of a word spreads these entries over the join.
    texts = (rows.withColumn("row", F.monotonically_increasing_id()).withColumn("found", look_up("text", "toxic"))
             .select("row", "key", "toxic", "found.*"))
    entries = texts.select("row", "key", "toxic", "n", "known", "known_unseen", F.posexplode(F.concat(F.array("row"), "others")).alias("at", "word"))
    first = F.col("at") == 0
    entries = entries.select("row", "word", F.col("toxic").alias("kind"), first.alias("first"),
                             *(F.when(first, F.col(c)).alias(c) for c in ("key", "n", "known", "known_unseen")))
    added = F.when(F.col("kind") == 1, F.col("toxic")).when(F.col("kind") == 0, F.col("ordinary")).otherwise(F.col("unlabelled"))

    def mean(known: str, value: Column) -> Column:
        value = F.when(F.col("first"), F.col(known)).otherwise(F.coalesce(value, F.lit(0.0)))
        return F.sum(value) / F.greatest(F.max("n"), F.lit(1))

    return (entries.join(evidence.drop("documents"), "word", "left").groupBy("row")
            .agg(F.max("key").alias("key"), F.max("kind").alias("toxic"),
                 mean("known", F.col("unlabelled")).alias("ratio"), mean("known_unseen", added).alias("unseen")).drop("row"))


def fit_curve(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Slope, offset and scale of a logistic curve, each class with half the weight."""
    if len(np.unique(toxic)) < 2:
        return 0.0, 20.0 if toxic.any() else -20.0, 1.0
    scale = max(float(np.abs(ratios).mean()), 1e-9)
    x = np.column_stack((np.arcsinh(ratios / scale), np.ones(len(ratios))))
    weights = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weights * (toxic - p)) - 1e-3 * beta * (1, 0)
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag((1e-3, 1e-9))
        beta += np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1]), scale


def score_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """``key, score`` for every document; ``score`` is the probability of label 1.

    Only the rows in ``labels`` with label 0 or 1 are learned from; a document with
    several labels counts as toxic if any of them is 1.  Equal texts have
    equal scores, whatever their labels.  Null texts and texts without letters
    get the score of a text whose words tell nothing.  Without labels of both classes,
    all scores are near 0 (or 1, if all labels are 1).
    """
    rows = with_labels(documents, labels, key, text, label)
    evidence = word_evidence(materialise(word_counts(rows), "words"))
    ratios = materialise(text_ratios(rows, evidence), "ratios")
    sample = ratios.where("toxic is not null").select(F.col("unseen").alias("ratio"), "toxic", F.xxhash64(F.col("key").cast("string")).alias("draw"))
    share = F.lit(CALIBRATION_ROWS / max(sample.count(), 1))
    fitted = sample.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000).select("ratio", "toxic").toPandas()
    slope, offset, scale = fit_curve(fitted["ratio"].to_numpy(dtype=float), fitted["toxic"].to_numpy(dtype=float))
    score = 1 / (1 + F.exp(-(F.asinh(F.col("ratio") / scale) * slope + offset)))
    return ratios.select(F.col("key").alias(key), score.alias("score"))
