"""From raw documents to a training mix, in five steps.

Each step takes ``(spark, docs, folder)``, works on all documents that the step
before has kept, and returns them with the columns of ``documents``.  Rows are told
apart by themselves, not by their ids, so ids may repeat or be null; columns beside those
of ``documents`` pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import contamination, language, mixing, secrets, simhash
from wordmill.llm.components import materialise, sent_to_all
from wordmill.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Whole rows as the column ``doc``, beside the columns that the steps look at."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", "lang", "source")


def text_apart(docs: DataFrame) -> DataFrame:
    """Like ``packed``, for steps that write their rows: no text is in them twice."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "doc_id", "text")


def text_in_place(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``text_apart`` has taken apart."""
    return rows.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, and correct ``lang``."""
    model = language.learn_languages(docs.select("doc_id", "text", "lang"))
    found = language.identify_language(packed(docs), model).where(~F.col("language.rejected"))
    return found.select(F.col("doc").withField("lang", F.col("language.lang_pred")).alias("doc")).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return text_in_place(simhash.keep_first(text_apart(docs)), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = materialise(text_apart(docs).select("doc", "text", F.monotonically_increasing_id().alias("row")), "rows")
    found = contamination.contamination(rows, read_table(spark, folder, "benchmark"), key="row")
    return text_in_place(rows.join(sent_to_all(found.where("contaminated").select("row")), "row", "left_anti"), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random strings by a mark."""
    rows = packed(docs)
    found = secrets.find_secrets(rows, secrets.learn_ratios(secrets.labelled_strings(rows)))
    clean = found.select("doc", secrets.redact(F.col("text"), F.col("secrets")).alias("text"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(F.col("doc").withField("text", F.col("text")).withField("n_chars", size).alias("doc")).select("doc.*")


def balanced_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to balanced shares of sources, languages and topics.

    ``keep_rate`` is added, in place of a column of that name.
    """
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))}
    kept = mixing.mix(packed(docs), dimensions).where("kept")
    return kept.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "keep_rate"), "keep_rate")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", balanced_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the ``documents`` of ``folder``; each step's result is
    written to the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = materialise(step(spark, docs, folder), name)
    return docs
