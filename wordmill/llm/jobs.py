"""The operators applied to a folder of tables, one function per result.

Each function takes a session and the folder, and covers every row and the whole
of every text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import collocations, contamination, html_text, language, metric_tree, mixing, passages, periodic, resampling, secrets, simhash, token_files, toxicity
from wordmill.sources.tables import read_table


def held_out(key: Column, parts: int, part: int) -> Column:
    """True for the rows kept from training: one in ``parts``, by checksum."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = held_out(F.col("doc_id"), 4, 2)
    model = language.learn_languages(documents.where(~held))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held.alias("held_out"), "language.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling rate and the draw of each document in a balanced mix."""
    documents = read_table(spark, folder, "documents")
    mixed = mixing.mix(documents, {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))})
    return mixed.select("doc_id", "source", "lang", "keep_rate", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each kind."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, secrets.learn_ratios(secrets.labelled_strings(documents)))

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.BASE_PATTERNS))
    return found.select("doc_id", *map(count, secrets.BASE_PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    held = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").where(~held)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of documents that leans towards those labelled as good.

    As many documents are selected as are good among the labelled ones.
    """
    labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1))
    share = labels.agg(F.avg("quality")).first()[0]
    return resampling.resample(read_table(spark, folder, "documents"), labels.where("quality = 1"), share or 0.0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other vectors of every fiftieth embedding."""
    return metric_tree.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages from earlier documents."""
    left = passages.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the token ids of each document stand in the token files, and their checksum.

    ``tokenizers`` is the folder of the tokenizer's file, by default the environment's
    ``TOKENIZER_DIR``.  Its tokenizer drops white space, so words are encoded one by one.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_files.token_files(read_table(spark, folder, "documents"), file.read(), end_id=1, by_word=True)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """How each document repeats itself, and what is left without repetitions."""
    return periodic.run_report(read_table(spark, folder, "documents"))
