"""Language identification by compression.

A text compresses best next to text of its own language.  For each language a
Zstandard dictionary of raw sample text is kept; a text is encoded with every
dictionary, and the language of the smallest result is its language.  A text
whose two best languages give nearly the same size is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

# Each dictionary holds at most this many bytes of sample text, taken from at
# most this many documents.
DICTIONARY_BYTES = 131072
DOCUMENTS_PER_LANGUAGE = 200

# Texts are encoded in pieces of this many bytes.  Within a longer piece, a text
# is its own best dictionary, which blurs the difference between languages.
PIECE_BYTES = 2048
LEVEL = 6

# A text is rejected if the second-best size is less than this share larger.
MIN_MARGIN = 0.002

RESULT = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, the language of most rows first."""

    samples: tuple[tuple[str, bytes], ...]


def letters_only(text: Column) -> Column:
    """``text`` in lower case with every run of other characters than letters
    and marks as one space; empty if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))).otherwise("")


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Gather sample text from rows with a language and at least one letter.

    For each language the ``DOCUMENTS_PER_LANGUAGE`` rows with the smallest
    hashes of their keys are used, if they hold 20 to ``DICTIONARY_BYTES / 16``
    characters; a language that has only shorter or longer texts gives what
    fits.  The number of languages is taken to be small.
    """
    words = letters_only(F.col(text))
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    fits = F.length(text).between(20, DICTIONARY_BYTES // 16)
    order = Window.partitionBy("lang").orderBy(F.desc("fits"), "draw", "key")
    chosen = (rows.select(F.col(lang).alias("lang"), F.col(key).alias("key"), fits.alias("fits"),
                          F.xxhash64(F.col(key).cast("string")).alias("draw"))
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= DOCUMENTS_PER_LANGUAGE).collect())
    if not chosen:
        return LanguageModel(())
    keys = sorted({row["key"] for row in chosen if row["key"] is not None})
    found = (rows.where(F.col(key).isin(keys))
             .select(F.col(lang).alias("lang"), F.substring(words, 1, DICTIONARY_BYTES).alias("words"))
             .orderBy("lang", F.xxhash64("words"), "words").collect())
    samples: dict[str, bytes] = {}
    for row in found:
        piece = (row["words"] + " ").encode()
        have = samples.get(row["lang"], b"")
        if not have or len(have) + len(piece) <= DICTIONARY_BYTES:
            samples[row["lang"]] = have + piece[:DICTIONARY_BYTES]
    counts = {row["lang"]: row["count"] for row in rows.groupBy(F.col(lang).alias("lang")).count().collect()}
    return LanguageModel(tuple(sorted(samples.items(), key=lambda item: (-counts[item[0]], item[0]))))


def compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """One encoder per language, with the sample text as its dictionary."""
    made = []
    for lang, sample in samples:
        dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)))
    return made


def classify(words: str | None, encoders: list[tuple[str, zstandard.ZstdCompressor]],
             min_margin: float) -> tuple[str, float, float, bool]:
    """Language, score, margin and rejection of a text prepared by
    ``letters_only``."""
    if not words or not encoders:
        return UNKNOWN, 0.0, 0.0, True
    data = words.encode()
    pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    # sorted() keeps the order of equal sizes: a tie goes to the commoner language.
    sizes = sorted(((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in encoders), key=lambda x: x[0])
    best = sizes[0][0]
    margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
    score = 1.0 / sum(2.0 ** max(best - size, -1000) for size, _ in sizes)
    return sizes[0][1], score, margin, margin < min_margin


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add a struct column ``language`` with the fields of ``RESULT``.

    ``score`` is near 1 for a clear decision and 1 / languages for a tie.  A
    text that is null or has no letter is ``und`` with score 0, and rejected.
    ``margin`` is the relative gap between the two smallest sizes.
    """
    samples = documents.sparkSession.sparkContext.broadcast(model.samples)

    @F.pandas_udf(RESULT)
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = compressors(samples.value)
        for words in batches:
            yield pd.DataFrame([classify(w, encoders, min_margin) for w in words],
                               columns=["lang_pred", "score", "margin", "rejected"])

    return documents.withColumn("language", language(letters_only(F.col(text))))
