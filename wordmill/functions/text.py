"""Byte decoding, line splitting and Unicode normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Line terminators: CRLF, lone CR and lone LF, CRLF tried first.
LINE_BREAK = r"\r\n|\r|\n"

# The byte-order mark as a decoded character.
BOM = "\ufeff"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes to text.

    Each maximal invalid byte sequence becomes U+FFFD (``make_valid_utf8``
    follows the Unicode practice of substituting maximal subparts) and one
    leading byte-order mark is dropped.  Null bytes give null text.
    """
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^" + BOM, "")


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``, terminators removed.

    LF, CRLF and CR each end a line, blank lines are kept and a final
    terminator does not start another line, so empty text has no lines.
    """
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == "",
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


@F.pandas_udf(T.StringType())
def nfkc_lower(text: pd.Series) -> pd.Series:
    """NFKC-normalise, then lower-case, each value (Arrow-batched).

    Spark has no Unicode normalisation function, so this is the one Python
    step in the library; the tokenization after it runs in the JVM.
    """
    return text.map(lambda value: None if value is None
                    else unicodedata.normalize("NFKC", value).lower())
