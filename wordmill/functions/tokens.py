"""Tokenizer expressions.

Two word definitions are used throughout:

* a *token* is a maximal run of characters other than the six ASCII
  separators below.  Case, punctuation and Unicode form are kept, and
  no-break or other Unicode spaces stay inside tokens;
* a *letter word* is a maximal run of Unicode letters, marks and numbers
  (general categories L, M and N); everything else separates words.

Both are Java regular expressions evaluated by built-in functions, so
tokenization stays inside whole-stage code generation.  The character class
is spelled out instead of using ``\\s``, whose meaning differs between regex
engines (vertical tab in particular).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators: space, tab, line feed, vertical tab, form feed and
# carriage return.
SEPARATORS = " \t\n\x0b\f\r"

# A token: one or more characters that are not separators.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"

# A letter word: one or more Unicode letters, marks or numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# What lies between the matches of the two patterns.  Splitting there gives the same
# words as matching them, several times as fast.
_BETWEEN = {TOKEN_PATTERN: r"[ \t\n\x0B\f\r]+", WORD_PATTERN: r"[^\p{L}\p{M}\p{N}]+"}


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the matches of ``pattern`` in ``text``; null for null text."""
    separators = _BETWEEN.get(pattern)
    if separators is None:
        return F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_remove(F.split(text, separators), "")


def letter_words(text: Column) -> Column:
    """Array of letter words, case kept."""
    return tokens(text, WORD_PATTERN)


def casefold_words(text: Column) -> Column:
    """Array of letter words of the lower-cased text."""
    return tokens(F.lower(text), WORD_PATTERN)


def is_blank(text: Column) -> Column:
    """True when ``text`` is null or holds nothing but separators."""
    return text.isNull() | (F.translate(text, SEPARATORS, "") == "")


# White space around a value: ASCII white space, the separator controls
# U+001C..U+001F and U+0085, and the Unicode space separators (category Z).
_EDGE_SPACE = r"^[\s\x1C-\x1F\x85\p{Z}]+|[\s\x1C-\x1F\x85\p{Z}]+$"


def strip_space(text: Column) -> Column:
    """``text`` without surrounding white space of any kind (``trim`` removes
    only U+0020)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_space_or_tab(text: Column) -> Column:
    """True when ``text`` is empty or only spaces and tabs (null stays null)."""
    return F.translate(text, " \t", "") == ""
