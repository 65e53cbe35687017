"""Column expressions shared by the operators."""

from wordmill.functions.draws import uniform
from wordmill.functions.estimates import distinct_estimate, distinct_sketch, proportion
from wordmill.functions.text import decode_utf8, nfkc_lower, split_lines
from wordmill.functions.tokens import (
    SEPARATORS, TOKEN_PATTERN, WORD_PATTERN, casefold_words, is_blank,
    is_space_or_tab, letter_words, strip_space, tokens)

__all__ = [
    "SEPARATORS", "TOKEN_PATTERN", "WORD_PATTERN", "casefold_words",
    "decode_utf8", "distinct_estimate", "distinct_sketch", "is_blank", "is_space_or_tab", "letter_words", "nfkc_lower",
    "proportion", "split_lines", "strip_space", "tokens", "uniform",
]
