"""Words of a text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs get unrelated outputs."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of bytes other than U+0020 and U+0009..U+000D."""
    return spans((data != 32) & ((data < 9) | (data > 13)))


def letter_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters in ``text``, with A-Z in lower case.  All
    characters from U+0080 on count as letters."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    starts, ends = spans((data >= 128) | ((data >= 97) & (data <= 122)))
    return hash_spans(data, starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans don't overlap."""
    if len(starts) == 0:
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()), _MULTIPLIER)
    powers = np.multiply.accumulate(powers)
    letters = data[np.repeat(starts, lengths) + within].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(mix(letters) * powers[within], firsts)
    return mix(sums + lengths.astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes.

    Runs are put together from runs of 1, 2, 4, ... words, so the work is
    logarithmic in ``length``.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    block, size, at = words, 1, 0
    while True:
        if length & size:
            total = mix(total * _MULTIPLIER + block[at:at + n])
            at += size
        size *= 2
        if size > length:
            return total
        half = size // 2
        block = mix(block[:-half] * _MULTIPLIER + block[half:])
