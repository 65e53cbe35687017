"""Many texts as one array of word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from wordmill.llm.wordhash import mix

# Texts are taken in lots of about so many bytes, or one longer text.
LOT_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, count: int) -> np.ndarray:
    """The powers 0 to ``count - 1`` of ``base``, modulo 2 ** 64."""
    found = np.full(max(count, 1), base, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)[:count]


def lots(texts: pd.Series, size: int = LOT_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` with about ``size`` characters each."""
    ends = np.cumsum([len(t or "") for t in texts]) // size
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)] if len(texts) else [0]
    return map(slice, edges[:-1], edges[1:])


class Words:
    """The words of ``texts``, as runs of bytes that ``separators`` doesn't hold.

    ``start`` and ``end`` are places in ``data``, the texts with a line feed after each;
    ``text`` is the number of each word's text.
    """

    def __init__(self, texts: list[str | None], separators: bytes, lower: bool = False) -> None:
        encoded = [(t or "").encode() for t in texts]
        joined = b"\n".join([*encoded, b""])
        self.data = joined.lower() if lower else joined
        self.bytes = np.frombuffer(self.data, dtype=np.uint8)
        apart = np.zeros(256, dtype=bool)
        apart[list(separators + b"\n")] = True
        edges = np.diff(np.concatenate(([True], apart[self.bytes])).view(np.int8))
        self.start, self.end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        self.ends = np.cumsum([len(t) + 1 for t in encoded])
        self.text = np.searchsorted(self.ends, self.start, "right")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.empty(0, dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_LETTER[self.bytes] * powers(_STEP, len(self.bytes)))))
        return mix((sums[self.end] - sums[self.start]) * powers(_BACK, len(self.bytes))[self.start] + (self.end - self.start).astype(np.uint64))
