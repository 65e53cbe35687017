"""Keyed uniform draws for whole arrays of keys.

They are the draws of ``functions.draws``, for jobs that need very many of them: the MD5
sums of thousands of short texts are computed side by side.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np

SINES = [int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)]
SHIFTS = [(7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)]
START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
ONE_BLOCK = 55
CHUNK = 35_000


def decimals(start: int, stop: int) -> Iterator[np.ndarray]:
    """The numbers from ``start`` (0 or more) up to ``stop`` as rows of ASCII digits, those of equal length together."""
    while start < stop:
        length = len(str(start))
        end = min(stop, 10 ** length)
        rest, digits = np.arange(start, end), np.empty((end - start, length), np.uint8)
        for column in range(length - 1, -1, -1):
            tens = rest // 10
            digits[:, column] = rest - 10 * tens + 48
            rest = tens
        yield digits
        start = end


def draw_numbers(prefix: bytes, keys: np.ndarray) -> np.ndarray:
    """The first 24 bits of the MD5 of ``prefix`` and each row of bytes in ``keys``."""
    length = len(prefix) + keys.shape[1]
    if length > ONE_BLOCK:
        return np.array([int.from_bytes(hashlib.md5(prefix + key.tobytes()).digest()[:3], "big") for key in keys], np.uint32)
    parts = [_one_block(prefix, keys[at:at + CHUNK], length) for at in range(0, len(keys), CHUNK)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def _one_block(prefix: bytes, keys: np.ndarray, length: int) -> np.ndarray:
    used = length // 4 + 1
    text = np.zeros((len(keys), 4 * used), np.uint8)
    text[:, :len(prefix)] = np.frombuffer(prefix, np.uint8)
    text[:, len(prefix):length] = keys
    text[:, length] = 0x80
    varying = np.ascontiguousarray(text.view("<u4").T)
    a, b, c, d = (np.full(len(keys), x, np.uint32) for x in START)
    mixed, spare = np.empty_like(a), np.empty_like(a)
    # The last three steps don't change the part of the sum that is needed.
    for i in range(61):
        turn = i // 16
        if turn == 0:
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
        elif turn == 1:
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
        elif turn == 2:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
        else:
            np.invert(d, out=mixed)
            mixed |= b
            mixed ^= c
        a += mixed
        word = (i, 5 * i + 1, 3 * i + 5, 7 * i)[turn] % 16
        if word < used:
            a += varying[word]
        a += np.uint32((SINES[i] + (8 * length if word == 14 else 0)) % 2 ** 32)
        shift = SHIFTS[turn][i % 4]
        np.right_shift(a, np.uint32(32 - shift), out=spare)
        a <<= np.uint32(shift)
        a |= spare
        a += b
        a, b, c, d = d, a, b, c
    b += np.uint32(START[0])
    return (b & 0xFF) << 16 | b & 0xFF00 | b >> 16 & 0xFF
