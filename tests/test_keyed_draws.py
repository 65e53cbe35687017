"""Draws for whole arrays of keys, and the jobs that need very many of them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from wordmill.functions.md5_draws import decimals, draw_numbers
from wordmill.operators import estimates


@pytest.mark.parametrize("prefix", ["42:x:", "-9:boot200:", "p" * 44, "p" * 50, "p" * 70])
def test_draws_are_those_of_single_keys(prefix):
    for start, stop in ((0, 1_200), (99_990, 100_020), (999_999_998, 1_000_000_003)):
        drawn = np.concatenate([draw_numbers(prefix.encode(), keys) for keys in decimals(start, stop)])
        assert drawn.tolist() == [int(hashlib.md5(f"{prefix}{i}".encode()).hexdigest()[:6], 16) for i in range(start, stop)]


def test_replicates_are_summed_before_they_leave_a_task():
    rows = pa.RecordBatch.from_pydict({"by": [7, None, 7, None], "cluster": ["1", "22", "3", None], "lines": [2, 1, 5, 4], "hits": [1, 0, 5, 4]})
    sums = {row["by"]: row for row in estimates.replicate_sums(rows, replicates=3, seed=42).to_pylist()}
    assert set(sums) == {7, None} and sums[7]["lines"][0] == 7 and sums[None]["lines"][0] == 5

    def weight(replicate, key):
        draw = int(hashlib.md5(f"42:boot{replicate}:{key}".encode()).hexdigest()[:6], 16) / 2 ** 24
        return sum(draw >= p for p in (0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462, 0.9963401531726563))

    for r in (1, 2, 3):
        assert sums[7]["hits"][r] == weight(r, 1) + 5 * weight(r, 3) and sums[None]["lines"][r] == weight(r, 22)
