"""Keyed uniform draws that do not depend on partitioning.

``rand(seed)`` depends on how rows are split into partitions, so a sample
taken with it changes when the data is repartitioned.  Here a draw is a pure
function of (seed, draw name, key): the first six hex digits of the MD5 of
the text ``"{seed}:{name}:{key}"``, read as an integer and divided by 2**24.
Rows sharing a key always get the same draw, different names or seeds give
independent draws, and the draw can be recomputed anywhere (including in
another engine) from the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six hex digits span 2**24 values.
DRAW_SCALE = 16777216.0


def uniform(key: Column, name: str, seed: int | Column = 42) -> Column:
    """Draw in [0, 1) in steps of 2**-24; null when the key is null."""
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_text, F.lit(f":{name}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 6)
    return F.conv(digits, 16, 10).cast("long") / F.lit(DRAW_SCALE)
