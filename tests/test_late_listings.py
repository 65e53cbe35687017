"""Files that are listed late still enter the per-path word counts."""

from __future__ import annotations

import datetime as dt
import uuid

from wordmill.plans import files
from wordmill.session import scratch_root


def test_late_and_older_listings_are_merged(spark):
    folder = f"{scratch_root(spark)}/late-{uuid.uuid4().hex}"

    def listed(file_id, path, day, modified, content):
        rows = [(file_id, path, bytearray(content), dt.datetime(2026, 3, modified), dt.datetime(2026, 3, day))]
        schema = "file_id long, path string, content binary, modified_at timestamp, listed_at timestamp"
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/text_files.parquet")

    def words():
        found = files.incremental_file_word_merge(spark, folder, table_root=f"{folder}/table")
        return {(r["path"], r["word"]): r["n"] for r in found.collect()}

    listed(1, "a.txt", 5, 4, b"one one")
    assert words() == {("a.txt", "one"): 2}
    listed(2, "b.txt", 5, 4, b"two")  # on a committed day
    listed(3, "c.txt", 2, 1, b"three")  # on an older day
    listed(4, "a.txt", 2, 1, b"outdated")
    assert words() == {("a.txt", "one"): 2, ("b.txt", "two"): 1, ("c.txt", "three"): 1}
