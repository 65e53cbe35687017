"""Missing offsets of a small made-up feed, in one go and as its files arrive."""

from __future__ import annotations

import datetime as dt

import pytest

from wordmill.plans import feed as batch
from wordmill.session import fresh_folder
from wordmill.streaming import gaps, jobs
from wordmill.streaming.sources import FEED_SCHEMA, feed_stream

FAR = 10 ** 13
EDGE = 1 << 20


def rows(day, source, offsets):
    at = dt.datetime(2026, 3, day, 23, 59)
    return [(source, seq, day, None, at, None) for seq in offsets]


# The last file brings rows of the third, after those of the fifth.
FILES = [rows(2, "a", [5, 1, 1, FAR]) + rows(2, "b", [0]), rows(3, "a", [3, 9]), rows(5, "b", [EDGE - 1, EDGE, EDGE + 2]),
         rows(3, "a", [2, 6, 7, 8, 5]) + rows(3, "c", [-3, 1])]


def expected(files):
    arrived = [(r[4].date(), r[0], r[1]) for file in files for r in file]
    found = []
    for day in {a[0] for a in arrived}:
        for source in {a[1] for a in arrived}:
            seen = sorted({a[2] for a in arrived if a[0] <= day and a[1] == source})
            found += [(day, source, p + 1, q - 1, q - p - 1) for p, q in zip(seen, seen[1:]) if q > p + 1]
    return sorted(found)


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_gaps_while_files_arrive(spark, files_per_trigger):
    base = fresh_folder(spark, "gaps")
    for done, part in ((FILES[:2], FILES[:2]), (FILES, FILES[2:])):
        for file in part:
            for folder in ("landing", "text_lines.parquet"):
                spark.createDataFrame(file, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/{folder}")
        jobs.run_until_caught_up(gaps.start_gaps(feed_stream(spark, f"{base}/landing", files_per_trigger), f"{base}/out", f"{base}/state"))
        want = expected(done)
        assert want and sorted(map(tuple, gaps.read_gaps(spark, f"{base}/out").collect())) == want
        assert sorted(map(tuple, batch.feed_gaps(spark, base).collect())) == want
