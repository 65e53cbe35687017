"""Running counts when files split batches and arrive out of order."""

from __future__ import annotations

import datetime as dt
import uuid

from wordmill.session import scratch_root
from wordmill.streaming import jobs
from wordmill.streaming.sources import feed_stream

SCHEMA = "source string, seq long, batch_id long, event_time timestamp, arrival_time timestamp, line string"


def test_counts_do_not_depend_on_files(spark):
    def row(seq, batch, line):
        at = dt.datetime(2026, 3, 2, 0, batch)
        return ("s", seq, batch, at, at, line)

    # Made-up feed: batch 5 in two files, an older batch last, and for message 1 a
    # late copy that comes before the one counted first.
    files = [[row(1, 5, "old words")], [row(2, 5, "b b")], [row(3, 6, "c")], [row(1, 4, "new"), row(4, 4, "d")], [row(2, 7, "b b")]]
    base = f"{scratch_root(spark)}/ledger-{uuid.uuid4().hex}"
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
    query = jobs.start_word_count(feed_stream(spark, f"{base}/in", files_per_trigger=1), f"{base}/out", f"{base}/state")
    jobs.run_until_caught_up(query)
    assert {r["word"]: r["n"] for r in jobs.read_word_count(spark, f"{base}/out").collect()} == {"new": 1, "b": 2, "c": 1, "d": 1}
    # A message costs nothing once its epoch is over.
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
