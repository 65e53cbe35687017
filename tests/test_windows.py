"""Event-time windows of a small made-up feed: each is emitted once, and final."""

from __future__ import annotations

import datetime as dt

from wordmill.plans import feed as batch
from wordmill.session import fresh_folder
from wordmill.streaming import jobs, windows
from wordmill.streaming.sources import FEED_SCHEMA, feed_stream


def row(seq, day, minute, line, event=None):
    at = dt.datetime(2026, 3, day, 12, minute)
    return ("s", seq, day * 100 + minute, event or at, at, line)


def test_windows_are_emitted_once(spark):
    late = dt.datetime(2026, 3, 2, 12, 5)
    days = [[row(1, 2, 0, "a b"), row(2, 2, 5, "a"), row(2, 2, 5, "a")], [row(3, 3, 0, "c"), row(4, 3, 5, "too late", late)],
            [row(1, 4, 0, "a b", late), row(5, 4, 0, None)], [row(6, 5, 0, "d d")]]
    base = fresh_folder(spark, "windows")

    def catch_up():
        jobs.run_until_caught_up(windows.start_windowed_word_count(feed_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/state"))

    for rows in days:
        frame = spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1)
        for folder in ("landing", "text_lines.parquet"):
            frame.write.mode("append").parquet(f"{base}/{folder}")
        catch_up()
        found = windows.read_windowed_word_count(spark, f"{base}/out")
        whole = batch.windowed_stream_word_count(spark, base).select(*found.columns)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    catch_up()  # a restart without new files emits nothing
    assert sorted(map(tuple, windows.read_emitted(spark, f"{base}/out").select("word", "n").collect())) == [("a", 2), ("b", 1), ("c", 1)]
