"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform
from wordmill.functions.tokens import WORD_PATTERN
from wordmill.operators import estimates as E
from wordmill.operators import files as FL
from wordmill.operators import sampling as S
from wordmill.operators import words as W
from wordmill.operators.montecarlo import pi_trials
from wordmill.sources.text import read_text_lines

SAMPLE_LINE = b'"hello spark hello kubernetes" \n'


def _write(data: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="wordmill-text-")
    with open(os.path.join(folder, "part.txt"), "wb") as fh:
        fh.write(data)
    return folder


def test_sample_text_counts(spark):
    lines = read_text_lines(spark, _write(SAMPLE_LINE))
    default = {r.word: r.n for r in W.word_count(lines, "line").collect()}
    assert default == {'"hello': 1, "hello": 1, "spark": 1, 'kubernetes"': 1}
    letters = {r.word: r.n for r in W.word_count(lines, "line", pattern=WORD_PATTERN).collect()}
    assert letters == {"hello": 2, "spark": 1, "kubernetes": 1}


TOKEN_CASES = [
    (None, []),
    ("", []),
    (" \t\n", []),
    ("a  b\ta\nb\r\n", ["a", "b", "a", "b"]),
    ("Spark spark spark,", ["Spark", "spark", "spark,"]),
    ("a\x0bb", ["a", "b"]),
    ("a\xa0b", ["a\xa0b"]),
    ("été Straße", ["été", "Straße"]),
    ("云计算 云计算", ["云计算", "云计算"]),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id INT, text STRING")
    out = W.tokenize(df, "text").collect()
    got = {i: [] for i in range(len(TOKEN_CASES))}
    for r in sorted(out, key=lambda r: (r.id, r.pos)):
        got[r.id].append(r.word)
    assert got == {i: want for i, (_, want) in enumerate(TOKEN_CASES)}
    assert all(isinstance(r.pos, int) for r in out)


# Byte strings made up for the test: a byte-order mark, mixed line endings,
# a stray invalid byte and an empty file.
BYTE_CASES = [
    (b"\xef\xbb\xbfa b\r\n\r\nc\rd", ["a b", "", "c", "d"]),
    (b"a \xff b\n", ["a � b"]),
    (b"", []),
    (b"\n", [""]),
    (b"x\n\ny", ["x", "", "y"]),
]


def test_file_lines_from_bytes(spark):
    rows = [(i, f"/data/f{i}.txt", data) for i, (data, _) in enumerate(BYTE_CASES)]
    df = spark.createDataFrame(rows, "file_id BIGINT, path STRING, content BINARY")
    got = {i: [] for i in range(len(BYTE_CASES))}
    for r in sorted(FL.file_lines(df).collect(), key=lambda r: (r.file_id, r.line_no)):
        got[r.file_id].append(r.line)
    assert got == {i: want for i, (_, want) in enumerate(BYTE_CASES)}


@pytest.mark.parametrize("data,want", BYTE_CASES[:3])
def test_read_text_lines(spark, data, want):
    got = [r.line for r in read_text_lines(spark, _write(data)).collect()]
    assert sorted(got) == sorted(want)


def test_pi_known_answer(spark):
    first = spark.range(1).select(uniform(F.col("id"), "x", 42).alias("x"), uniform(F.col("id"), "y", 42).alias("y")).first()
    assert first.x == pytest.approx(0.03887307643890381, abs=1e-15)
    assert first.y == pytest.approx(0.5485385060310364, abs=1e-15)
    runs = spark.createDataFrame([(1, 2, 42)], "run_id BIGINT, slices_used INT, seed_used BIGINT")
    for parallelism in (1, 2, 7):
        row = pi_trials(runs, parallelism).first()
        assert (row.n, row.hits) == (200000, 157180)
        assert row.estimate == pytest.approx(3.1436)
        assert row.std_error == pytest.approx(0.003669, abs=1e-6)


def test_pi_runs_without_trials(spark):
    runs = spark.createDataFrame([(1, 0, 42), (2, -3, 7)], "run_id BIGINT, slices_used INT, seed_used BIGINT")
    rows = {r.run_id: r for r in pi_trials(runs, 4).collect()}
    assert [(rows[i].n, rows[i].hits, rows[i].estimate, rows[i].std_error) for i in (1, 2)] == [(0, 0, None, None)] * 2


def test_estimator_edge_cases(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "ok BOOLEAN")
    row = E.estimate_fraction(df, F.col("ok")).first()
    assert (row.n, row.hits, row.estimate, row.std_error) == (4, 2, 0.5, 0.25)
    empty = E.estimate_fraction(df.limit(0), F.col("ok")).first()
    assert (empty.n, empty.hits, empty.estimate, empty.std_error) == (0, 0, None, None)
    scaled = E.estimate_fraction(df, F.col("ok"), scale=-4.0).first()
    assert scaled.estimate == -2.0 and scaled.std_error == 1.0


def test_fraction_out_of_range(spark):
    df = spark.range(5)
    for bad in (-0.1, 1.5):
        with pytest.raises(ValueError):
            S.sample_rows(df, "id", bad)


def test_samples_nest_and_ignore_partitioning(spark):
    df = spark.range(0, 20000).union(spark.createDataFrame([(None,)], "id BIGINT"))
    small = {r.id for r in S.sample_rows(df, "id", 0.05).collect()}
    large = {r.id for r in S.sample_rows(df.repartition(7), "id", 0.2).collect()}
    assert small < large and None not in large
    assert {r.id for r in S.sample_rows(df.repartition(3), "id", 0.05).collect()} == small
    assert S.sample_rows(df, "id", 0.0).count() == 0
    assert S.sample_rows(df, "id", 1.0).count() == 20000


def test_fixed_size_sample_agrees_with_bernoulli(spark):
    df = spark.range(0, 5000)
    fixed = S.fixed_size_sample(df.repartition(5), "id", 100).collect()
    assert len(fixed) == 100
    cutoff = max(r.u for r in fixed)
    bern = {r.id for r in S.sample_rows(df, "id", cutoff + 2 ** -25).collect()}
    assert {r.id for r in fixed} == bern
    assert {r.id for r in S.fixed_size_sample(df, "id", 50).collect()} < {r.id for r in fixed}


def test_word_counts_survive_repartitioning(spark):
    df = spark.createDataFrame([(i, "a b a c\nb a") for i in range(50)], "id INT, text STRING")
    one = {r.word: r.n for r in W.word_count(df.coalesce(1), "text").collect()}
    many = {r.word: r.n for r in W.word_count(df.repartition(9), "text").collect()}
    assert one == many == {"a": 150, "b": 100, "c": 50}


def test_top_k_breaks_ties_by_binary_order(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("É", 3), ("z", 1)], "word STRING, n BIGINT")
    got = [(r.rank, r.word) for r in W.top_k(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "É")]


def test_bigrams_do_not_span_texts(spark):
    df = spark.createDataFrame([(1, "a b\nc"), (2, "c a"), (3, "solo"), (4, None)], "id INT, text STRING")
    got = {(r.first, r.second): r.n for r in W.bigram_count(df).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1}


def test_stratified_estimate_by_hand(spark):
    rows = [("h1", True, True), ("h1", True, False), ("h1", False, True), ("h2", True, True),
            ("h2", False, False), (None, False, True)]
    df = spark.createDataFrame(rows, "h STRING, sampled BOOLEAN, hit BOOLEAN")
    r = E.stratified_estimate(df, "h", F.col("hit"), F.col("sampled")).first()
    # h1: N=3, n=2, p=0.5; h2: N=2, n=1, p=1; null stratum has no sample.
    assert (r.population, r.n, r.strata) == (6, 3, 2)
    assert r.total_estimate == pytest.approx(3 * 0.5 + 2 * 1.0)
    assert r.total_std_error == pytest.approx(math.sqrt(9 * 0.25 / 2))
    assert r.share_estimate == pytest.approx(3.5 / 6)


def test_strip_space_matches_python_strip(spark):
    from wordmill.functions.tokens import strip_space
    values = [" Me ", "\tFam\n", "\xa0Su\u3000", "Goo", "  ", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "w STRING")
    got = [r.s for r in df.select(strip_space(F.col("w")).alias("s")).collect()]
    assert got == [v.strip() for v in values]


def test_replayed_epoch_keeps_the_completed_write(spark):
    from wordmill.session import fresh_folder
    from wordmill.streaming.sinks import read_epochs, write_epoch

    out = fresh_folder(spark, "epochs")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, n BIGINT")
    write_epoch(rows, out, 0)
    write_epoch(rows.where("word = 'b'"), out, 0)  # other rows, to tell the two writes apart
    write_epoch(rows.limit(1), out, 1)
    got = sorted((r.epoch, r.word) for r in read_epochs(spark, out, "word STRING, n BIGINT").collect())
    assert got == [(0, "a"), (0, "b"), (1, "a")]


def test_hot_message_collapses_before_the_shuffle(spark, capsys):
    import datetime as dt

    from wordmill.operators.feed import messages

    # Made-up feed rows: one message redelivered 30,000 times (a third of the
    # rows), with an earlier copy hidden among them, plus 60,000 single rows.
    base = dt.datetime(2026, 3, 2, 12, 0)
    hot = spark.range(30000).select(
        F.lit("feed-main").alias("source"), F.lit(7).cast("long").alias("seq"),
        (F.col("id") + 10).alias("batch_id"), F.lit(base).cast("timestamp").alias("event_time"),
        (F.lit(base).cast("timestamp") + F.make_interval(secs=F.col("id") + 60)).alias("arrival_time"),
        F.lit("again").alias("line"))
    first = spark.createDataFrame([("feed-main", 7, 5, base, base + dt.timedelta(seconds=30), "first")],
                                  "source STRING, seq BIGINT, batch_id BIGINT, event_time TIMESTAMP, "
                                  "arrival_time TIMESTAMP, line STRING")
    cold = spark.range(60000).select(
        F.lit("edge").alias("source"), F.col("id").alias("seq"), F.lit(1).cast("long").alias("batch_id"),
        F.lit(base).cast("timestamp").alias("event_time"), F.lit(base).cast("timestamp").alias("arrival_time"),
        F.lit("x").alias("line"))
    feed = hot.unionByName(first).unionByName(cold).repartition(12)
    table = messages(feed)
    capsys.readouterr()
    table.explain()
    assert "partial_min" in capsys.readouterr().out
    row = table.where("source = 'feed-main'").first()
    assert (row.line, row.batch_id, row.copies) == ("first", 5, 30001)
    assert table.count() == 60001


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_word_count_plan_stays_in_the_jvm(spark, capsys):
    df = spark.createDataFrame([(i % 3, "a b c a") for i in range(100)], "g INT, text STRING")
    plan = _plan(W.word_count(df, "text", by=["g"]), capsys)
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, capsys):
    counts = spark.createDataFrame([("big" if i % 10 else "small", f"w{i}", i) for i in range(1000)],
                                   "lang STRING, word STRING, n BIGINT")
    plan = _plan(W.top_k(counts, 10, by=["lang"]), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    got = W.top_k(counts, 10, by=["lang"]).collect()
    assert sorted((r.lang, r.rank) for r in got) == sorted([("big", k) for k in range(1, 11)] + [("small", k) for k in range(1, 11)])
