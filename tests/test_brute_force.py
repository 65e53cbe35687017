"""Reports checked against plain-Python computations over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute as R
from wordmill.plans import corpus, feed, files

SCALES = ["sf0.001", "odd"]


def as_counter(df, *cols) -> Counter:
    return Counter({tuple(r[c] for c in cols[:-1]) if len(cols) > 2 else r[cols[0]]: r[cols[-1]]
                    for r in df.collect()})


@pytest.mark.parametrize("scale", SCALES)
def test_read_lines(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = Counter()
    for f in R.readable(R.distinct_files(R.table(folder, "text_files"))):
        for i, line in enumerate(R.lines(R.decode(f["content"])), start=1):
            want[(f["file_id"], i, line)] += 1
    got = Counter((r.file_id, r.line_no, r.line) for r in files.read_lines(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_file_word_count(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = Counter()
    for f in R.readable(R.current_files(R.table(folder, "text_files"))):
        want.update(R.TOKEN.findall(R.decode(f["content"])))
    got = {r.word: r.n for r in files.file_word_count(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_word_count_by_directory(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = Counter()
    for f in R.readable(R.current_files(R.table(folder, "text_files"))):
        d = f["path"].rsplit("/", 1)[0]
        for w in R.TOKEN.findall(R.decode(f["content"])):
            want[(d, w)] += 1
    got = {(r.directory, r.word): r.n for r in files.word_count_by_directory(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_line_frequency(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n, fs = Counter(), defaultdict(set)
    for f in R.readable(R.current_files(R.table(folder, "text_files"))):
        for line in R.lines(R.decode(f["content"])):
            if line.strip(" \t") == "":
                continue
            n[line] += 1
            fs[line].add(f["file_id"])
    got = {r.line: (r.n, r.files) for r in files.line_frequency(spark, folder).collect()}
    assert got == {k: (v, len(fs[k])) for k, v in n.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_file_line_stats(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = {}
    for f in R.readable(R.distinct_files(R.table(folder, "text_files"))):
        text = R.decode(f["content"])
        ls = R.lines(text)
        want[f["file_id"]] = (f["path"], len(ls), sum(1 for x in ls if x.strip(" \t") == ""),
                              len(R.TOKEN.findall(text)), sum(len(x) for x in ls),
                              max((len(x) for x in ls), default=0))
    got = {r.file_id: (r.path, r.lines, r.blank_lines, r.tokens, r.chars, r.max_line_chars)
           for r in files.file_line_stats(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_non_ascii_share(spark, data_dir, scale):
    import hashlib
    folder = f"{data_dir}/{scale}"
    n = hits = 0
    for f in R.current_files(R.table(folder, "text_files")):
        if R.hidden(f["path"]):
            continue
        u = int(hashlib.md5(f"42:sample:{f['path']}".encode()).hexdigest()[:6], 16) / 16777216.0
        if u >= 0.1:
            continue
        n += 1
        c = f["content"]
        if c is not None:
            body = c[3:] if c.startswith(b"\xef\xbb\xbf") else c
            hits += any(b >= 0x80 for b in body)
    row = files.file_non_ascii_share_estimate(spark, folder).first()
    assert (row.n, row.hits) == (n, hits)


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_file_word_merge(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = {}
    for f in R.readable(R.current_files(R.table(folder, "text_files"))):
        for w, c in Counter(R.TOKEN.findall(R.decode(f["content"]))).items():
            want[(f["path"], w)] = (c, f["file_id"])
    got = {(r.path, r.word): (r.n, r.file_id) for r in files.incremental_file_word_merge(spark, folder).collect()}
    assert got == want


def test_incremental_merge_resumes_after_stop(spark, data_dir):
    from wordmill.session import fresh_folder

    folder = f"{data_dir}/odd"
    root = fresh_folder(spark, "resume-path-words")
    for _ in range(4):
        files.incremental_file_word_merge(spark, folder, table_root=root, max_runs=1)
    resumed = files.incremental_file_word_merge(spark, folder, table_root=root)
    once = files.incremental_file_word_merge(spark, folder)
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_word_count_casefold(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = Counter()
    for d in R.table(folder, "documents"):
        if d["text"] is not None:
            want.update(R.LETTERS.findall(d["text"].lower()))
    got = {r.word: r.n for r in corpus.word_count_casefold(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_word_count_normalized(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = Counter()
    for m in R.messages(R.table(folder, "text_lines")):
        if m["line"] is not None:
            want.update(R.LETTERS.findall(R.nfkc_lower(m["line"])))
    got = {r.word: r.n for r in feed.word_count_normalized(spark, folder).collect()}
    assert got == dict(want)


def _ranked(counter: Counter, k: int):
    order = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [(i + 1, w, n) for i, (w, n) in enumerate(order[:k])]


@pytest.mark.parametrize("scale", SCALES)
def test_stream_top_words_hourly(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    per_hour = defaultdict(Counter)
    for m in R.messages(R.table(folder, "text_lines")):
        if m["event_time"] is None or m["line"] is None:
            continue
        hour = m["event_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        per_hour[hour].update(R.LETTERS.findall(m["line"].lower()))
    want = {(h, rank): (w, n) for h, c in per_hour.items() for rank, w, n in _ranked(c, 5)}
    got = {(r.window_start, r.rank): (r.word, r.n) for r in feed.stream_top_words_hourly(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_stopword_filtered_top_words(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    stop = {r["word"].strip().lower() for r in R.table(folder, "stop_words")}
    c = Counter()
    for m in R.messages(R.table(folder, "text_lines")):
        if m["line"] is not None:
            c.update(w for w in R.LETTERS.findall(m["line"].lower()) if w not in stop)
    got = [(r.rank, r.word, r.n) for r in feed.stopword_filtered_top_words(spark, folder).orderBy("rank").collect()]
    assert got == _ranked(c, 20)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_words_within_5_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact, toks = defaultdict(set), Counter()
    for d in R.table(folder, "documents"):
        if d["text"] is not None:
            ws = R.TOKEN.findall(d["text"])
            exact[d["lang"]].update(ws)
            toks[d["lang"]] += len(ws)
    got = {r.lang: (r.tokens, r.distinct_estimate) for r in corpus.approx_distinct_words(spark, folder).collect()}
    assert set(got) == {k for k in exact if toks[k] > 0}
    for lang, (tokens, est) in got.items():
        assert tokens == toks[lang]
        assert abs(est - len(exact[lang])) <= 0.05 * len(exact[lang])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_words_by_source_within_5_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = defaultdict(set)
    for r in R.table(folder, "text_lines"):
        if r["line"] is not None:
            exact[r["source"]].update(R.TOKEN.findall(r["line"]))
    got = {r.source: r.distinct_estimate for r in feed.approx_distinct_words_by_source(spark, folder).collect()}
    assert set(got) == {k for k, v in exact.items() if v}
    for source, est in got.items():
        assert abs(est - len(exact[source])) <= 0.05 * len(exact[source])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_words_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    c = Counter()
    for m in R.messages(R.table(folder, "text_lines")):
        if m["line"] is not None:
            c.update(R.TOKEN.findall(m["line"]))
    total = sum(c.values())
    rows = feed.approx_top_words(spark, folder).collect()
    got = {r.word: r.n_estimate for r in rows}
    assert all(r.total_tokens == total for r in rows)
    assert {w for w, n in c.items() if n >= 0.001 * total} <= set(got)
    for w, est in got.items():
        assert c[w] >= 0.0005 * total
        assert c[w] <= est <= c[w] + 0.0005 * total
