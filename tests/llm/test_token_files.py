"""Token files: the ids read back are those that the tokenizer gives."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill import session
from wordmill.llm import jobs, token_files

# A tokenizer made for these tests: words of the letters a to f, in lower case, with merges.
TOKENIZER = json.dumps({
    "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": {"type": "Lowercase"},
    "pre_tokenizer": {"type": "Whitespace"}, "post_processor": None, "decoder": None,
    "model": {"type": "BPE", "dropout": None, "unk_token": "?", "continuing_subword_prefix": None, "end_of_word_suffix": None,
              "fuse_unk": False, "byte_fallback": False, "vocab": {c: i + 2 for i, c in enumerate(["?", *"abcdef", "ab", "cd", "abcd"])},
              "merges": [["a", "b"], ["c", "d"], ["ab", "cd"]]}})


@pytest.mark.parametrize("count", [1, 5, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50, 49_000, 2 ** 32 - 1])
def test_blocks_round_trip(count, top):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, top, count, dtype=np.uint32)
    ids[rng.random(count) < 0.02] = 2 ** 32 - 1
    data = token_files.pack_segment(3, 4, [7, None, -1], [ids, ids[:0], ids[:3]]) + b"\n"
    first, second = token_files.segments(data * 2)
    assert (first.part, second.number, first.keys.tolist(), first.keyless.tolist()) == (3, 4, [7, 0, -1], [False, True, False])
    assert (second.ids() == np.concatenate((ids, ids[:3]))).all()
    assert (first.ids(count // 2, count) == ids[count // 2:]).all()


def test_broken_files_are_noticed():
    data = token_files.pack_segment(0, 0, [1], [np.arange(9, dtype=np.uint32)]) + b"\n"
    with pytest.raises(ValueError):
        list(token_files.segments(data[:-1] + b"x"))


def expected(rows, tokenizer):
    """The rows of the result, by encoding one text after the other."""
    at, found = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        found.append((key, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return found


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_all_documents_in_order(spark, monkeypatch, by_word):
    from tokenizers import Tokenizer
    for name, value in (("SEGMENT_IDS", 50), ("SEGMENTS_PER_FILE", 2), ("LOT_BYTES", 100), ("KNOWN_WORDS", 5), ("WORDS_AT_ONCE", 3)):
        monkeypatch.setattr(token_files, name, value)
    texts = ["abcd ab\tCD\n", None, "", " \x0b ", "f" * 3000 + " é", "same text", "a b c d e f " * 40]
    rows = [(2 ** 60 + i * 7 % 40, texts[i % 7]) for i in range(40)] + [(-5, "ab"), (None, "cd a"), (None, "cd a")] + [(3, "abc")] * 60
    # The other columns clash with names used inside.
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, row int").repartition(3)
    found = token_files.token_files(documents, TOKENIZER, 1, by_word=by_word)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected(rows, Tokenizer.from_str(TOKENIZER))


@pytest.mark.parametrize("by_word", [True, False])
def test_tasks_hold_few_texts_at_once(spark, monkeypatch, by_word):
    def checked(texts, lots=token_files.lots):
        if len(texts) > 50:
            raise ValueError(f"{len(texts)} texts in one batch")
        return lots(texts)
    monkeypatch.setattr(token_files, "lots", checked)
    monkeypatch.setattr(session, "BATCH_BYTES", 20_000)
    documents = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("abcd " * 200).alias("text")).coalesce(1)
    assert token_files.token_files(documents, TOKENIZER, 1, by_word=by_word).where("n_tokens = 201").count() == 2000


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_files(none, TOKENIZER, 1).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_tokens(spark, data_dir, scale):
    from tokenizers import Tokenizer
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.document_tokens(spark, f"{data_dir}/{scale}")
    assert sorted(map(tuple, found.collect())) == expected(rows, Tokenizer.from_file(f"{folder}/word_bpe_49k.json"))
