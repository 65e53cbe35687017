"""Each step on rows with null and repeated ids and clashing column names, and on no rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wordmill.llm import mixing
from pyspark.sql import functions as F

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, language string, secrets string, rate int, _base int, "
          "row string, doc string, keep_rate int, _place int, simhash int")
ITEM = "what is the name of the river that flows through the old town of the north"


def prose(seed, stems="ba ke li mo nu", words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(stems.split(), k=rng.randint(1, 4))) for _ in range(words))


def rows():
    own = [(i, prose(i, "ba ke li mo nu" if i % 2 else "schr ung tz pf heit"), "xx" if i % 2 else "yy") for i in range(40)]
    own += [(None, prose(90), "xx"), (None, prose(91) + " " + ITEM, "xx"), (7, ITEM + " " + prose(92), "xx"), (7, prose(93), None),
            (None, prose(94) + " password=abcdefghijklmnop", "xx"), (3, prose(3), "xx"), (60, None, None), (61, "", "xx")]
    return [(*r, "web", len(r[1] or ""), "l", "s", 1, 2, "r", "d", 3, 4, 5) for r in own]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def texts_after(spark, folder, name, docs):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert set(found.columns) == set(docs.columns)
    taken = found.collect()
    assert all(r["secrets"] == "s" and r["row"] == "r" and r["doc"] == "d" and r["_place"] == 4 for r in taken)
    return sorted(r["text"] or "" for r in taken)


def test_steps(spark, folder):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    texts = sorted(r[1] or "" for r in rows())
    assert texts_after(spark, folder, "language", docs) == [t for t in texts if t]
    # The null and the empty text are one group, and so is the text that stands twice.
    assert texts_after(spark, folder, "near_duplicates", docs) == sorted(set(texts))
    assert texts_after(spark, folder, "decontamination", docs) == [t for t in texts if ITEM not in t]
    clean = texts_after(spark, folder, "secrets", docs)
    assert clean == sorted(t.replace("password=abcdefghijklmnop", "[SECRET]") for t in texts)
    assert set(texts_after(spark, folder, "mixing", docs)) <= set(texts)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_rows(spark, folder, name):
    assert texts_after(spark, folder, name, spark.createDataFrame([], SCHEMA)) == []


def test_the_sample_has_the_target_shares(spark):
    """The shares of what is drawn are compared, not those of the weights."""
    rng = random.Random(2)
    documents = [(i, "a b c d", rng.choices("pqr", (80, 15, 5))[0], rng.choices("xy", (9, 1))[0]) for i in range(40_000)]
    frame = spark.createDataFrame(documents, "doc_id long, text string, source string, lang string")
    targets = {"source": {"p": 0.5, "q": 0.3, "r": 0.2}, "lang": {"x": 0.7, "y": 0.3}}
    tables = {d: spark.createDataFrame(list(t.items()), "value string, share double") for d, t in targets.items()}
    kept = mixing.mix(frame, {d: F.col(d) for d in targets}, tables).where("kept").toPandas()
    for dimension, shares in targets.items():
        assert kept[dimension].value_counts(normalize=True).to_dict() == pytest.approx(shares, abs=0.03)


def test_texts_are_written_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    rows = corpus_pipeline.text_apart(docs)
    assert "text" not in rows.schema["doc"].dataType.names
    back = corpus_pipeline.text_in_place(rows, docs.columns)
    assert back.columns == docs.columns and back.collect() == docs.collect()
