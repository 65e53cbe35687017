"""Length percentiles within the rank error that they promise."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wordmill.plans import corpus


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_length_quantiles(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lengths = defaultdict(list)
    for text, lang in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect():
        if text is not None:
            lengths[lang].append(len(text.encode().split()))
    found = corpus.document_length_quantiles(spark, folder).collect()
    assert {(r["lang"], r["q"]) for r in found} == {(lang, q) for lang in lengths for q in corpus.LENGTH_QUANTILES}
    assert len(found) == len(lengths) * len(corpus.LENGTH_QUANTILES)
    last = {}
    for lang, q, documents, estimate in sorted(found, key=lambda r: r["q"]):
        own = lengths[lang]
        assert documents == len(own) and estimate in own and estimate >= last.get(lang, 0)
        assert sum(n < estimate for n in own) <= (q + 0.01) * len(own) and sum(n <= estimate for n in own) >= (q - 0.01) * len(own)
        last[lang] = estimate
