"""wordmill: word-frequency analysis and reproducible sampling on Spark.

The package is a set of lazy functions that take and return Spark
DataFrames.  Everything runs as built-in Spark expressions (JVM side,
whole-stage code generation) except Unicode NFKC normalisation, which
Spark lacks and which runs as an Arrow-batched Pandas UDF.

Layout:

* ``functions`` -- column expressions: tokens, UTF-8 repair, line splitting,
  keyed uniform draws, proportion estimates.
* ``sources``   -- table loading and text-file scans.
* ``operators`` -- DataFrame -> DataFrame building blocks (tokenize, counts,
  top-k, sampling, estimation, deduplication, file validation, Monte Carlo).
* ``plans``     -- named jobs over a folder of tables, one per report.
* ``streaming`` -- Structured Streaming jobs over a landing folder of the
  line feed, with checkpointed state and idempotent sinks.
"""

import sys

from pyspark import cloudpickle

from wordmill.operators.estimates import estimate_fraction
from wordmill.operators.sampling import fixed_size_sample, sample_rows, with_uniform
from wordmill.operators.words import bigram_count, tokenize, top_k, word_count
from wordmill.session import build_session, fresh_folder, scratch_root
from wordmill.sources.text import read_text_lines

# The few Python functions that run on executors (the NFKC UDF and the
# first-copy state function) are shipped with each task by value, so the
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "bigram_count", "build_session", "estimate_fraction", "fixed_size_sample", "fresh_folder",
    "read_text_lines", "sample_rows", "scratch_root", "tokenize", "top_k", "with_uniform", "word_count",
]
