"""Each batch report against DuckDB SQL that states what it returns."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wordmill.plans import corpus, corpus_sql, feed, feed_sql, files, files_sql, orders, orders_sql, runs, runs_sql

# DuckDB's lower() uses simple case mapping (no final sigma, dotted capital I
# becomes a plain i), so the lower-cased reports are checked against Python's
# str.lower() in test_brute_force.py instead.
CASES = [
    (corpus.document_top_words, corpus_sql.TOP_20_WORDS_SQL),
    (corpus.tokenize, corpus_sql.TOKENS_SQL),
    (corpus.word_count, corpus_sql.WORD_COUNT_SQL),
    (corpus.word_count_letters, corpus_sql.LETTER_WORD_COUNT_SQL),
    (corpus.corpus_stats, corpus_sql.CORPUS_STATS_SQL),
    (corpus.word_count_by_lang, corpus_sql.WORD_COUNT_BY_LANG_SQL),
    (corpus.word_count_by_source, corpus_sql.WORD_COUNT_BY_SOURCE_SQL),
    (corpus.top_words_per_lang, corpus_sql.TOP_10_WORDS_PER_LANG_SQL),
    (corpus.word_doc_frequency, corpus_sql.WORD_DOC_FREQUENCY_SQL),
    (corpus.bigram_count, corpus_sql.BIGRAM_COUNT_SQL),
    (corpus.word_length_profile, corpus_sql.WORD_LENGTH_PROFILE_SQL),
    (corpus.sampled_word_count, corpus_sql.SAMPLED_WORD_COUNT_SQL),
    (corpus.word_share_estimate, corpus_sql.THE_SHARE_SQL),
    (corpus.document_lines, corpus_sql.DOCUMENT_LINES_SQL),
    (corpus.conversation_word_count_by_role, corpus_sql.CONVERSATION_WORD_COUNT_BY_ROLE_SQL),
    (orders.with_uniform, orders_sql.WITH_UNIFORM_SQL),
    (orders.sample_rows, orders_sql.SAMPLE_ROWS_SQL),
    (orders.estimate_fraction, orders_sql.FINISHED_SHARE_SQL),
    (orders.estimate_fraction_by_group, orders_sql.FINISHED_SHARE_BY_PRIORITY_SQL),
    (orders.stratified_fraction_estimate, orders_sql.STRATIFIED_FINISHED_SQL),
    (orders.fixed_size_sample, orders_sql.SMALLEST_100_DRAWS_SQL),
    (orders.sample_size_by_fraction, orders_sql.NESTED_SAMPLE_SIZES_SQL),
    (orders.lineitem_cluster_sample, orders_sql.RETURNED_LINE_SHARE_SQL),
    (orders.weighted_lineitem_sample, orders_sql.PRICE_SAMPLE_SQL),
    (orders.bootstrap_share_interval, orders_sql.RETURNED_SHARE_INTERVAL_SQL),
    (runs.run_failures_by_resources, runs_sql.FAILURES_BY_RESOURCES_SQL),
    (runs.pi_per_run, runs_sql.PI_PER_RUN_SQL),
    (runs.pi_convergence, runs_sql.PI_CONVERGENCE_SQL),
    (runs.run_latest_state, runs_sql.RUN_LATEST_STATE_SQL),
    (files.latest_file_versions, files_sql.CURRENT_FILE_VERSIONS_SQL),
    (files.text_file_validation, files_sql.FILE_VALIDATION_SQL),
    (feed.line_stream_dedup, feed_sql.MESSAGES_SQL),
    (feed.line_stream_quarantine, feed_sql.QUARANTINE_SQL),
    (feed.stream_sample_rows, feed_sql.FEED_SAMPLE_SQL),
    (feed.stream_word_count, feed_sql.MESSAGE_WORD_COUNT_SQL),
    (feed.stream_word_count_by_source, feed_sql.MESSAGE_WORD_COUNT_BY_SOURCE_SQL),
    (feed.stream_line_counts_by_source, feed_sql.SOURCE_HEALTH_SQL),
    (feed.late_line_report, feed_sql.LATE_LINES_BY_DAY_SQL),
    (feed.stream_blank_share_estimate, feed_sql.BLANK_SHARE_BY_SOURCE_SQL),
    (feed.windowed_stream_word_count, feed_sql.WINDOWED_WORD_COUNT_SQL),
    (feed.stream_windowed_line_counts, feed_sql.WINDOWED_LINE_COUNTS_SQL),
    (feed.stream_vocabulary_growth, feed_sql.VOCABULARY_GROWTH_SQL),
    (files.backup_coverage, files_sql.BACKUP_COVERAGE_SQL),
    (feed.feed_gaps, feed_sql.FEED_GAPS_SQL),
    (feed.top_words_per_source, feed_sql.TOP_10_WORDS_PER_SOURCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(query(spark, folder), folder, sql)
