"""DuckDB SQL stating what the corpus reports return, over views named after
the tables.  Used by the test suite as an independent check."""

# Token pattern and letter-word pattern, as in wordmill.functions.tokens.
_TOKENS = r"regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')"
_LETTERS = r"regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM documents) GROUP BY word
"""

TOP_20_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 20
"""

TOKENS_SQL = f"""
SELECT doc_id, lang, source, n_chars, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
FROM (SELECT doc_id, lang, source, n_chars, {_TOKENS} AS w FROM documents)
"""

LETTER_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_LETTERS}) AS word FROM documents) GROUP BY word
"""

CORPUS_STATS_SQL = f"""
SELECT (SELECT count(*) FROM documents) AS documents,
       (SELECT sum(len(string_split(text, chr(10)))) FROM documents WHERE text IS NOT NULL) AS lines,
       (SELECT sum(len({_TOKENS})) FROM documents) AS tokens,
       (SELECT count(DISTINCT word) FROM (SELECT unnest({_TOKENS}) AS word FROM documents)) AS distinct_words
"""

WORD_COUNT_BY_LANG_SQL = f"""
SELECT lang, word, count(*) AS n
FROM (SELECT lang, unnest({_TOKENS}) AS word FROM documents) GROUP BY lang, word
"""

WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS n
FROM (SELECT source, unnest({_TOKENS}) AS word FROM documents) GROUP BY source, word
"""

TOP_10_WORDS_PER_LANG_SQL = f"""
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_BY_LANG_SQL}) QUALIFY rank <= 10
"""

WORD_DOC_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_id) AS docs, count(*) AS n
FROM (SELECT doc_id, unnest({_TOKENS}) AS word FROM documents) GROUP BY word
"""

BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT doc_id, {_TOKENS} AS w FROM documents WHERE text IS NOT NULL),
     p AS (SELECT w[i] AS first, w[i + 1] AS second FROM t, range(1, len(w)) r(i))
SELECT first, second, count(*) AS n FROM p GROUP BY first, second
"""

WORD_LENGTH_PROFILE_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS tokens, count(DISTINCT word) AS distinct_words
FROM (SELECT unnest({_TOKENS}) AS word FROM documents) GROUP BY length(word)
"""

_SAMPLED_DOCS = """
SELECT * FROM documents
WHERE ('0x' || substr(md5('42:sample:' || doc_id), 1, 6))::BIGINT / 16777216.0 < 0.1
"""

SAMPLED_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n_sample, count(*) / 0.1 AS n_estimate
FROM (SELECT unnest({_TOKENS}) AS word FROM ({_SAMPLED_DOCS})) GROUP BY word
"""

THE_SHARE_SQL = f"""
SELECT 'the' AS word, n, hits, hits / n AS estimate, sqrt((hits / n) * (1 - hits / n) / n) AS std_error
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE list_contains({_TOKENS}, 'the')) AS hits
      FROM ({_SAMPLED_DOCS}))
"""

DOCUMENT_LINES_SQL = """
SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
"""

CONVERSATION_WORD_COUNT_BY_ROLE_SQL = f"""
SELECT role, word, count(*) AS n
FROM (SELECT role, unnest({_TOKENS}) AS word FROM conversations) GROUP BY role, word
"""
