"""DuckDB SQL stating what the line-feed reports return, over the whole
table (the streaming jobs must reach the same final tables)."""

_TOKENS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
_BLANK = r"(line IS NULL OR regexp_full_match(line, '[ \t\n\x0B\f\r]*'))"

MESSAGES_SQL = """
SELECT source, seq, batch_id, event_time, arrival_time, line, copies
FROM (SELECT *, count(*) OVER (PARTITION BY source, seq) AS copies,
             row_number() OVER (PARTITION BY source, seq
                                ORDER BY arrival_time NULLS LAST, batch_id NULLS LAST, line NULLS LAST, event_time NULLS LAST) AS rn
      FROM text_lines)
WHERE rn = 1
"""

QUARANTINE_SQL = """
SELECT source, seq, batch_id, arrival_time,
       CASE WHEN event_time IS NULL THEN 'null_event_time' WHEN line IS NULL THEN 'null_line'
            WHEN event_time > arrival_time THEN 'event_after_arrival' END AS reason
FROM text_lines
WHERE event_time IS NULL OR line IS NULL OR event_time > arrival_time
"""

FEED_SAMPLE_SQL = """
SELECT * FROM text_lines
WHERE ('0x' || substr(md5('42:sample:' || source || ':' || seq), 1, 6))::BIGINT / 16777216.0 < 0.1
"""

MESSAGE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM ({MESSAGES_SQL})) GROUP BY word
"""

MESSAGE_WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS n
FROM (SELECT source, unnest({_TOKENS}) AS word FROM ({MESSAGES_SQL})) GROUP BY source, word
"""

SOURCE_HEALTH_SQL = f"""
SELECT source, sum(copies) AS rows, count(*) AS messages, sum(copies) - count(*) AS repeats,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND {_BLANK}) AS blank_lines,
       coalesce(sum(len({_TOKENS})), 0) AS tokens,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000) AS late,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({MESSAGES_SQL}) GROUP BY source
"""

LATE_LINES_BY_DAY_SQL = f"""
SELECT source, CAST(make_timestamp(CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000) AS DATE) AS day,
       count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000) AS late,
       max(epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM ({MESSAGES_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

BLANK_SHARE_BY_SOURCE_SQL = f"""
SELECT source, n, hits, hits / n AS estimate, sqrt((hits / n) * (1 - hits / n) / n) AS std_error
FROM (SELECT source, count(*) AS n, count(*) FILTER (WHERE {_BLANK}) AS hits
      FROM ({MESSAGES_SQL})
      WHERE ('0x' || substr(md5('42:sample:' || source || ':' || seq), 1, 6))::BIGINT / 16777216.0 < 0.1
      GROUP BY source)
"""

_WATERMARKS = """
SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS wm
FROM (SELECT batch_id, max(epoch_us(event_time)) AS m FROM text_lines GROUP BY batch_id)
"""

_IN_TIME = f"""
SELECT m.*, epoch_us(event_time) - epoch_us(event_time) % 600000000 AS ws
FROM ({MESSAGES_SQL}) m JOIN ({_WATERMARKS}) w USING (batch_id)
WHERE event_time IS NOT NULL
  AND (w.wm IS NULL OR epoch_us(event_time) - epoch_us(event_time) % 600000000 + 600000000 > w.wm)
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, word, count(*) AS n
FROM (SELECT ws, unnest({_TOKENS}) AS word FROM ({_IN_TIME})) GROUP BY ws, word
"""

WINDOWED_LINE_COUNTS_SQL = f"""
SELECT source, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE {_BLANK}) AS blank
FROM ({_IN_TIME}) GROUP BY source, ws
"""

VOCABULARY_GROWTH_SQL = f"""
WITH firsts AS (SELECT word, min(batch_id) AS batch_id
                FROM (SELECT batch_id, unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word),
     fresh AS (SELECT batch_id, count(*) AS new_words FROM firsts GROUP BY batch_id),
     per AS (SELECT batch_id, count(*) AS rows FROM text_lines GROUP BY batch_id)
SELECT batch_id, rows, coalesce(new_words, 0) AS new_words,
       sum(coalesce(new_words, 0)) OVER (ORDER BY batch_id) AS vocabulary
FROM per LEFT JOIN fresh USING (batch_id)
"""

TOP_10_WORDS_PER_SOURCE_SQL = f"""
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({MESSAGE_WORD_COUNT_BY_SOURCE_SQL}) QUALIFY rank <= 10
"""

FEED_GAPS_SQL = """
WITH arrived AS (SELECT source, seq, min(arrival_time::DATE) AS since FROM text_lines GROUP BY source, seq),
     days AS (SELECT DISTINCT arrival_time::DATE AS day FROM text_lines),
     shown AS (SELECT day, source, seq, lead(seq) OVER (PARTITION BY day, source ORDER BY seq) AS next
               FROM arrived JOIN days ON since <= day)
SELECT day, source, seq + 1 AS first_missing, next - 1 AS last_missing, next - seq - 1 AS missing
FROM shown WHERE next > seq + 1
"""
