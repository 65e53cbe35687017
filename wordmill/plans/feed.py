"""Reports over the line feed (``text_lines``) computed over the whole table.

These are the batch forms of the feed jobs; ``wordmill.streaming`` runs the
same logic incrementally over a landing folder and reaches the same final
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.draws import uniform
from wordmill.functions.estimates import distinct_estimate, distinct_sketch, proportion
from wordmill.functions.text import nfkc_lower
from wordmill.functions.tokens import WORD_PATTERN, casefold_words, is_blank, strip_space, tokens
from wordmill.operators import feed as FD
from wordmill.operators import gaps as GP
from wordmill.operators import words as W
from wordmill.operators.sampling import SAMPLE_DRAW
from wordmill.sources.tables import read_table

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
TEN_MINUTES = 600 * 1_000_000
ONE_HOUR = 3600 * 1_000_000


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return FD.messages(_feed(spark, folder))


# ---- message-level tables ----------------------------------------------------

def line_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message, its first row plus ``copies``."""
    return _messages(spark, folder)


def line_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows unfit for event-time jobs, with the reason, one per copy."""
    return quarantined(_feed(spark, folder))


def quarantined(feed: DataFrame) -> DataFrame:
    checked = feed.withColumn("reason", FD.quarantine_reason())
    return checked.where(F.col("reason").isNotNull()).select("source", "seq", "batch_id", "arrival_time", "reason")


def sampled_feed(feed: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Rows whose message draw is below ``fraction``; copies go together."""
    return feed.where(uniform(FD.message_key_text(), SAMPLE_DRAW, SAMPLE_SEED) < F.lit(fraction))


def stream_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 10% down-sample of the feed, keyed on the message."""
    return sampled_feed(_feed(spark, folder))


# ---- word counts -----------------------------------------------------------

def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over messages (each counted once)."""
    return W.word_count(_messages(spark, folder), "line")


def stream_word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, n)`` over messages."""
    return W.word_count(_messages(spark, folder), "line", by=["source"])


def top_words_per_source(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(source, rank, word, n)``: the ``k`` most frequent tokens per source.

    Sources are very uneven in size; the ranking's partial group limit keeps
    at most ``k`` rows per source and task before the shuffle, so a source
    holding a large share of the feed is not funnelled into one task.
    """
    counts = W.word_count(_messages(spark, folder), "line", by=["source"])
    return W.top_k(counts, k, by=["source"])


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` after NFKC normalisation and lower-casing of each line."""
    normalized = _messages(spark, folder).select(nfkc_lower(F.col("line")).alias("line"))
    return W.word_count(normalized, "line", pattern=WORD_PATTERN)


def stopword_filtered_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(rank, word, n)``: top lower-cased letter words without stop words.

    The stop list is trimmed, lower-cased and deduplicated, then removed with
    an anti join, which the planner broadcasts when the list is small.
    """
    stop = (read_table(spark, folder, "stop_words")
            .select(F.lower(strip_space(F.col("word"))).alias("word")).distinct())
    counts = W.word_count(_messages(spark, folder), words=casefold_words(F.col("line")))
    return W.top_k(counts.join(stop, "word", "left_anti"), k)


def stream_top_words_hourly(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``(window_start, rank, word, n)``: top lower-cased letter words per
    event-time hour."""
    msgs = _messages(spark, folder).where(F.col("event_time").isNotNull())
    event = F.unix_micros(F.col("event_time"))
    hourly = msgs.select(F.timestamp_micros(event - F.pmod(event, F.lit(ONE_HOUR))).alias("window_start"),
                         F.explode(casefold_words(F.col("line"))).alias("word"))
    counts = hourly.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return W.top_k(counts, k, by=["window_start"])


def approx_top_words(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """``(word, n_estimate, total_tokens)``: words above ``share`` of all tokens.

    Counts are exact (a grouped count with partial aggregation), which is
    within any error bound; the total is a scalar subquery over them.
    """
    counts = W.word_count(_messages(spark, folder), "line")
    total = counts.agg(F.sum("n").cast("long")).scalar()
    return (counts.withColumn("total_tokens", total).where(F.col("n") >= F.lit(share) * F.col("total_tokens"))
            .select("word", F.col("n").alias("n_estimate"), "total_tokens"))


def approx_distinct_words_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, distinct_estimate)``: HyperLogLog vocabulary size per source."""
    exploded = _feed(spark, folder).select("source", F.explode(tokens(F.col("line"))).alias("word"))
    return exploded.groupBy("source").agg(
        distinct_estimate(distinct_sketch(F.col("word"))).alias("distinct_estimate"))


def trending_words(msgs: DataFrame, k: int = 20, days_before: int = 7) -> DataFrame:
    """``(day, rank, word, n, n_before, score)``: per UTC event day the ``k``
    lower-cased letter words whose share rose most against the days before.

    The score is the log-likelihood ratio of the two counts.
    """
    words = msgs.where(F.col("event_time").isNotNull()).select(
        FD.utc_day(F.col("event_time")).alias("day"), F.explode(casefold_words(F.col("line"))).alias("word"))
    daily = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    number = F.unix_date("day")
    # One row per day and word, then one per day.
    before = Window.partitionBy("word").orderBy(number).rangeBetween(-days_before, -1)
    all_before = Window.orderBy(number).rangeBetween(-days_before, -1)
    totals = daily.groupBy("day").agg(F.sum("n").alias("total")).withColumn("total_before", F.sum("total").over(all_before))
    n, n_before, total, total_before = (F.col(c) for c in ("n", "n_before", "total", "total_before"))
    rising = (daily.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
              .join(totals, "day").where(n * total_before > n_before * total))
    share = (n + n_before) / (total + total_before)
    earlier = F.when(n_before > 0, n_before * F.log(n_before / (total_before * share))).otherwise(0.0)
    scored = rising.withColumn("score", F.round(2 * (n * F.log(n / (total * share)) + earlier), 6))
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "n", "n_before", "score"))


def trending_words_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words per day that rose most against the seven days before."""
    return trending_words(_messages(spark, folder))


def words_by_arrival_day(msgs: DataFrame) -> DataFrame:
    """``(day, word, n)`` by the UTC day on which each message arrived."""
    return W.word_count(msgs.withColumn("day", FD.utc_day(F.col("arrival_time"))), "line", by=["day"])


def daily_snapshots(added: DataFrame, days: DataFrame) -> DataFrame:
    """``(day, word, n)``: the counts as they stood at the end of each of ``days``.

    ``added`` has what each day added to a word's count.  A count is repeated for
    the days until the next change; ``days`` is one short array.
    """
    order = Window.partitionBy("word").orderBy("day")
    running = added.where("day IS NOT NULL").select(
        "word", "day", F.sum("n").over(order).cast("long").alias("n"), F.lead("day").over(order).alias("next"))
    shown = running.where("n > 0").withColumn("days", days.agg(F.collect_set("day")).scalar())
    until = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("next").isNull() | (d < F.col("next"))))
    return shown.select(F.explode(until).alias("day"), "word", "n")


def word_count_incremental_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the feed as of the end of each arrival day."""
    feed = _feed(spark, folder)
    return daily_snapshots(words_by_arrival_day(FD.messages(feed)), feed.select(FD.utc_day(F.col("arrival_time")).alias("day")))


# ---- missing messages ----------------------------------------------------------

def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets that each source still owed at the end of every arrival day, as ranges."""
    feed = _feed(spark, folder)
    days = feed.agg(F.collect_set(FD.utc_day(F.col("arrival_time")))).scalar()
    return GP.missing_ranges(GP.merge_ranges(GP.shown_on(GP.arrived_ranges(feed), days)))


# ---- per-source health and lateness ------------------------------------------

def source_health(msgs: DataFrame) -> DataFrame:
    """Per-source rows, messages, repeats, null and blank lines, tokens,
    late messages and event-time range, from the message table."""
    line = F.col("line")
    late = FD.delay_micros() > F.lit(ONE_HOUR)
    agg = msgs.groupBy("source").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(line.isNull(), F.lit(1))).alias("null_lines"),
        F.count(F.when(line.isNotNull() & is_blank(line), F.lit(1))).alias("blank_lines"),
        F.sum(F.coalesce(F.size(tokens(line)), F.lit(0))).alias("tokens"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    return agg.select("source", F.col("rows").cast("long"), "messages",
                      (F.col("rows") - F.col("messages")).cast("long").alias("repeats"),
                      "null_lines", "blank_lines", F.col("tokens").cast("long"), "late",
                      "first_event", "last_event")


def stream_line_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return source_health(_messages(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, day, messages, late, max_delay_seconds)`` per event day."""
    msgs = _messages(spark, folder).where(F.col("event_time").isNotNull())
    delay = FD.delay_micros()
    per_day = msgs.groupBy("source", FD.utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > F.lit(ONE_HOUR), F.lit(1))).alias("late"),
        F.max(delay).alias("_max"))
    return per_day.select("source", "day", "messages", "late",
                          (F.col("_max") / F.lit(1_000_000.0)).alias("max_delay_seconds"))


def stream_blank_share_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, share of messages without words, from a 10% message sample."""
    sample = sampled_feed(_messages(spark, folder))
    counts = sample.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_blank(F.col("line")), F.lit(1))).alias("hits"))
    estimate, std_error = proportion(F.col("hits"), F.col("n"))
    return counts.select("source", "n", "hits", estimate, std_error)


# ---- event-time windows closed by the watermark -------------------------------

def windowed_word_count(feed: DataFrame) -> DataFrame:
    """``(window_start, window_end, word, n)`` over ten-minute windows."""
    kept = FD.in_time(FD.messages(feed), FD.batch_watermarks(feed), TEN_MINUTES)
    exploded = kept.select("window_start", "window_end", F.explode(tokens(F.col("line"))).alias("word"))
    return exploded.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("n"))


def windowed_line_counts(feed: DataFrame) -> DataFrame:
    """``(source, window_start, window_end, messages, blank)``."""
    kept = FD.in_time(FD.messages(feed), FD.batch_watermarks(feed), TEN_MINUTES)
    return kept.groupBy("source", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_blank(F.col("line")), F.lit(1))).alias("blank"))


def windowed_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_word_count(_feed(spark, folder))


def stream_windowed_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_line_counts(_feed(spark, folder))


# ---- vocabulary growth ---------------------------------------------------------

def vocabulary_growth(feed: DataFrame) -> DataFrame:
    """``(batch_id, rows, new_words, vocabulary)`` in batch order.

    A word is new in the first batch it occurs in: one grouped ``min`` per
    word, then a count per batch.  The running vocabulary is a cumulative
    sum over one row per batch.
    """
    first_seen = (feed.select("batch_id", F.explode(tokens(F.col("line"))).alias("word"))
                  .groupBy("word").agg(F.min("batch_id").alias("batch_id")))
    new_words = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_words"))
    rows = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    per_batch = rows.join(new_words, "batch_id", "left").select(
        "batch_id", "rows", F.coalesce(F.col("new_words"), F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("vocabulary", F.sum("new_words").over(running).cast("long"))


def stream_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary_growth(_feed(spark, folder))
