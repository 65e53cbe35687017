"""Reports and ingestion jobs over a listing of raw text files (``text_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.estimates import proportion
from wordmill.functions.text import decode_utf8
from wordmill.functions.tokens import is_space_or_tab, tokens
from wordmill.operators import files as FL
from wordmill.operators import versions as V
from wordmill.operators import words as W
from wordmill.operators.commits import commit, committed_labels, last_commit, read_part
from wordmill.operators.feed import utc_day
from wordmill.operators.sampling import sample_rows
from wordmill.session import fresh_folder
from wordmill.sources.tables import read_table

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def _current_readable(listing: DataFrame) -> DataFrame:
    return FL.readable(FL.current_files(listing))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, line_no, line)`` for every readable file version."""
    files = FL.distinct_versions(FL.readable(_listing(spark, folder)))
    return FL.file_lines(files).select("file_id", "line_no", "line")


def file_word_counts(listing: DataFrame) -> DataFrame:
    """``(word, n)`` over the current, readable version of every path."""
    return W.word_count(_current_readable(listing), decode_utf8(F.col("content")))


def unreadable_paths(listing: DataFrame) -> DataFrame:
    """``(path, file_id)`` of current versions that cannot be read (no bytes)."""
    current = FL.current_measures(listing, unreadable=F.col("content").isNull())
    return current.where(F.col("unreadable") & ~FL.is_hidden(F.col("path"))).select("path", "file_id")


def write_file_word_count(spark: SparkSession, listing: DataFrame, table_root: str) -> DataFrame:
    """Write the counts table and the report of unreadable files as a new
    committed version under ``table_root``, replacing the earlier output for
    readers; returns the committed counts."""
    folder = commit(spark, table_root, {"counts": file_word_counts(listing),
                                        "unreadable": unreadable_paths(listing)})
    return spark.read.parquet(f"{folder}/counts")


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words across current files, write the table, return it."""
    return write_file_word_count(spark, _listing(spark, folder), fresh_folder(spark, "file-word-count"))


def text_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every listed version; write a table with one part for valid versions and
    one for quarantined ones.

    Returns ``(file_id, path, byte_length, is_valid, reason)`` for all
    versions, read back from that table.
    """
    out = fresh_folder(spark, "file-validation")
    checked = FL.validate_files(_listing(spark, folder))
    checked.write.partitionBy("is_valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def merge_file_versions(spark: SparkSession, table_root: str, incoming: DataFrame) -> DataFrame:
    """Upsert listing rows into the per-path table at ``table_root``.

    New paths are inserted, a newer version replaces the current one and an
    older one never does; the result is the same in any merge order.
    """
    previous = last_commit(spark, table_root)
    ledger = None if previous is None else read_part(spark, table_root, previous[0], "ledger")
    folder = commit(spark, table_root, {"ledger": V.merge_file_ledger(ledger, incoming)})
    return V.current_file_versions(spark.read.parquet(f"{folder}/ledger"))


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, file_id, modified_at, size_bytes, byte_length, versions)``."""
    return merge_file_versions(spark, fresh_folder(spark, "file-versions"), _listing(spark, folder))


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(line, n, files)``: repeated non-blank lines across current files."""
    lines = FL.file_lines(_current_readable(_listing(spark, folder)))
    lines = lines.where(~is_space_or_tab(F.col("line")))
    per_file = lines.groupBy("line", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("line").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))


def word_count_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    """``(directory, word, n)`` over current files, per folder."""
    files = _current_readable(_listing(spark, folder)).withColumn("directory", FL.directory(F.col("path")))
    return W.word_count(files, decode_utf8(F.col("content")), by=["directory"])


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, tokens and characters of every readable version."""
    return FL.file_line_stats(FL.readable(_listing(spark, folder)))


def file_non_ascii_share_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current files with a non-ASCII byte, from a 10% path sample.

    After UTF-8 repair every byte >= 0x80 is part of a non-ASCII character
    or became U+FFFD, so the test is a regex over the decoded text (from
    which a leading byte-order mark was dropped).
    """
    # All versions of a path share its draw, so the sample can be taken first.
    sample = sample_rows(_listing(spark, folder).where(~FL.is_hidden(F.col("path"))), "path", SAMPLE_FRACTION, SAMPLE_SEED)
    current = FL.current_measures(sample, non_ascii=decode_utf8(F.col("content")).rlike(r"[^\x00-\x7F]"))
    counts = current.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("non_ascii"), F.lit(1))).alias("hits"))
    estimate, std_error = proportion(F.col("hits"), F.col("n"))
    return counts.select("n", "hits", estimate, std_error)


def file_duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Current files with the same bytes under several paths, in the text folder and
    its backup."""
    columns = ["path", "file_id", "modified_at", "content"]
    backup = read_table(spark, folder, "backup_files").select(*columns)
    return FL.duplicate_contents(_listing(spark, folder).select(*columns).unionByName(backup))


def file_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each new version of a file added, removed and kept."""
    return FL.version_changes(_listing(spark, folder))


def backup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the backup could restore each current text file, and from which path.

    The backup's contents are written out first: many files can share one content, and
    Spark splits such a key only where no aggregate stands before the join.
    """
    contents = fresh_folder(spark, "backup-contents")
    FL.backed_up_contents(read_table(spark, folder, "backup_files")).write.parquet(contents)
    return FL.restorable(_listing(spark, folder), spark.read.parquet(contents))


# ---- incremental per-path word counts ---------------------------------------

def _path_words(files: DataFrame) -> DataFrame:
    readable = FL.readable(files)
    exploded = readable.select("path", "file_id", F.explode(tokens(decode_utf8(F.col("content")))).alias("word"))
    return exploded.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"), F.first("file_id").alias("file_id"))


def merge_path_words(current: DataFrame | None, words: DataFrame | None,
                     incoming: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Fold one batch of listing rows into ``(current, words)``.

    ``current`` is ``(path, file_id, modified_at)`` of the version each path's
    words come from; ``words`` is ``(path, word, n, file_id)``.  A path is
    replaced only when the batch holds a newer version (greater
    ``(modified_at, file_id)``); its old words are dropped and the new
    version's words inserted.  The batch's current files and its newer
    versions feed both outputs, so they are cached and returned third; the
    caller unpersists them once both outputs are written.
    """
    batch_current = FL.current_files(incoming).persist()
    candidates = batch_current.select("path", "file_id", "modified_at")
    if current is None:
        newer = candidates
    else:
        old = current.select("path", F.struct("modified_at", "file_id").alias("_old"))
        newer = (candidates.join(old, "path", "left")
                 .where(F.col("_old").isNull() | (F.struct("modified_at", "file_id") > F.col("_old")))
                 .drop("_old"))
    newer = newer.persist()
    changed = newer.select("path")
    new_files = batch_current.join(newer.select("file_id"), "file_id", "left_semi")
    new_words = _path_words(new_files).select("path", "word", "n", "file_id")
    cached = [batch_current, newer]
    if current is None:
        return newer, new_words, cached
    kept_current = current.join(changed, "path", "left_anti")
    kept_words = words.join(changed, "path", "left_anti")
    return kept_current.unionByName(newer), kept_words.unionByName(new_words), cached


def incremental_file_word_merge(spark: SparkSession, folder: str, table_root: str | None = None,
                                max_runs: int | None = None) -> DataFrame:
    """Keep ``(path, word, n, file_id)`` current, one listing day per run.

    Each run takes the listing rows of one day (by ``listed_at``, UTC), folds
    them in and commits the new state under ``table_root``, with the day and its
    number of rows.  A day is due if it has more rows than at its last commit, so
    files listed late, on a committed or an older day, are folded in too; newer
    versions win in any order of days.
    ``max_runs`` caps the days processed by this call (a scheduler would
    call it with 1 once a day); by default it catches up on every day.
    """
    root = table_root or fresh_folder(spark, "path-words")
    listing = _listing(spark, folder).withColumn("_day", utc_day(F.col("listed_at")))
    done = dict(label.split("/") for label in committed_labels(spark, root))
    counts = sorted((r["_day"].isoformat(), r["count"]) for r in listing.groupBy("_day").count().collect())
    days = [(day, n) for day, n in counts if str(n) != done.get(day)]
    previous = last_commit(spark, root)
    current = words = None
    version = 0 if previous is None else previous[0] + 1
    if previous is not None:
        current = read_part(spark, root, previous[0], "current")
        words = read_part(spark, root, previous[0], "words")
    if max_runs is not None:
        days = days[:max_runs]
    for day, n in days:
        batch = listing.where(F.col("_day") == F.lit(day).cast("date")).drop("_day")
        current, words, cached = merge_path_words(current, words, batch)
        written = commit(spark, root, {"current": current, "words": words}, label=f"{day}/{n}", version=version)
        for frame in cached:
            frame.unpersist()
        current = spark.read.parquet(f"{written}/current")
        words = spark.read.parquet(f"{written}/words")
        version += 1
    if words is None:
        return spark.createDataFrame([], "path STRING, word STRING, n BIGINT, file_id BIGINT")
    return words
