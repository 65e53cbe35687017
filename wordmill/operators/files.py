"""Listings of raw text files: current versions, validation and decoding.

A listing has one row per (copy of a) file version: ``file_id``, ``path``,
``size_bytes``, ``modified_at``, ``listed_at`` and the bytes in ``content``.
Rows equal in ``file_id`` are copies of one version.

Content is the wide column, so every operator here works out which versions
it needs on the narrow columns first and only then touches the bytes:
choosing current versions aggregates ``(path, file_id, modified_at)`` and
semi-joins back, so only current files' bytes are shuffled to drop copies, and
per-file measures are computed before copies are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8, split_lines


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """Path up to, not including, the last '/' (empty when there is none)."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def is_hidden(path: Column) -> Column:
    """Names starting with '.' or '_' (markers, checksums) are not data."""
    return file_name(path).startswith(".") | file_name(path).startswith("_")


def current_file_ids(listing: DataFrame) -> DataFrame:
    """``(path, file_id)`` of each path's current version: greatest
    ``modified_at``, then greatest ``file_id``."""
    latest = listing.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("_v"))
    return latest.select("path", F.col("_v.file_id").alias("file_id"))


def current_measures(listing: DataFrame, **measures: Column) -> DataFrame:
    """``(path, file_id, ...)`` of current versions with values computed from each
    row, such as a checksum of ``content``; the bytes themselves stay where they are."""
    narrow = listing.select("path", "modified_at", "file_id", *(value.alias(name) for name, value in measures.items()))
    latest = narrow.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", *measures)).alias("_v"))
    return latest.select("path", *(F.col(f"_v.{c}").alias(c) for c in ("file_id", *measures)))


def duplicate_contents(listing: DataFrame) -> DataFrame:
    """``(path, file_id, content_md5, byte_length, copies)``: current files whose
    bytes are stored under several paths, ``copies`` paths in all."""
    content = F.col("content")
    current = current_measures(listing, content_md5=F.md5(content), byte_length=F.octet_length(content).cast("long"))
    files = current.where(F.col("content_md5").isNotNull() & ~is_hidden(F.col("path")))
    copies = files.groupBy("content_md5").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return files.join(copies, "content_md5").select("path", "file_id", "content_md5", "byte_length", "copies")


def backed_up_contents(backup: DataFrame) -> DataFrame:
    """``(digest, backup_path)``: the contents that current backup files hold, each with
    the first path that holds it."""
    current = current_measures(backup, digest=F.sha2("content", 256)).where("digest IS NOT NULL")
    return current.groupBy("digest").agg(F.min("path").alias("backup_path"))


def restorable(listing: DataFrame, backed_up: DataFrame) -> DataFrame:
    """``(path, file_id, status, held_file_id, backup_path)``: whether each current file
    can be restored from the contents ``backed_up``.

    ``status`` is 'unreadable' without content, 'backed_up', 'outdated' where only an
    earlier version is held (the latest such is named), or 'missing'.
    """
    versions = listing.where(~is_hidden(F.col("path"))).select("path", "modified_at", "file_id", F.sha2("content", 256).alias("digest"))
    place = ["modified_at", "file_id"]
    found = versions.join(backed_up, "digest", "left").groupBy("path").agg(
        F.max(F.struct(*place, F.col("digest").isNull().alias("unreadable"))).alias("now"),
        F.max(F.when(F.col("backup_path").isNotNull(), F.struct(*place, "backup_path"))).alias("held"))
    status = (F.when(F.col("now.unreadable"), "unreadable").when(F.col("held.file_id") == F.col("now.file_id"), "backed_up")
              .when(F.col("held").isNotNull(), "outdated").otherwise("missing"))
    return found.select("path", F.col("now.file_id").alias("file_id"), status.alias("status"), *(
        F.when(~F.col("now.unreadable"), F.col(f"held.{c}")).alias(name) for c, name in [("file_id", "held_file_id"), ("backup_path", "backup_path")]))


def version_changes(listing: DataFrame) -> DataFrame:
    """``(file_id, previous_file_id, path, lines_added, lines_removed, lines_kept)``
    of each readable version against the one before it.

    Lines count as often as they occur, wherever they stand in the file.
    """
    files = readable(listing)
    order = Window.partitionBy("path").orderBy("modified_at", "file_id")
    versions = files.select("path", "file_id", "modified_at").dropDuplicates(["file_id"])
    pairs = versions.select("file_id", F.lag("file_id").over(order).alias("previous_file_id"), "path").where(
        "previous_file_id IS NOT NULL")
    sides = pairs.select(F.col("file_id").alias("pair"), F.inline(F.array(
        F.struct(F.col("file_id").alias("file_id"), F.lit(True).alias("after")),
        F.struct(F.col("previous_file_id").alias("file_id"), F.lit(False).alias("after")))))
    compared = distinct_versions(files.join(sides.select("file_id"), "file_id", "left_semi"))
    counts = file_lines(compared).groupBy("file_id", "line").agg(F.count(F.lit(1)).alias("n"))
    lines = counts.join(sides, "file_id").groupBy("pair", "line").agg(
        F.sum(F.when(F.col("after"), F.col("n")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("after"), 0).otherwise(F.col("n"))).alias("before"))
    changes = lines.groupBy(F.col("pair").alias("file_id")).agg(
        F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("lines_removed"),
        F.sum(F.least("now", "before")).alias("lines_kept"))
    return pairs.join(changes, "file_id", "left").select(
        "file_id", "previous_file_id", "path",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines_added", "lines_removed", "lines_kept")))


def distinct_versions(listing: DataFrame) -> DataFrame:
    """One row per ``file_id`` (listing copies are identical)."""
    return listing.dropDuplicates(["file_id"])


def current_files(listing: DataFrame) -> DataFrame:
    """The listing rows of current versions, one per path.

    The winners are chosen on narrow columns and joined back with a semi
    join; adaptive execution broadcasts the winners when they are small and
    otherwise shuffles both sides once on ``file_id``, which the following
    deduplication reuses.
    """
    winners = current_file_ids(listing).select("file_id")
    return distinct_versions(listing.join(winners, "file_id", "left_semi"))


def readable(files: DataFrame) -> DataFrame:
    """Files with content whose names are not hidden."""
    return files.where(F.col("content").isNotNull() & ~is_hidden(F.col("path")))


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_id, path, line_no, line)``: one row per line, numbered from 1."""
    decoded = files.select("file_id", "path", split_lines(decode_utf8(F.col("content"))).alias("_lines"))
    exploded = decoded.select("file_id", "path", F.posexplode("_lines").alias("_pos", "line"))
    return exploded.select("file_id", "path", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def validate_files(listing: DataFrame) -> DataFrame:
    """``(file_id, path, byte_length, is_valid, reason)`` for every version.

    ``reason`` is the first failing check: 'unreadable' (null content),
    'hidden' (name starts with '.' or '_'), 'empty' (0 bytes),
    'size_mismatch' (declared size differs from the bytes), 'invalid_utf8'.
    The checks run on each listing row and copies are dropped afterwards, on
    the narrow result.
    """
    content = F.col("content")
    byte_length = F.octet_length(content).cast("long")
    reason = (F.when(content.isNull(), "unreadable")
              .when(is_hidden(F.col("path")), "hidden")
              .when(byte_length == 0, "empty")
              .when(F.col("size_bytes").isNotNull() & (F.col("size_bytes") != byte_length), "size_mismatch")
              .when(~F.is_valid_utf8(content.cast("string")), "invalid_utf8"))
    checked = listing.select("file_id", "path", byte_length.alias("byte_length"), reason.alias("reason"))
    return (checked.dropDuplicates(["file_id"])
            .select("file_id", "path", "byte_length", F.col("reason").isNull().alias("is_valid"), "reason"))


def file_line_stats(files: DataFrame) -> DataFrame:
    """``(file_id, path, lines, blank_lines, tokens, chars, max_line_chars)``.

    Computed per row with array functions over the decoded lines, without
    exploding them; copies are dropped on the small per-file result.
    """
    from wordmill.functions.tokens import is_space_or_tab, tokens

    text = decode_utf8(F.col("content"))
    lines = split_lines(text)
    lengths = F.transform(lines, lambda line: F.length(line).cast("long"))
    stats = files.select(
        "file_id", "path",
        F.size(lines).cast("long").alias("lines"),
        F.size(F.filter(lines, is_space_or_tab)).cast("long").alias("blank_lines"),
        F.size(tokens(text)).cast("long").alias("tokens"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, n: acc + n).alias("chars"),
        F.coalesce(F.array_max(lengths), F.lit(0).cast("long")).alias("max_line_chars"))
    return stats.dropDuplicates(["file_id"])
