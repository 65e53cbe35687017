"""Plain-text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Scan a text file, folder or glob into ``(line STRING)``.

    Spark's text reader splits on LF, CRLF and CR by default, or on
    ``line_sep`` when given.  Input is UTF-8; row order is unspecified.  Large
    files are split into several tasks at line boundaries.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as text files, one value per line.

    Null values are skipped, since a text file cannot tell them from empty
    strings.  The folder must not exist yet.
    """
    (df.where(df[column].isNotNull()).select(column)
       .write.option("lineSep", "\n").text(path))
