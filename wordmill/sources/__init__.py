"""Readers: Parquet tables by name and plain-text files."""

from wordmill.sources.tables import read_table
from wordmill.sources.text import read_text_lines, write_text

__all__ = ["read_table", "read_text_lines", "write_text"]
