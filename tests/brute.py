"""Plain-Python versions of the text rules, for brute-force checks."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import regex

TOKEN = re.compile(r"[^ \t\n\x0b\f\r]+")
LETTERS = regex.compile(r"[\p{L}\p{M}\p{N}]+")
BREAK = re.compile(r"\r\n|\r|\n")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def decode(content: bytes) -> str:
    text = content.decode("utf-8", "replace")
    return text[1:] if text.startswith("\ufeff") else text


def lines(text: str) -> list[str]:
    parts = BREAK.split(text)
    return parts[:-1] if parts and parts[-1] == "" else parts


def hidden(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.startswith(".") or name.startswith("_")


def distinct_files(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["file_id"], r)
    return list(seen.values())


def current_files(rows: list[dict]) -> list[dict]:
    best = {}
    for r in distinct_files(rows):
        key = (r["modified_at"], r["file_id"])
        if r["path"] not in best or key > (best[r["path"]]["modified_at"], best[r["path"]]["file_id"]):
            best[r["path"]] = r
    return list(best.values())


def readable(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["content"] is not None and not hidden(r["path"])]


def messages(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        key = (r["arrival_time"], r["batch_id"], r["line"] is None, r["line"] or "",
               r["event_time"] is None, r["event_time"] or 0)
        k = (r["source"], r["seq"])
        if k not in best or key < best[k][0]:
            best[k] = (key, r)
    return [v[1] for v in best.values()]


def counts(words) -> Counter:
    return Counter(words)


def nfkc_lower(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()
