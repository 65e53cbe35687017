"""Token ids of documents in compact binary files.

Documents are encoded, put in the order of their keys and written as files of
segments.  A segment holds the ids of many documents in blocks of ``BLOCK_IDS``.
Each block is stored as its smallest id and the differences to it, packed at the
width that fits ``PACKED_SHARE`` of them; the few larger ones stand in a list of
exceptions.  As a segment knows where each block starts, any stretch of ids can be
read without unpacking the rest.

All numbers are little-endian.  A segment is

* the mark ``PFR1``, then the range of keys, the segment's place in it and the
  numbers of documents, blocks and bytes that follow (32 bits each, bytes 64);
* per document its key (64 bits), per document its number of ids (32 bits, the
  highest bit set where the key is null);
* where each block starts among the blocks (32 bits each);
* the blocks: smallest id (32 bits), width (8), number of exceptions (16), the packed
  differences, the exceptions' places in the block (16 each) and differences (32 each).

A line feed follows each segment.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.session import fresh_folder, small_batches

BLOCK_IDS = 1024
PACKED_SHARE = 0.95

# A segment is closed at this many ids or more, a file at this many segments: about 30 MB.
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 16

# Texts are encoded in lots of about so many bytes, and so many words are remembered with their ids.
LOT_BYTES = 1 << 20
KNOWN_WORDS = 400_000

# New words are encoded so many at a time, as the tokenizer describes each token at length.
WORDS_AT_ONCE = 10_000

MARK = b"PFR1"
HEAD = "<4s4IQ"
BLOCK_HEAD = "<IBH"
NULL_KEY = np.uint32(1 << 31)

# Packed values are dealt to 64 rows of this many lanes, so that whole rows are shifted at once.
LANES = BLOCK_IDS // 64


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """``values`` (blocks x ``BLOCK_IDS``, below ``2 ** width``) as 64-bit words."""
    rows = values.astype(np.uint64).reshape(-1, 64, LANES)
    packed = np.zeros((len(rows), width, LANES), dtype="<u8")
    for row in range(64 if width else 0):
        word, shift = divmod(row * width, 64)
        packed[:, word] |= rows[:, row] << np.uint64(shift)
        if shift + width > 64:
            packed[:, word + 1] |= rows[:, row] >> np.uint64(64 - shift)
    return packed


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    rows = np.zeros((len(packed), 64, LANES), dtype=np.uint64)
    for row in range(64 if width else 0):
        word, shift = divmod(row * width, 64)
        rows[:, row] = packed[:, word] >> np.uint64(shift)
        if shift + width > 64:
            rows[:, row] |= packed[:, word + 1] << np.uint64(64 - shift)
    return (rows & np.uint64((1 << width) - 1)).reshape(-1, BLOCK_IDS).astype(np.uint32)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of a sequence of ids; the last one is filled up with its smallest id."""
    if not len(ids):
        return []
    lowest = np.minimum.reduceat(ids, np.arange(0, len(ids), BLOCK_IDS)).astype(np.uint32)
    over = np.repeat(lowest, BLOCK_IDS)
    over[:len(ids)] = ids - over[:len(ids)]
    over[len(ids):] = 0
    over = over.reshape(-1, BLOCK_IDS)
    place = int(BLOCK_IDS * PACKED_SHARE) - 1
    widths = np.frexp(np.partition(over, place, axis=1)[:, place].astype(float))[1]
    blocks = [b""] * len(over)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        outside = over[own] >> np.uint64(width) > 0
        packed = pack_bits(np.where(outside, 0, over[own]), width)
        for at, block in enumerate(own):
            places = np.flatnonzero(outside[at])
            blocks[block] = b"".join((struct.pack(BLOCK_HEAD, lowest[block], width, len(places)), packed[at].tobytes(),
                                      places.astype("<u2").tobytes(), over[block, places].astype("<u4").tobytes()))
    return blocks


def unpack_blocks(data: bytes | memoryview, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts``."""
    heads = [struct.unpack_from(BLOCK_HEAD, data, start) for start in starts]
    widths = np.array([head[1] for head in heads], dtype=int)
    ids = np.empty((len(heads), BLOCK_IDS), dtype=np.uint32)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        packed = np.stack([np.frombuffer(data, "<u8", width * LANES, starts[i] + struct.calcsize(BLOCK_HEAD)) for i in own])
        ids[own] = unpack_bits(packed.reshape(len(own), width, LANES), width)
    for block, (lowest, width, exceptions) in enumerate(heads):
        if exceptions:
            at = int(starts[block]) + struct.calcsize(BLOCK_HEAD) + width * LANES * 8
            ids[block, np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
        ids[block] += np.uint32(lowest)
    return ids.ravel()


def pack_segment(part: int, number: int, keys: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A segment with the ``ids`` of each key."""
    blocks = pack_blocks(np.concatenate(ids))
    sizes = np.array([len(b) for b in blocks], dtype=np.int64)
    counts = np.array([len(i) for i in ids], dtype="<u4") | np.where([k is None for k in keys], NULL_KEY, np.uint32(0)).astype("<u4")
    body = b"".join((np.array([k or 0 for k in keys], dtype="<i8").tobytes(), counts.astype("<u4").tobytes(),
                     (np.cumsum(sizes) - sizes).astype("<u4").tobytes(), *blocks))
    return struct.pack(HEAD, MARK, part, number, len(keys), len(blocks), len(body)) + body


class Segment:
    """One segment inside the bytes of a file."""

    def __init__(self, data: memoryview, at: int) -> None:
        mark, self.part, self.number, documents, blocks, size = struct.unpack_from(HEAD, data, at)
        if mark != MARK or bytes(data[at + struct.calcsize(HEAD) + size:at + struct.calcsize(HEAD) + size + 1]) != b"\n":
            raise ValueError(f"no whole segment at byte {at}")
        at += struct.calcsize(HEAD)
        self.end = at + size + 1
        counts = np.frombuffer(data, "<u4", documents, at + 8 * documents)
        self.keyless = counts & NULL_KEY > 0
        self.keys = np.frombuffer(data, "<i8", documents, at)
        self.ends = np.cumsum(counts & ~NULL_KEY, dtype=np.int64)
        self.starts = np.frombuffer(data, "<u4", blocks, at + 12 * documents)
        self.blocks = data[at + 12 * documents + 4 * blocks:at + size]

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from place ``first`` up to ``last`` (exclusive) of the segment;
        only the blocks that hold them are unpacked."""
        last = int(self.ends[-1]) if last is None else last
        block = first // BLOCK_IDS
        own = self.starts[block:-(-last // BLOCK_IDS)]
        return unpack_blocks(self.blocks, own)[first - block * BLOCK_IDS:last - block * BLOCK_IDS]


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of one file."""
    data, at = memoryview(content), 0
    while at < len(data):
        segment = Segment(data, at)
        at = segment.end
        yield segment


class Encoder:
    """Encodes texts, each followed by ``end_id``.

    With ``by_word``, texts are cut at ASCII white space and each different word is
    encoded once.  That gives the same ids for tokenizers that drop white space.
    """

    def __init__(self, tokenizer: str, end_id: int, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        from tokenizers import Tokenizer
        self.tokenizer, self.end_id, self.by_word = Tokenizer.from_str(tokenizer), end_id, by_word
        # No word is a line feed: it stands for the end of a text.
        self.numbers: dict[bytes, int] = {b"\n": 0}
        self.lengths, self.flat = np.ones(1, dtype=np.int64), np.array([end_id], dtype=np.uint32)

    def learn(self, words: set[bytes]) -> None:
        """Encode new words together; each token tells which word it is of."""
        new = list(words - self.numbers.keys())
        lengths, flat = [self.lengths], [self.flat]
        for start in range(0, len(new), WORDS_AT_ONCE):
            own = new[start:start + WORDS_AT_ONCE]
            found = self.tokenizer.encode([w.decode() for w in own], is_pretokenized=True, add_special_tokens=False)
            lengths.append(np.bincount(np.fromiter(found.word_ids, dtype=np.int64, count=len(found)), minlength=len(own)))
            flat.append(np.array(found.ids, dtype=np.uint32))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.lengths, self.flat = np.concatenate(lengths), np.concatenate(flat)

    def forget(self) -> None:
        """Keep the first ``KNOWN_WORDS`` words, among them nearly all common ones."""
        while len(self.numbers) > KNOWN_WORDS:
            self.numbers.popitem()
        self.lengths = self.lengths[:KNOWN_WORDS]
        self.flat = self.flat[:int(self.lengths.sum())]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array([*found.ids, self.end_id], dtype=np.uint32)
                    for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        words: list[bytes] = []
        ends = []
        for text in texts:
            words += text.encode().split()
            words.append(b"\n")
            ends.append(len(words))
        self.learn(set(words))
        number = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        lengths = self.lengths[number]
        reach = np.cumsum(lengths)
        first = (np.cumsum(self.lengths) - self.lengths)[number]
        ids = self.flat[np.repeat(first - reach + lengths, lengths) + np.arange(int(reach[-1]))]
        self.forget()
        return np.split(ids, reach[np.array(ends[:-1], dtype=np.int64) - 1])


def lots(texts: pd.Series) -> Iterator[slice]:
    """Slices of ``texts`` with about ``LOT_BYTES`` characters, or one longer text, each."""
    sizes = np.cumsum([len(t or "") for t in texts]) // LOT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return map(slice, edges[:-1], edges[1:])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id",
                      text: str = "text", by_word: bool = False) -> None:
    """Encode all texts with ``tokenizer`` (the JSON of a ``tokenizers`` file) and write
    the ids below the new folder ``path``.

    Keys are whole numbers.  Documents stand in ascending order of their keys, those
    without a key last; rows that repeat a key are all kept, in the order read.  A null
    or empty text has the end id only.  Other columns are not looked at.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    own_key = F.col(key).cast("long")
    rows = documents.select(F.coalesce(own_key, F.lit(0)).alias("key"), own_key.isNull().alias("keyless"), F.col(text).alias("text"))
    # Ranges of keys come from the keys alone, so that each text is encoded once.
    cuts = rows.where("not keyless").agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    shared = spark.sparkContext.broadcast((tokenizer, np.array(cuts, dtype=np.int64)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, bounds = shared.value
        encoder = Encoder(source, end_id, by_word)
        for batch in batches:
            for lot in lots(batch["text"]):
                own = batch.iloc[lot]
                # A key that fills several ranges is spread over them.
                low, high = np.searchsorted(bounds, own["key"]), np.searchsorted(bounds, own["key"], "right")
                part = np.where(own["keyless"], len(bounds) + 1 + own["row"] % parts, low + own["row"] % np.maximum(high - low, 1))
                yield pd.DataFrame({"part": part.astype(np.int32), "key": own["key"], "keyless": own["keyless"], "row": own["row"],
                                    "ids": [i.astype("<u4").tobytes() if i.max() >> 16 else i.astype("<u2").tobytes() + b"\0"
                                            for i in encoder([t or "" for t in own["text"]])]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, number, size = None, 0, 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for part, own, keyless, data in zip(batch["part"], batch["key"], batch["keyless"], batch["ids"]):
                if ids and (part != now or size >= SEGMENT_IDS):
                    yield pd.DataFrame({"segment": [pack_segment(now, number, keys, ids)]})
                    keys, ids, size, number = [], [], 0, number + 1
                now = part
                keys.append(None if keyless else own)
                # An odd length marks 16-bit ids.
                ids.append(np.frombuffer(data, "<u2", len(data) // 2).astype(np.uint32) if len(data) % 2 else np.frombuffer(data, "<u4"))
                size += len(ids[-1])
        if ids:
            yield pd.DataFrame({"segment": [pack_segment(now, number, keys, ids)]})

    encoded = rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        encode, "part int, key long, keyless boolean, row long, ids binary")
    ordered = encoded.repartition(parts, "part").sortWithinPartitions("part", "key", "row")
    # The text writer puts a line feed after each value and leaves its bytes as they are.
    packed = ordered.mapInPandas(pack, "segment binary").select(F.col("segment").cast("string"))
    with small_batches(spark):
        packed.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of its ids as unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for segment in segments(content):
                    ids, ends = segment.ids().astype("<u4"), segment.ends
                    firsts = np.concatenate(([0], ends[:-1]))
                    yield pd.DataFrame({
                        "part": segment.part, "segment": segment.number, "at": np.arange(len(ends)),
                        "key": segment.keys, "keyless": segment.keyless,
                        "n_tokens": ends - firsts, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(firsts, ends)]})

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "part int, segment int, at int, key long, keyless boolean, n_tokens long, ids_crc32 long"
    found = files.mapInPandas(unpack, schema)
    inside = Window.partitionBy("part").orderBy("segment", "at")
    before = F.sum("n_tokens").over(inside) - F.col("n_tokens")
    # One row for each range of keys.
    totals = found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    return found.withColumn("before", before).join(F.broadcast(offsets), "part").select(
        F.when(~F.col("keyless"), F.col("key")).alias(key), (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files(documents: DataFrame, tokenizer: str, end_id: int, **options) -> DataFrame:
    """Write token files to the shared scratch folder and list the documents in them."""
    path = fresh_folder(documents.sparkSession, "tokens")
    write_token_files(documents, tokenizer, end_id, path, **options)
    return read_token_files(documents.sparkSession, path, options.get("key", "doc_id"))
