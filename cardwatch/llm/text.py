"""Vectorised access to the texts of Arrow batches, shared by the operators.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09 to
0x0D) in the UTF-8 text, the same pieces that ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A random 64-bit number for each byte value, the same in every process.
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
#: Stands for a null id: it sorts after every other document.
NULL_ID = 2**63 - 1


def key() -> list[Column]:
    """``doc`` (the id, nulls as the largest) and ``tag``, a short hash of the
    text: with it, rows that share an id are told apart and exactly repeated
    rows stay alike."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 20) - 1)).cast("int").alias("tag"),
    ]


def keyed(documents: DataFrame, *more: Column) -> DataFrame:
    """The key and the text (nulls as empty) of every row, and ``more``."""
    return documents.select(*key(), F.coalesce("text", F.lit("")).alias("text"), *more)


def doc_id() -> Column:
    """The id that :func:`keyed` turned into ``doc``."""
    return F.nullif(F.col("doc"), F.lit(NULL_ID)).alias("doc_id")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and each text's offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends.astype(np.int64) - int(ends[0])


def pieces(batch: pa.RecordBatch, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``max_bytes`` of text each,
    so that working memory follows the longest text and not the batch."""
    _, offsets = text_buffer(batch.column("text"))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """Hashes of any stretch of a sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        self.down = _powers(pow(_MULTIPLIER, -1, 2**64), len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_MULTIPLIER, len(codes) + 1)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_tables.get(base, ())) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        _tables[base] = np.multiply.accumulate(row)
    return _tables[base][:n]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text (with the
    number of words as last entry)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inner = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inner[:-1])
    first = np.empty(len(data), bool)
    first[0] = True
    np.logical_not(inner[:-2], out=first[1:])
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inner[:-1])
    last = np.logical_not(inner[1:])
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & inner[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """A 64-bit hash of each word, in blocks of words that fit the cache."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + block, "right")))
        low = starts[at]
        out[at:to] = PrefixHash(BYTE_CODES[data[low : ends[to - 1]]]).of(starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def runs(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges as maximal ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]
