"""Which stored days may hold one of tonight's ids.

Every day of a fact has Bloom filters of its ids, a row for each bucket of ids
and load.  A new batch's ids are tested against them, bucket by bucket, and only
the days that may hold one have to be read.  An id that is there is never missed;
one in four million others is taken for one.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "day date, bucket int, bits binary"
#: Ids are dealt into buckets, so that no task holds all filters.
BUCKETS, BITS_PER_ID, HASHES = 64, 32, 22
#: Stands for rows without a day.
NO_DAY = dt.date(9999, 12, 31)


def _places(ids: np.ndarray, turn: int, size: int) -> np.ndarray:
    """The bit of each id in one turn; ``size`` is a power of two."""
    x = ids.astype(np.uint64) + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) & np.uint64(size - 1)


def _hashed(rows: DataFrame, *more: Column) -> DataFrame:
    hashed = F.xxhash64("trans_id")
    return rows.select(hashed.alias("id"), F.pmod(hashed, F.lit(BUCKETS)).cast("int").alias("bucket"), *more)


def build_filters(rows: DataFrame) -> DataFrame:
    """Filters of the ``trans_id`` of rows with a ``day``."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        bits = np.zeros(1 << int(max(64, BITS_PER_ID * len(ids)) - 1).bit_length(), bool)
        for turn in range(HASHES):
            bits[_places(ids, turn, len(bits))] = True
        packed = pa.array([np.packbits(bits).tobytes()], pa.binary())
        return pa.table([pa.array([key[0].as_py()], pa.date32()), pa.array([key[1].as_py()], pa.int32()), packed], names=["day", "bucket", "bits"])

    return _hashed(rows, F.coalesce("day", F.lit(NO_DAY)).alias("day")).groupBy("day", "bucket").applyInArrow(build, SCHEMA)


def days_with(filters: DataFrame, rows: DataFrame) -> list[dt.date]:
    """The days whose filters may hold a ``trans_id`` of the rows, in order.  A first
    load has no filters yet, and its rows are not read for them."""
    if filters.isEmpty():
        return []

    def test(ids: pa.Table, filters: pa.Table) -> pa.Table:
        ids, found = ids.column("id").to_numpy(), set()
        for day, packed in zip(filters.column("day").to_pylist(), filters.column("bits")):
            if day not in found:
                bits, left = np.unpackbits(np.frombuffer(packed.as_py(), np.uint8)), ids
                for turn in range(HASHES):
                    left = left[bits[_places(left, turn, len(bits))] > 0]
                found |= {day} if len(left) else set()
        return pa.table([pa.array(sorted(found), pa.date32())], names=["day"])

    asked = _hashed(rows.select("trans_id").distinct()).groupBy("bucket")
    # at most one row for each stored day
    return [r["day"] for r in asked.cogroup(filters.groupBy("bucket")).applyInArrow(test, "day date").distinct().orderBy("day").collect()]


def on_days(fact: DataFrame, days: list[dt.date]) -> DataFrame:
    """The fact's rows of these days; others are not read."""
    return fact.where(F.coalesce("day", F.lit(NO_DAY)).isin(days)) if days else fact.where(F.lit(False))
