"""Groups of near copies: SimHash fingerprints linked by covering LSH.

Each bit of a fingerprint gets a code of ``distance + 1`` binary digits.  For
each non-zero code v, a table masks out the bits whose code is orthogonal to v.
The codes of at most ``distance`` differing bits never span the whole space, so
some v is orthogonal to all of them: every pair within the distance has equal
values in at least one table, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.components import connected_components
from cardwatch.llm.tables import settled, small


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of the bits of all shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends.tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(whole[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(whole, 42)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py().encode(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "tag": batch.column("tag"), "bits": bits.view(np.int64)})

    return rows


def covering_masks(distance: int, turn: int = 0) -> list[int]:
    """The bits each table keeps, as signed numbers.  Another ``turn`` gives
    the bits other codes."""
    codes = 2 ** (distance + 1) - 1
    code = [(i * (1 + 2 * turn) + i // codes * turn) % codes + 1 for i in range(64)]
    masks = (sum((bin(code[i] & v).count("1") & 1) << i for i in range(64)) for v in range(1, codes + 1))
    return [m - 2**64 if m >> 63 else m for m in masks]


def _keys(distance: int, turn: int) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(covering_masks(distance, turn))))


def _near(distance: int) -> Callable:
    """Links each fingerprint of a bucket to the smallest one that it reaches
    there, directly or over others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = list(batches)
        if not table:
            return
        *key, bits = (np.concatenate([b.column(c).to_numpy() for b in table]) for c in ("table", "value", "table2", "value2", "bits"))
        if not len(bits):
            return
        order = np.lexsort((bits, *key[::-1]))
        bits, heads = bits[order], np.append(np.flatnonzero(tx.runs(*(k[order] for k in key))), len(bits))
        size = np.diff(heads)
        twos = heads[:-1][size == 2]
        near = np.bitwise_count((bits[twos] ^ bits[twos + 1]).view(np.uint64)) <= distance
        out = [(bits[twos + 1][near], bits[twos][near])]
        for low, high in zip(heads[:-1][size > 2].tolist(), heads[1:][size > 2].tolist()):
            rest = bits[low:high]
            while len(rest) > 1:
                root, front, rest, reached = rest[0], rest[:1], rest[1:], []
                while len(front) and len(rest):
                    close = np.zeros(len(rest), bool)
                    for f in front:
                        close |= np.bitwise_count((rest ^ f).view(np.uint64)) <= distance
                    front, rest = rest[close], rest[~close]
                    reached.append(front)
                reached = np.concatenate(reached) if reached else rest[:0]
                out.append((reached, np.full(len(reached), root)))
        a, b = (np.concatenate(c) for c in zip(*out))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return rows


def group_near_copies(documents: DataFrame, shingle: int = 3, distance: int = 3, crowded: int = 2000) -> DataFrame:
    """The fingerprint and the group of near copies of every document.

    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id that links lead to, the document's own included), ``tag``, a short
    hash of the text that tells rows with one doc_id apart, and ``root``, which
    tells groups apart even if they share a doc_id.  Fingerprints
    link if at most ``distance`` bits differ.  Texts without words, null ones
    included, have fingerprint zero and link like any other.  A null doc_id
    counts as the largest.  Only doc_id and text are read; an empty table gives
    an empty result.

    Equal fingerprints count once, however many documents have them.  Buckets
    with more than ``crowded`` different ones are dealt out by a second set of
    tables.
    """
    prints = settled(tx.keyed(documents).mapInArrow(_fingerprints(shingle), "doc long, tag int, bits long"))
    nodes = prints.groupBy("bits").agg(F.min("doc").alias("doc"))
    first = nodes.select("bits", F.inline(_keys(distance, 0)))
    full = first.groupBy("table", "value").agg(F.count("*").alias("n")).where("n > 1")
    none = F.array(F.struct(F.lit(-1).alias("table"), F.lit(0).cast("long").alias("value")))
    second = F.inline(F.when(F.col("n") > crowded, _keys(distance, 1)).otherwise(none)).alias("table2", "value2")
    links = (
        first.join(full, ["table", "value"])
        .select("table", "value", "bits", second)
        .repartition("table", "value", "table2", "value2")
        .mapInArrow(_near(distance), "a long, b long")
    )
    roots = nodes.join(connected_components(links), nodes.bits == F.col("node"), "left").select("bits", "doc", F.coalesce("root", "bits").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("doc").alias("component"))
    groups = roots.drop("doc").join(smallest, "root").select("bits", "component", "root")
    return prints.join(groups, "bits").select(
        tx.doc_id(), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.nullif("component", F.lit(tx.NULL_ID)).alias("component_id"), "tag", "root"
    )


def keep_one_of_each_group(documents: DataFrame, broadcast_rows: int = 1_000_000, **settings) -> DataFrame:
    """The documents, all columns, with only the first of each group of near
    copies: the one with the smallest doc_id.  Exactly repeated rows count as
    copies too."""
    groups = settled(group_near_copies(documents, **settings).select(F.coalesce("doc_id", F.lit(tx.NULL_ID)).alias("_doc"), F.col("tag").alias("_tag"), "root"))
    rows = groups.groupBy("_doc", "_tag").agg(F.count("*").alias("n"), F.first("root").alias("root"))
    first = rows.groupBy("root").agg(F.min(F.struct("_doc", "_tag")).alias("first"))
    first = first.select("first.*").withColumn("kept", F.lit(True))
    known = rows.join(first, ["_doc", "_tag"], "left")
    doc, tag = tx.key()
    same = (doc == F.col("_doc")) & (tag == F.col("_tag"))
    # rows to drop and rows that stand several times are few; the others stay where they are
    changed = settled(known.where("kept is null or n > 1").select("_doc", "_tag", F.col("kept").isNotNull().alias("kept")))
    alone = documents.join(small(changed, broadcast_rows), same, "left_anti")
    several = documents.join(small(changed.where("kept"), broadcast_rows), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(several)
