"""Removal of passages that an earlier document already has, by anchors at
the positions of a difference cover.

A word goes if a window of ``WINDOW`` words over it also starts in a document
with a smaller id.

The cover is a set of residues modulo ``PERIOD`` in which every difference
occurs.  Two equal windows, wherever they start, therefore share a place that
lies on the cover in both documents, within the first ``PERIOD`` words.  So it
is enough to hash short anchors at those places, 6 for 31 words:

1. Anchors are sorted by hash, then by the hash of all words that a window over
   the anchor can reach.  Where that context is equal too, the match extends
   over all of it, and every document but the first loses it.
2. Anchors that also occur in other contexts are extended window by window:
   each window's first document is the one that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx

WINDOW = 50
#: A perfect difference set: each of 1 to 30 is a difference modulo 31 once.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_ANCHOR = WINDOW - PERIOD + 1
_TAG = (1 << 20) - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        starts, ends, first = tx.find_words(data, offsets)
        n = np.diff(first)
        long = np.flatnonzero(n >= WINDOW)
        if not len(long):
            continue
        hashes = tx.PrefixHash(tx.hash_words(data, starts, ends))
        places = n[long] - _ANCHOR + 1
        row = np.repeat(long, places)
        at = np.arange(len(row)) - np.repeat(np.cumsum(places) - places, places)
        on = np.isin(np.arange(PERIOD), COVER)[at % PERIOD]
        row, at = row[on], at[on]
        low, high = np.maximum(at - PERIOD + 1, 0), np.minimum(at + WINDOW, n[row])
        base = first[row]
        context = hashes.of(base + low, base + high) + (at - low).astype(np.uint64)
        tag = batch.column("tag").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "anchor": hashes.of(base + at, base + at + _ANCHOR).view(np.int64),
            "context": context.view(np.int64),
            "doc": batch.column("doc").to_numpy()[row],
            "place": low << 27 | (high - low) << 20 | tag[row],
        })


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts that an earlier document has (``whole``), and those in which
    single windows may still match.  Anchors at the edges of the partition may
    go on in the next one, so their contexts are always looked at again."""
    table = list(batches)
    if not table:
        return
    anchor, context, doc, place = (np.concatenate([b.column(c).to_numpy() for b in table]) for c in ("anchor", "context", "doc", "place"))
    del table
    if not len(anchor):
        return
    order = np.argsort(anchor, kind="stable")
    new = tx.runs(anchor[order])
    shared = ~(new & np.append(new[1:], True))
    shared[[0, -1]] = True
    order = order[shared]
    order = order[np.lexsort((doc[order], context[order], anchor[order]))]
    anchor, context, doc, place = anchor[order], context[order], doc[order], place[order]
    new, same = tx.runs(anchor), tx.runs(anchor, context)
    number = np.cumsum(new) - 1
    whole = doc > doc[np.flatnonzero(same)[np.cumsum(same) - 1]]
    again = ~whole & ((np.bincount(number, same)[number] > 1) | (number == 0) | (number == number[-1]))
    for rows in np.array_split(np.flatnonzero(whole | again), len(doc) // 500_000 + 1):
        start = place[rows] >> 27
        yield pa.RecordBatch.from_pydict({"doc": doc[rows], "tag": (place[rows] & _TAG).astype(np.int32), "start": start, "stop": start + (place[rows] >> 20 & 127), "whole": whole[rows]})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window inside the contexts to look at again, once each."""
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        starts, ends, first = tx.find_words(data, offsets)
        hashes = tx.PrefixHash(tx.hash_words(data, starts, ends))
        spans = batch.column("spans")
        base = first[np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())]
        low, high = (spans.flatten().field(i).to_numpy() + base for i in range(2))
        low, high = tx.merged(low, high - WINDOW + 1)
        at = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(int((high - low).sum()))
        row = np.searchsorted(first, at, "right") - 1
        yield pa.RecordBatch.from_pydict({
            "window": hashes.of(at, at + WINDOW).view(np.int64),
            "doc": batch.column("doc").to_numpy()[row],
            "tag": batch.column("tag").to_numpy()[row],
            "start": at - first[row],
        })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_py().encode().split()
            total.append(len(words))
            if spans.is_valid:
                start, stop = tx.merged(*(spans.values.field(i).to_numpy() for i in range(2)))
                edges = [0, *np.stack([start, stop], 1).ravel().tolist(), len(words)]
                words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "n_words": np.array(total, np.int64), "n_removed": np.array(removed, np.int64), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words of windows that an earlier one has.

    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by
    one space.  Needs doc_id and text; other columns are ignored.  A null text
    has no words, a null doc_id counts as the largest.  Rows with one doc_id
    never take words from each other.  Documents below 50 words stay whole; an
    empty table gives an empty result.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = tx.keyed(documents).repartition("doc", "tag")
    found = (
        whole.mapInArrow(_anchors, "anchor long, context long, doc long, place long")
        .repartitionByRange(partitions, "anchor", "context", "doc")
        .mapInArrow(_extend, "doc long, tag int, start long, stop long, whole boolean")
    )
    again = found.where("not whole").groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    windows = whole.join(again, ["doc", "tag"]).mapInArrow(_windows, "window long, doc long, tag int, start long")
    owners = windows.groupBy("window").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last").drop("last")
    repeated = windows.join(owners, "window").where("doc > owner").select("doc", "tag", "start", (F.col("start") + WINDOW).alias("stop"))
    spans = found.where("whole").drop("whole").unionByName(repeated).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return whole.join(spans, ["doc", "tag"], "left").mapInArrow(_cut, "doc long, n_words long, n_removed long, kept string").select(tx.doc_id(), "n_words", "n_removed", "kept")
