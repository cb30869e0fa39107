"""Removal of repeated byte strings with a partitioned, sparse suffix array.

A string of ``length`` bytes goes if the same string starts earlier in the
corpus (in a document with a smaller id, or earlier in the same document).

1. *Suffixes.*  Every string holds a short gram with the smallest hash; equal
   strings choose it at the same place.  Only the suffixes that start at such
   grams are kept, about 3 for 100 bytes.  Each stands for all strings that
   chose it: its context.
2. *Buckets.*  Splitters sampled from the suffixes deal them out in ranges of
   their leading bytes.  A very frequent suffix spans several buckets, since
   splitters also compare the context and the document.
3. *Sorting.*  Each bucket is sorted by multikey quicksort.  Of equal contexts
   all but the first are repeats as a whole.  First ones whose leading bytes
   also occur elsewhere, and those at the edge of a bucket, which may go on in
   the next one, are compared once more, string by string, byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx

_GRAM = 24
_BLOCK = 1 << 15
_LOW = np.uint64((1 << 20) - 1)
_SUFFIX = "key long, context long, doc long, place long"
_SPAN = "doc long, tag int, start long, stop long"


def _rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n codes, by doubling."""
    done, out, part, width = 0, None, codes, 1
    while True:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64))
        if n & width:
            out = part[: len(part)] if out is None else out[: len(part) - done] * factor + part[done:][: len(out)]
            done += width
        width *= 2
        if width > n:
            return out
        part = part[: -(width // 2)] * factor + part[width // 2 :]


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    width = 1
    while width * 2 <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :])


def suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (text number, start of context, its size, leading bytes as a
    number, context hash).  Blocks overlap, so no string is missed; a context
    cut by a block's end only makes one more suffix."""
    for low in range(0, max(0, len(data) - length + 1), _BLOCK):
        block = data[low : low + _BLOCK + length - 1]
        codes = tx.BYTE_CODES[block]
        grams = tx.mix(_rolling(codes, _GRAM))
        chosen = _sliding_min((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), length - _GRAM + 1) & _LOW
        crossing = np.zeros(len(chosen) + 1, np.int32)
        ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(block), "left")] - low
        ends = np.unique(ends)
        np.add.at(crossing, np.clip(ends - length + 1, 0, len(chosen)), 1)
        np.add.at(crossing, np.clip(ends, 0, len(chosen)), -1)
        at = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
        if not len(at):
            continue
        first = np.flatnonzero(tx.runs(chosen[at], at - np.arange(len(at))))
        start, stop = at[first], at[np.append(first[1:], len(at)) - 1] + length
        gram = chosen[at[first]].astype(np.int64)
        lead = block[gram].astype(np.uint64) << np.uint64(16) | block[gram + 1].astype(np.uint64) << np.uint64(8) | block[gram + 2]
        key = (lead << np.uint64(39) | grams[gram] >> np.uint64(25)).astype(np.int64)
        context = tx.PrefixHash(codes).of(start, stop).view(np.int64)
        yield np.searchsorted(offsets, start + low, "right") - 1, start + low, stop - start, key, context


def multikey_sort(n: int, character: Callable[[int, np.ndarray], np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of n rows: order by the first character, then only
    rows that tie go on to the next.  Returns the order and, at each place of
    it, the first place with an equal row."""
    order, group, tied = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    for level in range(depth):
        values = character(level, order[tied])
        by = np.lexsort((values, group[tied])) if level else np.argsort(values, kind="stable")
        order[tied], values = order[tied][by], values[by]
        new = tx.runs(group[tied], values)
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            break
    return order, group


class Splitters:
    """Where the ranges of suffixes begin, from a sorted sample of
    (leading bytes, context, document)."""

    def __init__(self, sample: np.ndarray, buckets: int):
        self.rows = sample[np.arange(1, buckets) * len(sample) // buckets] if len(sample) else sample

    def bucket(self, *columns: np.ndarray) -> np.ndarray:
        out = np.searchsorted(self.rows[:, 0], columns[0])
        open_ = np.flatnonzero(out < len(self.rows))
        while len(open_):
            split, mine = self.rows[out[open_]].T, [c[open_] for c in columns]
            below = (mine[1] > split[1]) | (mine[1] == split[1]) & (mine[2] >= split[2])
            open_ = open_[(mine[0] == split[0]) & below]
            out[open_] += 1
            open_ = open_[out[open_] < len(self.rows)]
        return out


def _suffix_rows(length: int, splitters: Splitters | None, every: int = 1) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in tx.pieces(whole)):
            doc, tag = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc", "tag"))
            data, offsets = tx.text_buffer(batch.column("text"))
            found = list(suffixes(data, offsets, length))
            if not found:
                continue
            row, start, size, key, context = (np.concatenate(c)[::every] for c in zip(*found))
            place = (start - offsets[row]) << 29 | size << 20 | tag[row]
            out = {"key": key, "context": context, "doc": doc[row], "place": place}
            if splitters:
                out["bucket"] = splitters.bucket(key, context, doc[row]).astype(np.int32)
            yield pa.RecordBatch.from_pydict(out)

    return rows


def _gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    table = list(batches)
    return pa.Table.from_batches(table).combine_chunks() if table else None


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats (no key) and contexts to compare once more (with their key)."""
    table = _gathered(batches)
    if table is None or not table.num_rows:
        return
    columns = [table.column(c).to_numpy() for c in ("key", "context", "doc", "place")]
    order, _ = multikey_sort(len(columns[0]), lambda level, rows: columns[level][rows], 4)
    key, context, doc, place = (c[order] for c in columns)
    same_key, same_context = tx.runs(key), tx.runs(key, context)
    head = np.flatnonzero(same_context)[np.cumsum(same_context) - 1]
    repeat = (doc != doc[head]) | (place != place[head])
    number = np.cumsum(same_key) - 1
    contexts = np.bincount(number, same_context)[number]
    again = ~repeat & ((contexts > 1) | (number == 0) | (number == number[-1]))
    for rows in np.array_split(np.flatnonzero(repeat | again), len(key) // 500_000 + 1):
        start = place[rows] >> 29
        yield pa.RecordBatch.from_pydict({
            "doc": doc[rows],
            "tag": (place[rows] & int(_LOW)).astype(np.int32),
            "start": start,
            "stop": start + (place[rows] >> 20 & 511),
            "key": pa.array(key[rows], mask=repeat[rows]),
        })


def _context_texts(length: int, shares: dict[int, int]) -> Callable:
    """The text of each context to compare, dealt out by key; for very frequent
    keys also by the strings inside, in ``shares[key]`` parts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in tx.pieces(whole)):
            data, offsets = tx.text_buffer(batch.column("text"))
            spans = batch.column("spans")
            span, count = spans.flatten(), spans.value_lengths().to_numpy()
            start, stop, key = (span.field(i).to_numpy() for i in range(3))
            row = np.repeat(np.arange(len(count)), count)
            low = start + offsets[row]
            part = np.zeros(len(key), np.int32)
            if shares and (split := np.flatnonzero(np.isin(key, np.fromiter(shares, np.int64)))).size:
                pairs = [(i, p) for i in split.tolist() for p in set(_parts(data[low[i] : low[i] + stop[i] - start[i]], length, shares[int(key[i])]).tolist())]
                more, parts = np.array(pairs, np.int64).T
                keep = np.delete(np.arange(len(key)), split)
                at, part = np.concatenate([keep, more]), np.concatenate([part[keep], parts]).astype(np.int32)
                start, stop, key, row, low = (c[at] for c in (start, stop, key, row, low))
            whole = memoryview(data)
            yield pa.RecordBatch.from_pydict({
                "key": key,
                "part": part,
                "doc": batch.column("doc").to_numpy()[row],
                "tag": batch.column("tag").to_numpy()[row],
                "start": start,
                "context": pa.array([bytes(whole[a:b]) for a, b in zip(low.tolist(), (low + stop - start).tolist())], pa.binary()),
            })

    return rows


def _parts(data: np.ndarray, length: int, parts: int) -> np.ndarray:
    at = np.arange(len(data) - length + 1)
    return (tx.PrefixHash(tx.BYTE_CODES[data]).of(at, at + length) % np.uint64(parts)).astype(np.int64)


def _compare_strings(length: int, shares: dict[int, int], at_once: int = 400_000) -> Callable:
    """Sorts all strings inside the contexts of a key and returns those that
    start earlier too, joined to spans."""
    depth = -(-length // 8)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _gathered(batches)
        if table is None or not table.num_rows:
            return
        table = table.take(np.lexsort((table.column("part").to_numpy(), table.column("key").to_numpy()))).combine_chunks()
        key, part, doc, tag, start = (table.column(c).to_numpy() for c in ("key", "part", "doc", "tag", "start"))
        context = table.column("context").chunk(0)
        ends = np.frombuffer(context.buffers()[1], np.int32)[context.offset : context.offset + len(context) + 1].astype(np.int64)
        data = np.frombuffer(context.buffers()[2], np.uint8)
        strings = np.diff(ends) - length + 1
        heads = np.append(np.flatnonzero(tx.runs(key, part)), len(key))
        total = np.append(0, np.cumsum(strings))
        i = 0
        while i < len(heads) - 1:
            j = max(i + 1, int(np.searchsorted(total[heads], total[heads[i]] + at_once, "right")) - 1)
            low, high = heads[i], heads[j]
            i = j
            owner = np.repeat(np.arange(low, high), strings[low:high])
            inner = np.arange(len(owner)) - (total[owner] - total[low])
            if shares:
                keep = np.ones(len(owner), bool)
                for c in np.flatnonzero(np.isin(key[low:high], np.fromiter(shares, np.int64))) + low:
                    own = slice(total[c] - total[low], total[c + 1] - total[low])
                    keep[own] = _parts(data[ends[c] : ends[c + 1]], length, shares[int(key[c])]) == part[c]
                owner, inner = owner[keep], inner[keep]
            at = ends[owner] + inner
            words = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))
            order, group = multikey_sort(
                len(at),
                lambda level, r: key[owner[r]] if not level else words[at[r] + min(8 * (level - 1), length - 8)].astype(np.uint64),
                depth + 1,
            )
            tied = np.flatnonzero((group != np.arange(len(group))) | np.append(group[1:] == group[:-1], False))
            r, g = order[tied], group[tied]
            from_doc, from_byte = doc[owner[r]], start[owner[r]] + inner[r]
            by = np.lexsort((from_byte, from_doc, g))
            r, g, from_doc, from_byte = r[by], g[by], from_doc[by], from_byte[by]
            first = tx.runs(g)
            head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(g) else g
            r = np.sort(r[(from_doc != from_doc[head]) | (from_byte != from_byte[head])])
            if len(r):
                new = np.flatnonzero(tx.runs(owner[r], inner[r] - np.arange(len(r))))
                a, b = r[new], r[np.append(new[1:], len(r)) - 1]
                yield pa.RecordBatch.from_pydict({"doc": doc[owner[a]], "tag": tag[owner[a]], "start": start[owner[a]] + inner[a], "stop": start[owner[b]] + inner[b] + length})

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        spans = batch.column("spans")
        count = spans.value_lengths().fill_null(0).to_numpy()
        start, stop = (spans.flatten().field(i).to_numpy() for i in range(2))
        at = np.append(0, np.cumsum(count))
        kept, runs = [], []
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            a, b = tx.merged(start[at[i] : at[i + 1]], stop[at[i] : at[i + 1]])
            runs.append(len(a))
            edges = np.concatenate([[0], np.stack([a, b], 1).ravel(), [len(text)]]).astype(np.int64) if len(a) else [0, len(text)]
            kept.append(b"".join(text[edges[k] : edges[k + 1]].tobytes() for k in range(0, len(edges), 2)))
        yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "n_bytes": np.diff(offsets), "n_spans": np.array(runs, np.int64), "kept": pa.array(kept, pa.binary())})


def remove_repeated_strings(documents: DataFrame, length: int = 100, sampled: int = 4000, group: int = 5000) -> DataFrame:
    """Each document without the bytes of repeated ``length``-byte strings.

    Returns doc_id, n_bytes, n_spans (maximal removed runs) and ``kept``, the
    remaining bytes.  Needs doc_id and text; other columns are ignored.  A null
    text counts as empty, a null doc_id as the largest.  Exactly repeated rows
    are one document and get equal results; of different texts with one doc_id,
    equal places count in the order of a text hash.  An empty table gives an
    empty result.

    ``length`` is 48 to 150 bytes.  About ``sampled`` documents set the
    splitters; keys with more than ``group`` occurrences are split up.
    """
    if not 48 <= length <= 150:
        raise ValueError("length must be from 48 to 150 bytes")
    spark = documents.sparkSession
    keyed = tx.keyed(documents)
    share, every = min(1.0, sampled / max(1, documents.count())), 8
    sample = (
        keyed.where(F.pmod(F.xxhash64("doc", "tag"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
        .mapInArrow(_suffix_rows(length, None, every), _SUFFIX)
        .drop("place")
        .toPandas()
        .to_numpy(np.int64)
        .reshape(-1, 3)
    )
    sample = sample[np.lexsort(sample.T[::-1])]
    weight = every / share
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(len(sample) * weight / 2_000_000) + 1)
    keys, seen = np.unique(sample[:, 0], return_counts=True)
    shares = {int(k): int(n * weight / group) + 1 for k, n in zip(keys, seen) if n > 3 and n * weight > group}

    whole = keyed.repartition("doc", "tag")
    found = (
        whole.mapInArrow(_suffix_rows(length, Splitters(sample, buckets)), f"{_SUFFIX}, bucket int")
        .repartitionById(buckets, "bucket")
        .drop("bucket")
        .mapInArrow(_sort_bucket, f"{_SPAN}, key long")
    )
    compared = (
        whole.join(
            found.where("key is not null").groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop", "key")).alias("spans")),
            ["doc", "tag"],
        )
        .mapInArrow(_context_texts(length, shares), "key long, part int, doc long, tag int, start long, context binary")
        .repartition("key", "part")
        .mapInArrow(_compare_strings(length, shares), _SPAN)
    )
    spans = found.where("key is null").drop("key").unionByName(compared)
    spans = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return whole.join(spans, ["doc", "tag"], "left").mapInArrow(_cut, "doc long, n_bytes long, n_spans long, kept binary").select(tx.doc_id(), "n_bytes", "n_spans", "kept")
