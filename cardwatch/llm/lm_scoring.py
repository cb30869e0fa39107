"""Choosing texts like a target corpus by cross-entropy difference.

Two bigram models, one of the target documents and one of all documents, are
matched: they share the vocabulary, the smoothing and the total count, so that
they differ only in what they have seen.  A text's score is its loss per word
under the target model less that under the background model; the lower, the
more it is like the target.

Every different word and pair of words of the corpus is counted by itself, under
a 64-bit hash.  The documents are dealt into blocks.  Each block counts its own
words and pairs, their sums are made on the cluster, and each block gets back
the sums of what it has.  So no task and no machine holds the whole model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import small

_PREVIOUS = 0.5
#: Bytes of text in a block, and bytes of text whose counts are added up together.
_BLOCK, _SHARE = 4 << 20, 8 << 20
_ASKED = "block long, share long, ids binary, target binary, all binary"
_SUMS = "block long, share long, target binary, all binary"
_TOTALS = "vocabulary long, target_words long, all_words long"
_SCORED = "doc long, n_words long, target_loss double, background_loss double"


def word_ids(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id of each word (odd), that of the pair with the word before (even;
    without meaning for the first word of a text), and each text's first word."""
    data, offsets = tx.text_buffer(column)
    starts, ends, first = tx.find_words(data, offsets)
    words = tx.hash_words(data, starts, ends)
    pairs = words.copy()
    pairs[1:] = tx.mix(words[:-1] * np.uint64(3) + words[1:])
    return words | np.uint64(1), pairs & ~np.uint64(1), first


def _inner(first: np.ndarray) -> np.ndarray:
    """True for words that have a word before them in their text."""
    inner = np.ones(first[-1], bool)
    inner[first[:-1][first[:-1] < first[-1]]] = False
    return inner


def _pack(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which
    compresses well where numbers are small."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _count(shares: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The counts of a block, a row for each share of the range of ids in which it
    has any, so that there are never more rows than words."""
    edges = np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        words, pairs, first = word_ids(table.column("text"))
        inner = _inner(first)
        ids, n = np.unique(np.concatenate([words, pairs[inner]]), return_counts=True)
        chosen = np.repeat(table.column("target").to_numpy(), np.diff(first)).astype(bool)
        seen, times = np.unique(np.concatenate([words[chosen], pairs[inner & chosen]]), return_counts=True)
        target = np.zeros(len(ids), np.int64)
        target[np.searchsorted(ids, seen)] = times
        cuts = [0, *np.searchsorted(ids, edges).tolist(), len(ids)]
        parts = [(share, a, b) for share, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "share": pa.array([share for share, _, _ in parts], pa.int64()),
            "ids": pa.array([_pack(np.diff(ids[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "target": pa.array([_pack(target[a:b]) for _, a, b in parts], pa.binary()),
            "all": pa.array([_pack(n[a:b]) for _, a, b in parts], pa.binary()),
        })

    return count


def _ids(table: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(_unpack(p.as_py()), dtype=np.uint64) for p in table.column("ids")]


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """For each block the sums, over all blocks, of the ids that it has."""
    parts = _ids(table)
    ids, place = np.unique(np.concatenate(parts), return_inverse=True)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    sums = {}
    for name in ("target", "all"):
        counts = np.concatenate([_unpack(p.as_py()) for p in table.column(name)])
        total = np.bincount(place, counts, len(ids))
        sums[name] = pa.array([_pack(p) for p in np.split(total[place], cuts)], pa.binary())
    return pa.table([table.column("block"), table.column("share"), sums["target"], sums["all"]], names=["block", "share", "target", "all"])


def _total(key: tuple, table: pa.Table) -> pa.Table:
    """How many different words a share has, and how often they occur."""
    words = [p & np.uint64(1) > 0 for p in _ids(table)]
    different = len(np.unique(np.concatenate([p[w] for p, w in zip(_ids(table), words)])))
    occur = [sum(int(_unpack(p.as_py())[w].sum()) for p, w in zip(table.column(name), words)) for name in ("target", "all")]
    return pa.table({name: pa.array([n], pa.int64()) for name, n in zip(("vocabulary", "target_words", "all_words"), (different, *occur))})


def _in_text(ids: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How often each word or pair occurs in its own text."""
    _, place, n = np.unique(row * (ids.max(initial=0) + 1) + ids, return_inverse=True, return_counts=True)
    return n[place]


def _score(table: pa.Table, sums: pa.Table) -> pa.Table:
    """The losses of a block's documents.  A word's probability after the one
    before it is interpolated with that of the word alone, which is smoothed
    over the whole vocabulary."""
    words, pairs, first = word_ids(table.column("text"))
    inner = _inner(first)
    _, place = np.unique(np.concatenate([words, pairs[inner]]), return_inverse=True)
    word, pair = place[: len(words)], place[len(words) :]
    before, n = np.flatnonzero(inner) - 1, np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    own_word, own_pair = _in_text(word, row), _in_text(pair, row[inner])
    listed, sums, losses = table.column("target").to_numpy().astype(np.int64), sums.sort_by("share"), []
    # The same in every row; a block without rows has no words to score.
    vocabulary, *both = (sums.column(c)[0].as_py() if len(sums) else 0 for c in ("vocabulary", "target_words", "all_words"))
    # What both models have seen without the document itself.
    seen = {"target": both[0] - listed * n, "all": both[1] - n}
    total = np.where(seen["target"] > 0, seen["target"], seen["all"])
    for name, out in (("target", listed), ("all", np.ones_like(n))):
        counts = np.concatenate([np.zeros(0, np.uint64), *(_unpack(p.as_py()) for p in sums.column(name))]).astype(np.int64)
        scale, out = (total / np.maximum(1, seen[name]))[row], out[row]
        alone = scale * (counts[word] - out * own_word)
        after = scale[inner] * (counts[pair] - out[inner] * own_pair) / np.maximum(alone[before], 1e-6)
        alone = (alone + 0.1) / np.maximum(0.1, np.minimum(seen[name], 1) * total + 0.1 * vocabulary)[row]
        likely = alone.copy()
        likely[inner] = _PREVIOUS * np.minimum(after, 1.0) + (1 - _PREVIOUS) * alone[inner]
        loss = np.append(0, np.cumsum(-np.log(likely)))
        losses.append((loss[first[1:]] - loss[first[:-1]]) / np.maximum(n, 1))
    return pa.table([table.column("doc"), *map(pa.array, (n, *losses))], names=["doc", "n_words", "target_loss", "background_loss"])


def score_likeness(documents: DataFrame, target: DataFrame) -> DataFrame:
    """How much more each document is like the target documents than like all.

    ``target`` lists their ids in ``doc_id``.  Returns doc_id, n_words,
    target_loss, background_loss (mean negative log-probability of a word) and
    ``score``, their difference; texts without words, null ones included, get 0
    in all.  Without target documents that model is flat.  Other columns are
    ignored.  Repeated rows get equal results; an empty table gives an empty
    result.

    The driver gets only the size of the corpus.
    """
    chosen = target.select(F.col("doc_id").cast("long").alias("_id")).where("_id is not null").distinct()
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc", "text"), F.lit(size // _BLOCK + 1)).alias("block")
    marked = tx.keyed(documents).join(small(chosen, 2_000_000), F.col("doc") == F.col("_id"), "left")
    blocks = marked.select("doc", "text", F.col("_id").isNotNull().alias("target"), block).groupBy("block")
    counts = blocks.applyInArrow(_count(size // _SHARE + 1), _ASKED).groupBy("share")
    totals = counts.applyInArrow(_total, _TOTALS).agg(*(F.sum(c).alias(c) for c in ("vocabulary", "target_words", "all_words")))
    sums = counts.applyInArrow(_add_up, _SUMS).crossJoin(F.broadcast(totals))
    scored = blocks.cogroup(sums.groupBy("block")).applyInArrow(_score, _SCORED)
    return scored.select(tx.doc_id(), "n_words", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
