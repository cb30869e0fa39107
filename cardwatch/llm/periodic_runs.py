"""Stretches of a text in which the same words come round again and again.

A run is a stretch with smallest period q (words q apart are equal), at least
``TURNS`` periods and ``LEAST`` words long, that no neighbouring word extends.

For each scale B, a power of two, a text is cut into blocks of B words.  A run
whose period is about B words holds a whole block and its copy one period on.
The squared differences between a block and every stretch of the window behind
it are sums of products, so a number-theoretic transform gives all of them at
once, exactly, modulo a prime.  Where the sum is zero, the distance is a period
to try, and the run is extended from there to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm import text as tx

TURNS, LEAST = 4, 6
#: A prime with roots of unity of every order up to 2^16, the smallest being 3.
PRIME, ROOT = 65537, 3
_LONGEST_BLOCK = 2048
#: Numbers in one transform, so that they fit the cache.
_AT_ONCE = 1 << 17


def _modulo(x: np.ndarray) -> np.ndarray:
    """The same numbers modulo the prime, from 0 to the prime itself.  All
    numbers are whole and below 2^53, so nothing is rounded away."""
    whole = np.floor(x * (1 / PRIME))
    whole *= PRIME
    return np.subtract(x, whole, out=whole)


@cache
def _matrices(size: int) -> tuple[np.ndarray, ...]:
    """Factors of the transform of so many numbers and of its inverse: down the
    columns of a table, a twist, along its rows."""
    rows = 1 << (size.bit_length() // 2)
    columns = size // rows
    powers = np.array([pow(ROOT, (PRIME - 1) // size * k, PRIME) for k in range(size)], np.float64)
    k1, k2 = np.arange(rows), np.arange(columns)
    exponents = np.outer(k1, k1) * columns, np.outer(k1, k2)[:, :, None], np.outer(k2, k2) * rows
    there, back = [powers[e % size] for e in exponents], [powers[-e % size] for e in exponents]
    back[0] = _modulo(back[0] * pow(size, -1, PRIME))
    return *there, *back


def convolve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The circular convolution of each column of x and y, modulo the prime."""
    down, twist, along, down_back, twist_back, along_back = _matrices(len(x))
    shape = len(down), len(along), x.shape[1]
    forth = lambda z: _modulo(along @ _modulo(_modulo(down @ z.reshape(shape[0], -1)).reshape(shape) * twist))
    product = _modulo(forth(x) * forth(y))
    product = _modulo(_modulo(along_back @ product) * twist_back)
    return _modulo(down_back @ product.reshape(shape[0], -1)).reshape(x.shape)


def _matches(codes: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and the distances, from the given one on, at which
    the same words follow: where all squared differences add up to zero."""
    found = []
    for at in np.array_split(blocks, 2 * size * len(blocks) // _AT_ONCE + 1):
        x = np.zeros((2 * size, len(at)))
        x[:size] = codes[at + np.arange(size - 1, -1, -1)[:, None]]
        place = at + distance + np.arange(2 * size)[:, None]
        products = convolve(x, codes[np.minimum(place, len(codes) - 1)])[size - 1 : -1]
        place = np.minimum(place[:size], len(codes) - size)
        rest = _modulo((squares[at + size] - squares[at] + squares[place + size] - squares[place]) - 2 * products)
        shift, block = np.nonzero((rest == 0) | (rest == PRIME))
        found.append((at[block], shift + distance))
    return tuple(np.concatenate(column) for column in zip(*found))


def _equal_words(hashes: tx.PrefixHash, at: np.ndarray, distance: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``at`` on (way 1) or before it (way -1) equal those
    ``distance`` later, ``room`` at most."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        start, end = (at, at + middle) if way > 0 else (at - middle, at)
        same = hashes.of(start, end) == hashes.of(start + distance, end + distance)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, in order, in texts given as hashes of
    their words; ``first`` has each text's first word and the end."""
    codes = (words % np.uint64(PRIME)).astype(np.float64)
    squares = np.append(0, np.cumsum(codes * codes))
    hashes = tx.PrefixHash(words)
    n, scale, seeds = np.diff(first), 2, []
    while n.max(initial=0) >= TURNS * (low := (2 * scale + 1) // 3):
        # A run of period q holds a block if 4 q >= 2 * scale - 1 + q.
        high, size = (4 * scale + 1) // 3, min(scale, _LONGEST_BLOCK)
        texts = np.flatnonzero(n >= max(LEAST, TURNS * low))
        many = (n[texts] - size - low) // scale + 1
        number = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
        blocks, ends = np.repeat(first[texts], many) + number * scale, np.repeat(first[texts + 1], many)
        for distance in range(low, high, size):
            fits = blocks + distance + size <= ends
            if fits.any():
                at, period = _matches(codes, squares, blocks[fits], size, distance)
                seeds.append(np.stack([at, period, np.full(len(at), scale)])[:, period < high])
        scale *= 2
    at, period, scale = np.concatenate([np.zeros((3, 0), np.int64), *seeds], axis=1)
    order = np.lexsort((at, period))
    at, period, scale = at[order], period[order], scale[order]
    text = np.searchsorted(first, at, "right") - 1
    # Neighbouring blocks with one distance are in one run.
    new = tx.runs(period, text) | (np.diff(at, prepend=-1) != scale) | (scale > _LONGEST_BLOCK)
    at, period, begin, end = at[new], period[new], first[text[new]], first[text[new] + 1]
    room = end - period - at
    at, period, begin, end, room = (x[room > 0] for x in (at, period, begin, end, room))
    start = at - _equal_words(hashes, at, period, at - begin, -1)
    length = at + _equal_words(hashes, at, period, room, 1) + period - start
    keep = length >= np.maximum(LEAST, TURNS * period)
    start, length, period = start[keep], length[keep], period[keep]
    # A multiple of a period gives the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = tx.runs(start, length)
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        starts, ends, first = tx.find_words(data, offsets)
        start, length, period = find_runs(tx.hash_words(data, starts, ends), first)
        bounds = np.searchsorted(start, first)
        gone, until = tx.merged(start + period, start + length)
        edge = np.searchsorted(gone, first)
        kept = []
        for row, (a, b) in enumerate(zip(edge, edge[1:])):
            words = data[offsets[row] : offsets[row + 1]].tobytes().split()
            cuts = [0, *(np.stack([gone[a:b], until[a:b]], 1).ravel() - first[row]).tolist(), len(words)]
            kept.append(b" ".join(words if a == b else [w for i, j in zip(cuts[::2], cuts[1::2]) for w in words[i:j]]))
        start = start - np.repeat(first[:-1], np.diff(bounds))
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_words": np.diff(first),
            "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of each document, and its text with one turn left of each.

    Returns doc_id, n_words, ``runs`` (number of the first word from 0, length and
    period in words, ordered by start and period) and ``kept``, the words that no
    run has behind its first period, joined by one space.  Needs doc_id and text;
    other columns are ignored.  Null and empty texts have no words and no runs; a
    null doc_id stays null; repeated rows are judged each; an empty table gives an
    empty result.  Long texts are searched whole, in time n log(n)^2 at most.
    Rows stay in their partitions, so nothing is shuffled.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    return texts.mapInArrow(_read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")
