"""A quality classifier on learned subword embeddings.

Every word, every pair of neighbouring words and every run of ``GRAMS`` characters
inside a word is hashed to a learned vector.  A document is the average of its
vectors, and a softmax over it gives the class.  Training is plain stochastic
gradient descent in numpy on a bounded sample.  Since both layers are linear, a
fitted model shrinks to one number for each hash, which scores whole texts in
one vectorised pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import labelled_sample

GRAMS = (3, 5)
BUCKETS = 1 << 16


def feature_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words, pairs and inner grams of all texts, and the text of each.
    A pair is hashed by its difference: any word said twice is the same feature."""
    starts, ends, first = tx.find_words(data, offsets)
    words = tx.hash_words(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pair = np.flatnonzero(text[1:] == text[:-1])
    ids, rows = [words % np.uint64(BUCKETS), tx.mix(words[pair + 1] - words[pair]) % np.uint64(BUCKETS)], [text, text[pair]]
    # one code for each character: the sum of its bytes', mixed by their places
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    place = np.arange(len(data)) - np.repeat(lead, np.diff(np.append(lead, len(data))))
    codes = np.add.reduceat(tx.BYTE_CODES[data] * (2 * place + 1).astype(np.uint64), lead) if len(lead) else np.zeros(0, np.uint64)
    starts, ends = np.searchsorted(lead, starts), np.searchsorted(lead, ends)
    size = ends - starts
    for n in GRAMS:
        grams = np.zeros(max(0, len(codes) - n + 1), np.uint64)
        for k in range(n):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(grams)]
        count = np.maximum(size - n + 1, 0)
        at = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        ids.append(tx.mix(grams[at]) % np.uint64(BUCKETS))
        rows.append(np.repeat(text, count))
    return np.concatenate(ids).astype(np.int64), np.concatenate(rows)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        ids, rows = feature_ids(data, offsets)
        pair, count = np.unique(rows * BUCKETS + ids, return_counts=True)
        ends = np.searchsorted(pair, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (pair % BUCKETS, count)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], names=["doc_id", "label", "ids", "counts"])


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, turns: int = 5, rate: float = 1.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """SGD over (hashes, counts) of each text.  Returns what each hash adds to
    the log-odds of class 1, and what a text has without any."""
    random = np.random.default_rng(seed)
    vectors, output = random.uniform(-1 / size, 1 / size, (BUCKETS, size)), np.zeros((2, size))
    share = np.clip(np.mean(labels == 1), 0.01, 0.99) if len(labels) else 0.5
    bias = np.log([1 - share, share])
    for turn in range(turns):
        for i, row in enumerate(random.permutation(len(bags))):
            ids, counts = bags[row]
            if not len(ids):
                continue
            step = rate * (1 - (turn + i / len(bags)) / turns)
            weight = counts / counts.sum()
            mean = weight @ vectors[ids]
            scores = output @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[row]] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            # a common factor makes up for the small share of each hash in an average
            vectors[ids] -= step * np.outer(weight * min(len(ids), 50), back)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = 4000) -> tuple[np.ndarray, float]:
    """Trains on at most ``rows`` of the labelled documents that are usable
    (``quality`` 0 or 1).  Without labels every text scores 0.5."""
    label = F.when(F.lit(True) if usable is None else usable, F.col("quality").cast("int"))
    sample = labelled_sample(documents, labels, label, rows).mapInArrow(_bags, "doc_id long, label int, ids array<int>, counts array<int>")
    found = sample.toArrow().sort_by("doc_id").combine_chunks()
    ids, counts = (found.column(c).combine_chunks() for c in ("ids", "counts"))
    ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
    ids, counts = ids.flatten().to_numpy(), counts.flatten().to_numpy()
    return train([(ids[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:])], found.column("label").to_numpy())


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and ``score``, the probability of quality, of every document.

    Texts without words, null ones included, get the share of good texts among
    those learned from.  Only doc_id and text are read.  Repeated rows get equal
    scores; an empty table gives an empty result.
    """
    weights, base = documents.sparkSession.sparkContext.broadcast(model[0].astype(np.float32)), model[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in tx.pieces(whole)):
            ids, row = feature_ids(*tx.text_buffer(batch.column("text")))
            total, n = (np.bincount(row, w, batch.num_rows) for w in (weights.value[ids], None))
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "score": 1 / (1 + np.exp(-np.clip(base + total / np.maximum(n, 1), -500, 500)))})

    return tx.keyed(documents).mapInArrow(rows, "doc long, score double").select(tx.doc_id(), "score")
