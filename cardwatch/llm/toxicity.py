"""Severity of toxic language by cumulative-link ordinal regression.

A text's grade exceeds k with probability sigmoid(w . x - t_k): all grades share
the word weights w and differ only in their thresholds t_k.  The sum over k is
the expected severity.  The features are sparse: what share of a text each word
of a small, learned vocabulary has.  A long text is as severe as its worst
stretch, so that what surrounds a toxic passage doesn't hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import labelled_sample, settled

_TOKEN = re.compile(r"[^\W\d_]+")
#: Insults are bent and compounded, so beginnings of words count as well.
_BEGINNINGS = range(3, 7)
#: Added to the number of words, so that one word doesn't mark a short text.
_SMOOTHING = 50
#: Words in a stretch of a long text.  Stretches overlap by three quarters.
STRETCH = 200


def _parts(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if n < len(word))]


class _WordWeights(dict):
    """The weight of each word with its beginnings, worked out once."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 100_000:
            self.clear()
        self[word] = total = sum(self.weights.get(p, 0.0) for p in _parts(word))
        return total


def _worst(weights: np.ndarray) -> float:
    """The highest score of the whole text and of each stretch of it, given the
    weights of its words."""
    before = np.append(0.0, np.cumsum(weights))
    whole = before[-1] / (len(weights) + _SMOOTHING)
    if len(weights) <= STRETCH:
        return 100 * whole
    starts = np.append(np.arange(0, len(weights) - STRETCH, STRETCH // 4), len(weights) - STRETCH)
    return 100 * max(whole, (before[starts + STRETCH] - before[starts]).max() / (STRETCH + _SMOOTHING))


class Severity:
    """A fitted model: a weight for each word or beginning of words, by what
    percentage of a text they make, and a threshold for each grade above 0."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def exceeds(self, texts: Iterable[str]) -> np.ndarray:
        """For each text the probability to exceed grade 0, 1, ..."""
        known = _WordWeights(self.weights)
        scores = [_worst(np.fromiter(map(known.__getitem__, words), float, len(words))) for words in (_TOKEN.findall(t.lower()) for t in texts)]
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.array(scores).reshape(-1, 1), -50, 50)))


def fit(features: np.ndarray, grades: np.ndarray, turns: int = 400, penalty: float = 0.0002) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient steps (Adam) on the likelihood of the
    grades.  Thresholds stay in order, as what is learned is their distances."""
    top, row = int(grades.max(initial=1)), np.arange(len(grades))
    free = np.zeros(features.shape[1] + top)
    weights, gaps = free[: features.shape[1]], free[features.shape[1] :]
    gaps[0] = 2
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for turn in range(1, turns + 1):
        distance = np.append(gaps[:1], np.exp(gaps[1:]))
        exceeds = 1 / (1 + np.exp(np.clip(np.cumsum(distance) - (features @ weights)[:, None], -50, 50)))
        # a grade's probability lies between two neighbouring curves; outside them are 1 and 0
        curves = np.pad(exceeds, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        chance = np.maximum(curves[row, grades] - curves[row, grades + 1], 1e-9)
        push = np.zeros_like(curves)
        push[row, grades] = 1 / chance
        push[row, grades + 1] = -1 / chance
        push = (push * curves * (1 - curves))[:, 1:-1]
        slope = np.append(-(features.T @ push.sum(1)), push.sum(0)[::-1].cumsum()[::-1] * np.append(1, distance[1:])) / len(grades)
        slope[: len(weights)] += penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        free -= 0.05 * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights, np.cumsum(np.append(gaps[:1], np.exp(gaps[1:])))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        rows = []
        for text in batch.column("text"):
            words = _TOKEN.findall(text.as_py().lower())
            counts = Counter(p for word, n in Counter(words).items() for p in _parts(word) for _ in range(n))
            rows.append([(p, 100 * n / (len(words) + _SMOOTHING)) for p, n in counts.items()])
        kind = pa.map_(pa.string(), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, kind)], names=["label", "parts"])


def learn_severity(documents: DataFrame, labels: DataFrame, rows: int = 5000, vocabulary: int = 300) -> Severity:
    """Learns from at most ``rows`` labelled documents (``toxic`` 0 or 1).

    The vocabulary are the words and beginnings of words whose share of the
    text differs most surely between toxic and other texts, by Welch's t.  As
    labels don't say how severe a text is, toxic ones get grade 1 to 3 by thirds
    of the share that the surest part of the vocabulary makes of them.  Without
    toxic or without other labels, no text is severe."""
    sample = settled(labelled_sample(documents, labels, F.col("toxic").cast("int"), rows).mapInArrow(_features, "label int, parts map<string, double>"))
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return Severity({}, np.array([50.0]))

    def moments(label: int) -> tuple[Column, Column]:
        share, n = F.when(F.col("label") == label, F.col("share")).otherwise(0.0), counts[label]
        mean = F.sum(share) / n
        return mean, (F.sum(share * share) / n - mean * mean + 1e-4) / n

    (toxic, spread), (other, more) = moments(1), moments(0)
    found = (
        sample.select("label", F.explode("parts").alias("part", "share"))
        .groupBy("part")
        .agg(((toxic - other) / F.sqrt(spread + more)).alias("t"))
        .orderBy(F.abs("t").desc(), "part")
        .limit(vocabulary)
        .collect()
    )
    names = F.array(*(F.lit(r.part) for r in found))
    kept = sample.select("label", F.map_filter("parts", lambda part, _: F.array_contains(names, part)).alias("parts")).collect()
    place = {r.part: i for i, r in enumerate(found)}
    features = np.zeros((len(kept), len(found)))
    for i, r in enumerate(kept):
        for part, share in r.parts.items():
            features[i, place[part]] = share
    grades = np.array([r.label for r in kept])
    marks = (features @ np.array([r.t > found[0].t / 2 > 0 for r in found], float))[grades > 0]
    grades[grades > 0] += np.searchsorted(np.quantile(marks, [1 / 3, 2 / 3]), marks)
    weights, thresholds = fit(features, np.unique(grades, return_inverse=True)[1])
    return Severity({r.part: w for r, w in zip(found, weights.tolist())}, thresholds)


def severity(text: Column, model: Severity) -> Column:
    """``severity``, the expected grade from 0, and ``grade``, the highest one
    that is likelier reached than not.  A null text counts as empty."""

    @F.pandas_udf("severity double, grade int")
    def grade(texts: pd.Series) -> pd.DataFrame:
        exceeds = model.exceeds(texts)
        return pd.DataFrame({"severity": exceeds.sum(1), "grade": (exceeds >= 0.5).sum(1)})

    return grade(F.coalesce(text, F.lit("")))


def grade_toxicity(documents: DataFrame, model: Severity) -> DataFrame:
    """doc_id, severity, grade and ``toxic`` (grade 1 or more) of every document.

    Null and empty texts have no words and are judged by the thresholds alone.
    Only doc_id and text are read.  Repeated rows get equal results; an empty
    table gives an empty result.
    """
    return documents.select("doc_id", severity(F.col("text"), model).alias("s")).select("doc_id", "s.severity", "s.grade", (F.col("s.grade") > 0).alias("toxic"))
