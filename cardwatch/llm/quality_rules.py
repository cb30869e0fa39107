"""Document quality by weak supervision instead of all-must-pass filters.

Each rule looks at a measure of its own and votes good or bad, or abstains where
that says little.  Expectation-maximisation finds how often each rule votes which
way for good and for bad documents, from the counts of vote patterns over the
whole corpus and without labels.  The votes then give each document a probability
of quality, so that no rule decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import settled

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stops", "n_shouts"]


def _classes() -> np.ndarray:
    """For each byte a bit set: begins a character of a word, symbol, upper
    case, sentence punctuation, shout."""
    out = np.zeros(256, np.uint8)
    for byte in range(256):
        char = chr(byte)
        out[byte] = (
            (byte & 0xC0 != 0x80 and char not in " \t\n\x0b\x0c\r") * 1
            | (char in "#*$%&|<>") * 2
            | ("A" <= char <= "Z") * 4
            | (char in ".,;:") * 8
            | (char in "!?") * 16
        )
    return out


_CLASSES = _classes()


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and those in runs of five that occur again in it."""
    starts, ends, first = tx.find_words(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.flatnonzero(row[4:] == row[:-4]) if len(row) > 4 else np.zeros(0, np.int64)
    words = tx.hash_words(data, starts, ends)
    runs = tx.PrefixHash(words).of(at, at + 5) ^ tx.mix(row[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs)
    new = tx.runs(runs[order])
    again = at[order[~(new & np.append(new[1:], True))]] if len(at) else at
    covered = np.zeros(len(row) + 1, np.int64)
    for k in range(5):
        covered[again + k] = 1
    covered = np.append(0, np.cumsum(covered[:-1]))
    return np.diff(first), covered[first[1:]] - covered[first[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in tx.pieces(whole)):
        data, offsets = tx.text_buffer(batch.column("text"))
        words, repeated = _repeated_words(data, offsets)
        classes = _CLASSES[data]

        def count(bit: int) -> np.ndarray:
            total = np.append(0, np.cumsum((classes & bit) > 0))
            return total[offsets[1:]] - total[offsets[:-1]]

        repeats = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
            repeats.append(len(own) - len(set(own)))
        columns = [words, count(1), count(2), np.array(repeats, np.int64), repeated, count(4), count(8), count(16)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, columns)], names=["doc", *COUNTS])


#: For each rule the measure, the range that is usual in prose (a vote for the
#: document) and the range outside of which it votes against it.
RULES = {
    "symbols": (("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
    "capitals": (("n_upper", "word_chars"), (0, 0.1), (0, 0.3)),
    "repeated words": (("n_repeat_words", "n_words"), (0, 0.05), (0, 0.15)),
    "shouts": (("n_shouts", "n_words"), (0, 0.03), (0, 0.15)),
    "sentences": (("n_stops", "n_words"), (0.04, 0.3), (0.01, 0.5)),
    "word length": (("word_chars", "n_words"), (4.5, 6.5), (3.5, 7)),
}


def _votes() -> list[Column]:
    """-1 bad, 1 good or 0 for each rule."""
    votes = []
    for (part, whole), usual, tolerable in RULES.values():
        measure = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        votes.append(F.when(~measure.between(*tolerable), -1).when(measure.between(*usual), 1).otherwise(0))
    return votes


def fit_accuracies(votes: np.ndarray, counts: np.ndarray, turns: int = 200) -> tuple[float, np.ndarray]:
    """EM for patterns of votes and how often each occurs.  Returns the share of
    good documents and how often, for bad and for good ones, each rule votes -1,
    0 and 1.

    It starts from rules that are mostly right, and keeps a hundredth of the
    corpus as belief in that."""
    cast = np.stack([votes == vote for vote in (-1, 0, 1)]).astype(float)
    start = np.array([[0.3, 0.3, 0.4], [0.03, 0.17, 0.8]])[:, :, None] * np.ones(votes.shape[1])
    prior, rate, belief = 0.8, start, 1 + counts.sum() / 100
    for _ in range(turns):
        quality = posterior(votes, prior, rate)
        weight = np.stack([(1 - quality) * counts, quality * counts])
        rate = (np.einsum("cp,vpr->cvr", weight, cast) + start * belief) / (weight.sum(1) + belief)[:, None, None]
        prior = float((weight[1].sum() + 0.8 * belief) / (counts.sum() + belief))
    return prior, rate


def posterior(votes: np.ndarray, prior: float, rate: np.ndarray) -> np.ndarray:
    """The probability of quality.  An abstention counts as well."""
    weight, base = odds(prior, rate)
    total = base + weight[votes.astype(int) + 1, np.arange(votes.shape[1])].sum(1)
    return 1 / (1 + np.exp(-total))


def odds(prior: float, rate: np.ndarray) -> tuple[np.ndarray, float]:
    """What each vote of each rule adds to the log-odds of quality, and their start."""
    return np.log(rate[1] / rate[0]), float(np.log(prior / (1 - prior)))


def judge_quality(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The measures of every document and its probability of quality.

    Returns doc_id, the counts named in ``COUNTS``, base_failed (below 10 words,
    or over a fifth of them in repeated runs of five), ``quality`` and ``kept``
    (no base failure, and a quality of ``least`` or more).  Null texts count as
    empty and fail.  Long texts are measured whole.  Only doc_id and text are read.  Repeated rows get equal
    results; an empty table gives an empty result.
    """
    measured = settled(tx.keyed(documents).mapInArrow(_measure, "doc long, " + ", ".join(f"{c} long" for c in COUNTS)))
    votes = _votes()
    # at most three values for each of the few rules, however large the corpus
    patterns = measured.groupBy(*(v.alias(f"v{i}") for i, v in enumerate(votes))).count().collect()
    table = np.array(patterns, float).reshape(-1, len(votes) + 1)
    weights, base = odds(*fit_accuracies(table[:, :-1], table[:, -1]))
    total = reduce(lambda a, b: a + b, (F.element_at(F.array(*map(F.lit, w)), v + 2) for v, w in zip(votes, weights.T.tolist())), F.lit(base))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-total)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
        .select(tx.doc_id(), *COUNTS, "base_failed", "quality", "kept")
    )
