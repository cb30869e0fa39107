import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.quality_rules import COUNTS, RULES, fit_accuracies, judge_quality, posterior


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_plain_ones(spark):
    pick = random.Random(8)
    rows = [(i, "".join(pick.choice(["ab", "ü", " ", "  ", "\n", "#", "$x", " ", "a b c d e ", "\r\n"]) for _ in range(pick.randint(0, 80)))) for i in range(400)]
    rows += [(900, None), (901, "one\ntwo\none\n \n "), (None, "a b c d e f a b c d e"), (901, "one")]
    got = judge_quality(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")).collect()
    key = lambda r: (r[0] if r[0] is not None else -1, *r[1:])
    counts = sorted((key((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got))
    assert counts == sorted(key((i, *plain_counts(t))) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_finds_poor_documents_without_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = judge_quality(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")).where("not base_failed").join(labels, "doc_id")
    assert judged.where("kept = (label = 1)").count() >= 0.97 * judged.count()


def plain_votes(row):
    votes = []
    for (part, whole), usual, tolerable in RULES.values():
        measure = row[part] / max(1, row[whole])
        votes.append(-1 if not tolerable[0] <= measure <= tolerable[1] else int(usual[0] <= measure <= usual[1]))
    return tuple(votes)


def plain_qualities(votes, turns=200):
    """The same estimation, document by document and vote by vote."""
    start = [{-1: 0.3, 0: 0.3, 1: 0.4}, {-1: 0.03, 0: 0.17, 1: 0.8}]
    rates, prior, belief = [[start[c]] * len(RULES) for c in (0, 1)], 0.8, 1 + len(votes) / 100
    for turn in range(turns + 1):
        patterns = {}
        for v in set(votes):
            good, bad = prior, 1 - prior
            for rule, vote in enumerate(v):
                good, bad = good * rates[1][rule][vote], bad * rates[0][rule][vote]
            patterns[v] = good / (good + bad)
        quality = [patterns[v] for v in votes]
        if turn == turns:
            return quality
        weights = [[1 - q for q in quality], quality]
        rates = [
            [{x: (sum(w for w, v in zip(weights[c], votes) if v[rule] == x) + start[c][x] * belief) / (sum(weights[c]) + belief) for x in (-1, 0, 1)} for rule in range(len(RULES))]
            for c in (0, 1)
        ]
        prior = (sum(quality) + 0.8 * belief) / (len(votes) + belief)


def test_verdicts_equal_plain_estimation(spark, sf0001):
    got = judge_quality(spark.read.parquet(f"{sf0001}/documents.parquet")).collect()
    assert [r.quality for r in got] == pytest.approx(plain_qualities([plain_votes(r) for r in got]), abs=1e-6)


def test_no_rule_decides_alone(spark, data_dir):
    judged = [r for r in judge_quality(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")).collect() if not r.base_failed]
    votes = np.array([plain_votes(r) for r in judged])
    kept = np.array([r.kept for r in judged])
    for rule in range(len(RULES)):
        assert (kept != (votes[:, rule] >= 0)).sum() > 5 and (kept != (votes[:, rule] > 0)).sum() > 5


def test_two_weak_accusations_outweigh_a_good_vote():
    """Made-up votes of three rules, each right for four documents in five."""
    pick = np.random.default_rng(2)
    good = pick.random(20_000) < 0.7
    votes = np.where(pick.random((20_000, 3)) < 0.8, 1, -1) * np.where(good, 1, -1)[:, None]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    quality = dict(zip(map(tuple, patterns.tolist()), posterior(patterns, *fit_accuracies(patterns, counts))))
    assert quality[-1, -1, 1] < 0.5 < quality[-1, 1, 1]


def test_very_long_text(spark):
    text = "Some words of plain prose, and then a few more of them.\n" * 50_000
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words, row.kept) == (600_000, 49_999, 600_000, False)
    assert set(COUNTS) < set(row.asDict())


def test_empty_table(spark):
    assert not judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect()
