import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import hard_negatives
from cardwatch.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "id long, label int, vector array<double>, anchor string"


def brute_force(rows, is_anchor):
    """Scores every anchor against every row."""
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    out = []
    for i, label, vector, _ in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(np.dot(vector, v)), j, other) for j, other, v, _ in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, j) for s, j, other in scored if other != label and -50 * score <= -100 * s <= -95 * score]
            out += [(i, positive, rank, j, -score, -s) for rank, (s, j) in enumerate(fits[:3], 1)]
    return sorted(out)


def made_rows(kind, n=900):
    pick = np.random.default_rng(4)
    if kind == "spread":
        vectors = pick.normal(0, 40, (n, 12))
    elif kind == "copies":
        vectors = pick.normal(0, 40, (7, 12))[pick.integers(0, 7, n)]
    else:
        vectors = pick.normal(0, 90, (20, 12))[pick.integers(0, 20, n)] + pick.normal(0, 9, (n, 12))
    return [(i - 50, int(pick.integers(0, 4)), np.floor(v).tolist(), "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("kind", ["spread", "copies", "clusters"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rows = made_rows(kind)
    width = len(rows[0][2])
    rows += [(None, 1, [1.0] * width, "x"), (5000, None, [1.0] * width, "x"), (5050, 1, None, "x"), (5100, 1, [float("nan")] * width, "x")]
    rows += [(5150, 1, [None] + [1.0] * (width - 1), "x"), (5200, 1, [float("inf")] * width, "x"), (5250, 2, [0.0] * width, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("id") % 10 == 0).collect()))
    assert got == brute_force(rows, lambda i: i % 10 == 0) and got


def test_tree_covers_its_rows(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    vectors = np.array([row[2] for row in made_rows("clusters")])
    tree = CoverTree(vectors)
    assert len(tree.levels) > 2 and len(tree.leaves) > 10
    assert sorted(np.concatenate(tree.leaves)) == list(range(len(vectors)))
    above = np.arange(len(tree.leaves))
    for centers, radii, parents in reversed(tree.levels):
        for leaf, node in zip(tree.leaves, above):
            assert (np.linalg.norm(vectors[leaf] - centers[node], axis=1) <= radii[node]).all()
        above = parents[above]


def test_empty_table(spark):
    assert not mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect()
