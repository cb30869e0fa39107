import random

import numpy as np

from cardwatch.llm.periodic_runs import PRIME, convolve, find_periodic_runs


def brute_force(words):
    """Tries every period and extends every stretch of equal words."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    runs = sorted((start, q, length) for (start, length), q in found.items())
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return [(s, length, q) for s, q, length in runs], b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_convolution():
    pick = np.random.default_rng(1)
    for size in (2, 4, 8, 64, 128):
        x, y = pick.integers(0, PRIME, (2, size, 3))
        want = [[sum(int(x[i, c]) * int(y[(k - i) % size, c]) for i in range(size)) % PRIME for c in range(3)] for k in range(size)]
        assert (convolve(x.astype(float), y.astype(float)) % PRIME == want).all()


def test_equals_brute_force(spark, monkeypatch):
    pick = random.Random(11)
    texts = ["", " \n ", None, "a", "a " * 5, "a " * 6, "De " * 500, "a b " * 4, "a b " * 3 + "a", "ü\tx\ny " * 40]
    for _ in range(700):
        words = []
        while len(words) < pick.choice((5, 30, 90, 400)):
            turn = [pick.choice("abcde"[: pick.randint(1, 5)]) for _ in range(pick.choice((1, 2, 3, 5, 7, 11, 20, 43)))]
            words += (turn * pick.randint(1, 9))[: pick.randint(1, 300)]
        texts.append(" ".join(words))
    turn = [str(pick.random()) for _ in range(9001)]
    texts.append(" ".join(turn[:50] + turn[:3001] * 4 + turn * 4 + turn[:17]))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 7, "y"), (3, "b " * 7, "z"), (3, "b " * 7, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, [tuple(x) for x in r.runs], r.kept) for r in find_periodic_runs(documents).collect())
    want = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        if len(words) < 10_000:
            want.append((-1 if i is None else i, len(words), *brute_force(words)))
        else:
            runs = [(50, 3001 * 4, 3001), (50 + 3001 * 3, 9001 * 4 + 17, 9001)]
            want.append((i, len(words), None, None))
    for have, expected in zip(got, sorted(want, key=lambda row: row[:2])):
        if expected[2] is None:
            assert have[:2] == expected[:2] and [r[2] for r in have[2]] == [3001, 9001]
        else:
            assert have == expected


def test_empty_table(spark):
    assert not find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect()
