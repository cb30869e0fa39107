import random

import pytest

from cardwatch.llm.substring_dedup import COVER, PERIOD, WINDOW, remove_repeated_passages


def brute_force(rows):
    """Looks up every window of every document among all earlier ones."""
    order = lambda i: i if i is not None else 2**63
    words = [(order(i), (t or "").encode().split()) for i, t in rows]
    owner = {}
    for i, text in words:
        for at in range(len(text) - WINDOW + 1):
            window = tuple(text[at : at + WINDOW])
            owner[window] = min(i, owner.get(window, i))
    out = []
    for (i, text), (doc_id, _) in zip(words, rows):
        gone = set()
        for at in range(len(text) - WINDOW + 1):
            if owner[tuple(text[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        kept = b" ".join(w for k, w in enumerate(text) if k not in gone).decode()
        out.append((doc_id or -1, len(text), len(gone), kept))
    return sorted(out)


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    pick = random.Random(5)
    words = lambda n: " ".join(pick.choice("abcdefgh") + pick.choice("üxyz") for _ in range(n))
    shared = [words(n) for n in (49, 50, 51, 70, 120, 200)] + ["De " * 90, "x\ty\n" * 60]
    rows = []
    for i in range(250):
        text = words(pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            text += " " + pick.choice(shared) + " " + words(pick.randint(0, 9))
        rows.append((i, text))
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    rows += [(None, rows[3][1]), (2000, None), (2001, ""), (2002, shared[4]), (2002, shared[4]), (2003, words(30_000))]
    pick.shuffle(rows)
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, spans string").repartition(5)
    got = remove_repeated_passages(documents).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(rows)


def test_empty_table(spark):
    assert not remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect()
