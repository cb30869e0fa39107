import random

import pytest

from cardwatch.llm.suffix_dedup import remove_repeated_strings

LENGTH = 100


def brute_force(rows, length=LENGTH):
    """Every string of every text, in the order of ids and places."""
    texts = sorted({(i if i is not None else 2**63, (t or "").encode()) for i, t in rows}, key=lambda r: r[0])
    seen, out = set(), {}
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(text)))
        out[i, text] = (len(text), runs, bytes(c for c, g in zip(text, gone) if not g))
    return sorted(out[i if i is not None else 2**63, (t or "").encode()] + (i or -1,) for i, t in rows)


@pytest.fixture(scope="module")
def rows():
    """Invented words with passages that recur within and across documents."""
    pick = random.Random(3)
    syllables = ["ab", "cde", "f", "ghij", "ü", "xyz", "the", "of"]
    words = lambda n: " ".join(pick.choice(syllables) + pick.choice(syllables) for _ in range(n))
    shared = [words(30) for _ in range(5)] + ["a" * 300, "xy " * 100]
    rows = []
    for i in range(200):
        text = words(pick.randint(0, 40))
        for _ in range(pick.randint(0, 3)):
            text += pick.choice(shared)[pick.randint(0, 20) :] + words(pick.randint(0, 6))
        rows.append((i, text))
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    rows += [(None, rows[3][1]), (2000, None), (2001, ""), (2002, shared[0] + "zz"), (2002, shared[0] + "zz")]
    return rows + [(3000, words(30_000))]


@pytest.mark.parametrize("settings", [{}, {"group": 5, "sampled": 100}])
def test_equals_brute_force(spark, rows, settings):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, doc string").repartition(5)
    got = remove_repeated_strings(documents, LENGTH, **settings).collect()
    assert sorted((r.n_bytes, r.n_spans, bytes(r.kept), r.doc_id or -1) for r in got) == brute_force(rows)


def test_longest_strings(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_strings(documents, 150).collect()
    assert sorted((r.n_bytes, r.n_spans, bytes(r.kept), r.doc_id or -1) for r in got) == brute_force(rows, 150)


def test_empty_table(spark):
    assert not remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect()
