import random

import numpy as np
import pytest

from cardwatch.llm.source_mixing import apportion, mix_sources, take_mix, targets


def test_apportion_equals_handing_out_one_by_one():
    pick = random.Random(1)
    for _ in range(200):
        sizes = [pick.choice([0, 1, 5, 5, 80, 1000]) * pick.random() for _ in range(pick.randint(1, 9))]
        seats, own = pick.randint(0, 300), np.zeros(len(sizes), int)
        for _ in range(seats if sum(sizes) else 0):
            own[np.argmax(np.array(sizes) / (2 * own + 1))] += 1
        assert apportion(sizes, seats).sum() == own.sum()
        assert sorted(apportion(sizes, seats)) == sorted(own)


def test_targets_share_what_is_above():
    got = targets(np.array([10, 100, 1000, 0]), np.array([1.0, 2, 3, 1]), 3)
    assert got.tolist() == [30, 300, 780, 0]
    assert got.sum() == 1110


@pytest.mark.parametrize("shard_words", [5_000_000, 3000])
def test_taken_words(spark, shard_words):
    pick = random.Random(2)
    rows = [(i, "w " * pick.choice([0, 1, 7, 50, 400]), pick.choice(["b", "b", "b", "b", "a", "é", "Z", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (None, "x y z", "a"), (2001, "x y", "b"), (2001, "x y", "b"), (2002, "", "only empty")]
    documents = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int").repartition(6)
    mix = lambda: sorted(mix_sources(documents, shard_words=shard_words).collect(), key=str)
    got = mix()
    assert got == mix() and len(got) == len(rows)

    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert names == ["Z", "a", "b", "only empty", "é", None]
    goal = dict(zip(names, targets(np.array([sizes[n] for n in names]), np.array([1.0, 2, 3, 1, 2, 3]), 3)))
    source = {i: s for i, _, s in rows}
    taken = dict.fromkeys(names, 0)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(goal[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for name in names:
        assert abs(taken[name] - goal[name]) <= 0.01 * goal[name] + 40


def test_text_follows_the_mix(spark):
    pick = random.Random(5)
    # most words are in "a", which gets the lowest weight
    rows = [(i, "  " * (i % 2) + "".join(f"w{i}.{k}{pick.choice([' ', '  ', chr(10)])}" for k in range(pick.choice([1, 7, 50, 400]))), pick.choice(["a"] * 8 + ["b", "c", None])) for i in range(900)]
    rows += [(2000, None, "a"), (2001, "", "b"), (None, "x y z", "a"), (2002, "x y", "b"), (2002, "x y", "b")]
    documents = spark.createDataFrame([(t, i, s, len(t or ""), 7) for i, t, s in rows], "text string, doc_id long, source string, n_chars int, size int").repartition(5)
    got = take_mix(documents)
    assert got.columns == [*documents.columns, "taken"]
    got = got.collect()
    taken = {}
    for r in mix_sources(documents).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    text, words, copies = {i: t for i, t, _ in rows}, {}, {}
    for r in got:
        own = (r.text or "").split()
        assert len(own) == r.taken and r.n_chars == len(r.text or "") and r.size == 7
        rest = iter((text[r.doc_id] or "").split())
        assert all(w in rest for w in own)  # in order, none twice
        words[r.source] = words.get(r.source, 0) + len(own)
        copies[r.doc_id] = copies.get(r.doc_id, 0) + len(own)
    assert copies == {i: n for i, n in taken.items() if n or not text[i]}
    names = ["a", "b", "c", None]
    sizes = np.array([sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names])
    goal = targets(sizes, np.array([1.0, 2, 3, 1]), 3)
    assert goal[0] < 0.8 * sizes[0]
    for name, words_wanted in zip(names, goal):
        assert abs(words[name] - words_wanted) <= 0.01 * words_wanted + 40


def test_empty_table(spark):
    assert not mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect()
