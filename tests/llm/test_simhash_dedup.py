import itertools
import random
import re

import pytest
import xxhash

from cardwatch.llm.components import connected_components
from cardwatch.llm.simhash_dedup import covering_masks, group_near_copies


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, linked):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_every_close_pair_meets_in_a_table():
    pick = random.Random(1)
    for turn in (0, 1):
        masks = covering_masks(3, turn)
        for _ in range(3000):
            change = sum(1 << b for b in pick.sample(range(64), 3))
            assert any(not change & m for m in masks)


@pytest.mark.parametrize("crowded", [2000, 3])
def test_equals_comparing_all_pairs(spark, crowded):
    pick = random.Random(2)
    words = [pick.choice("ABcdÜ") + pick.choice("xyz") + str(n) for n in range(300)]
    rows = []
    for i in range(40):
        base = pick.choices(words, k=pick.randint(40, 400))
        for _ in range(pick.randint(1, 12)):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append((len(rows), pick.choice([" ", "\n "]).join(copy)))
    rows += [(9000, None), (9001, ""), (9002, " \t"), (9003, "one two"), (9004, "ONE  two"), (None, rows[7][1]), (9005, rows[3][1]), (9005, rows[3][1])]
    key = lambda i: i if i is not None else 2**63
    prints = {(key(i), t): plain_fingerprint(t) for i, t in rows}
    close = [(a, b) for a, b in itertools.combinations(set(prints.values()), 2) if (a ^ b).bit_count() <= 3]
    assert len(close) > 20
    root = grouped(set(prints.values()), close)
    smallest = {}
    for (i, _), f in prints.items():
        smallest[root[f]] = min(i, smallest.get(root[f], i))
    expected = sorted((key(i), f"{prints[key(i), t]:016x}", smallest[root[prints[key(i), t]]]) for i, t in rows)
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bits int").repartition(4)
    got = group_near_copies(documents, crowded=crowded).collect()
    assert sorted((key(r.doc_id), r.fingerprint, r.component_id) for r in got) == expected


def test_components_of_chains_and_stars(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(0, 200)] + [(500, i) for i in range(501, 700)] + [(pick.randrange(1000, 1100), pick.randrange(1000, 1100)) for _ in range(60)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: got.get(n, n) for n in nodes} == grouped(nodes, links)


def test_empty_table(spark):
    assert not group_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect()
