import random
import re

from cardwatch.llm.decontamination import find_leaks


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(text, n):
    words = words_of(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(6)
    words = lambda n: [pick.choice("abcdefg") + pick.choice("üxyz") + pick.choice("123456") for _ in range(n)]
    items = [(i, words(pick.choice([1, 2, 3, 4, 5, 6, 9, 14, 20, 40, 77]))) for i in range(60)]
    documents = []
    for i in range(300):
        text = words(pick.randint(0, 300))
        for _ in range(pick.randint(0, 2)):
            item = list(pick.choice(items)[1])
            if pick.random() < 0.6:
                item[pick.randrange(len(item))] = "other"
            text[pick.randint(0, len(text)) :] = item + words(4)
        documents.append((i, pick.choice([" ", ", ", "### "]).join(text).title()))
    documents += [(900, None), (901, ""), (902, documents[0][1]), (None, documents[5][1]), (903, " ".join(items[9][1])), (903, " ".join(items[9][1]))]
    items = [(i, " ".join(t)) for i, t in items] + [(70, None), (None, " ".join(items[8][1])), (8, " ".join(items[8][1])), (8, " ".join(items[8][1]))]
    items += [(71, documents[3][1][:7]), (72, "A1"), (73, " ".join(documents[4][1].split()[:2]))]
    expected = set()
    for i, q in items:
        n = min(5, len(words_of(q)))
        for d, t in documents if n else []:
            shared, own = len(runs(t, n) & runs(q, n)), len(runs(q, n))
            if 5 * shared >= 4 * own:
                expected.add((d, i, shared, own))
    assert len(expected) > 100
    left = spark.createDataFrame([(d, t, 1, 2) for d, t in documents], "doc_id long, text string, item long, words int")
    right = spark.createDataFrame([(i, t, 3) for i, t in items], "item_id long, text string, doc_id int")
    for rows in (1_000_000, 0):
        got = find_leaks(left, right, broadcast_rows=rows).collect()
        assert {(r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in got} == expected
        assert len(got) == len(expected)


def test_short_item_in_a_very_long_text(spark):
    text = "some words " * 300_000 + "The Answer: forty-two!" + " more words" * 300_000
    documents = spark.createDataFrame([(1, text), (2, "the answer forty")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the answer: Forty two")], "item_id long, text string")
    assert [(r.doc_id, r.n_shingles) for r in find_leaks(documents, items).collect()] == [(1, 1)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(documents, items).count() == 1
    assert not find_leaks(documents.limit(0), items).collect()
    assert not find_leaks(documents, items.limit(0)).collect()
