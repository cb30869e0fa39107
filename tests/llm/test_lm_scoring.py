import math
import random
from collections import Counter

import pytest

from cardwatch.llm import lm_scoring
from cardwatch.llm.lm_scoring import score_likeness


def plain_scores(rows, target):
    """Both models with dictionaries instead of hashes, each document scored by
    what all others say."""
    texts = {i: (t or "").split() for i, t in rows}
    vocabulary = len({w for t in texts.values() for w in t})
    pairs = lambda text: Counter(text) + Counter(zip(text, text[1:]))
    names = {"target": [i for i in target if i in texts], "all": list(texts)}
    counts = {name: Counter() for name in names}
    for name, ids in names.items():
        for i in ids:
            counts[name].update(pairs(texts[i]))
    words = {name: sum(len(texts[i]) for i in ids) for name, ids in names.items()}
    scores = {}
    for i, text in texts.items():
        own, loss = pairs(text), {}
        seen = {"target": words["target"] - len(text) * (i in target), "all": words["all"] - len(text)}
        total = seen["target"] or seen["all"]
        for name in names:
            scale, out = total / max(1, seen[name]), i in target or name == "all"
            count = lambda x: scale * (counts[name][x] - out * own[x])
            loss[name] = 0
            for k, word in enumerate(text):
                alone = (count(word) + 0.1) / max(0.1, (total if seen[name] else 0) + 0.1 * vocabulary)
                after = min(1, count((text[k - 1], word)) / max(count(text[k - 1]), 1e-6)) if k else alone
                loss[name] -= math.log(0.5 * after + 0.5 * alone)
        scores[i] = (loss["target"] - loss["all"]) / max(1, len(text))
    return scores


def test_equals_plain_models(spark):
    pick = random.Random(3)
    topics = [["sun", "sea", "ä", "wave"], ["tax", "law", "sea", "court"]]
    rows = [(i, " ".join(pick.choices(topics[i % 2], k=pick.randint(1, 40)))) for i in range(200)] + [(900, None), (901, "")]
    documents = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, target boolean").repartition(3)
    target = spark.createDataFrame([(i,) for i in [*range(0, 60, 2), 0, None, 5000]], "doc_id long")
    expected = plain_scores(rows, set(range(0, 60, 2)))
    got = {r.doc_id: r.score for r in score_likeness(documents, target).collect()}
    assert got == pytest.approx(expected, abs=1e-6)
    # held out: documents that no target list names
    assert sum(got[i] < 0 for i in range(100, 200, 2)) > 45 and sum(got[i] > 0 for i in range(101, 200, 2)) > 45


def test_equals_plain_models_with_more_shares_than_ids(spark, monkeypatch):
    """As in a very large corpus, most shares have no id of a block."""
    monkeypatch.setattr(lm_scoring, "_SHARE", 1)
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(["sun", "sea", "tax", "law", "court"], k=pick.randint(1, 40)))) for i in range(100)]
    target = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    got = {r.doc_id: r.score for r in score_likeness(spark.createDataFrame(rows, "doc_id long, text string"), target).collect()}
    assert sum(len(text) for _, text in rows) > 5000 and got == pytest.approx(plain_scores(rows, set(range(30))), abs=1e-6)


def test_large_vocabulary_keeps_words_and_pairs_apart(spark):
    pick = random.Random(4)
    # 400,000 different words and over a million different pairs, in several blocks
    rows = [(i, " ".join(f"word{pick.randrange(400_000)}" for _ in range(6000))) for i in range(250)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    target = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    got = {r.doc_id: r.score for r in score_likeness(documents, target).collect()}
    assert got == pytest.approx(plain_scores(rows, set(range(40))), abs=1e-6)


def test_listed_documents_score_like_others_of_their_kind(spark, data_dir):
    """Half of the good documents are listed; the others are as good."""
    folder = f"{data_dir}/sf0.01"
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").collect()}
    good = sorted(i for i, q in quality.items() if q == 1)
    target = spark.createDataFrame([(i,) for i in good[::2]], "doc_id long")
    got = {r.doc_id: r.score for r in score_likeness(spark.read.parquet(f"{folder}/documents.parquet"), target).collect()}
    lower = lambda a, b: sum(got[i] < got[j] for i in a for j in b) / (len(a) * len(b))
    bad = [i for i, q in quality.items() if q == 0]
    assert 0.4 < lower(good[::2], good[1::2]) < 0.6
    listed, others = lower(good[::2], bad), lower(good[1::2], bad)
    assert abs(listed - others) < 0.05 and others > 0.75


def test_no_target_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert score_likeness(documents, documents.limit(0)).count() == 3
    assert not score_likeness(documents.limit(0), documents).collect()
