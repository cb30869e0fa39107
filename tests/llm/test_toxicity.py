import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm.toxicity import Severity, fit, grade_toxicity, learn_severity


def test_fit_orders_grades_on_shared_weights():
    random = np.random.default_rng(1)
    features = random.normal(size=(4000, 3))
    noise = random.logistic(size=4000)
    grades = np.searchsorted([-1.0, 0.5, 2.0], features @ [2.0, -1.0, 0.0] + noise)
    weights, thresholds = fit(features, grades)
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(thresholds, [-1, 0.5, 2], atol=0.25)


def test_finds_held_out_toxic_documents(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_severity(documents, labels.where(~held_out))
    graded = grade_toxicity(documents, model).join(labels.where(held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    found = {(r.label, r.toxic): r["count"] for r in graded.groupBy("label", "toxic").count().collect()}
    # some labels are wrong on purpose, which bounds what can be found
    assert found[1, True] >= 0.85 * (found[1, True] + found[1, False])
    assert found.get((0, True), 0) <= 0.01 * found[0, False]
    means = graded.groupBy("label").agg(F.avg("severity")).collect()
    assert dict(map(tuple, means))[1] > 1 > 0.2 > dict(map(tuple, means))[0]


def test_finds_a_toxic_passage_in_a_long_text(spark):
    model = Severity({"vile": 1.0}, np.array([5.0, 9.0]))
    clean, passage = "fine words " * 10_000, "vile and mean and bad " * 20  # made up
    texts = [passage, passage + clean, clean + passage + clean, clean + passage, clean, clean + "vile " + clean]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.toxic for r in grade_toxicity(documents, model).collect()}
    assert [got[i] for i in range(6)] == [True, True, True, True, False, False]


def test_odd_rows(spark):
    documents = spark.createDataFrame([(i, t, 1) for i, t in [(1, None), (2, ""), (None, "x"), (3, "bad bad"), (3, "bad bad"), (4, "fine " * 50_000)]], "doc_id long, text string, grade int")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        got = grade_toxicity(documents, learn_severity(documents, known)).collect()
        assert len(got) == 6 and not any(r.toxic for r in got if r.doc_id in (1, 2, 4))
    assert not grade_toxicity(documents.limit(0), learn_severity(documents.limit(0), labels)).collect()
