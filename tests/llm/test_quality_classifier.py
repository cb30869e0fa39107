import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.quality_classifier import feature_ids, learn_quality, score_quality


def test_runs_of_characters_in_any_script():
    """Words that share their characters from the third on share those runs."""
    for pair in (["abcdefg", "xycdefg"], ["абвгдеж", "юявгдеж"], ["a中文字符集合", "ж言文字符集合"]):
        data, offsets = tx.text_buffer(pa.array(pair))
        ids, rows = feature_ids(data, offsets)
        assert [np.bincount(rows)[i] for i in (0, 1)] == [1 + 5 + 3] * 2
        assert len(set(ids[rows == 0]) & set(ids[rows == 1])) == 3 + 1


def test_finds_held_out_labels(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(documents, learn_quality(documents, labels, ~held_out)).join(labels.where(held_out), "doc_id")
    found = {(r.quality, r.good): r["count"] for r in scored.groupBy("quality", (F.col("score") >= 0.7).alias("good")).count().collect()}
    assert found[0, False] >= 0.95 * (found[0, False] + found.get((0, True), 0))
    assert found[1, True] >= 0.98 * (found[1, True] + found.get((1, False), 0))


def test_odd_rows(spark):
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in [(1, None), (2, ""), (None, "x"), (3, "bad### bad###"), (3, "bad### bad###"), (4, "fine words " * 50_000)]], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 0), (4, 1), (4, 1), (1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_quality(documents, learn_quality(documents, known)).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
        assert len({r.score for r in got if r.doc_id == 3}) == 1
    assert not score_quality(documents.limit(0), (np.zeros(1 << 16), 0.0)).collect()
