import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(9)
    words = lambda n: " ".join(pick.choice(["ba", "ko", "mi", "tu", "re"]) + pick.choice(["la", "no", "si"]) + pick.choice(["x", "y", "z", ""]) for _ in range(n))
    rows = [(i, words(200), f"s{i % 3}") for i in range(300)]
    rows[7] = (7, rows[7][1] + " insult vile" * 10, "s1")
    toxic = [(400 + i, words(60) + " insult vile" * 3, "s0") for i in range(60)]
    copy, item = (500, rows[3][1] + " end", "s0"), words(40)
    leak, secret = (501, f"{words(90)} {item} {words(90)}", "s1"), (502, f"{words(90)} token = Ab3dEf6hIj", "s2")  # made up
    odd = [(503, None, None), (504, "", "s1"), (None, words(80), "s2"), (505, words(250), "s0"), (505, words(250), "s0")]
    odd.append(odd[3])
    documents = [*rows, *toxic, copy, leak, secret, *odd]
    spark.createDataFrame([(i, t, "en", s, len(t or ""), 1) for i, t, s in documents], "doc_id long, text string, lang string, source string, n_chars long, tag int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 400)) for i, *_ in rows[50:] + toxic[:50]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {}
    for r in got:
        left.setdefault(r.doc_id, []).append(r)
    assert set(range(300)) - {7} <= set(left) and 7 not in left
    assert not set(left) & {*range(400, 460), 500, 501}
    assert left[502][0].text.endswith("[secret]") and left[502][0].n_chars == len(left[502][0].text)
    assert len(left[505]) == 2 and None in left
    assert all(r.taken > 0 for r in got if r.text)


def test_stages_keep_columns_and_take_empty_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("extra", F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        got = stage(spark, documents.limit(0), folder)
        assert set(documents.columns) <= set(got.columns) and not got.collect()
