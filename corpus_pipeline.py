"""From raw documents to a training mix.

Each stage takes the documents that the one before it left, judges all of them
and passes on what it keeps, with the same columns.  The last one passes on the
text that the mix takes, and how many words it has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.decontamination import find_leaks
from cardwatch.llm.secret_scan import redact_secrets
from cardwatch.llm.simhash_dedup import keep_one_of_each_group
from cardwatch.llm.source_mixing import take_mix
from cardwatch.llm.tables import shared_folder, small
from cardwatch.llm.toxicity import learn_severity, severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with toxic language of any grade."""
    model = learn_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(severity(F.col("text"), model).grade == 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.select(F.coalesce("doc_id", F.lit(tx.NULL_ID)).alias("_doc"), F.col("tag").alias("_tag")).distinct()
    doc, tag = tx.key()
    return docs.join(small(leaks, 1_000_000), (doc == F.col("_doc")) & (tag == F.col("_tag")), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and puts a mark in place of live credentials.  Owners
    are counted in the raw documents: an example that many have copied would look
    live where only one of the copies is left."""
    return redact_secrets(docs, corpus=spark.read.parquet(f"{sf_dir}/documents.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts and repeats the documents so that the words of each source meet its
    target, and adds ``taken``, the number of words in each row."""
    return take_mix(docs, weights=(1, 2, 3), most=3)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``.  Every stage's result is written to
    a new folder below the cluster's shared one and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
