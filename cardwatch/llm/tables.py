"""Intermediate tables and small tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that the cluster names in
    ``spark.checkpoint.dir``; only where that is unset, one below the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder, so that later steps survive lost
    executors and don't compute them again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int) -> DataFrame:
    """A hint to broadcast the table if it has at most so many rows; larger
    ones are left to shuffled joins."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents,
    the ones with the smallest id hashes.  Rows without an id or a label are
    left out; a repeated id counts once in ``labels``."""
    known = labels.select("doc_id", label.alias("label")).where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()
    sample = documents.sparkSession.createDataFrame(taken, known.schema)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
