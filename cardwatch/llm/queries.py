"""The corpus operators applied to whole tables, with production settings.

Each function takes (spark, folder) and reads ``documents`` and what else it
needs from the Parquet tables there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import find_leaks
from cardwatch.llm.lm_scoring import score_likeness
from cardwatch.llm.quality_classifier import learn_quality, score_quality
from cardwatch.llm.quality_rules import judge_quality
from cardwatch.llm.secret_scan import PATTERNS, scan_secrets
from cardwatch.llm.simhash_dedup import group_near_copies
from cardwatch.llm.source_mixing import mix_sources
from cardwatch.llm.substring_dedup import remove_repeated_passages
from cardwatch.llm.suffix_dedup import remove_repeated_strings
from cardwatch.llm.token_counts import count_tokens
from cardwatch.llm.toxicity import grade_toxicity, learn_severity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated 100-byte strings."""
    kept = remove_repeated_strings(_table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return group_near_copies(_table(spark, folder, "documents"), shingle=3, distance=3).drop("tag", "root")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("tag")


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts, and the places of all findings as text."""
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    live = F.filter("spans", lambda s: s.live)
    return scanned.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(of(*PATTERNS)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size(live).cast("long").alias("n_live"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document and how many look live."""
    return secret_digest(scan_secrets(_table(spark, folder, "documents")))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, folder, "documents"), weights=(1, 2, 3), most=3).drop("tag")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the rules together keep it."""
    judged = judge_quality(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in each document."""
    documents = _table(spark, folder, "documents")
    return grade_toxicity(documents, learn_severity(documents, _table(spark, folder, "labels")))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned without the held-out quarter."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(documents, learn_quality(documents, _table(spark, folder, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like those labelled good than like all."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return score_likeness(_table(spark, folder, "documents"), good)


def run_digest(found: DataFrame) -> DataFrame:
    """The number of runs, the one with the most turns (the first of equals), and
    digests of all runs and of the text that is left."""
    more = lambda best, run: best.isNull() | (run.length * best.period > best.length * run.period)
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they exceed a context of 512."""
    counted = count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
