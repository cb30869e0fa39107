"""Append-only fact loads, computed for any number of ordered batches in one
pass.

Loading batches one after another has a closed form, so a month of files (or
one day's file against the stored history) is a single shuffle by key:

* transactions: a ``trans_id`` is stored from the first batch in which it is
  staged with exactly one distinct content; that content is then the stored
  row.  Repeats of the stored row add nothing; any batch staging the id with
  other contents, or with several contents at once, adds nothing and is
  reported as a conflict.  Rows compare on all seven columns, nulls equal.
* blacklist: a ``(passport_num, entry_dt)`` pair is added by the first batch
  that stages it, as many times as it occurs there; later batches repeating it
  add nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import FACT_COLUMNS, TRANSACTION_MAPPING

TUPLE = FACT_COLUMNS


@dataclass
class TransactionLoad:
    """``fact``: stored rows with ``load_order`` (the batch that stored them;
    0 for rows stored before).  ``groups``: one row per trans_id, batch and
    distinct content with its line count and what became of it."""

    fact: DataFrame
    groups: DataFrame

    @property
    def conflicts(self) -> DataFrame:
        return conflicting(self.groups)


def conflicting(groups: DataFrame) -> DataFrame:
    """Ids a batch could not store because they conflict, per batch."""
    conflicts = groups.where(F.col("outcome") == "conflict")
    return conflicts.groupBy("trans_id", "batch_order").agg(F.sum("lines").alias("lines"))


def repeated_ids(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored ``trans_id`` that are staged again.  Only ids are moved, and the
    staged ones are held in memory, so that a long history needs no sort."""
    ids = staged.select(F.col("transaction_id").alias("trans_id")).distinct()
    return stored.select("trans_id").join(ids.hint("shuffle_hash"), "trans_id", "left_semi").distinct()


def added_rows(groups: DataFrame) -> DataFrame:
    """The rows that the staged batches add, with the batch as ``load_order``."""
    return groups.where(F.col("outcome") == "added").select("row.*", F.col("batch_order").alias("load_order"))


def to_fact_columns(staged: DataFrame) -> DataFrame:
    """Rename staged transaction columns to the fact's names."""
    keep = [F.col(s).alias(t) for s, t in TRANSACTION_MAPPING]
    extra = [c for c in ("batch_order", "batch_date", "source_file") if c in staged.columns]
    return staged.select(*keep, *extra)


def load_transactions(staged: DataFrame, existing: DataFrame | None = None) -> TransactionLoad:
    """Append staged batches (``batch_order`` >= 1) to the transactions fact.

    ``existing`` is the stored fact; only its rows whose id is staged again
    take part (a semi-join), so a daily load does not shuffle the history.
    """
    rows = to_fact_columns(staged).select(*TUPLE, "batch_order")
    if existing is not None:
        ids = rows.select("trans_id").distinct()
        prior = existing.select(*TUPLE).join(ids, "trans_id", "left_semi").withColumn("batch_order", F.lit(0))
        rows = rows.unionByName(prior)
    # One exchange by trans_id serves the grouping and both windows below.
    groups = (
        rows.repartition("trans_id")
        .groupBy("trans_id", "batch_order", F.struct(*TUPLE).alias("row"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_batch = Window.partitionBy("trans_id", "batch_order")
    per_id = Window.partitionBy("trans_id")
    groups = groups.withColumn("single", F.count(F.lit(1)).over(per_batch) == 1)
    groups = groups.withColumn(
        "stored", F.min(F.when(F.col("single"), F.struct("batch_order", "row"))).over(per_id)
    )
    same = F.col("row").eqNullSafe(F.col("stored.row"))
    outcome = (
        F.when(F.col("batch_order") == 0, F.lit("stored_before"))
        .when(F.col("stored.batch_order") == F.col("batch_order"), F.lit("added"))
        .when((F.col("stored.batch_order") < F.col("batch_order")) & same, F.lit("repeated"))
        .otherwise(F.lit("conflict"))
    )
    groups = groups.withColumn("outcome", outcome).select(
        "trans_id", "batch_order", "row", "lines", "outcome"
    )
    fact = added_rows(groups)
    if existing is not None:
        old = existing.select(*TUPLE, *(["load_order"] if "load_order" in existing.columns else []))
        if "load_order" not in old.columns:
            old = old.withColumn("load_order", F.lit(0))
        fact = old.unionByName(fact)
    return TransactionLoad(fact, groups)


def resent_changes(staged: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What files that were sent again change in the fact, and what they say twice.

    The files apply in ``batch_order``: each replaces the stored row of an id, or adds
    the id, unless it holds the id with several contents.  So an id ends with what
    the last file says that names it with one content.  ``stored`` (the fact's columns
    and ``load_date``) needs only rows whose id may be staged.

    Returns one row per id that ends differently (``trans_id``, the rows ``old``, null
    if added, and ``new``, and ``load_date``), and the contradictory ``trans_id`` and
    ``batch_order``."""
    lines = to_fact_columns(staged).groupBy("trans_id", "batch_order", "batch_date", F.struct(*TUPLE).alias("row")).agg(F.count(F.lit(1)).alias("lines"))
    files = lines.groupBy("trans_id", "batch_order", "batch_date").agg(F.count(F.lit(1)).alias("contents"), F.min("row").alias("row"))
    last = files.where("contents = 1").groupBy("trans_id").agg(F.max_by(F.struct("row", "batch_date"), "batch_order").alias("last"))
    before = stored.select("trans_id", F.struct(*TUPLE).alias("old"), "load_date")
    changes = last.join(before, "trans_id", "left").where(~F.col("last.row").eqNullSafe(F.col("old")))
    changes = changes.select("trans_id", "old", F.col("last.row").alias("new"), F.coalesce("load_date", "last.batch_date").alias("load_date"))
    return changes, files.where("contents > 1").select("trans_id", "batch_order")


def load_blacklist(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Append staged blacklist batches to the blacklist fact; returns the fact
    with ``load_order`` per row (0 for rows stored before)."""
    rows = staged.select(
        F.col("passport").alias("passport_num"), F.col("date").alias("entry_dt"), "batch_order"
    )
    counted = rows.groupBy("passport_num", "entry_dt", "batch_order").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("batch_order").over(Window.partitionBy("passport_num", "entry_dt"))
    new = counted.withColumn("first", first).where(F.col("batch_order") == F.col("first"))
    if existing is not None:
        old = existing.select("passport_num", "entry_dt")
        cond = new["passport_num"].eqNullSafe(old["passport_num"]) & new["entry_dt"].eqNullSafe(old["entry_dt"])
        new = new.join(old.distinct(), cond, "left_anti")
    added = new.select(
        "passport_num", "entry_dt", F.col("batch_order").alias("load_order"),
        F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one"),
    ).drop("_one")
    if existing is None:
        return added
    prior = existing.select("passport_num", "entry_dt", *(["load_order"] if "load_order" in existing.columns else []))
    if "load_order" not in prior.columns:
        prior = prior.withColumn("load_order", F.lit(0))
    return prior.unionByName(added)
