"""Data-quality checks that return violations as rows instead of failing a
load: key and length constraints, change dates, dimension integrity,
conflicting and repeated feed lines, and orphaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import trim_key
from cardwatch.schemas import MAX_DATE

VIOLATION_COLUMNS = ["feed", "batch_date", "key_value", "rule", "column_name"]


def key_and_length_violations(
    rows: DataFrame, feed: str, key: str | None, limits: dict[str, int], batch_col: str = "batch_date"
) -> DataFrame:
    """``null_key`` and ``duplicate_key`` (a key on two or more rows of one
    batch) when ``key`` is given, and ``too_long`` per over-long column."""
    out = []
    key_value = F.col(key) if key else F.lit(None).cast("string")
    if key:
        out.append(rows.where(F.col(key).isNull()).select(
            F.lit(feed).alias("feed"), F.col(batch_col).alias("batch_date"), key_value.alias("key_value"),
            F.lit("null_key").alias("rule"), F.lit(None).cast("string").alias("column_name")))
        dup = rows.where(F.col(key).isNotNull()).groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        out.append(dup.select(
            F.lit(feed).alias("feed"), F.col(batch_col).alias("batch_date"), F.col(key).alias("key_value"),
            F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("column_name")))
    checks = F.array(*[F.when(F.length(c) > n, F.lit(c)) for c, n in limits.items()])
    long = rows.select(batch_col, key_value.alias("key_value"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("column_name"))
    out.append(long.select(
        F.lit(feed).alias("feed"), F.col(batch_col).alias("batch_date"), "key_value",
        F.lit("too_long").alias("rule"), "column_name"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def dimension_integrity(dim: DataFrame, name: str, key: str) -> DataFrame:
    """Per key: ``live_count`` (not exactly one live version), ``overlap``
    (two non-empty half-open intervals intersect), ``gap`` (a closed version
    does not end where the next begins), ``flag`` (deleted flag disagrees with
    the open end) and ``reversed`` (starts after it ends)."""
    base = dim.select(F.col(key).alias("natural_key"), "effective_from", "effective_to", "deleted_flg")
    live = base.groupBy("natural_key").agg(F.sum((~F.col("deleted_flg")).cast("int")).alias("n")).where("n != 1")
    w = Window.partitionBy("natural_key").orderBy("effective_from", "effective_to")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    nonempty = F.col("effective_from") < F.col("effective_to")
    ordered = base.withColumn("_max_end", F.max(F.when(nonempty, F.col("effective_to"))).over(before)).withColumn(
        "_next_from", F.lead("effective_from").over(w)
    )
    overlap = ordered.where(nonempty & (F.col("effective_from") < F.col("_max_end")))
    gap = ordered.where(F.col("deleted_flg") & (F.col("_next_from").isNull() | (F.col("_next_from") != F.col("effective_to"))))
    flag = base.where(
        (~F.col("deleted_flg") & (F.col("effective_to") != F.lit(MAX_DATE)))
        | (F.col("deleted_flg") & (F.col("effective_to") == F.lit(MAX_DATE)))
    )
    rev = base.where(F.col("effective_from") > F.col("effective_to"))
    parts = [
        live.select("natural_key", F.lit("live_count").alias("problem")),
        overlap.select("natural_key", F.lit("overlap").alias("problem")),
        gap.select("natural_key", F.lit("gap").alias("problem")),
        flag.select("natural_key", F.lit("flag").alias("problem")),
        rev.select("natural_key", F.lit("reversed").alias("problem")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select(F.lit(name).alias("dimension"), "natural_key", "problem")


RAW_LINE = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]


def transaction_key_conflicts(lines: DataFrame) -> DataFrame:
    """Ids that arrive with two or more distinct contents (raw text, nulls
    equal), with the number of contents and of files they came in."""
    variants = lines.select("transaction_id", F.struct(*RAW_LINE[1:]).alias("v"), "source_file")
    return variants.groupBy("transaction_id").agg(
        F.count_distinct("v").alias("variants"), F.count_distinct("source_file").alias("files")
    ).where("variants >= 2")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeated within one file, with their number of copies.  Few lines are
    repeated, so they are dealt out before they are counted."""
    return (
        lines.repartition("transaction_id", "transaction_date", "source_file").groupBy("source_file", *RAW_LINE)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )


def orphan_transactions(fact: DataFrame, cards: DataFrame, owners: DataFrame, terminals: DataFrame) -> DataFrame:
    """Stored transactions the rules cannot attribute: ``no_card``,
    ``no_owner`` or ``no_terminal``."""
    tx = fact.select("trans_id", trim_key("card_num").alias("card_key"), "terminal")
    card_keys = cards.where(~F.col("deleted_flg")).select(trim_key("cards_num").alias("card_key")).distinct()
    owner_keys = owners.select("card_key").distinct()
    live_terms = terminals.where(~F.col("deleted_flg")).select(F.col("terminal_id").alias("terminal")).distinct()
    no_card = tx.join(card_keys, "card_key", "left_anti").select("trans_id", F.lit("no_card").alias("reason"))
    with_card = tx.join(card_keys, "card_key", "left_semi")
    no_owner = with_card.join(owner_keys, "card_key", "left_anti").select("trans_id", F.lit("no_owner").alias("reason"))
    no_term = tx.join(live_terms, "terminal", "left_anti").select("trans_id", F.lit("no_terminal").alias("reason"))
    return no_card.unionByName(no_owner).unionByName(no_term).distinct()
