"""Staging: raw feed lines of the chosen files, typed and checked.

Raw lines carry ``source_file``; joining them to the chosen files of a feed
gives each line its ``batch_date`` and ``batch_order``.  The manifest side of
that join has one row per file and is broadcast by name: Spark doesn't know its
size, and would otherwise sort all lines of a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import amount_castable, clean_amount, parse_feed_timestamp, to_amount
from cardwatch.functions.text import CASTABLE
from cardwatch.operators.batches import chosen_files
from cardwatch.schemas import AMOUNT_TYPE, TRANSACTION_LIMITS

TRANSACTION_TEXT = ["transaction_id", "card_num", "oper_type", "oper_result", "terminal"]
TRANSACTION_RAW = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]


def tag_lines(lines: DataFrame, batches: DataFrame, feed: str) -> DataFrame:
    """Keep the lines of the feed's chosen files, adding their batch date and
    order."""
    files = F.broadcast(chosen_files(batches, feed))
    return lines.join(files, lines["source_file"] == files["path"], "inner").drop("path")


def clean_amounts(lines: DataFrame) -> DataFrame:
    """One row per distinct raw amount: the cleaned text, the decimal and
    whether it can be loaded."""
    raw = lines.select(F.col("amount").alias("raw_amount")).distinct()
    return raw.select(
        "raw_amount",
        clean_amount("raw_amount").alias("cleaned"),
        to_amount("raw_amount").alias("amt"),
        amount_castable("raw_amount").alias("castable"),
    )


def _parsed_lines(tagged: DataFrame) -> tuple[DataFrame, list[tuple[str, str, Column]]]:
    """The lines with their parsed time and amount, and the checks they must pass:
    reason, column and the condition on which a line fails.  The parsed values are
    generated, so that a filter on them doesn't parse every line a second time."""
    cleaned = clean_amount("amount")
    castable = F.col("amount").isNull() | cleaned.rlike(CASTABLE)
    values = F.struct(
        parse_feed_timestamp("transaction_date").alias("_ts"), castable.alias("_castable"),
        F.when(castable, cleaned.try_cast(AMOUNT_TYPE)).alias("_amt"),
    )
    checks = [
        ("amount", "amount", ~F.col("_castable")),
        ("transaction_date", "transaction_date", F.col("transaction_date").isNotNull() & F.col("_ts").isNull()),
        *(("length", name, F.length(name) > limit) for name, limit in TRANSACTION_LIMITS.items()),
    ]
    return tagged.select("*", F.inline(F.array(values))), checks


def _typed(parsed: DataFrame, *more: Column) -> DataFrame:
    return parsed.select(
        "source_file", "batch_date", "batch_order", "transaction_id", F.col("_ts").alias("transaction_date"),
        F.col("_amt").alias("amount"), "card_num", "oper_type", "oper_result", "terminal", *more,
    )


def checked_transaction_lines(tagged: DataFrame) -> DataFrame:
    """Typed transaction lines with their list of failed checks
    (``problems``, an array of ``(reason, raw_value)``, empty when the line
    loads)."""
    parsed, checks = _parsed_lines(tagged)
    failed = [F.when(fails, F.struct(F.lit(reason).alias("reason"), F.col(name).alias("raw_value"))) for reason, name, fails in checks]
    return _typed(parsed, F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("problems"))


def staged_transactions(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines of chosen transactions files that pass every check, typed, with
    ``batch_date`` and ``batch_order``; repeated lines are kept."""
    parsed, checks = _parsed_lines(tag_lines(lines, batches, "transactions"))
    for _, _, fails in checks:
        parsed = parsed.where(~F.coalesce(fails, F.lit(False)))
    return _typed(parsed)


def quarantine_transactions(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Transaction lines that cannot be loaded, one row per line and failed
    check: unloadable amount, unparsable time, over-long text (one row per
    column), and every line of a readable file whose name holds an impossible
    date (``file_date``)."""
    checked = checked_transaction_lines(tag_lines(lines, batches, "transactions"))
    failed = checked.select(
        "source_file", "transaction_id", F.explode("problems").alias("p")
    ).select("source_file", "transaction_id", "p.reason", "p.raw_value")
    bad_files = batches.where((F.col("feed") == "transactions") & ~F.col("valid")).select("path")
    bad = lines.join(F.broadcast(bad_files), lines["source_file"] == bad_files["path"], "inner").select(
        "source_file", "transaction_id", F.lit("file_date").alias("reason"),
        F.lit(None).cast("string").alias("raw_value"),
    )
    return failed.unionByName(bad)


def stage_terminals(terminal_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the chosen terminal workbooks, values as given, with the
    workbook's date as ``date``."""
    return tag_lines(terminal_lines, batches, "terminals").select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address",
        F.col("batch_date").alias("date"), "batch_order",
    )


def stage_blacklist(blacklist_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the chosen blacklist workbooks, repeats and nulls kept."""
    return tag_lines(blacklist_lines, batches, "blacklist").select(
        F.col("date").cast("date").alias("date"), "passport", "batch_date", "batch_order"
    )
