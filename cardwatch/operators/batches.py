"""Landing-folder discovery and batch calendars.

The landing folder is described by a listing (``path, size_bytes,
modified_at``), whether it comes from a file-system scan or a table.  One row
per file: this is metadata, a few rows per day, never the data itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import date_from_groups, midnight
from cardwatch.schemas import BANK_FEEDS, FEEDS, MIN_DATE, FeedSpec


def file_name(path: Column | str) -> Column:
    """The text after the last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def _feed_case(feeds: Sequence[FeedSpec], value) -> Column:
    name = file_name("path")
    expr = None
    for feed in feeds:
        cond = name.rlike("^" + feed.pattern)
        expr = F.when(cond, value(feed)) if expr is None else expr.when(cond, value(feed))
    return expr


def discover_files(landed: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Files that belong to a feed: the feed's pattern matches at the start of
    the file name (case counts, ``.`` is any character, anything may follow).
    Empty files are skipped.  ``readable`` tells whether the name ends with the
    feed's extension, so leftovers such as ``*.txt.backup`` are listed but not
    read."""
    feed = _feed_case(feeds, lambda f: F.lit(f.name))
    readable = _feed_case(feeds, lambda f: file_name("path").endswith(f.extension))
    return (
        landed.where(F.col("size_bytes") > 0)
        .select(
            "path",
            feed.alias("feed"),
            readable.alias("readable"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        )
        .where(F.col("feed").isNotNull())
    )


def name_date(feeds: Sequence[FeedSpec] = FEEDS) -> Column:
    """Batch date from the file name only (never from folder names), built
    from the pattern's three groups read as day, month and year; null when they
    name no calendar date."""
    name = file_name("path")
    expr = None
    for feed in feeds:
        pat = "^" + feed.pattern
        value = date_from_groups(
            F.regexp_extract(name, pat, 1),
            F.regexp_extract(name, pat, 2),
            F.regexp_extract(name, pat, 3),
        )
        cond = F.col("feed") == feed.name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def batch_by_date(discovered: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Give each readable feed file its batch date and pick one file per feed
    and date.

    * ``valid`` is false when the name's date is impossible (``31022026``).
    * Of several valid files of one feed and date, the greatest path wins
      (``chosen``); the others stay listed so resends are visible.
    * ``batch_order`` numbers the dates of chosen files of any feed from 1,
      oldest first; all feeds of one date share it.
    """
    files = discovered.where(F.col("readable")).select(
        "path", "feed", name_date(feeds).alias("batch_date"), "modified_at"
    )
    files = files.withColumn("valid", F.col("batch_date").isNotNull())
    per_date = Window.partitionBy("feed", "batch_date")
    chosen = F.col("valid") & (F.col("path") == F.max("path").over(per_date))
    files = files.withColumn("chosen", F.coalesce(chosen, F.lit(False)))
    # One row per batch date: a calendar of at most one row per day.
    calendar = (
        files.where("chosen").select("batch_date").distinct()
        .withColumn("batch_order", F.row_number().over(Window.orderBy("batch_date")))
    )
    out = files.join(calendar, "batch_date", "left").withColumn(
        "batch_order", F.when(F.col("chosen"), F.col("batch_order")).cast("int")
    )
    return out.select("path", "feed", "batch_date", "valid", "chosen", "batch_order")


def chosen_files(batches: DataFrame, feed: str) -> DataFrame:
    """The chosen files of one feed with their date and order."""
    return batches.where(F.col("chosen") & (F.col("feed") == feed)).select(
        "path", "batch_date", "batch_order"
    )


def batch_calendar(batches: DataFrame) -> DataFrame:
    """One row per batch: ``batch_order, batch_date, has_transactions``."""
    return (
        batches.where("chosen")
        .groupBy("batch_order", "batch_date")
        .agg(F.max(F.col("feed") == "transactions").alias("has_transactions"))
    )


def resolve_cutoffs(batches: DataFrame) -> DataFrame:
    """The cutoff of each run date: midnight of the latest batch date not after
    it that has a chosen transactions file (null before the first one).  A date
    without a transactions file reuses the previous cutoff."""
    cal = batch_calendar(batches)
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("has_transactions"), F.col("batch_date"))).over(running)
    return cal.select("batch_order", "batch_date", midnight(latest).alias("cutoff"))


def missing_feeds(
    batches: DataFrame,
    start: dt.date,
    end: dt.date,
    feeds: Sequence[str] = tuple(f.name for f in FEEDS),
) -> DataFrame:
    """For every day in ``[start, end]`` and feed, the chosen file if any."""
    spark = batches.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("batch_date")
    ).select("batch_date", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    chosen = batches.where("chosen").select("batch_date", "feed", F.col("path").alias("source_file"))
    return grid.join(chosen, ["batch_date", "feed"], "left").select(
        "batch_date", "feed", "source_file", F.col("source_file").isNotNull().alias("has_file")
    )


def final_load_marks(batches: DataFrame, feeds: Sequence[str] = tuple(f.name for f in FEEDS)) -> DataFrame:
    """The load marks after all chosen files are loaded in batch order: each
    load overwrites its feed's mark with the batch date, so the mark is the
    date of the feed's last batch; bank feeds keep the seed."""
    spark = batches.sparkSession
    last = (
        batches.where("chosen")
        .groupBy("feed")
        .agg(F.max_by("batch_date", "batch_order").alias("d"))
    )
    names = spark.createDataFrame([(n,) for n in sorted(set(feeds) | set(BANK_FEEDS))], "table_name string")
    return names.join(last, names.table_name == last.feed, "left").select(
        "table_name",
        F.coalesce(midnight("d"), F.lit(MIN_DATE).cast("timestamp_ntz")).alias("max_update_dt"),
    )
