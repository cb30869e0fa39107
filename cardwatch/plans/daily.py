"""The daily job: keep a Parquet warehouse up to date from landed files and
bank extracts, and append each date's new fraud hits to the report.

One run:

1. creates the warehouse tables if absent and seeds the load marks;
2. merges the bank extracts not applied yet into the client, account and card
   histories;
3. takes the chosen files that no earlier run loaded (the ``loaded_files``
   ledger), oldest date first, and loads them: transactions and blacklist
   entries are appended where new, terminal workbooks merged into their
   history (a workbook older than one merged before is skipped), and what
   can't be stored goes to ``rejected_rows`` with the reason;
4. evaluates the four rules for every pending date on the warehouse as loaded
   up to that date, and appends the hits not yet in the report.

Steps 3 and 4 are computed for all pending dates at once (see
``rules.run_date_scenarios``); a run with one pending date is the ordinary
nightly case.  All changes become visible together at the end (see
``store.WarehouseStore``), so a broken run is as if it had never started.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import midnight
from cardwatch.operators import batches as B
from cardwatch.operators import enrich, idfilter, staging
from cardwatch.operators.facts import TransactionLoad, added_rows, load_blacklist, load_transactions
from cardwatch.operators.scd2 import apply_snapshots
from cardwatch.plans import rules
from cardwatch.plans.store import WarehouseStore
from cardwatch.plans.warehouse import RawInputs, bank_snapshots, local_copy, terminal_snapshots
from cardwatch.schemas import BANK_DIMENSIONS, FACT_COLUMNS, HIT_COLUMNS, MARKED_TABLES, MIN_DATE, TERMINALS
from cardwatch.session import fresh_dir


def seed_marks(store: WarehouseStore) -> None:
    """Give every marked table a ``1900-01-01`` mark if it has none."""
    marks = store.read("load_marks")
    have = {r["table_name"] for r in marks.collect()}
    missing = [(t, dt.datetime.combine(MIN_DATE, dt.time())) for t in MARKED_TABLES if t not in have]
    if missing:
        store.append("load_marks", store.spark.createDataFrame(missing, store.schema("load_marks")))


def undated_changes(log: DataFrame, name: str) -> DataFrame:
    """The changes of a bank table that name no usable version date, as violations."""
    return log.where("kind = 'changed_skipped'").select(
        F.lit(name).alias("feed"), F.date_add(F.lit(MIN_DATE), F.col("snapshot_order")).alias("batch_date"),
        F.col(BANK_DIMENSIONS[name].key).alias("key_value"), F.lit("no_version_date").alias("rule"), F.lit(None).cast("string").alias("column_name")).distinct()


def sync_bank(store: WarehouseStore, raw: RawInputs, names: Sequence[str] = tuple(BANK_DIMENSIONS)) -> None:
    """Merge the bank extracts not applied yet, oldest first, into their
    histories, and stage the newest of them.  Changes without a usable version date
    can't be merged and go to ``violations``."""
    ledger = store.read("loaded_files").where(F.col("feed").startswith("bank_")).select("feed", "batch_date").collect()
    applied = []
    for name in names:
        spec, feed = BANK_DIMENSIONS[name], "bank_" + name
        days = {r[0] for r in raw.bank(name).select("snapshot_date").distinct().collect()} - {r.batch_date for r in ledger if r.feed == feed}
        if not days:
            continue
        extracts = raw.bank(name).where(F.col("snapshot_date").isin(*days))
        store.replace("stg_" + name, extracts.where(F.col("snapshot_date") == max(days)))
        merged = apply_snapshots(store.read("dim_" + name), bank_snapshots(extracts, spec), spec)
        store.replace("dim_" + name, merged.dimension)
        store.append("violations", undated_changes(merged.log, name))
        applied += [(feed, feed, day, None) for day in sorted(days)]
    if applied:
        store.append("loaded_files", store.spark.createDataFrame(applied, store.schema("loaded_files")))


def pending_files(store: WarehouseStore, raw: RawInputs, dates: tuple[dt.date | None, dt.date | None] = (None, None)) -> DataFrame:
    """Files not loaded yet whose date lies between the two ``dates``, both
    included: chosen ones, numbered by date from 1, and those whose name holds
    an impossible date."""
    found = B.batch_by_date(B.discover_files(raw.landed)).where("chosen or not valid").drop("batch_order")
    for day, inside in zip(dates, (F.col("batch_date") >= F.lit(dates[0]), F.col("batch_date") <= F.lit(dates[1]))):
        found = found if day is None else found.where(inside)
    found = found.join(store.read("loaded_files").select("path"), "path", "left_anti")
    order = found.where("chosen").select("batch_date").distinct().withColumn("batch_order", F.row_number().over(Window.orderBy("batch_date")))
    return local_copy(found.join(order, "batch_date", "left").select("path", "feed", "batch_date", "valid", "chosen", "batch_order"))


def rejected_rows(store: WarehouseStore, rows: DataFrame, feed: str, at: dt.datetime, **columns: Column) -> DataFrame:
    """The rows in the form of ``rejected_rows``."""
    given = {"feed": F.lit(feed), "source_file": F.lit(None), "raw_value": F.lit(None), "rejected_at": F.lit(at)} | columns
    return rows.select(*[given[f.name].cast(f.dataType).alias(f.name) for f in store.schema("rejected_rows").fields])


def rejected_lines(store: WarehouseStore, raw: RawInputs, files: DataFrame, at: dt.datetime) -> DataFrame:
    """The transaction lines of the files that can't be loaded."""
    return rejected_rows(store, staging.quarantine_transactions(raw.transactions, files), "transactions", at, source_file=F.col("source_file"),
                         key=F.col("transaction_id"), reason=F.col("reason"), raw_value=F.col("raw_value"))


def _written(rows: DataFrame) -> DataFrame:
    """The rows as stored in a new folder below the cluster's shared one."""
    folder = fresh_dir(rows.sparkSession, "load")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _append_transactions(store: WarehouseStore, raw: RawInputs, files: DataFrame, dates: DataFrame, at: dt.datetime) -> None:
    # a few names for each pending day; the scan skips other files' lines by them
    lines = raw.transactions.where(F.col("source_file").isin([r["path"] for r in files.where("feed = 'transactions'").collect()]))
    raw = replace(raw, transactions=lines)
    staged = store.replace("stg_transactions", staging.staged_transactions(raw.transactions, files.where("chosen")))
    ids = staged.select(F.col("transaction_id").alias("trans_id"))
    stored = idfilter.on_days(store.read("fact_transactions"), idfilter.days_with(store.read("transaction_filters"), ids))
    # new rows and conflicts both come from the outcomes, which are worked out once
    outcomes = _written(load_transactions(staged, existing=stored.select(*FACT_COLUMNS)).groups)
    load = TransactionLoad(added_rows(outcomes), outcomes)
    conflicts = rejected_rows(store, load.conflicts, "transactions", at, key=F.col("trans_id"), reason=F.lit("id stored with other values"))
    store.append("rejected_rows", rejected_lines(store, raw, files, at).unionByName(conflicts))
    new = load.fact.join(dates, "load_order").withColumn("day", F.to_date("trans_date"))
    store.append("transaction_filters", idfilter.build_filters(store.append("fact_transactions", new)))


def _merge_terminals(store: WarehouseStore, raw: RawInputs, files: DataFrame, at: dt.datetime) -> None:
    # a workbook older than the last one merged would bring old addresses back
    merged = store.read("loaded_files").where("feed = 'terminals'").agg(F.max("batch_date")).first()[0]
    current = F.col("date") >= F.lit(merged or MIN_DATE)
    terminals, bad = terminal_snapshots(store.replace("stg_terminals", staging.stage_terminals(raw.terminals, files.where("chosen"))).where(current))
    store.append("rejected_rows", rejected_rows(store, bad, "terminals", at, key=F.col("terminal_id"), reason=F.lit("id missing or in conflict")))
    store.replace("dim_terminals", apply_snapshots(store.read("dim_terminals"), terminals, TERMINALS).dimension)


def _append_blacklist(store: WarehouseStore, raw: RawInputs, files: DataFrame, dates: DataFrame) -> None:
    staged = store.replace("stg_blacklist", staging.stage_blacklist(raw.blacklist, files.where("chosen")))
    entries = load_blacklist(staged, existing=store.read("fact_blacklist").select("passport_num", "entry_dt"))
    store.append("fact_blacklist", entries.where("load_order > 0").join(dates, "load_order"))


def load_files(store: WarehouseStore, raw: RawInputs, files: DataFrame, at: dt.datetime) -> None:
    """Stage the pending files, append what is new to the facts, merge the
    terminals, then set the marks and the ledger.  Feeds without a pending file are
    left alone.  Of the landed lines only those of the pending files are read, and of
    the fact only days that may hold one of their ids."""
    chosen = files.where("chosen")
    feeds = {r["feed"] for r in files.select("feed").distinct().collect()}
    dates = F.broadcast(B.batch_calendar(chosen).select(F.col("batch_order").alias("load_order"), F.col("batch_date").alias("load_date")))
    if "transactions" in feeds:
        _append_transactions(store, raw, files, dates, at)
    if "terminals" in feeds:
        _merge_terminals(store, raw, files, at)
    if "blacklist" in feeds:
        _append_blacklist(store, raw, files, dates)

    last = {r["feed"]: r["day"] for r in chosen.groupBy("feed").agg(F.max("batch_date").alias("day")).collect()}
    marks = {r["table_name"]: r["max_update_dt"] for r in store.read("load_marks").collect()}
    moved = [(t, dt.datetime.combine(last[t], dt.time()) if t in last else mark) for t, mark in marks.items()]
    store.replace("load_marks", store.spark.createDataFrame(moved, store.schema("load_marks")))
    store.append("loaded_files", files.withColumn("loaded_at", F.lit(at).cast("timestamp_ntz")))


def _seen_from(dates: list[dt.date]) -> Column:
    """The number of the first of the ``dates`` whose rules see a stored row."""
    return (F.size(F.filter(F.array(*map(F.lit, dates)), lambda day: day < F.col("load_date"))) + 1).alias("load_order")


def _lookups(store: WarehouseStore, blacklist: DataFrame, terminals: DataFrame) -> SimpleNamespace:
    """What the rules join to transactions."""
    dims = [store.read(t) for t in ("dim_cards", "dim_accounts", "dim_clients")]
    return SimpleNamespace(owners=enrich.card_owners(*dims), owners_any_version=enrich.card_owners_any_version(*dims), blacklist=blacklist, terminals=terminals)


def append_new_hits(store: WarehouseStore, hits: DataFrame, report: DataFrame, at: dt.datetime) -> None:
    """Append each hit as often as its ``n`` exceeds its count in ``report``, the
    stored rows that may equal one."""
    have = report.groupBy(*(F.col(c).alias("_" + c) for c in HIT_COLUMNS)).agg(F.count("*").alias("have"))
    more = hits.join(have, [F.col(c).eqNullSafe(F.col("_" + c)) for c in HIT_COLUMNS], "left").withColumn("n", F.col("n") - F.coalesce("have", F.lit(0)))
    store.append("report", rules.with_report_dt(rules.repeated(more.where("n > 0")), at).orderBy("event_dt"))


def report_dates(store: WarehouseStore, files: DataFrame, before: dt.datetime, at: dt.datetime) -> None:
    """Append the hits of the dates just loaded that the report lacks.
    ``before`` is the transactions mark from before the load."""
    chosen = files.where("chosen")
    dates = [r["batch_date"] for r in chosen.select("batch_date").distinct().orderBy("batch_date").collect()]
    first = dt.datetime.combine(dates[0], dt.time())
    fact = store.read("fact_transactions")
    cutoff = None
    if before.date() > MIN_DATE:
        cutoff = min(before, first)
        # no date reports on rows before its cutoff, less the hour that the cities rule looks back
        fact = fact.where(F.col("day") >= F.lit((cutoff - dt.timedelta(hours=1)).date()))
    blacklist = store.read("fact_blacklist").select("passport_num", "entry_dt", _seen_from(dates))
    tx = rules.run_date_scenarios(fact.select(*FACT_COLUMNS, _seen_from(dates)), chosen, fallback_cutoff=cutoff)
    hits = rules.most_in_a_scenario(rules.fraud_hits(tx, _lookups(store, blacklist, store.read("dim_terminals"))))
    report = store.read("report")
    if cutoff is not None:
        report = report.where(F.col("event_dt") >= F.lit(cutoff))
    append_new_hits(store, hits, report, at)


def run_daily(spark: SparkSession, raw: RawInputs, root: str, report_dt: dt.datetime | None = None, last: dt.date | None = None,
              stream: tuple[str, int] | None = None) -> DataFrame:
    """Run the daily job against the warehouse under ``root``, for files dated
    up to ``last`` if given; returns the report as stored afterwards.  Hits are
    stamped with ``report_dt``, by default midnight of the run's day.  A run for a
    ``stream``'s batch (name and number) that was stored before changes nothing."""
    report_dt = report_dt or dt.datetime.combine(dt.date.today(), dt.time())
    store = WarehouseStore(spark, root)
    if stream and store.has_batch(*stream):
        return store.read("report")
    store.create_if_absent()
    seed_marks(store)
    sync_bank(store, raw)
    before = store.read("load_marks").where("table_name = 'transactions'").first()["max_update_dt"]
    files = pending_files(store, raw, (None, last))
    if not files.isEmpty():
        load_files(store, raw, files, report_dt)
    if not files.where("chosen").isEmpty():
        report_dates(store, files, before, report_dt)
    store.commit(*stream or ())
    return store.read("report")


def true_up(spark: SparkSession, root: str, cutoff: dt.datetime, report_dt: dt.datetime) -> DataFrame:
    """Find the hits since ``cutoff`` that no nightly run could see, because a
    line or its partner came in a later file or midnight cut a chain, and append
    them to the report.  Returns them with their transactions; a second call
    finds none.

    A transaction's city is the one its terminal had that day, so terminals that
    moved later accuse nobody."""
    store = WarehouseStore(spark, root)
    found = add_missed_hits(store, cutoff, report_dt)
    store.commit()
    return found


def add_missed_hits(store: WarehouseStore, cutoff: dt.datetime, report_dt: dt.datetime) -> DataFrame:
    """The work of ``true_up``, to be committed by the caller."""
    versions = Window.partitionBy("terminal_id")
    first = F.col("effective_from") == F.min("effective_from").over(versions)
    terminals = store.read("dim_terminals").withColumn("effective_from", F.when(first, F.lit(MIN_DATE)).otherwise(F.col("effective_from")))
    blacklist = store.read("fact_blacklist").withColumn("load_order", F.lit(0))
    fact = store.read("fact_transactions").where(F.col("day") >= F.lit((cutoff - dt.timedelta(hours=1)).date()))
    tx = rules.at_cutoffs(fact, [cutoff]).withColumn("asof_date", F.to_date("trans_date"))
    hits = rules.fraud_hits(tx, _lookups(store, blacklist, terminals), keep=("trans_id", "load_date")).drop("scenario").distinct()
    stored = store.read("report").select(*(F.col(c).alias("_" + c) for c in HIT_COLUMNS)).distinct()
    missed = hits.join(stored, [F.col(c).eqNullSafe(F.col("_" + c)) for c in HIT_COLUMNS], "left_anti")
    missed = missed.withColumnRenamed("load_date", "batch_date").withColumn("arrived_late", F.col("event_dt") < midnight("batch_date"))
    found = store.append("missed_hits", missed)
    store.append("report", rules.with_report_dt(found.select(*HIT_COLUMNS).distinct(), report_dt))
    return found
