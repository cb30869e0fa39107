"""Named jobs over a folder of raw tables.

Each job takes ``(spark, folder)`` plus keyword parameters with sensible
defaults, reads the raw tables it needs from ``folder`` and returns a lazy
DataFrame.  They are what an analyst or the scheduler calls; the daily job
that writes the warehouse lives in ``cardwatch.plans.daily``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import full_name, midnight, trim_key
from cardwatch.operators import batches as B
from cardwatch.operators import enrich, quality, sequences, staging
from cardwatch.operators.enrich import live
from cardwatch.plans import daily, rules
from cardwatch.plans.store import WarehouseStore
from cardwatch.plans.warehouse import Warehouse, bank_history
from cardwatch.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST_LIMITS,
    CLIENTS,
    MIN_DATE,
    SUCCESS,
    REJECT,
    TERMINAL_LIMITS,
    WAREHOUSE_SCHEMAS,
)
from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_lines, read_table

MONTH_START = dt.datetime(2026, 3, 1)
REPORT_DT = dt.datetime(2026, 4, 1)

SCD2 = ["effective_from", "effective_to", "deleted_flg"]


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _stored(spark: SparkSession, root: str | None, table: str, rows: DataFrame) -> DataFrame:
    """Put the rows in place of those that the table holds, in the warehouse under
    ``root`` or a new one, and return them as stored."""
    store = WarehouseStore(spark, root or fresh_dir(spark, "warehouse"))
    stored = store.replace(table, rows)
    store.commit()
    return stored


# -- files and batches ---------------------------------------------------


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that belong to a feed, by name pattern and extension."""
    return _wh(spark, folder).discovered


def batch_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Batch date, validity, the chosen file per feed and date, and the order
    of batches."""
    return _wh(spark, folder).batches


def missing_feeds(spark: SparkSession, folder: str, start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 31)) -> DataFrame:
    """For every day and feed, the file that arrived for it, if any."""
    return B.missing_feeds(_wh(spark, folder).batches, _as_date(start), _as_date(end))


def load_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Load marks after loading every chosen file in batch order."""
    return B.final_load_marks(_wh(spark, folder).batches)


def resolve_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff each run date's fraud rules use."""
    return B.resolve_cutoffs(_wh(spark, folder).batches).select("batch_date", "cutoff")


# -- staging and quarantine ----------------------------------------------


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw amounts, cleaned, cast and flagged."""
    return staging.clean_amounts(read_lines(spark, folder))


def stage_transactions(spark: SparkSession, folder: str, batch_date=dt.date(2026, 3, 12), root: str | None = None) -> DataFrame:
    """Overwrite the staging table with the typed batch of one date's chosen
    transactions file."""
    batch = _wh(spark, folder).staged_transactions.where(F.col("batch_date") == F.lit(_as_date(batch_date)))
    return _stored(spark, root, "stg_transactions", batch).select(
        "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"
    )


def stage_terminals(spark: SparkSession, folder: str, batch_date=dt.date(2026, 3, 12), root: str | None = None) -> DataFrame:
    """Overwrite the staging table with one date's chosen terminal workbook."""
    batch = _wh(spark, folder).staged_terminals.where(F.col("date") == F.lit(_as_date(batch_date)))
    return _stored(spark, root, "stg_terminals", batch).drop("batch_order")


def stage_blacklist(spark: SparkSession, folder: str, batch_date=dt.date(2026, 3, 20), root: str | None = None) -> DataFrame:
    """Overwrite the staging table with one date's chosen blacklist workbook."""
    batch = _wh(spark, folder).staged_blacklist.where(F.col("batch_date") == F.lit(_as_date(batch_date)))
    return _stored(spark, root, "stg_blacklist", batch).select("date", "passport")


def quarantine_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the transaction lines that cannot be loaded, with the reason."""
    wh = _wh(spark, folder)
    return _stored(spark, root, "quarantine", staging.quarantine_transactions(wh.raw.transactions, wh.batches))


# -- facts ---------------------------------------------------------------


def _opened(spark: SparkSession, root: str | None) -> WarehouseStore:
    """The warehouse under ``root`` or a new one, with all tables and marks."""
    store = WarehouseStore(spark, root or fresh_dir(spark, "warehouse"))
    store.create_if_absent()
    daily.seed_marks(store)
    return store


def _loaded(spark: SparkSession, folder: str, root: str | None, feed: str, table: str) -> DataFrame:
    """Load the feed's files that the warehouse lacks, oldest date first, and
    return the table as stored.  A second call adds nothing."""
    store, raw = _opened(spark, root), _wh(spark, folder).raw
    files = daily.pending_files(store, raw).where(F.col("feed") == feed)
    if not files.isEmpty():
        daily.load_files(store, raw, files, REPORT_DT)
    store.commit()
    return store.read(table).select(*WAREHOUSE_SCHEMAS[table].fieldNames())


def load_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored transactions fact after loading every chosen file."""
    return _loaded(spark, folder, root, "transactions", "fact_transactions")


def load_blacklist(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored blacklist fact after loading every chosen workbook."""
    return _loaded(spark, folder, root, "blacklist", "fact_blacklist")


def load_terminals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored terminal dimension after merging every chosen workbook."""
    return _loaded(spark, folder, root, "terminals", "dim_terminals")


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of each loaded transactions file: quarantined, added,
    repeated or in conflict."""
    wh = _wh(spark, folder)
    files = B.chosen_files(wh.batches, "transactions")
    tagged = staging.tag_lines(wh.raw.transactions, wh.batches, "transactions")
    checked = staging.checked_transaction_lines(tagged)
    per_file = checked.groupBy("batch_order").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.size("problems") > 0).cast("long")).alias("quarantined"),
    )
    g = wh.transaction_load.groups.where(F.col("batch_order") > 0)
    outcomes = g.groupBy("batch_order").agg(
        F.sum(F.when(F.col("outcome") == "added", 1).otherwise(0)).cast("long").alias("added"),
        F.sum(
            F.when(F.col("outcome") == "added", F.col("lines") - 1)
            .when(F.col("outcome") == "repeated", F.col("lines"))
            .otherwise(0)
        ).cast("long").alias("repeated"),
        F.sum(F.when(F.col("outcome") == "conflict", F.col("lines")).otherwise(0)).cast("long").alias("conflicts"),
    )
    out = files.join(per_file, "batch_order", "left").join(outcomes, "batch_order", "left")
    z = F.lit(0).cast("long")
    return out.select(
        F.col("path").alias("source_file"), "batch_date",
        F.coalesce("lines", z).alias("lines"), F.coalesce("quarantined", z).alias("quarantined"),
        F.coalesce("added", z).alias("added"), F.coalesce("repeated", z).alias("repeated"),
        F.coalesce("conflicts", z).alias("conflicts"),
    )


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions stored by a later day's file than their own day."""
    wh = _wh(spark, folder)
    cal = B.batch_calendar(wh.batches).select(F.col("batch_order").alias("load_order"), "batch_date")
    tx = wh.transactions.join(cal, "load_order")
    return tx.where(F.col("trans_date") < midnight("batch_date")).select(
        "trans_id", "trans_date", "batch_date",
        F.datediff("batch_date", F.to_date("trans_date")).cast("int").alias("days_late"),
    )


def transaction_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that arrive with different contents, in any file."""
    return quality.transaction_key_conflicts(read_lines(spark, folder))


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated within one transactions file."""
    return quality.duplicate_lines(read_lines(spark, folder))


def terminal_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and day: transactions, rejects, successful amount and
    distinct cards."""
    fact = _wh(spark, folder).transactions
    return fact.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(F.col("oper_result") == REJECT, 1)).alias("reject_count"),
        F.coalesce(F.sum(F.when(F.col("oper_result") == SUCCESS, F.col("amt"))), F.lit(0)).cast("decimal(28,2)").alias("success_amount"),
        F.count_distinct(trim_key("card_num")).alias("distinct_cards"),
    )


def card_sequence_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's transactions numbered in time order."""
    return sequences.number_by_card(_wh(spark, folder).transactions)


def blacklist_first_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Each blacklisted passport's first entry date and number of entries."""
    bl = _wh(spark, folder).blacklist
    return bl.where(F.col("passport_num").isNotNull()).groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt"), F.count(F.lit(1)).alias("entries")
    )


# -- dimensions ----------------------------------------------------------


def _history(spark, folder, name, null_safe=False) -> DataFrame:
    spec = BANK_DIMENSIONS[name]
    dim = bank_history(read_table(spark, folder, "bank_" + name), spec, null_safe=null_safe).dimension
    return dim.select(*spec.columns, *SCD2)


def _synced(spark: SparkSession, folder: str, root: str | None, names: list[str]) -> dict[str, DataFrame]:
    """Merge the extracts that the warehouse lacks; returns the stored histories."""
    store = _opened(spark, root)
    daily.sync_bank(store, _wh(spark, folder).raw, names)
    store.commit()
    return {name: store.read("dim_" + name).select(*BANK_DIMENSIONS[name].columns, *SCD2) for name in names}


def clients_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored clients type-2 history after merging every extract."""
    return _synced(spark, folder, root, ["clients"])["clients"]


def clients_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The clients history where a value appearing or vanishing is a change."""
    return _history(spark, folder, "clients", null_safe=True)


def accounts_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored accounts type-2 history after merging every extract."""
    return _synced(spark, folder, root, ["accounts"])["accounts"]


def cards_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored cards type-2 history after merging every extract."""
    return _synced(spark, folder, root, ["cards"])["cards"]


def sync_bank_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Versions of the three stored bank dimensions after merging every extract."""
    out = None
    for name, history in _synced(spark, folder, root, list(BANK_DIMENSIONS)).items():
        d = history.select(F.lit(name).alias("dimension"), F.col(BANK_DIMENSIONS[name].key).alias("natural_key"), *SCD2)
        out = d if out is None else out.unionByName(d)
    return out


def changed_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per clients extract, the keys new or changed against the live
    dimension before it."""
    log = bank_history(read_table(spark, folder, "bank_clients"), CLIENTS).log
    kind = F.when(F.col("kind") == "new", "new").when(F.col("kind").isin("changed", "changed_skipped"), "changed")
    return log.select(
        F.date_add(F.lit(MIN_DATE), F.col("snapshot_order")).alias("snapshot_date"),
        "client_id", kind.alias("change_kind"), "version_date",
    ).where(F.col("change_kind").isNotNull())


def dimension_as_of(spark: SparkSession, folder: str, as_of=dt.date(2026, 3, 15)) -> DataFrame:
    """The clients dimension as valid on ``as_of``."""
    d = F.lit(_as_date(as_of))
    return _history(spark, folder, "clients").where((F.col("effective_from") <= d) & (d < F.col("effective_to"))).select(
        *CLIENTS.columns
    )


def client_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each live client's report name."""
    return live(_history(spark, folder, "clients")).select(
        "client_id", full_name("last_name", "first_name", "patronymic").alias("fio")
    )


def shared_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Passports held by more than one live client."""
    c = live(_history(spark, folder, "clients")).where(F.col("passport_num").isNotNull())
    return c.groupBy("passport_num").agg(F.count_distinct("client_id").alias("clients")).where("clients >= 2")


def card_owners_live(spark: SparkSession, folder: str) -> DataFrame:
    """Live card -> live account -> live client chains."""
    wh = _wh(spark, folder)
    return wh.owners.select("card_key", "account_num", "client_id", "passport_num", "fio", "phone")


def unique_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client and card pairs over all card versions with live owners."""
    wh = _wh(spark, folder)
    return enrich.unique_cards(wh.cards, wh.accounts, wh.clients)


def stale_live_keys(spark: SparkSession, folder: str, snapshot_date=None) -> DataFrame:
    """Keys still live in a bank dimension although the latest extract (or
    the one of ``snapshot_date``) no longer holds them."""
    wh = _wh(spark, folder)
    out = None
    for name, spec in BANK_DIMENSIONS.items():
        extract = wh.raw.bank(name)
        if snapshot_date is None:
            latest = extract.agg(F.max("snapshot_date").alias("_latest"))
            keys = extract.join(latest, extract["snapshot_date"] == latest["_latest"]).select(F.col(spec.stage_key).alias("natural_key"))
        else:
            keys = extract.where(F.col("snapshot_date") == F.lit(_as_date(snapshot_date))).select(
                F.col(spec.stage_key).alias("natural_key"))
        dim = {"clients": wh.clients, "accounts": wh.accounts, "cards": wh.cards}[name]
        stale = live(dim).select(F.col(spec.key).alias("natural_key")).join(keys, "natural_key", "left_anti")
        part = stale.select(F.lit(name).alias("dimension"), "natural_key").distinct()
        out = part if out is None else out.unionByName(part)
    return out


def terminal_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of terminals to another city between consecutive versions."""
    t = _wh(spark, folder).terminals
    w = Window.partitionBy("terminal_id").orderBy("effective_from", "effective_to")
    prev = t.select(
        "terminal_id", "effective_from", "terminal_city", "terminal_address",
        F.lag("terminal_city").over(w).alias("old_city"), F.lag("terminal_address").over(w).alias("old_address"),
        F.lag("terminal_id").over(w).alias("_prev"),
    )
    return prev.where(F.col("_prev").isNotNull() & ~F.col("old_city").eqNullSafe(F.col("terminal_city"))).select(
        "terminal_id", F.col("effective_from").alias("moved_on"), "old_city",
        F.col("terminal_city").alias("new_city"), "old_address", F.col("terminal_address").alias("new_address"),
    )


def dimension_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Live-version, overlap, gap, flag and order problems of the four
    dimensions; a correct load gives no rows."""
    wh = _wh(spark, folder)
    parts = [
        quality.dimension_integrity(wh.clients, "clients", "client_id"),
        quality.dimension_integrity(wh.accounts, "accounts", "account_num"),
        quality.dimension_integrity(wh.cards, "cards", "cards_num"),
        quality.dimension_integrity(wh.terminals, "terminals", "terminal_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the null and repeated keys, over-long texts and changes without a
    usable version date in staged batches and bank extracts."""
    wh = _wh(spark, folder)
    terminals = wh.staged_terminals.withColumnRenamed("date", "batch_date")
    # Over-long passports are reported under their own value.
    bl_long = wh.staged_blacklist.where(F.length("passport") > BLACKLIST_LIMITS["passport"]).select(
        F.lit("blacklist").alias("feed"), "batch_date", F.col("passport").alias("key_value"),
        F.lit("too_long").alias("rule"), F.lit("passport").alias("column_name"))
    parts = [quality.key_and_length_violations(terminals, "terminals", "terminal_id", TERMINAL_LIMITS), bl_long]
    for name, spec in BANK_DIMENSIONS.items():
        extract = wh.raw.bank(name).distinct()
        parts.append(quality.key_and_length_violations(
            extract.withColumnRenamed("snapshot_date", "batch_date"), name, spec.stage_key, spec.limits))
        parts.append(daily.undated_changes(wh.bank_result(name).log, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _stored(spark, root, "violations", out.select(*quality.VIOLATION_COLUMNS).distinct())


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions without a live card, owner or terminal."""
    wh = _wh(spark, folder)
    return quality.orphan_transactions(wh.transactions, wh.cards, wh.owners, wh.terminals)


# -- enrichment ----------------------------------------------------------


def transactions_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored transaction with its terminal's live city and its card's
    current owner (the greatest account and client when several)."""
    wh = _wh(spark, folder)
    owner = wh.owners.groupBy("card_key").agg(
        F.max(F.struct("account_num", "client_id", "passport_num")).alias("o")
    ).select("card_key", F.col("o.client_id").alias("client_id"), F.col("o.passport_num").alias("passport_num"))
    term = live(wh.terminals).select(F.col("terminal_id").alias("terminal"), "terminal_city")
    tx = wh.transactions.withColumn("card_key", trim_key("card_num"))
    return tx.join(term, "terminal", "left").join(owner, "card_key", "left").select(
        "trans_id", "trans_date", "amt", "oper_type", "oper_result", "terminal", "terminal_city", "client_id", "passport_num"
    )


def owner_as_of_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Card owner, passport and terminal city in force on each
    transaction's day, from the type-2 histories."""
    wh = _wh(spark, folder)
    tx = wh.transactions.where(F.col("trans_date").isNotNull())
    return enrich.owners_as_of(tx, wh.cards, wh.accounts, wh.clients, wh.terminals)


def expired_passport_unreported(spark: SparkSession, folder: str, cutoff=MONTH_START) -> DataFrame:
    """Transactions on expired passports that are not blacklisted, which the
    passport rule as written never reports."""
    wh = _wh(spark, folder)
    tx = wh.transactions.where(F.col("trans_date") >= rules._ts(cutoff)).withColumn("card_key", trim_key("card_num"))
    j = tx.join(wh.owners, "card_key").where(midnight("passport_valid_to") <= F.col("trans_date"))
    listed = wh.blacklist.select("passport_num").where(F.col("passport_num").isNotNull()).distinct()
    return j.join(listed, "passport_num", "left_anti").select("trans_id", "passport_num", "passport_valid_to").distinct()


# -- fraud rules and reports ----------------------------------------------


def _single(spark, folder, cutoff):
    wh = _wh(spark, folder)
    return wh, rules.at_cutoffs(wh.transactions, [cutoff])


def fraud_passport(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """Blacklisted or expired passports, joined as the rule was written."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.passport_hits(tx, wh.owners_any_version, wh.blacklist), report_dt)


def fraud_passport_documented(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """Blacklisted or expired passports as the rule is described."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.passport_hits_documented(tx, wh.owners, wh.blacklist), report_dt)


def fraud_contract(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """Transactions on or after the account contract's end."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.contract_hits(tx, wh.owners), report_dt)


def fraud_cities(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """One person's transactions in different cities within an hour."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.cities_hits(tx, wh.owners, wh.terminals), report_dt)


def fraud_amount_guessing(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """Falling-amount bursts with three rejects ending in a success."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.guessing_hits(tx, wh.owners), report_dt)


def fraud_report(spark: SparkSession, folder: str, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """All four rules for one cutoff on the loaded warehouse, stacked."""
    wh, tx = _single(spark, folder, cutoff)
    return rules.with_report_dt(rules.fraud_hits(tx, wh), report_dt)


def report_evidence(spark: SparkSession, folder: str, cutoff=MONTH_START) -> DataFrame:
    """Every hit of ``fraud_report`` with each transaction that raised it."""
    wh, tx = _single(spark, folder, cutoff)
    of = ["trans_id", "card_num", "terminal", "amt", "oper_result"]
    hits = rules.fraud_hits(tx, wh, keep=of)
    return hits.select("event_type", "event_dt", "passport", "fio", "phone", *of).distinct()


def append_report(spark: SparkSession, folder: str, cutoffs=(dt.datetime(2026, 3, 20), dt.datetime(2026, 3, 10)), report_dt=REPORT_DT,
                  root: str | None = None) -> DataFrame:
    """The stored report after appending each cutoff's hits minus those it has; a
    second call adds nothing."""
    store, wh = _opened(spark, root), _wh(spark, folder)
    hits = rules.most_in_a_scenario(rules.fraud_hits(rules.at_cutoffs(wh.transactions, list(cutoffs)), wh))
    daily.append_new_hits(store, hits, store.read("report"), report_dt)
    store.commit()
    return store.read("report")


def daily_report(spark: SparkSession, folder: str, report_dt=REPORT_DT) -> DataFrame:
    """The report the daily job leaves after loading and reporting every
    landed date in order, computed in one pass over all run dates."""
    wh = _wh(spark, folder)
    tx = rules.run_date_scenarios(wh.transactions, wh.batches)
    return rules.with_report_dt(rules.max_multiplicity(rules.fraud_hits(tx, wh)), report_dt)


def report_for_date(spark: SparkSession, folder: str, batch_date=dt.date(2026, 3, 16), report_dt=REPORT_DT) -> DataFrame:
    """The hits of one run date, on the warehouse as loaded up to it."""
    wh = _wh(spark, folder)
    day = _as_date(batch_date)
    rows = wh.batches.where(F.col("chosen") & (F.col("batch_date") == F.lit(day))).select("batch_order").limit(1).collect()
    if not rows:
        return spark.createDataFrame([], WAREHOUSE_SCHEMAS["report"])
    tx = rules.run_date_scenarios(wh.transactions, wh.batches, only_order=rows[0]["batch_order"])
    return rules.with_report_dt(rules.fraud_hits(tx, wh), report_dt)


def fraud_daily_summary(spark: SparkSession, folder: str, report_dt=REPORT_DT) -> DataFrame:
    """Hits per day and rule in the daily job's report."""
    rep = daily_report(spark, folder, report_dt)
    return rep.groupBy(F.to_date("event_dt").alias("event_day"), "event_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("passport").alias("passports")
    )


def client_hit_summary(spark: SparkSession, folder: str, report_dt=REPORT_DT) -> DataFrame:
    """Hits per person and rule in the daily job's report."""
    rep = daily_report(spark, folder, report_dt)
    return rep.groupBy("passport", "event_type").agg(
        F.count(F.lit(1)).alias("hits"), F.min("event_dt").alias("first_event"), F.max("event_dt").alias("last_event")
    )


# -- sequences -----------------------------------------------------------


#: A chain lasts no longer than its span, so each card is judged in pieces of
#: three hours that overlap by it, and a busy card spreads over many tasks.
PIECE_SECONDS = 3 * 3600
_PLACE = ["card", "_bucket", "run", "rn"]


def _positions(spark: SparkSession, folder: str, cutoff, span_seconds: int) -> DataFrame:
    """Transactions on live cards since the cutoff with their place in the run
    of falling amounts; those with ``_home`` start chains, the others in a piece
    only belong to them."""
    wh = _wh(spark, folder)
    tx = wh.transactions.where(F.col("trans_date") >= rules._ts(cutoff)).withColumn("card", trim_key("card_num"))
    cards = live(wh.cards).select(trim_key("cards_num").alias("card")).distinct()
    tx = tx.join(cards, "card", "left_semi").select("card", "trans_id", "trans_date", "amt", "oper_result")
    return chain_places(tx, span_seconds)


def chain_places(tx: DataFrame, span_seconds: int) -> DataFrame:
    """``sequences.chain_positions`` in pieces of each ``card``."""
    pieces = sequences.in_pieces(tx, span_seconds * sequences.MICROS, PIECE_SECONDS * sequences.MICROS)
    return sequences.chain_positions(pieces, ["card", "_bucket"])


def falling_chains(pos: DataFrame, span_seconds: int) -> DataFrame:
    """Every chain of the placed transactions."""
    fwd = Window.partitionBy("card", "_bucket", "run").orderBy("t_us").rangeBetween(0, span_seconds * sequences.MICROS)
    starts = pos.withColumn("_last", F.max("rn").over(fwd)).where("_home").select(
        "card", "_bucket", "run", F.col("rn").alias("start_rn"), F.col("trans_id").alias("start_trans_id"),
        (F.col("cum_rejects") - F.col("is_reject")).alias("_before"), F.explode(F.sequence("rn", "_last")).alias("rn"))
    ends = pos.select(*_PLACE, F.col("trans_id").alias("end_trans_id"), "cum_rejects", "oper_result")
    rows = (F.col("rn") - F.col("start_rn") + 1).cast("bigint")
    rejects = (F.col("cum_rejects") - F.col("_before")).cast("bigint")
    return starts.join(ends, _PLACE).select(
        "card", "start_trans_id", "end_trans_id", rows.alias("rows"), rejects.alias("rejects"),
        F.coalesce((rows >= 4) & (rejects >= 3) & (F.col("oper_result") == SUCCESS), F.lit(False)).alias("qualifies"),
    )


def decreasing_chains(spark: SparkSession, folder: str, cutoff=MONTH_START, span_seconds: int = 1200) -> DataFrame:
    """Every chain of consecutive falling amounts within the span, per card."""
    return falling_chains(_positions(spark, folder, cutoff, span_seconds), span_seconds)


def qualifying_spans(pos: DataFrame, span_seconds: int) -> DataFrame:
    """The placed starts of qualifying chains, each with its longest one."""
    starts = sequences.guessing_starts(pos, ["card", "_bucket"], span_seconds).where("_home and end_rn is not null")
    return starts.select(
        "card", "_bucket", "run", F.col("rn").alias("start_rn"), F.col("trans_id").alias("start_trans_id"),
        F.col("trans_date").alias("start_dt"), "end_rn", F.col("chain_rows").alias("rows"), F.col("chain_rejects").alias("rejects"))


def guessing_spans(spark: SparkSession, folder: str, cutoff=MONTH_START, span_seconds: int = 1200) -> DataFrame:
    """Per start of a qualifying chain, the span to its last qualifying
    success."""
    pos = _positions(spark, folder, cutoff, span_seconds)
    ends = pos.select("card", "_bucket", "run", F.col("rn").alias("end_rn"), F.col("trans_id").alias("end_trans_id"), F.col("trans_date").alias("end_dt"))
    return qualifying_spans(pos, span_seconds).join(ends, ["card", "_bucket", "run", "end_rn"]).select(
        "card", "start_trans_id", "end_trans_id", "start_dt", "end_dt", "rows", "rejects")


def guessing_span_members(spark: SparkSession, folder: str, cutoff=MONTH_START, span_seconds: int = 1200) -> DataFrame:
    """The transactions inside each qualifying span, by position."""
    pos = _positions(spark, folder, cutoff, span_seconds)
    members = qualifying_spans(pos, span_seconds).select("card", "_bucket", "run", "start_trans_id", F.explode(F.sequence("start_rn", "end_rn")).alias("rn"))
    return members.join(pos.select(*_PLACE, "trans_id", "trans_date", "amt", "oper_result"), _PLACE).select(
        "card", "start_trans_id", "trans_id", "trans_date", "amt", "oper_result")


def city_pairs_within_hour(spark: SparkSession, folder: str, cutoff=MONTH_START) -> DataFrame:
    """Every pair of one person's transactions in different cities at most an
    hour apart, at least one of them at or after the cutoff."""
    wh, tx = _single(spark, folder, cutoff)
    rows = rules.city_rows(tx, wh.owners, wh.terminals).select(
        F.col("passport_num").alias("passport"), "trans_id", "trans_date", "city", "in_scope").distinct()
    return sequences.city_pairs(rows, "passport")


# -- the persisted warehouse ----------------------------------------------


def create_warehouse(spark: SparkSession, folder: str, root: str | None = None, names: dict | None = None) -> DataFrame:
    """Create the fourteen warehouse tables (and the job's own ones) if absent,
    under ``root`` (a fresh folder below the shared folder by default) and
    optional table names; then merge the bank extracts into them.  Returns one
    row per table with its folder and row count."""
    store = WarehouseStore(spark, root or fresh_dir(spark, "warehouse"), names)
    store.create_if_absent()
    daily.seed_marks(store)
    daily.sync_bank(store, _wh(spark, folder).raw)
    store.commit()
    rows = [(t, store.path(t), store.read(t).count()) for t in [*WAREHOUSE_SCHEMAS, "loaded_files"]]
    return spark.createDataFrame(rows, "table_name string, path string, row_count long")


def daily_run(spark: SparkSession, folder: str, root: str | None = None, report_dt=REPORT_DT, last: dt.date | None = None) -> DataFrame:
    """Run the daily job (see ``cardwatch.plans.daily``) once on the warehouse
    under ``root``, a new one by default; returns the stored report."""
    return daily.run_daily(spark, _wh(spark, folder).raw, root or fresh_dir(spark, "warehouse"), report_dt, last)


def daily_job(spark: SparkSession, folder: str, root: str | None = None, report_dt=REPORT_DT) -> DataFrame:
    """Run the daily job twice on one stored warehouse.  The second run finds
    nothing to load and changes no table; returns the report it leaves."""
    root = root or fresh_dir(spark, "warehouse")
    daily_run(spark, folder, root, report_dt)
    return daily_run(spark, folder, root, report_dt)


def load_daily_batch(spark: SparkSession, folder: str, batch_date=dt.date(2026, 3, 12), root: str | None = None, loaded_at=REPORT_DT) -> DataFrame:
    """Load one date's files, without reporting, into the warehouse under
    ``root``.  Returns for each feed how many rows were staged, added (for
    terminals: versions opened that day) and rejected."""
    day = _as_date(batch_date)
    store = WarehouseStore(spark, root or fresh_dir(spark, "warehouse"))
    store.create_if_absent()
    daily.seed_marks(store)
    raw = _wh(spark, folder).raw
    files = daily.pending_files(store, raw, (day, day))
    before = {r["feed"]: r["count"] for r in store.read("rejected_rows").groupBy("feed").count().collect()}
    if not files.isEmpty():
        daily.load_files(store, raw, files, loaded_at)
    store.commit()
    rejected = {r["feed"]: r["count"] for r in store.read("rejected_rows").groupBy("feed").count().collect()}
    loaded = {r["feed"] for r in files.collect()}
    of = {"transactions": ("fact_transactions", "load_date"), "terminals": ("dim_terminals", "effective_from"), "blacklist": ("fact_blacklist", "load_date")}
    rows = []
    for feed, (table, column) in of.items():
        counts = [store.read("stg_" + feed).count(), store.read(table).where(F.col(column) == F.lit(day)).count()] if feed in loaded else [0, 0]
        rows.append((day, feed, *counts, rejected.get(feed, 0) - before.get(feed, 0)))
    return spark.createDataFrame(rows, "batch_date date, feed string, staged long, added long, rejected long")


def month_end_true_up(spark: SparkSession, folder: str, root: str | None = None, cutoff=MONTH_START, report_dt=REPORT_DT) -> DataFrame:
    """Bring the warehouse up to date, then find and append the hits that the
    nightly runs missed; returns them with their transactions."""
    root = root or fresh_dir(spark, "warehouse")
    daily_run(spark, folder, root, report_dt)
    return daily.true_up(spark, root, cutoff, report_dt)
