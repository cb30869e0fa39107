"""The four fraud rules and the report built from them.

Rules run on *scenarios*: a scenario is one evaluation of the rules with its
own cutoff, and optionally with the warehouse as it stood after a given batch
(``asof_order`` bounds the blacklist rows, ``asof_date`` picks terminal
versions).  Transactions are expanded to the scenarios they can affect, and
every window and join carries the ``scenario`` column, so one plan evaluates a
single cutoff, two cutoffs, or every date of a backfill.  Each transaction
joins only the scenarios whose cutoff it can reach, typically one or two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import midnight, trim_key
from cardwatch.operators import batches as B
from cardwatch.operators.enrich import terminal_city_at
from cardwatch.operators.sequences import flag_city_changes, flag_guessing
from cardwatch.schemas import (
    HIT_COLUMNS,
    LABEL_CITIES,
    LABEL_CONTRACT,
    LABEL_GUESSING,
    LABEL_PASSPORT,
)

# Partners of the cities rule may precede the cutoff by up to the window.
CITY_WINDOW_SECONDS = 3600


def _lookback() -> F.Column:
    return F.expr(f"INTERVAL {CITY_WINDOW_SECONDS} SECONDS")

SCENARIO_COLUMNS = ["scenario", "cutoff", "asof_order", "asof_date", "in_scope"]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def at_cutoffs(fact: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Expand the complete fact to one scenario per cutoff (numbered from 0),
    keeping rows at or after ``cutoff - 1 h``; ``in_scope`` marks those at or
    after the cutoff itself."""
    arr = F.array(*[F.struct(F.lit(i).alias("scenario"), _ts(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    x = fact.withColumn("_s", F.explode(arr)).select("*", "_s.scenario", "_s.cutoff").drop("_s")
    x = x.where(F.col("trans_date") >= F.col("cutoff") - _lookback())
    return x.select(
        *fact.columns, "scenario", "cutoff",
        F.lit(None).cast("int").alias("asof_order"), F.lit(None).cast("date").alias("asof_date"),
        (F.col("trans_date") >= F.col("cutoff")).alias("in_scope"),
    )


def run_date_scenarios(fact: DataFrame, batches: DataFrame, only_order: int | None = None,
                       fallback_cutoff: dt.datetime | None = None) -> DataFrame:
    """Expand the fact to the run dates of a backfill: scenario ``k`` is the
    warehouse right after batch ``k`` with that date's cutoff.

    A row stored by batch ``L`` at time ``T`` can matter to dates ``k >= L``
    whose cutoff is at most ``T + 1 h``; cutoffs never decrease, so these
    dates form a range ``[L, kmax]``.  The batch calendar (one row per batch
    date) is collected, and ``kmax`` comes from a day table of one row per
    calendar day between the first and last cutoff, broadcast to the fact;
    the range is then exploded.  Dates whose cutoff no row reaches get no
    rows, and each row usually lands in one or two dates.  Dates before the
    first transactions batch use ``fallback_cutoff`` (the cutoff a previous
    run left), or are skipped when it is None."""
    spark = fact.sparkSession
    cal = []
    for r in B.resolve_cutoffs(batches).orderBy("batch_order").collect():
        cutoff = r["cutoff"] if r["cutoff"] is not None else fallback_cutoff
        if cutoff is not None:
            cal.append({"batch_order": r["batch_order"], "batch_date": r["batch_date"], "cutoff": cutoff})
    out_cols = [*fact.columns, "scenario", "cutoff", "asof_order", "asof_date", "in_scope"]
    if not cal:
        return fact.select(
            *fact.columns, F.lit(None).cast("int").alias("scenario"), F.lit(None).cast("timestamp_ntz").alias("cutoff"),
            F.lit(None).cast("int").alias("asof_order"), F.lit(None).cast("date").alias("asof_date"),
            F.lit(False).alias("in_scope"),
        ).where(F.lit(False))
    first_day, last_day = cal[0]["cutoff"].date(), cal[-1]["cutoff"].date()
    kmax_by_day, k = [], None
    by_cut = {}
    for r in cal:
        by_cut[r["cutoff"].date()] = r["batch_order"]
    day = first_day
    while day <= last_day:
        k = by_cut.get(day, k)
        kmax_by_day.append((day, k))
        day += dt.timedelta(days=1)
    day_table = spark.createDataFrame(kmax_by_day, "_dayc date, kmax int")
    calx = spark.createDataFrame(
        [(r["batch_order"], r["cutoff"], r["batch_order"], r["batch_date"]) for r in cal],
        "scenario int, cutoff timestamp_ntz, asof_order int, asof_date date",
    )
    reach = F.to_date(F.col("trans_date") + _lookback())
    x = fact.withColumn("_dayc", F.least(reach, F.lit(last_day))).join(F.broadcast(day_table), "_dayc", "inner")
    lo, hi_k = F.col("load_order"), F.col("kmax")
    if only_order is not None:
        x = x.where((lo <= only_order) & (hi_k >= only_order)).withColumn("scenario", F.lit(only_order))
    else:
        x = x.where(hi_k >= lo).withColumn("scenario", F.explode(F.sequence(lo, hi_k)))
    x = x.join(F.broadcast(calx), "scenario", "inner")
    x = x.where(F.col("trans_date") >= F.col("cutoff") - _lookback())
    return x.withColumn("in_scope", F.col("trans_date") >= F.col("cutoff")).select(*out_cols)


def _hits(df: DataFrame, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """The hit columns, and those of the flagged transaction named in ``keep``."""
    return df.select(
        "scenario",
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.lit(label).alias("event_type"),
        *keep,
    )


def passport_hits(tx: DataFrame, owners_any: DataFrame, blacklist: DataFrame, label: str = LABEL_PASSPORT,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Blacklisted or expired passport, as the rule was originally written:
    live card, any version of the account and of its client, and one row per
    blacklist entry of that version's passport with ``entry_dt <= trans_date``
    or ``passport_valid_to <= trans_date``.  Nothing is deduplicated, and an
    expired passport that is not blacklisted is not reported."""
    t = tx.where("in_scope").withColumn("card_key", trim_key("card_num"))
    # The entries of a passport come as one list, so the join repeats nothing, and
    # transactions meet only cards whose owners are listed; a
    # transaction is repeated at the end, once for each entry that it hits.
    entry = F.struct(midnight("entry_dt").alias("entry_dt"), F.col("load_order").alias("order"))
    listed = blacklist.where("passport_num is not null").groupBy("passport_num").agg(F.collect_list(entry).alias("_entries"))
    expired = F.coalesce(midnight("passport_valid_to") <= F.col("trans_date"), F.lit(False))
    hit = lambda e: (F.col("asof_order").isNull() | (e.order <= F.col("asof_order"))) & (expired | (e.entry_dt <= F.col("trans_date")))
    j = t.join(owners_any.join(listed, "passport_num"), "card_key").withColumn("_n", F.size(F.filter("_entries", hit)))
    return _hits(j.where("_n > 0").withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_n")))), label, keep)


def passport_hits_documented(tx: DataFrame, owners: DataFrame, blacklist: DataFrame, label: str = LABEL_PASSPORT,
                             keep: Sequence[str] = ()) -> DataFrame:
    """Blacklisted or expired passport as the rule is described: live chains
    only, one row per transaction and owner, reported when the passport's
    earliest blacklist entry is on or before the transaction or the passport
    has expired, listed or not.  Needs scenarios without ``asof_order``."""
    first = blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("_first_entry"))
    t = tx.where("in_scope").withColumn("card_key", trim_key("card_num"))
    j = t.join(owners, "card_key").join(first, "passport_num", "left")
    hit = (midnight("_first_entry") <= F.col("trans_date")) | (midnight("passport_valid_to") <= F.col("trans_date"))
    return _hits(j.where(hit), label, keep)


def contract_hits(tx: DataFrame, owners: DataFrame, label: str = LABEL_CONTRACT, keep: Sequence[str] = ()) -> DataFrame:
    """Transactions on or after the end date of the live account's contract;
    a null end date never matches."""
    t = tx.where("in_scope").withColumn("card_key", trim_key("card_num"))
    j = t.join(owners, "card_key")
    return _hits(j.where(midnight("valid_to") <= F.col("trans_date")), label, keep)


def city_rows(tx: DataFrame, owners: DataFrame, terminals: DataFrame) -> DataFrame:
    """Transactions with the owner's passport and the terminal's city; rows
    without a live owner chain, terminal, passport or city drop out."""
    t = tx.withColumn("card_key", trim_key("card_num")).join(owners, "card_key")
    t = terminal_city_at(t, terminals).withColumnRenamed("terminal_city", "city")
    return t.where(F.col("passport_num").isNotNull() & F.col("city").isNotNull() & F.col("trans_date").isNotNull())


def cities_hits(tx: DataFrame, owners: DataFrame, terminals: DataFrame, label: str = LABEL_CITIES,
                window_seconds: int = CITY_WINDOW_SECONDS, keep: Sequence[str] = ()) -> DataFrame:
    """One person's transactions in different cities at most an hour apart,
    on any of their cards; the partner may precede the cutoff.  Simultaneous
    hits of one person collapse into one row."""
    holders = owners.select("card_key", "passport_num")
    rows = city_rows(tx, holders, terminals).select(
        "scenario", "passport_num", "card_key", "trans_date", "city", "in_scope", *keep
    )
    flagged = flag_city_changes(rows, ["scenario", "passport_num"], window_seconds=window_seconds)
    # names and phones are looked up for the few hits only
    named = flagged.where("in_scope").join(owners.select("card_key", "passport_num", "fio", "phone"), ["card_key", "passport_num"])
    return _hits(named, label, keep).distinct()


def guessing_hits(tx: DataFrame, owners: DataFrame, label: str = LABEL_GUESSING,
                  span_seconds: int = 20 * 60, min_rows: int = 4, min_rejects: int = 3,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Amount-guessing bursts on live cards (see ``flag_guessing``); flagged
    rows are deduplicated on card, time and result, then joined to the live
    owners, which leaves out other cards.  They are not left out before, since a busy
    card's transactions would meet in one task for that."""
    t = tx.where("in_scope and card_num is not null").withColumn("card_key", trim_key("card_num"))
    flagged = flag_guessing(
        t.select(*dict.fromkeys(["scenario", "card_key", "trans_id", "trans_date", "amt", "oper_result", *keep])),
        ["scenario", "card_key"], span_seconds, min_rows, min_rejects,
    ).select(*dict.fromkeys(["scenario", "card_key", "trans_date", "oper_result", *keep])).distinct()
    return _hits(flagged.join(owners, "card_key"), label, keep)


def fraud_hits(tx: DataFrame, wh, passport_mode: str = "as_written", keep: Sequence[str] = ()) -> DataFrame:
    """All four rules over expanded transactions ``tx`` of warehouse ``wh``:
    ``scenario`` plus the hit columns, repeats kept.  With columns of the
    transactions in ``keep``, every flagged transaction has its own row."""
    if passport_mode == "as_written":
        r1 = passport_hits(tx, wh.owners_any_version, wh.blacklist, keep=keep)
    elif passport_mode == "documented":
        r1 = passport_hits_documented(tx, wh.owners, wh.blacklist, keep=keep)
    else:
        raise ValueError(f"unknown passport mode {passport_mode!r}")
    return (
        r1.unionByName(contract_hits(tx, wh.owners, keep=keep))
        .unionByName(cities_hits(tx, wh.owners, wh.terminals, keep=keep))
        .unionByName(guessing_hits(tx, wh.owners, keep=keep))
    )


def with_report_dt(hits: DataFrame, report_dt: dt.datetime) -> DataFrame:
    return hits.select(*HIT_COLUMNS, _ts(report_dt).alias("report_dt"))


def most_in_a_scenario(hits: DataFrame) -> DataFrame:
    """Each distinct hit with ``n``, how often the scenario that produced it
    most often did."""
    counted = hits.groupBy("scenario", *HIT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*HIT_COLUMNS).agg(F.max("n").alias("n"))


def repeated(hits: DataFrame) -> DataFrame:
    """Every hit ``n`` times."""
    return hits.select(*HIT_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one")).drop("_one")


def max_multiplicity(hits: DataFrame) -> DataFrame:
    """What appending each scenario's hits minus those already stored, compared
    as multisets, leaves: every distinct hit as often as the scenario that
    produced it most often."""
    return repeated(most_in_a_scenario(hits))
