import datetime as dt
from decimal import Decimal

from cardwatch.operators.facts import load_blacklist, load_transactions, repeated_ids

SCHEMA = ("transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), card_num string, "
          "oper_type string, oper_result string, terminal string, batch_order int")
T1, T2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)


def _row(i, ts, amt, order):
    return (i, ts, Decimal(amt), "C1", "PAYMENT", "SUCCESS", "P1", order)


def _load(spark, rows, existing=None):
    return load_transactions(spark.createDataFrame(rows, SCHEMA), existing)


def test_first_single_content_wins_and_conflicts_are_reported(spark):
    rows = [
        _row("1", T1, 10, 1), _row("1", T1, 10, 2),          # repeat in a later batch
        _row("2", T1, 10, 1), _row("2", T1, 10, 1),          # repeated line within a batch
        _row("3", None, 10, 1), _row("3", None, 10, 2),      # nulls compare equal
        _row("4", T1, 10, 1), _row("4", T1, 11, 2),          # changed content later
        _row("5", T1, 10, 1), _row("5", T1, 11, 1), _row("5", T2, 12, 2),  # in-batch conflict, then stored
    ]
    load = _load(spark, rows)
    fact = sorted((r["trans_id"], r["amt"], r["load_order"]) for r in load.fact.collect())
    assert [(i, int(a), o) for i, a, o in fact] == [("1", 10, 1), ("2", 10, 1), ("3", 10, 1), ("4", 10, 1), ("5", 12, 2)]
    conflicts = sorted((r["trans_id"], r["batch_order"]) for r in load.conflicts.collect())
    assert conflicts == [("4", 2), ("5", 1)]


def test_reload_adds_nothing(spark):
    rows = [_row("1", T1, 10, 1), _row("2", T2, 20, 1)]
    first = _load(spark, rows).fact.drop("load_order")
    again = _load(spark, rows, existing=first)
    assert again.fact.count() == 2
    assert again.fact.where("load_order > 0").count() == 0


def test_blacklist_pairs_added_by_first_batch_only(spark):
    rows = [("P1", dt.date(2026, 3, 1), 1), ("P1", dt.date(2026, 3, 1), 1), ("P1", dt.date(2026, 3, 1), 2),
            ("P2", None, 1), ("P2", None, 2), ("P1", dt.date(2026, 3, 2), 2)]
    staged = spark.createDataFrame(rows, "passport string, date date, batch_order int")
    got = sorted((r["passport_num"], r["entry_dt"], r["load_order"]) for r in load_blacklist(staged).collect())
    assert got == [("P1", dt.date(2026, 3, 1), 1), ("P1", dt.date(2026, 3, 1), 1), ("P1", dt.date(2026, 3, 2), 2), ("P2", None, 1)]


def test_stored_ids_that_come_again_are_named_once(spark):
    staged = spark.createDataFrame([_row("1", T1, 10, 2), _row("1", T2, 11, 2), _row("3", T1, 10, 2)], SCHEMA)
    stored = _load(spark, [_row("1", T1, 10, 1), _row("2", T1, 10, 1)]).fact
    assert [r.trans_id for r in repeated_ids(staged, stored).collect()] == ["1"]
