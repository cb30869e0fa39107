"""Resent transactions files, against a plain replay of their lines."""

import datetime as dt
from dataclasses import replace

from cardwatch.operators.facts import resent_changes

STAGED = "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), card_num string, oper_type string, oper_result string, terminal string, batch_order int, batch_date date"
DAY = dt.date(2026, 3, 5)


def _line(key, card, order):
    return (key, None, None, card, "PAYMENT", None, "P1", order, DAY)


def test_the_last_clear_word_counts(spark):
    staged = spark.createDataFrame([
        _line("same", "A", 1), _line("same", "A", 1),
        _line("changed", "B", 1), _line("changed", "C", 2),
        _line("back", "B", 1), _line("back", "A", 2),
        _line("unclear", "B", 1), _line("unclear", "C", 1),
        _line("unclear later", "B", 1), _line("unclear later", "C", 2), _line("unclear later", "D", 2),
        _line("new", None, 2),
    ], STAGED)
    stored = spark.createDataFrame(
        [(key, None, "A", "PAYMENT", None, None, "P1", DAY) for key in ("same", "changed", "back", "unclear", "unclear later", "not resent")],
        "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), oper_result string, terminal string, load_date date")
    changes, contradictory = resent_changes(staged, stored)
    assert {r.trans_id: (r.old and r.old.card_num, r.new.card_num) for r in changes.collect()} == {"changed": ("A", "C"), "unclear later": ("A", "B"), "new": (None, None)}
    assert {tuple(r) for r in contradictory.collect()} == {("unclear", 1), ("unclear later", 2)}
