"""Copied cards by a case worked out by hand; thresholds against the rules run once
for each setting."""

import datetime as dt

import pytest

from cardwatch.plans import investigations, rules
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schemas import LABEL_CITIES

AT = lambda day: dt.datetime(2026, 3, day)


def test_terminals_that_struck_cards_used_before(spark):
    rows = [
        ("P1", "A", AT(1)), ("P1", "A ", AT(2)), ("P1", "B", AT(3)), ("P1", "C", AT(1)),  # A and B were struck later
        ("P2", "A", AT(5)), ("P2", "C", AT(9)),                                           # A on the very day of its first hit
        ("P3", "D", AT(1)), ("P3", None, AT(1)), ("P3", "B", None), (None, "A", AT(1)),
    ]
    fact = spark.createDataFrame(rows, "terminal string, card_num string, trans_date timestamp_ntz")
    hits = spark.createDataFrame([("A", AT(5)), ("B", AT(4)), ("E", AT(4))], "card string, first_hit timestamp_ntz")
    got = {r.terminal: tuple(r)[1:] for r in investigations.terminal_lift(fact, hits).collect()}
    assert got == {"P1": (3, 2, pytest.approx(2 / 3 / 0.5)), "P2": (2, 0, 0), "P3": (1, 0, 0)}
    assert {r.lift for r in investigations.terminal_lift(fact, hits.where("card = 'E'")).collect()} == {None}


def test_thresholds_equal_the_rules_run_with_each(spark, sf0001, tmp_path):
    wh = Warehouse.from_folder(spark, sf0001)
    for name, table in (("tx", rules.at_cutoffs(wh.transactions, [AT(1)])), ("owners", wh.owners), ("terminals", wh.terminals)):
        table.write.parquet(str(tmp_path / name))
    tx, owners, terminals = (spark.read.parquet(str(tmp_path / name)) for name in ("tx", "owners", "terminals"))
    flagged, people = {}, {}
    got = investigations.backtest_thresholds(spark, sf0001).collect()
    assert len(got) == 13
    for row in got:
        key = tuple(row)[:3]
        if row.event_type == LABEL_CITIES:
            hits = rules.cities_hits(tx, owners, terminals, window_seconds=row.window_minutes * 60, keep=["trans_id"])
        else:
            hits = rules.guessing_hits(tx, owners, span_seconds=row.window_minutes * 60, min_rows=row.min_rejects + 1, min_rejects=row.min_rejects, keep=["trans_id"])
        found = hits.select("trans_id", "passport").collect()
        flagged[key], people[key] = {r.trans_id for r in found}, {r.passport for r in found} - {None}
    present = {setting[0]: flagged[setting] for setting in investigations.PRESENT}
    for row in got:
        key, today = tuple(row)[:3], present[row.event_type]
        assert tuple(row)[3:] == (len(flagged[key]), len(people[key]), len(flagged[key] - today), len(today - flagged[key])), key
    assert all(present.values()) and len({len(f) for f in flagged.values()}) > 4
