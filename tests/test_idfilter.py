"""Bloom filters of stored ids."""

import datetime as dt

from cardwatch.operators.idfilter import NO_DAY, build_filters, days_with, on_days

DAY = [dt.date(2026, 3, n) for n in range(1, 6)]


def test_only_days_that_hold_an_id_are_found(spark):
    fact = spark.createDataFrame([(f"{n:011d}", DAY[n % 4]) for n in range(20_000)] + [("late", None)], "trans_id string, day date")
    filters = build_filters(fact).cache()
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "trans_id string")
    assert days_with(filters, ids("00000000005", "00000000006", "00000000009", *(f"new{n}" for n in range(5000)))) == [DAY[1], DAY[2]]
    assert days_with(filters, ids("late")) == [NO_DAY]
    assert days_with(filters, ids("new", None)) == days_with(filters.limit(0), ids("late")) == []
    assert on_days(fact, [DAY[1], NO_DAY]).count() == 5001 and on_days(fact, []).isEmpty()


def test_a_first_load_does_not_read_its_rows_for_filters(spark):
    filters = spark.createDataFrame([], "day date, bucket int, bits binary")
    unread = spark.range(1).selectExpr("cast(raise_error('read') as string) as trans_id")
    assert days_with(filters, unread) == []
