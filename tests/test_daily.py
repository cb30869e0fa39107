"""The daily job on a stored warehouse: repeated, split and broken runs."""

import datetime as dt
from collections import Counter

import pytest

from cardwatch.plans import jobs
from cardwatch.plans.daily import true_up
from cardwatch.plans.store import WarehouseStore

HIT = ["event_type", "event_dt", "passport", "fio", "phone"]


def _rows(df, columns=("*",)):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    """The report computed in one pass over all dates, without a store."""
    return _rows(jobs.daily_report(spark, sf0001))


def test_broken_and_split_runs_lead_to_the_same_report(spark, sf0001, tmp_path, monkeypatch, expected):
    root = str(tmp_path / "warehouse")

    def broken(self):
        raise OSError("storage is gone")

    jobs.daily_run(spark, sf0001, root, last=dt.date(2026, 3, 14))
    with monkeypatch.context() as patch:
        patch.setattr(WarehouseStore, "commit", broken)
        with pytest.raises(OSError):
            jobs.daily_run(spark, sf0001, root)
    assert WarehouseStore(spark, root).read("fact_transactions").where("load_date > '2026-03-14'").isEmpty()
    assert _rows(jobs.daily_run(spark, sf0001, root)) == expected


def test_a_rerun_changes_nothing_and_the_true_up_adds_each_missed_hit_once(spark, sf0001, tmp_path, expected):
    root = str(tmp_path / "warehouse")
    assert _rows(jobs.daily_run(spark, sf0001, root)) == expected
    store = WarehouseStore(spark, root)
    bad_lines = jobs.quarantine_transactions(spark, sf0001).count()
    assert store.read("rejected_rows").where("feed = 'transactions' and source_file is not null").count() == bad_lines > 0
    jobs.daily_run(spark, sf0001, root, report_dt=dt.datetime(2026, 4, 2))
    assert WarehouseStore(spark, root)._folders == store._folders

    cutoff, now = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 2)
    missed = true_up(spark, root, cutoff, now)
    hits = _rows(missed, HIT)
    assert hits and not hits.keys() & _rows(store.read("report"), HIT).keys()
    assert true_up(spark, root, cutoff, now).isEmpty()
    after = WarehouseStore(spark, root).read("report")
    assert _rows(after.where("report_dt = '2026-04-02'"), HIT) == Counter(hits.keys())


def test_every_reported_hit_has_its_transactions(spark, sf0001):
    evidence = jobs.report_evidence(spark, sf0001)
    assert _rows(evidence, HIT).keys() == _rows(jobs.fraud_report(spark, sf0001), HIT).keys()
    assert max(_rows(evidence).values()) == 1


def test_one_date_loads_on_its_own_and_only_once(spark, sf0001, tmp_path):
    root, day = str(tmp_path / "warehouse"), dt.date(2026, 3, 12)
    first = {r.feed: r for r in jobs.load_daily_batch(spark, sf0001, day, root).collect()}
    assert first["transactions"].staged == jobs.stage_transactions(spark, sf0001, day).count()
    assert all(0 < r.added <= r.staged for r in first.values())
    assert all(r.staged == r.added == r.rejected == 0 for r in jobs.load_daily_batch(spark, sf0001, day, root).collect())
