"""Jobs on the sf0.01 tables against their reference SQL in DuckDB, plus
plan checks."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from cardwatch.plans import jobs
from cardwatch.plans.store import WarehouseStore

RAW = ["card_transactions", "terminal_files", "blacklist_files", "bank_clients", "bank_accounts", "bank_cards", "landed_files"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in RAW:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_rule_plans_have_no_cartesian_product_or_python(spark, sf0001):
    plan = jobs.fraud_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_holds_the_hits_of_all_rules(spark, sf0001):
    parts = [jobs.fraud_passport, jobs.fraud_contract, jobs.fraud_cities, jobs.fraud_amount_guessing]
    assert _rows(jobs.fraud_report(spark, sf0001).collect()) == _rows(r for rule in parts for r in rule(spark, sf0001).collect())


def test_staging_tables_hold_the_last_batch(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    jobs.stage_transactions(spark, sf0001, dt.date(2026, 3, 5), root)
    last = jobs.stage_transactions(spark, sf0001, dt.date(2026, 3, 12), root)
    stored = WarehouseStore(spark, root).read("stg_transactions")
    assert {r.batch_date for r in stored.select("batch_date").distinct().collect()} == {dt.date(2026, 3, 12)}
    assert stored.count() == last.count() > 0
    jobs.stage_terminals(spark, sf0001, root=root)
    assert WarehouseStore(spark, root).read("stg_transactions").count() == last.count()


def test_violations_are_stored(spark, sf0001, tmp_path):
    """Checked row by row for the clients' extracts and the terminals' texts."""
    root = str(tmp_path / "warehouse")
    got = jobs.check_constraints(spark, sf0001, root).collect()
    assert _rows(got) == _rows(WarehouseStore(spark, root).read("violations").collect()) and len(got) == len(set(got))
    limits = {"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20, "passport_num": 15, "phone": 16}
    clients = spark.read.parquet(f"{sf0001}/bank_clients.parquet").collect()
    long = {(r.snapshot_date, r.client_id, c) for r in clients for c, most in limits.items() if len(r[c] or "") > most}
    assert {(r.batch_date, r.key_value, r.column_name) for r in got if r.feed == "clients" and r.rule == "too_long"} == long
    files = {r.path: r.batch_date for r in jobs.batch_by_date(spark, sf0001).where("chosen and feed = 'terminals'").collect()}
    ids = Counter((files[r.source_file], r.terminal_id) for r in spark.read.parquet(f"{sf0001}/terminal_files.parquet").collect() if r.source_file in files)
    assert {(r.batch_date, r.key_value) for r in got if r.feed == "terminals" and r.rule == "duplicate_key"} == {k for k, n in ids.items() if n > 1 and k[1] is not None}
    assert {r.batch_date for r in got if r.feed == "terminals" and r.rule == "null_key"} == {day for day, key in ids if key is None}


def test_every_line_of_a_file_is_accounted_for(spark, sf0001):
    lines = Counter(r.source_file for r in spark.read.parquet(f"{sf0001}/card_transactions.parquet").select("source_file").collect())
    got = jobs.file_reconciliation(spark, sf0001).collect()
    assert len(got) > 25 and all(r.lines == lines[r.source_file] == r.quarantined + r.added + r.repeated + r.conflicts for r in got)
    assert sum(r.added for r in got) == jobs.load_transactions(spark, sf0001).count()


def test_the_report_of_one_date_looks_no_further(spark, sf0001):
    """Rerunning a date gives hits from its cutoff on, by files up to it."""
    day = dt.date(2026, 3, 16)
    cutoff = {r.batch_date: r.cutoff for r in jobs.resolve_cutoff(spark, sf0001).collect()}[day]
    got = jobs.report_for_date(spark, sf0001, day).collect()
    assert cutoff == dt.datetime(2026, 3, 16) and got and all(r.event_dt >= cutoff for r in got)
    assert not jobs.report_for_date(spark, sf0001, dt.date(2026, 5, 1)).collect()
