import datetime as dt

from pyspark.sql import types as T

from cardwatch.operators.scd2 import apply_snapshots, empty_dimension
from cardwatch.plans.warehouse import bank_history
from cardwatch.schemas import CLIENTS, TERMINALS

D1, D2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
SNAP_SCHEMA = "snapshot_order int, version_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"
# Two invented terminal snapshots.
ROWS = [
    (1, D1, "T0001", "POS", "Alpha", "1 Main"), (2, D2, "T0001", "POS", "Gamma", "1 Main"),
    (1, D1, "T0002", "POS", "Beta", "2 Oak"),
    (1, D1, "T0003", "POS", "Beta", None), (2, D2, "T0003", "POS", "Beta", "3 Elm"),
    (2, D2, "T0004", "POS", "Beta", "4 Ash"),
    (1, D1, "T0005", "POS", "Alpha", "5 Fir"), (2, D2, "T0005", "POS", "Alpha", "5 Fir"),
]


def _empty(spark):
    return empty_dimension(spark, TERMINALS, {c: T.StringType() for c in TERMINALS.columns})


def _versions(df):
    rows = [(r["terminal_id"], r["terminal_city"], r["terminal_address"], r["effective_from"], r["effective_to"], r["deleted_flg"])
            for r in df.collect()]
    return sorted(rows, key=repr)


def test_terminal_snapshots(spark):
    snap = spark.createDataFrame(ROWS, SNAP_SCHEMA)
    got = _versions(apply_snapshots(_empty(spark), snap, TERMINALS).dimension)
    end = dt.date(3000, 1, 1)
    assert got == sorted([
        ("T0001", "Alpha", "1 Main", D1, D2, True), ("T0001", "Gamma", "1 Main", D2, end, False),
        ("T0002", "Beta", "2 Oak", D1, end, False),
        ("T0003", "Beta", None, D1, end, False),
        ("T0004", "Beta", "4 Ash", D2, end, False),
        ("T0005", "Alpha", "5 Fir", D1, end, False),
    ], key=repr)
    safe = _versions(apply_snapshots(_empty(spark), snap, TERMINALS, null_safe=True).dimension)
    assert [v for v in safe if v[0] == "T0003"] == sorted(
        [("T0003", "Beta", None, D1, D2, True), ("T0003", "Beta", "3 Elm", D2, end, False)], key=repr)


def test_one_at_a_time_equals_all_at_once_and_reapply_is_noop(spark):
    snap = spark.createDataFrame(ROWS, SNAP_SCHEMA)
    step1 = apply_snapshots(_empty(spark), snap.where("snapshot_order = 1"), TERMINALS).dimension
    step2 = apply_snapshots(step1, snap.where("snapshot_order = 2"), TERMINALS).dimension
    both = apply_snapshots(_empty(spark), snap, TERMINALS).dimension
    assert _versions(step2) == _versions(both)
    again = apply_snapshots(both, snap.where("snapshot_order = 2"), TERMINALS).dimension
    assert _versions(again) == _versions(both)


def test_bank_version_dates(spark):
    # Invented client rows: a new key without update_dt starts at 1900-01-01;
    # a change without update_dt is skipped and logged.
    schema = ("client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
              "passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date")
    rows = [
        ("1", "Doe", "Sam", None, None, "P1", None, "+1", None, None, dt.date(2026, 3, 1)),
        ("1", "Roe", "Sam", None, None, "P1", None, "+1", None, None, dt.date(2026, 3, 11)),
        ("2", "Poe", "Ann", None, None, "P2", None, "+2", None, None, dt.date(2026, 3, 1)),
        ("2", "Moe", "Ann", None, None, "P2", None, "+2", None, dt.datetime(2026, 3, 10, 8), dt.date(2026, 3, 11)),
    ]
    res = bank_history(spark.createDataFrame(rows, schema), CLIENTS)
    dim = sorted(((r["client_id"], r["last_name"], r["effective_from"], r["effective_to"]) for r in res.dimension.collect()), key=repr)
    assert dim == sorted([
        ("1", "Doe", dt.date(1900, 1, 1), dt.date(3000, 1, 1)),
        ("2", "Moe", dt.date(2026, 3, 10), dt.date(3000, 1, 1)),
        ("2", "Poe", dt.date(1900, 1, 1), dt.date(2026, 3, 10)),
    ], key=repr)
    kinds = {(r["client_id"], r["kind"]) for r in res.log.collect()}
    assert ("1", "changed_skipped") in kinds and ("2", "changed") in kinds
