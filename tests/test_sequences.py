"""The two windowed rules against their definitions: hand-derived cases and
brute force over random invented rows, ties in time included."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardwatch.operators.sequences import city_pairs, flag_city_changes, flag_guessing, number_by_card

BASE = dt.datetime(2026, 3, 5, 0, 0)
GUESS_SCHEMA = "scenario int, card string, trans_id string, trans_date timestamp_ntz, amt decimal(18,2), oper_result string"


def _guess(spark, events):
    rows = [(0, "C", f"{i:04d}", BASE + dt.timedelta(minutes=m), Decimal(a), "REJECT" if r == "R" else "SUCCESS")
            for i, (m, a, r) in enumerate(events)]
    got = flag_guessing(spark.createDataFrame(rows, GUESS_SCHEMA), ["scenario", "card"]).collect()
    return sorted(int((r["trans_date"] - BASE).total_seconds() // 60) for r in got)


def _parse(spec):
    out = []
    for tok in spec.split():
        m, rest = tok.split(":")
        out.append((int(m), int(rest[:-1]), rest[-1]))
    return out


@pytest.mark.parametrize("spec,expected", [
    ("0:400R 5:300R 10:200R 20:100S", [0, 5, 10, 20]),
    ("0:400R 5:300R 10:200R 21:100S", []),
    ("0:300R 1:200R 2:100S", []),
    ("0:400R 1:300R 2:300R 3:200R 4:100S", []),
    ("0:400R 1:300R 2:200R 3:100R", []),
    ("0:500R 1:400R 2:300R 3:200S 4:100S", [0, 1, 2, 4]),
    ("0:500R 1:400S 2:300R 3:200R 4:100S", [0, 2, 3, 4]),
    ("0:600R 5:500R 6:400R 7:300R 19:200S 24:100S", [0, 5, 6, 7, 19, 24]),
    ("0:500R 15:400R 16:300R 17:200R 25:100S", [15, 16, 17, 25]),
])
def test_guessing_cases(spark, spec, expected):
    assert _guess(spark, _parse(spec)) == expected


def brute_guessing(rows, span=1200, min_rows=4, min_rejects=3):
    """Every chain from every start, longest qualifying one per start."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    flagged = set()
    for i in range(len(rows)):
        best = None
        for j in range(i, len(rows)):
            if j > i and not (rows[j][2] is not None and rows[j - 1][2] is not None and rows[j][2] < rows[j - 1][2]):
                break
            if (rows[j][1] - rows[i][1]).total_seconds() > span:
                break
            n = j - i + 1
            rej = sum(1 for k in range(i, j + 1) if rows[k][3] == "REJECT")
            if n >= min_rows and rej >= min_rejects and rows[j][3] == "SUCCESS":
                best = j
        if best is not None:
            for k in range(i, best + 1):
                if rows[k][3] == "REJECT" or k == best:
                    flagged.add(rows[k][0])
    return flagged


def test_guessing_matches_brute_force(spark):
    rng = random.Random(7)
    rows, data = [], []
    for card in range(30):
        t = BASE
        amt = 10_000
        for i in range(40):
            t += dt.timedelta(seconds=rng.choice([0, 30, 60, 120, 300, 600]))
            if rng.random() < 0.05:
                amt = None
            else:
                amt = (10_000 if amt is None else amt) - rng.choice([-500, 0, 50, 100, 300])
            res = rng.choice(["REJECT", "REJECT", "SUCCESS", None])
            tid = f"{card:03d}{i:03d}"
            rows.append((0, f"C{card}", tid, t, None if amt is None else Decimal(amt), res))
            data.append((f"C{card}", (tid, t, amt, res)))
    got = {r["trans_id"] for r in flag_guessing(spark.createDataFrame(rows, GUESS_SCHEMA), ["scenario", "card"]).collect()}
    expected = set()
    for card in {c for c, _ in data}:
        expected |= brute_guessing([r for c, r in data if c == card])
    assert got == expected and expected


CITY_SCHEMA = "scenario int, passport string, trans_id string, trans_date timestamp_ntz, city string"


def _cities(spark, events):
    rows = [(0, "P", str(i), BASE + dt.timedelta(seconds=s), c) for i, (s, c) in enumerate(events)]
    got = flag_city_changes(spark.createDataFrame(rows, CITY_SCHEMA).where("city is not null"), ["scenario", "passport"]).collect()
    return sorted(int(r["trans_id"]) for r in got)


@pytest.mark.parametrize("events,expected", [
    ([(36000, "A"), (39600, "B")], [0, 1]),
    ([(36000, "A"), (39601, "B")], []),
    ([(36000, "A"), (36300, "A")], []),
    ([(36000, "A"), (36300, None)], []),
    ([(36000, "A"), (36000, "B")], [0, 1]),
    ([(84600, "A"), (86400 + 600, "B")], [0, 1]),
    ([(36000, "A"), (36000, "A"), (36000, "A"), (37800, "B")], [0, 1, 2, 3]),
])
def test_city_cases(spark, events, expected):
    assert _cities(spark, events) == expected


def test_cities_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        p = f"P{rng.randrange(12)}"
        t = BASE + dt.timedelta(seconds=rng.randrange(0, 5 * 86400, 600))
        rows.append((0, p, str(i), t, rng.choice(["A", "B", "C", "A "])))
    got = {r["trans_id"] for r in flag_city_changes(spark.createDataFrame(rows, CITY_SCHEMA), ["scenario", "passport"]).collect()}
    expected = {a[2] for a in rows for b in rows
                if a[1] == b[1] and a[4] != b[4] and abs((a[3] - b[3]).total_seconds()) <= 3600}
    assert got == expected and expected


def test_cards_are_numbered_across_days(spark):
    rng = random.Random(12)
    rows = [(str(i), rng.choice(["1", "2 ", " 2"]), BASE + dt.timedelta(minutes=rng.randrange(0, 9000, 7)) if rng.random() < 0.95 else None) for i in range(600)]
    got = {r["trans_id"]: r["rn"] for r in number_by_card(spark.createDataFrame(rows, "trans_id string, card_num string, trans_date timestamp_ntz")).collect()}
    for card in ("1", "2"):
        own = sorted((r for r in rows if r[1].strip() == card), key=lambda r: (r[2] is None, r[2] or BASE, r[0]))
        assert [got[r[0]] for r in own] == list(range(1, len(own) + 1))


def test_pairs_match_brute_force(spark):
    rng = random.Random(13)
    rows = [(rng.choice("pqr"), f"{i:03d}", BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 600)), rng.choice("ABBB"), rng.random() < 0.7) for i in range(300)]
    pairs = city_pairs(spark.createDataFrame(rows, "passport string, trans_id string, trans_date timestamp_ntz, city string, in_scope boolean"))
    expected = {(a[1], b[1]) for a in rows for b in rows
                if a[0] == b[0] and a[1] < b[1] and a[3] != b[3] and abs((a[2] - b[2]).total_seconds()) <= 3600 and (a[4] or b[4])}
    assert sorted((r["trans_id_a"], r["trans_id_b"]) for r in pairs.collect()) == sorted(expected) and expected
