"""The passport and contract rules, histories as of a day, chains on a busy card
and pairs of cities, against cases worked out by hand and brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators.enrich import owners_as_of
from cardwatch.operators.sequences import city_pairs
from cardwatch.plans import jobs, rules

DAY = lambda n: dt.date(2026, 3, n)
AT = lambda n, hour=0, minute=0: dt.datetime(2026, 3, n, hour, minute)
TX = "trans_id string, trans_date timestamp_ntz, card_num string, asof_order int, in_scope boolean, scenario int"


def _hits(df):
    return sorted((r.event_dt.day, r.event_dt.hour, r.passport) for r in df.collect())


def test_passport_rule(spark):
    tx = spark.createDataFrame([
        ("1", AT(5), "A ", None, True, 0),      # on the day of the first entry
        ("2", AT(4, 23), "A", None, True, 0),   # an hour before it
        ("3", AT(9), "A", None, True, 0),       # after both entries: two rows
        ("4", AT(5), "A", None, False, 0),      # before the cutoff
        ("5", AT(9, 1), "A", 1, True, 0),       # when only the first file was loaded
        ("6", AT(3), "B", None, True, 0),       # expired, entries still to come: two rows
        ("7", AT(3), "C", None, True, 0),       # expired but not listed
        ("8", AT(9), "D", None, True, 0),       # no such card
    ], TX)
    owners = spark.createDataFrame(
        [("A", "p1", None, "a", "1"), ("B", "p2", DAY(3), "b", "2"), ("C", "p3", DAY(1), "c", "3")],
        "card_key string, passport_num string, passport_valid_to date, fio string, phone string")
    blacklist = spark.createDataFrame(
        [("p1", DAY(5), 1), ("p1", DAY(7), 2), ("p2", DAY(20), 1), ("p2", None, 1), (None, DAY(1), 1)], "passport_num string, entry_dt date, load_order int")
    assert _hits(rules.passport_hits(tx, owners, blacklist)) == [(3, 0, "p2"), (3, 0, "p2"), (5, 0, "p1"), (9, 0, "p1"), (9, 0, "p1"), (9, 1, "p1")]
    documented = rules.passport_hits_documented(tx.where("asof_order is null"), owners, blacklist)
    assert _hits(documented) == [(3, 0, "p2"), (3, 0, "p3"), (5, 0, "p1"), (9, 0, "p1")]


def test_a_passport_with_thousands_of_entries(spark):
    pick = random.Random(1)
    entries = [dt.date(2026, 1, 1) + dt.timedelta(days=pick.randrange(120)) for _ in range(3000)]
    blacklist = spark.createDataFrame([("p", day, 1) for day in entries], "passport_num string, entry_dt date, load_order int")
    owners = spark.createDataFrame([("A", "p", None, "a", "1")], "card_key string, passport_num string, passport_valid_to date, fio string, phone string")
    tx = spark.createDataFrame([(str(n), AT(n, 5), "A", None, True, 0) for n in range(1, 29)], TX)
    got = {r["event_dt"].day: r["count"] for r in rules.passport_hits(tx, owners, blacklist).groupBy("event_dt").count().collect()}
    assert got == {n: sum(day <= DAY(n) for day in entries) for n in range(1, 29)}


def test_contract_rule(spark):
    tx = spark.createDataFrame([("1", AT(5), "A", None, True, 0), ("2", AT(4, 23), "A", None, True, 0), ("3", AT(9), "B", None, True, 0)], TX)
    owners = spark.createDataFrame([("A", DAY(5), "p1", "a", "1"), ("B", None, "p2", "b", "2")], "card_key string, valid_to date, passport_num string, fio string, phone string")
    assert _hits(rules.contract_hits(tx, owners)) == [(5, 0, "p1")]


def test_owner_in_force_on_the_day(spark):
    pick = random.Random(2)

    def history(keys, values):
        """Versions with gaps, overlaps and null values."""
        cuts = lambda: sorted(pick.sample(range(1, 29), 2))
        return [(key, pick.choice([*values, None]), *map(DAY, cuts())) for key in keys for _ in range(pick.randrange(5))]

    dims = [history(*x) for x in (("ABCD", "abcd"), ("abcd", "1234"), ("1234", "pqrs"), ("TUV", "XYZ"))]
    tx = [(str(i), pick.choice(["A", " B ", "C", "D", "E"]), pick.choice(["T", "U", "V", "W", None]), AT(pick.randrange(1, 29), 13)) for i in range(400)]
    names = [("cards_num", "account_num"), ("account_num", "client"), ("client_id", "passport_num"), ("terminal_id", "terminal_city")]
    tables = [spark.createDataFrame(d, f"{k} string, {v} string, effective_from date, effective_to date") for d, (k, v) in zip(dims, names)]
    got = owners_as_of(spark.createDataFrame(tx, "trans_id string, card_num string, terminal string, trans_date timestamp_ntz"), *tables)
    find = lambda dim, key, day: max((v for k, v, a, b in dim if k == key and v is not None and a <= day < b), default=None)
    want = []
    for i, card, terminal, at in tx:
        account = find(dims[0], card.strip(), at.date())
        client = find(dims[1], account, at.date())
        want.append((i, account, client, find(dims[2], client, at.date()), find(dims[3], terminal, at.date())))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert all(any(row[k] for row in want) for k in range(1, 5))


def test_chains_on_a_busy_card(spark):
    pick = random.Random(3)
    rows, at, amount = [], AT(1), 900
    for i in range(3000):
        card = "busy" if pick.random() < 0.9 else f"c{i % 7}"
        at += dt.timedelta(seconds=pick.choice([0, 20, 60, 240]))
        amount = pick.choice([None, 900, *[max(1, (amount or 900) - 40)] * 6])
        rows.append((card, f"{i:05d}", at, None if amount is None else Decimal(amount), pick.choice(["REJECT", "REJECT", "SUCCESS", None])))
    tx = spark.createDataFrame(rows, "card string, trans_id string, trans_date timestamp_ntz, amt decimal(18,2), oper_result string")
    chains, spans = {}, {}
    for card in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == card]
        for i, start in enumerate(own):
            for j in range(i, len(own)):
                falls = j == i or (own[j][3] is not None and own[j - 1][3] is not None and own[j][3] < own[j - 1][3])
                if not falls or own[j][2] - start[2] > dt.timedelta(minutes=20):
                    break
                rejects = sum(r[4] == "REJECT" for r in own[i : j + 1])
                qualifies = j - i >= 3 and rejects >= 3 and own[j][4] == "SUCCESS"
                chains[card, start[1], own[j][1]] = (j - i + 1, rejects, qualifies)
                if qualifies:
                    spans[card, start[1]] = (j - i + 1, rejects)
    places = jobs.chain_places(tx, 1200)
    assert places.where("card = 'busy'").select("_bucket").distinct().count() > 10
    got = jobs.falling_chains(places, 1200).collect()
    assert len(got) == len(chains) and {(r.card, r.start_trans_id, r.end_trans_id): (r.rows, r.rejects, r.qualifies) for r in got} == chains
    got = jobs.qualifying_spans(places, 1200).collect()
    assert len(got) == len(spans) and {(r.card, r.start_trans_id): (r.rows, r.rejects) for r in got} == spans != {}


def test_city_pairs(spark):
    pick = random.Random(4)
    rows = [(pick.choice("pq"), f"{i:03d}", AT(1) + dt.timedelta(minutes=pick.randrange(0, 2000, 10)), pick.choice("XYZ"), pick.random() < 0.7) for i in range(200)]
    got = city_pairs(spark.createDataFrame(rows, "passport string, trans_id string, trans_date timestamp_ntz, city string, in_scope boolean"))
    near = lambda a, b: a[0] == b[0] and a[1] < b[1] and a[3] != b[3] and abs(a[2] - b[2]) <= dt.timedelta(hours=1) and (a[4] or b[4])
    assert sorted((r.trans_id_a, r.trans_id_b) for r in got.collect()) == sorted((a[1], b[1]) for a in rows for b in rows if near(a, b))


def test_only_flagged_transactions_meet_the_owners_of_a_guessed_card(spark):
    tx = spark.createDataFrame(
        [(f"{card}{n}", AT(5, 1, n), card, Decimal(9 - n), "SUCCESS" if n == 3 else "REJECT", True, 0) for card in "AB" for n in range(4)],
        "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(18,2), oper_result string, in_scope boolean, scenario int")
    owners = spark.createDataFrame([("A", "p1", "a", "1")], "card_key string, passport_num string, fio string, phone string")
    hits = rules.guessing_hits(tx, owners)
    assert _hits(hits) == [(5, 1, "p1")] * 4
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Window")
