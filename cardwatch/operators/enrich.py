"""Joins from transactions to cards, owners and terminals.

The card dimension spells its key ``cards_num`` and keeps trailing blanks;
transactions carry ``card_num``.  Both sides are trimmed once in a projection
so the join stays an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import full_name, trim_key


def live(dim: DataFrame) -> DataFrame:
    """Current versions of a type-2 dimension."""
    return dim.where(~F.col("deleted_flg"))


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Each live card with its live account and live client, the lookup the
    fraud rules share: ``card_key`` (trimmed card number), ``cards_num``,
    ``account_num``, ``valid_to``, ``client_id``, ``passport_num``,
    ``passport_valid_to``, ``fio`` and ``phone``."""
    c = live(cards).select(trim_key("cards_num").alias("card_key"), "cards_num", "account_num")
    a = live(accounts).select("account_num", "valid_to", F.col("client").alias("client_id"))
    p = live(clients).select(
        "client_id", "passport_num", "passport_valid_to",
        full_name("last_name", "first_name", "patronymic").alias("fio"), "phone",
    )
    return c.join(a, "account_num").join(p, "client_id").select(
        "card_key", "cards_num", "account_num", "valid_to", "client_id",
        "passport_num", "passport_valid_to", "fio", "phone",
    )


def card_owners_any_version(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Live cards joined to every version, live or closed, of their account
    and of that account's client: the passport rule as originally written."""
    c = live(cards).select(trim_key("cards_num").alias("card_key"), "account_num")
    a = accounts.select("account_num", F.col("client").alias("client_id"))
    p = clients.select(
        "client_id", "passport_num", "passport_valid_to",
        full_name("last_name", "first_name", "patronymic").alias("fio"), "phone",
    )
    return c.join(a, "account_num").join(p, "client_id")


def unique_cards(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct ``(client_id, card_num)`` over all card versions whose account
    is live and whose client is live."""
    a = live(accounts).select("account_num", F.col("client").alias("client_id"))
    p = live(clients).select("client_id")
    return (
        cards.select(F.col("cards_num").alias("card_num"), "account_num")
        .join(a, "account_num").join(p, "client_id")
        .select("client_id", "card_num").distinct()
    )


def terminal_city_at(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Attach ``terminal_city`` to transactions; unknown terminals drop out.

    With ``asof_date`` null the live version is used, otherwise the version
    valid on that date; terminal ids have a handful of versions each, so the
    date test is a residual of the equi-join on the id."""
    t = terminals.select(
        F.col("terminal_id").alias("_tid"), "terminal_city",
        F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"),
        F.col("deleted_flg").alias("_closed"),
    )
    cond = (tx["terminal"] == t["_tid"]) & (
        (tx["asof_date"].isNull() & ~t["_closed"])
        | (tx["asof_date"].isNotNull() & (t["_from"] <= tx["asof_date"]) & (tx["asof_date"] < t["_to"]))
    )
    return tx.join(t, cond, "inner").drop("_tid", "_from", "_to", "_closed")


def _versions(dim: DataFrame, key: Column, value: str, *more: str) -> DataFrame:
    """One row per key with all its versions; there are a handful of each."""
    version = F.struct(F.col(value).alias("value"), "effective_from", "effective_to", *more)
    return dim.groupBy(key.alias("_" + value + "_key")).agg(F.collect_list(version).alias(value + "_versions"))


def owners_as_of(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, terminals: DataFrame) -> DataFrame:
    """The account, client, passport and terminal city in force on the day of
    each transaction, null from the first one on that is missing; the greatest
    value if several versions match.

    The versions of a card hold those of their accounts, and these those of their
    clients.  So every transaction meets one row for its card and one for its
    terminal, and looks up its day there; none is repeated or regrouped."""
    passports = _versions(clients, F.col("client_id"), "passport_num")
    owned = accounts.join(passports, accounts["client"] == passports["_passport_num_key"], "left")
    owned = _versions(owned, F.col("account_num"), "client", "passport_num_versions")
    held = cards.join(owned, cards["account_num"] == owned["_client_key"], "left")
    held = _versions(held, trim_key("cards_num"), "account_num", "client_versions")
    places = _versions(terminals, F.col("terminal_id"), "terminal_city")

    day = F.to_date("trans_date")
    valid = lambda versions: F.array_max(F.filter(versions, lambda v: (v.effective_from <= day) & (day < v.effective_to)))
    tx = tx.join(held, trim_key("card_num") == F.col("_account_num_key"), "left").join(places, F.col("terminal") == F.col("_terminal_city_key"), "left")
    tx = tx.withColumn("_account", valid("account_num_versions")).withColumn("_client", valid("_account.client_versions"))
    return tx.select(
        "trans_id", F.col("_account.value").alias("account_num"), F.col("_client.value").alias("client_id"),
        valid("_client.passport_num_versions").value.alias("passport_num"), valid("terminal_city_versions").value.alias("terminal_city"),
    )
