"""Table layouts, feed definitions and the fixed values the warehouse relies on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Open and close sentinels of type-2 validity intervals.
MIN_DATE = dt.date(1900, 1, 1)
MAX_DATE = dt.date(3000, 1, 1)

# Money is stored with cents; a bare DECIMAL would round them away.
AMOUNT_TYPE = T.DecimalType(18, 2)

# Report labels of the four fraud rules, as the report has always shown them:
# blocked or expired passport, invalid contract, operations in different
# cities within a short time, amount-guessing attempt.
LABEL_PASSPORT = "Заблокированный или просроченный паспорт"
LABEL_CONTRACT = "Недействующий договор"
LABEL_CITIES = "Операции в разных городах за короткое время"
LABEL_GUESSING = "Попытка подбора суммы"

# Operation results the rules look at.
REJECT = "REJECT"
SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class FeedSpec:
    """A landed-file feed: its file-name pattern (three date groups DD, MM,
    YYYY, matched at the start of the name) and the extension it is read from."""

    name: str
    pattern: str
    extension: str


# File feeds in the order the loader handles them within one date.
FEEDS = (
    FeedSpec("transactions", r"transactions_(\d{2})(\d{2})(\d{4}).txt", ".txt"),
    FeedSpec("blacklist", r"passport_blacklist_(\d{2})(\d{2})(\d{4}).xlsx", ".xlsx"),
    FeedSpec("terminals", r"terminals_(\d{2})(\d{2})(\d{4}).xlsx", ".xlsx"),
)
FEED_NAMES = tuple(f.name for f in FEEDS)
BANK_FEEDS = ("accounts", "cards", "clients")

# Maximum text lengths of staged columns, in characters.
TRANSACTION_LIMITS = {
    "transaction_id": 11,
    "card_num": 20,
    "oper_type": 8,
    "oper_result": 7,
    "terminal": 5,
}
TERMINAL_LIMITS = {
    "terminal_id": 5,
    "terminal_type": 3,
    "terminal_city": 20,
    "terminal_address": 50,
}
BLACKLIST_LIMITS = {"passport": 15}
CLIENT_LIMITS = {
    "client_id": 10,
    "last_name": 20,
    "first_name": 20,
    "patronymic": 20,
    "passport_num": 15,
    "phone": 16,
}
ACCOUNT_LIMITS = {"account": 20, "client": 10}
CARD_LIMITS = {"card_num": 20, "account": 20}


@dataclass(frozen=True)
class DimensionSpec:
    """How a staged table maps onto a type-2 dimension.

    ``mapping`` is ordered ``staging column -> dimension column``; the first
    entry is the natural key.  ``version_col`` is the staged column whose date
    opens a new version.
    """

    name: str
    mapping: tuple[tuple[str, str], ...]
    version_col: str
    limits: dict = field(default_factory=dict)

    @property
    def stage_key(self) -> str:
        return self.mapping[0][0]

    @property
    def key(self) -> str:
        return self.mapping[0][1]

    @property
    def columns(self) -> list[str]:
        return [d for _, d in self.mapping]

    @property
    def compared(self) -> list[str]:
        return [d for _, d in self.mapping[1:]]


CLIENTS = DimensionSpec(
    "clients",
    (
        ("client_id", "client_id"),
        ("last_name", "last_name"),
        ("first_name", "first_name"),
        ("patronymic", "patronymic"),
        ("date_of_birth", "date_of_birth"),
        ("passport_num", "passport_num"),
        ("passport_valid_to", "passport_valid_to"),
        ("phone", "phone"),
    ),
    "update_dt",
    CLIENT_LIMITS,
)
ACCOUNTS = DimensionSpec(
    "accounts",
    (("account", "account_num"), ("valid_to", "valid_to"), ("client", "client")),
    "update_dt",
    ACCOUNT_LIMITS,
)
CARDS = DimensionSpec(
    "cards",
    (("card_num", "cards_num"), ("account", "account_num")),
    "update_dt",
    CARD_LIMITS,
)
TERMINALS = DimensionSpec(
    "terminals",
    (
        ("terminal_id", "terminal_id"),
        ("terminal_type", "terminal_type"),
        ("terminal_city", "terminal_city"),
        ("terminal_address", "terminal_address"),
    ),
    "date",
    TERMINAL_LIMITS,
)
BANK_DIMENSIONS = {"clients": CLIENTS, "accounts": ACCOUNTS, "cards": CARDS}

# Transactions fact columns, staged name -> fact name.
TRANSACTION_MAPPING = (
    ("transaction_id", "trans_id"),
    ("transaction_date", "trans_date"),
    ("card_num", "card_num"),
    ("oper_type", "oper_type"),
    ("amount", "amt"),
    ("oper_result", "oper_result"),
    ("terminal", "terminal"),
)
FACT_COLUMNS = [f for _, f in TRANSACTION_MAPPING]

_S, _D, _TS, _B = T.StringType(), T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_SCD2 = (("effective_from", _D), ("effective_to", _D), ("deleted_flg", _B))

# The fourteen warehouse tables: six staging tables, four dimensions, two
# facts, the fraud report and the load marks.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "stg_transactions": _struct(
        ("transaction_id", _S), ("transaction_date", _TS), ("amount", AMOUNT_TYPE),
        ("card_num", _S), ("oper_type", _S), ("oper_result", _S), ("terminal", _S)),
    "stg_terminals": _struct(
        ("terminal_id", _S), ("terminal_type", _S), ("terminal_city", _S),
        ("terminal_address", _S), ("date", _D)),
    "stg_blacklist": _struct(("date", _D), ("passport", _S)),
    "stg_clients": _struct(
        ("client_id", _S), ("last_name", _S), ("first_name", _S), ("patronymic", _S),
        ("date_of_birth", _D), ("passport_num", _S), ("passport_valid_to", _D),
        ("phone", _S), ("create_dt", _TS), ("update_dt", _TS)),
    "stg_accounts": _struct(
        ("account", _S), ("valid_to", _D), ("client", _S), ("create_dt", _TS),
        ("update_dt", _TS)),
    "stg_cards": _struct(
        ("card_num", _S), ("account", _S), ("create_dt", _TS), ("update_dt", _TS)),
    "dim_terminals": _struct(
        ("terminal_id", _S), ("terminal_type", _S), ("terminal_city", _S),
        ("terminal_address", _S), *_SCD2),
    "dim_clients": _struct(
        ("client_id", _S), ("last_name", _S), ("first_name", _S), ("patronymic", _S),
        ("date_of_birth", _D), ("passport_num", _S), ("passport_valid_to", _D),
        ("phone", _S), *_SCD2),
    "dim_accounts": _struct(("account_num", _S), ("valid_to", _D), ("client", _S), *_SCD2),
    "dim_cards": _struct(("cards_num", _S), ("account_num", _S), *_SCD2),
    "fact_transactions": _struct(
        ("trans_id", _S), ("trans_date", _TS), ("card_num", _S), ("oper_type", _S),
        ("amt", AMOUNT_TYPE), ("oper_result", _S), ("terminal", _S)),
    "fact_blacklist": _struct(("passport_num", _S), ("entry_dt", _D)),
    "report": _struct(
        ("event_dt", _TS), ("passport", _S), ("fio", _S), ("phone", _S),
        ("event_type", _S), ("report_dt", _TS)),
    "load_marks": _struct(("table_name", _S), ("max_update_dt", _TS)),
}

REPORT_COLUMNS = WAREHOUSE_SCHEMAS["report"].fieldNames()
HIT_COLUMNS = [c for c in REPORT_COLUMNS if c != "report_dt"]

# Staging tables that carry a load mark.
MARKED_TABLES = ("accounts", "blacklist", "cards", "clients", "terminals", "transactions")
