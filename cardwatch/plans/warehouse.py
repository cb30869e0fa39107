"""The warehouse as loading every chosen file in batch order leaves it.

``Warehouse`` derives, lazily and in a few shuffles, everything the daily job
would have written after processing all landed dates: the batch calendar, the
staged batches, the transactions and blacklist facts (each row knowing the
batch that stored it), and the four type-2 dimensions.  Nothing is collected
to the driver; each property is a DataFrame that Catalyst plans together with
whatever query uses it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import batches as B
from cardwatch.operators import enrich, staging
from cardwatch.operators.facts import TransactionLoad, load_blacklist, load_transactions
from cardwatch.operators.scd2 import Scd2Result, apply_snapshots, empty_dimension, unique_snapshot_rows
from cardwatch.schemas import BANK_DIMENSIONS, MIN_DATE, TERMINALS, WAREHOUSE_SCHEMAS, DimensionSpec
from cardwatch.sources.tables import read_lines, read_table


@dataclass(frozen=True)
class RawInputs:
    """The raw feeds: file lines tagged with ``source_file``, the three bank
    extracts with ``snapshot_date``, and the landing-folder listing."""

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    landed: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawInputs":
        return cls(
            transactions=read_lines(spark, folder),
            terminals=read_table(spark, folder, "terminal_files"),
            blacklist=read_table(spark, folder, "blacklist_files"),
            clients=read_table(spark, folder, "bank_clients"),
            accounts=read_table(spark, folder, "bank_accounts"),
            cards=read_table(spark, folder, "bank_cards"),
            landed=read_table(spark, folder, "landed_files"),
        )

    def bank(self, name: str) -> DataFrame:
        return {"clients": self.clients, "accounts": self.accounts, "cards": self.cards}[name]


def _dim_types(name: str) -> dict:
    return {f.name: f.dataType for f in WAREHOUSE_SCHEMAS["dim_" + name].fields}


def bank_snapshots(extract: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Bank extract rows as snapshot rows of ``spec``'s dimension: mapped
    columns, ``version_date`` = date of ``update_dt``, ``snapshot_order`` from
    ``snapshot_date``.  Exact copies within an extract count once."""
    mapped = [F.col(s).alias(d) for s, d in spec.mapping]
    return extract.select(
        *mapped,
        F.to_date(spec.version_col).alias("version_date"),
        F.datediff("snapshot_date", F.lit(MIN_DATE)).cast("int").alias("snapshot_order"),
    ).distinct()


def bank_history(extract: DataFrame, spec: DimensionSpec, null_safe: bool = False,
                 existing: DataFrame | None = None) -> Scd2Result:
    """Apply every extract of a bank table, in snapshot order, to ``existing``
    (an empty dimension by default)."""
    spark = extract.sparkSession
    base = existing if existing is not None else empty_dimension(spark, spec, _dim_types(spec.name))
    return apply_snapshots(base, bank_snapshots(extract, spec), spec, null_safe=null_safe)


def terminal_snapshots(staged_terminals: DataFrame):
    """Staged terminal rows as snapshot rows, plus the rejected ones (null or
    conflicting ids)."""
    rows = staged_terminals.select(
        *TERMINALS.columns,
        F.col("date").alias("version_date"),
        F.col("batch_order").alias("snapshot_order"),
    )
    return unique_snapshot_rows(rows, TERMINALS)


def local_copy(small: DataFrame) -> DataFrame:
    """Collect a small metadata frame and re-create it locally."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


class Warehouse:
    """Everything the loader derives from ``RawInputs``, as lazy DataFrames."""

    def __init__(self, raw: RawInputs):
        self.raw = raw
        self.spark = raw.landed.sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(RawInputs.from_folder(spark, folder))

    # -- files and batches ------------------------------------------------
    @cached_property
    def discovered(self) -> DataFrame:
        return B.discover_files(self.raw.landed)

    @cached_property
    def batches(self) -> DataFrame:
        """The batch manifest, one row per readable feed file.  It is
        collected once and re-created as a local relation: it is metadata (a
        few rows per day), it is used by every load, and a local relation
        keeps Catalyst from re-deriving it or pushing its file-name tests onto
        the data scans."""
        return local_copy(B.batch_by_date(self.discovered))

    # -- staging ----------------------------------------------------------
    @cached_property
    def staged_transactions(self) -> DataFrame:
        return staging.staged_transactions(self.raw.transactions, self.batches)

    @cached_property
    def staged_terminals(self) -> DataFrame:
        return staging.stage_terminals(self.raw.terminals, self.batches)

    @cached_property
    def staged_blacklist(self) -> DataFrame:
        return staging.stage_blacklist(self.raw.blacklist, self.batches)

    # -- facts ------------------------------------------------------------
    @cached_property
    def transaction_load(self) -> TransactionLoad:
        return load_transactions(self.staged_transactions)

    @property
    def transactions(self) -> DataFrame:
        """The transactions fact with ``load_order``."""
        return self.transaction_load.fact

    @cached_property
    def blacklist(self) -> DataFrame:
        """The blacklist fact with ``load_order``."""
        return load_blacklist(self.staged_blacklist)

    # -- dimensions -------------------------------------------------------
    def bank_result(self, name: str, null_safe: bool = False) -> Scd2Result:
        return bank_history(self.raw.bank(name), BANK_DIMENSIONS[name], null_safe=null_safe)

    @cached_property
    def clients_result(self) -> Scd2Result:
        return self.bank_result("clients")

    @cached_property
    def accounts_result(self) -> Scd2Result:
        return self.bank_result("accounts")

    @cached_property
    def cards_result(self) -> Scd2Result:
        return self.bank_result("cards")

    @property
    def clients(self) -> DataFrame:
        return self.clients_result.dimension

    @property
    def accounts(self) -> DataFrame:
        return self.accounts_result.dimension

    @property
    def cards(self) -> DataFrame:
        return self.cards_result.dimension

    @cached_property
    def terminal_split(self):
        return terminal_snapshots(self.staged_terminals)

    @cached_property
    def terminals_result(self) -> Scd2Result:
        rows, _ = self.terminal_split
        empty = empty_dimension(self.spark, TERMINALS, _dim_types("terminals"))
        return apply_snapshots(empty, rows, TERMINALS)

    @property
    def terminals(self) -> DataFrame:
        return self.terminals_result.dimension

    # -- lookups ----------------------------------------------------------
    @cached_property
    def owners(self) -> DataFrame:
        """Live card -> live account -> live client chains."""
        return enrich.card_owners(self.cards, self.accounts, self.clients)

    @cached_property
    def owners_any_version(self) -> DataFrame:
        return enrich.card_owners_any_version(self.cards, self.accounts, self.clients)
