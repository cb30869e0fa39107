"""Raw input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import fit_session

RAW_TABLES = (
    "card_transactions",
    "terminal_files",
    "blacklist_files",
    "bank_clients",
    "bank_accounts",
    "bank_cards",
    "landed_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all transactions files, the largest raw table, for which the
    session is fitted."""
    lines = read_table(spark, folder, "card_transactions")
    fit_session(spark, lines.count())
    return lines
