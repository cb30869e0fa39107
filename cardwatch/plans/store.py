"""The stored warehouse: typed Parquet tables that change together.

Every write goes to a new folder.  ``commit`` then stores a state, the list of
folders that each table consists of, and readers only see the latest state.  A
run that breaks off anywhere therefore changes nothing, and the next one starts
from the same tables.  One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.idfilter import NO_DAY
from cardwatch.schemas import HIT_COLUMNS, WAREHOUSE_SCHEMAS
from cardwatch.session import committed_folders, folders


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}


def _fields(text: str) -> list[T.StructField]:
    """Fields from ``name type, name type``; needs no session."""
    return [T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, text.split(","))]


#: What a run could not store: unloadable transaction lines and ids, and
#: terminals whose id is missing or stands for several rows.
OWN_SCHEMAS = {
    "loaded_files": T.StructType(_fields("path string, feed string, batch_date date, loaded_at timestamp_ntz")),
    "rejected_rows": T.StructType(_fields("feed string, source_file string, key string, reason string, raw_value string, rejected_at timestamp_ntz")),
    "violations": T.StructType(_fields("feed string, batch_date date, key_value string, rule string, column_name string")),
    "quarantine": T.StructType(_fields("source_file string, transaction_id string, reason string, raw_value string")),
    "corrections": T.StructType(_fields("version string") + WAREHOUSE_SCHEMAS["fact_transactions"].fields + _fields("load_date date, corrected_at timestamp_ntz")),
    "transaction_filters": T.StructType([*_fields("day date, bucket int"), T.StructField("bits", T.BinaryType())]),
    "missed_hits": T.StructType(
        _fields("event_type string, trans_id string") + [f for f in WAREHOUSE_SCHEMAS["report"].fields if f.name in HIT_COLUMNS and f.name != "event_type"]
        + _fields("batch_date date, arrived_late boolean")
    ),
}
#: Columns stored besides the documented ones: staged rows know their batch,
#: facts the date of the batch that stored them, transactions also their day.
EXTRA_FIELDS = {
    "stg_transactions": _fields("batch_date date, batch_order int"),
    "stg_terminals": _fields("batch_order int"),
    "stg_blacklist": _fields("batch_date date, batch_order int"),
    "fact_transactions": _fields("load_date date, day date"),
    "fact_blacklist": _fields("load_date date"),
}
#: Begins the rows of a state that say how far streams have come.
_STREAM = "stream:"
PARTITIONED_BY = {"fact_transactions": "day"}


class WarehouseStore:
    """The tables under ``root``.  ``names`` maps a table to its folder name,
    so deployments can rename tables."""

    def __init__(self, spark: SparkSession, root: str, names: dict | None = None):
        self.spark, self.root, self.names = spark, root, names or {}
        self.changed = False
        self._folders: dict[str, list[str]] = {}
        self._done: dict[str, int] = {}
        states = committed_folders(spark, f"{root}/states", "v=")
        self._version = int(states[-1][2:8]) if states else 0
        if states:
            for row in spark.read.parquet(f"{root}/states/{states[-1]}").collect():
                if row["table"].startswith(_STREAM):
                    self._done[row["table"]] = int(row["folder"])
                else:
                    self._folders.setdefault(row["table"], []).append(row["folder"])

    def path(self, table: str) -> str:
        return f"{self.root}/{self.names.get(table, table)}"

    def schema(self, table: str) -> T.StructType:
        known = WAREHOUSE_SCHEMAS.get(table) or OWN_SCHEMAS[table]
        return T.StructType(known.fields + EXTRA_FIELDS.get(table, []))

    def create_if_absent(self) -> None:
        """Create every table that does not exist yet, empty and typed."""
        for table in [*WAREHOUSE_SCHEMAS, *OWN_SCHEMAS]:
            if table not in self._folders:
                self.replace(table, self.spark.createDataFrame([], self.schema(table)))

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        base = self.path(table)
        rows = self.spark.read.schema(self.schema(table)).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))
        return rows.select(*self.schema(table).fieldNames())

    def read(self, table: str) -> DataFrame:
        """The table as this run sees it, its own writes included."""
        return self._read(table, self._folders[table])

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"run={uuid.uuid4().hex}"
        df, day = df.select(*self.schema(table).fieldNames()), PARTITIONED_BY.get(table)
        # rows of one day meet in few files, and a busy day is still split
        writer = df.hint("rebalance", day).write.partitionBy(day) if day else df.write
        writer.parquet(f"{self.path(table)}/{folder}")
        self.changed = True
        return folder

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Put ``df`` in place of the table's rows and return it as stored."""
        self._folders[table] = [self._write(table, df)]
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to the table and return the added rows as stored."""
        folder = self._write(table, df)
        self._folders[table].append(folder)
        return self._read(table, [folder])

    def replace_days(self, table: str, days: list[dt.date], df: DataFrame) -> None:
        """Put ``df`` in place of the rows of these days (``NO_DAY``: those without
        one).  Files of other days stay where they are."""
        column = PARTITIONED_BY[table]
        gone = {f"{column}={'__HIVE_DEFAULT_PARTITION__' if day == NO_DAY else day}" for day in days}
        kept = []
        for folder in self._folders[table]:
            run, _, part = folder.partition("/")
            parts = [part] if part else folders(self.spark, f"{self.path(table)}/{run}", f"{column}=")
            left = [f"{run}/{name}" for name in parts if name not in gone]
            kept += [folder] if len(left) == len(parts) else left
        self._folders[table] = [*kept, self._write(table, df)]

    def has_batch(self, stream: str, batch: int) -> bool:
        """Whether a commit holds what this batch of a stream has changed."""
        return self._done.get(_STREAM + stream, -1) >= batch

    def commit(self, stream: str | None = None, batch: int = 0) -> None:
        """Make everything written since the last commit visible at once.  A
        stream's batch is noted in the same step, so that it counts once however
        often it is run."""
        if not self.changed:
            return
        if stream is not None:
            self._done[_STREAM + stream] = batch
        self._version += 1
        rows = [(table, folder) for table, folders in self._folders.items() for folder in folders]
        rows += [(stream, str(last)) for stream, last in self._done.items()]
        state = self.spark.createDataFrame(rows, "table string, folder string").coalesce(1)
        state.write.parquet(f"{self.root}/states/v={self._version:06d}-{uuid.uuid4().hex}")
        self.changed = False
