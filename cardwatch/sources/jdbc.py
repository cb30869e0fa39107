"""Bank tables over JDBC, read in parallel parts.

Bank keys are text, so numeric range partitioning does not apply; the table
is split by a list of predicates on the key instead (by default the last
character of the key, one part per digit), each read by its own task.  Every
row falls into exactly one predicate, so each row is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def key_predicates(key: str, parts: Sequence[str] = tuple("0123456789")) -> list[str]:
    """Disjoint predicates covering every key: one per final character, plus
    keys ending otherwise and null keys."""
    listed = ", ".join(f"'{p}'" for p in parts)
    preds = [f"SUBSTR({key}, LENGTH({key}), 1) = '{p}'" for p in parts]
    preds.append(f"({key} IS NULL OR SUBSTR({key}, LENGTH({key}), 1) NOT IN ({listed}))")
    return preds


def scan_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read every row and column of ``table``, split into parallel parts."""
    return spark.read.jdbc(url, table, predicates=list(predicates or key_predicates(key)), properties=properties or {})
