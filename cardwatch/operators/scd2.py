"""Type-2 slowly changing dimensions.

A dimension row is a version of a natural key with ``effective_from``,
``effective_to`` (half-open, ``3000-01-01`` while live) and ``deleted_flg``
(true once superseded).  Applying a snapshot:

* a key with no live version opens one from its version date, or from
  ``1900-01-01`` when that date is missing;
* a key whose live version differs in a compared column closes that version
  at the version date and opens a new one there.  By default a null on either
  side is no difference; ``null_safe=True`` treats null against a value as a
  change;
* a differing row without a version date, or dated before the live version
  starts, changes nothing and is logged as ``changed_skipped``;
* keys that are unchanged or absent keep their live version.

``apply_snapshots`` applies any number of ordered snapshots in one pass: the
live version and the snapshot rows of each key meet in one shuffle by key and
are folded, oldest first, with Spark's ``aggregate`` higher-order function.
The per-key list holds one entry per snapshot, so its size is bounded by the
number of snapshots applied, never by the data volume.  Closed versions are
passed through untouched.  With one snapshot this is the classic daily merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schemas import MAX_DATE, MIN_DATE, DimensionSpec

SCD2_COLUMNS = ["effective_from", "effective_to", "deleted_flg"]


@dataclass
class Scd2Result:
    """The new dimension and the per-row change log of the applied snapshots.

    ``log`` has one row per snapshot row: ``key``, ``snapshot_order``,
    ``version_date`` and ``kind`` (``new``, ``changed``, ``changed_skipped`` or
    ``unchanged``)."""

    dimension: DataFrame
    log: DataFrame


def empty_dimension(spark, spec: DimensionSpec, types: dict[str, T.DataType]) -> DataFrame:
    fields = [T.StructField(c, types[c], True) for c in spec.columns]
    fields += [
        T.StructField("effective_from", T.DateType(), True),
        T.StructField("effective_to", T.DateType(), True),
        T.StructField("deleted_flg", T.BooleanType(), True),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def _differs(cur: Column, new: Column, cols: list[str], null_safe: bool) -> Column:
    terms = []
    for c in cols:
        if null_safe:
            terms.append(~cur[c].eqNullSafe(new[c]))
        else:
            terms.append(F.coalesce(cur[c] != new[c], F.lit(False)))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def apply_snapshots(
    existing: DataFrame,
    snapshots: DataFrame,
    spec: DimensionSpec,
    null_safe: bool = False,
) -> Scd2Result:
    """Apply ordered snapshots to a dimension.

    ``existing`` has the dimension columns of ``spec`` plus the three SCD2
    columns.  ``snapshots`` has the dimension columns, ``version_date``
    (date) and ``snapshot_order``; at most one row per key and order (see
    ``unique_snapshot_rows``).
    """
    key = spec.key
    cols = spec.columns
    compared = spec.compared
    types = {f.name: f.dataType for f in existing.schema.fields}
    value_fields = [T.StructField(c, types[c], True) for c in cols]
    cur_type = T.StructType(value_fields + [T.StructField("effective_from", T.DateType(), True)])
    closed_type = T.StructType(
        value_fields
        + [T.StructField("effective_from", T.DateType(), True), T.StructField("effective_to", T.DateType(), True)]
    )
    log_type = T.StructType(
        [
            T.StructField("snapshot_order", T.IntegerType(), True),
            T.StructField("version_date", T.DateType(), True),
            T.StructField("kind", T.StringType(), True),
        ]
    )
    state_type = T.StructType(
        [
            T.StructField("cur", cur_type, True),
            T.StructField("closed", T.ArrayType(closed_type, True), True),
            T.StructField("log", T.ArrayType(log_type, True), True),
        ]
    )

    closed = existing.where(F.col("deleted_flg"))
    live = existing.where(~F.col("deleted_flg")).select(
        key, F.struct(*[F.col(c) for c in cols], F.col("effective_from")).cast(cur_type).alias("live"),
        F.lit(None).cast(
            T.StructType([T.StructField("snapshot_order", T.IntegerType(), True),
                          T.StructField("version_date", T.DateType(), True)] + value_fields)
        ).alias("ev"),
    )
    events = snapshots.select(
        key,
        F.lit(None).cast(cur_type).alias("live"),
        F.struct(
            F.col("snapshot_order").cast("int").alias("snapshot_order"),
            F.col("version_date").cast("date").alias("version_date"),
            *[F.col(c) for c in cols],
        ).alias("ev"),
    )
    grouped = live.unionByName(events).groupBy(key).agg(
        F.first("live", ignorenulls=True).alias("live"),
        F.sort_array(F.collect_list("ev")).alias("evs"),
    )

    empty_closed = F.array().cast(T.ArrayType(closed_type, True))
    empty_log = F.array().cast(T.ArrayType(log_type, True))
    init = F.struct(F.col("live").alias("cur"), empty_closed.alias("closed"), empty_log.alias("log")).cast(state_type)

    def step(acc: Column, ev: Column) -> Column:
        cur = acc["cur"]
        is_new = cur.isNull()
        diff = _differs(cur, ev, compared, null_safe)
        dated = ev["version_date"].isNotNull() & (ev["version_date"] >= cur["effective_from"])
        apply = ~is_new & diff & F.coalesce(dated, F.lit(False))
        opened = F.struct(*[ev[c].alias(c) for c in cols], F.coalesce(ev["version_date"], F.lit(MIN_DATE)).alias("effective_from"))
        new_cur = F.when(is_new | apply, opened).otherwise(cur)
        closing = F.struct(*[cur[c].alias(c) for c in cols], cur["effective_from"].alias("effective_from"),
                           ev["version_date"].alias("effective_to"))
        new_closed = F.when(apply, F.array_append(acc["closed"], closing)).otherwise(acc["closed"])
        kind = (
            F.when(is_new, F.lit("new"))
            .when(apply, F.lit("changed"))
            .when(diff, F.lit("changed_skipped"))
            .otherwise(F.lit("unchanged"))
        )
        entry = F.struct(ev["snapshot_order"].alias("snapshot_order"), ev["version_date"].alias("version_date"), kind.alias("kind"))
        return F.struct(
            new_cur.cast(cur_type).alias("cur"),
            new_closed.alias("closed"),
            F.array_append(acc["log"], entry).alias("log"),
        )

    folded = grouped.select(key, F.aggregate("evs", init, step).alias("s"))

    versions = folded.select(
        F.explode(
            F.array_append(
                F.transform(
                    F.col("s.closed"),
                    lambda v: F.struct(*[v[c].alias(c) for c in cols], v["effective_from"].alias("effective_from"),
                                       v["effective_to"].alias("effective_to"), F.lit(True).alias("deleted_flg")),
                ),
                F.struct(*[F.col("s.cur")[c].alias(c) for c in cols], F.col("s.cur.effective_from").alias("effective_from"),
                         F.lit(MAX_DATE).alias("effective_to"), F.lit(False).alias("deleted_flg")),
            )
        ).alias("v")
    ).select("v.*")
    dimension = closed.select(*cols, *SCD2_COLUMNS).unionByName(versions)
    log = folded.select(key, F.explode("s.log").alias("e")).select(
        key, "e.snapshot_order", "e.version_date", "e.kind"
    )
    return Scd2Result(dimension, log)


def unique_snapshot_rows(staged: DataFrame, spec: DimensionSpec, order_col: str = "snapshot_order"):
    """Split staged rows into loadable rows and rejects.

    Rows with a null key are rejected (``null_key``); exact repeats count once;
    a key staged with differing values in one snapshot is rejected with all its
    rows (``conflicting_key``).  Returns ``(rows, rejects)``; rejects carry
    ``order_col``, the key and a ``problem``."""
    key = spec.key
    cols = spec.columns
    distinct = staged.select(order_col, "version_date", *cols).distinct()
    counted = distinct.withColumn(
        "variants", F.count(F.lit(1)).over(Window.partitionBy(order_col, key))
    )
    rows = counted.where(F.col(key).isNotNull() & (F.col("variants") == 1)).drop("variants")
    rejects = counted.where(F.col(key).isNull() | (F.col("variants") > 1)).select(
        order_col, key,
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("conflicting_key")).alias("problem"),
    ).distinct()
    return rows, rejects
