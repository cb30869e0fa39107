"""Streams over landed files, with small invented listings and lines."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardwatch.plans.daily import run_daily
from cardwatch.plans.store import WarehouseStore
from cardwatch.plans.warehouse import RawInputs
from cardwatch.streaming.daily import run_on_arrival

NIGHT = dt.datetime(2026, 3, 20, 1)


def _land(rows, schema, spark, folder, name, age_days):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")
    then = (dt.datetime.now() - dt.timedelta(days=age_days)).timestamp()
    os.utime(f"{folder}/{name}.parquet", (then, then))


def test_each_arrival_is_loaded_and_reported_once_whatever_breaks(spark, sf0001, tmp_path, monkeypatch):
    raw = RawInputs.from_folder(spark, sf0001)
    first_days = F.col("path").rlike(r"landing/[a-z_]+0[3-6]032026\.(txt|xlsx)$")
    landed = raw.landed.where(first_days).select("path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
    now = dt.datetime(2026, 4, 1)
    expected = Counter(run_daily(spark, replace(raw, landed=landed), str(tmp_path / "at_once"), now).collect())

    arrivals, root, checkpoint = (str(tmp_path / d) for d in ("arrivals", "warehouse", "checkpoint"))
    for night in (4, 5, 6, 7):
        landed.where(F.dayofmonth("modified_at") == night).coalesce(1).write.parquet(f"{arrivals}/{night}")
    commit, commits = WarehouseStore.commit, []

    def breaking(store, *batch):
        commits.append(batch)
        if len(commits) == 2:
            raise OSError("storage is gone")
        commit(store, *batch)
        if len(commits) == 4:
            raise OSError("lost after the commit")

    monkeypatch.setattr(WarehouseStore, "commit", breaking)
    for _ in range(2):
        with pytest.raises(Exception, match="storage is gone|lost after"):
            run_on_arrival(spark, raw, arrivals, root, checkpoint, now)
    run_on_arrival(spark, raw, arrivals, root, checkpoint, now)
    assert [number for _, number in commits] == [0, 1, 1, 2, 3]
    report = WarehouseStore(spark, root).read("report")
    assert Counter(report.collect()) == expected and expected
