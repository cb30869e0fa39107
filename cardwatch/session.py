"""Session helpers: the shared scratch location and a default session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; all
    intermediate tables go there, never to a machine-local folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Rows for each part of a shuffle, and the sizes above which parts are not merged and
#: are split when joined.
ROWS_IN_PART, MERGED_SIZE, SPLIT_SIZE = 200_000, "8m", "32m"


def fit_session(spark: SparkSession, rows: int) -> None:
    """Let the session deal ``rows`` rows out in parts that a task sorts and groups
    in a few hundred MB, however many there are.  More shuffle partitions than that
    stay, as do smaller sizes."""
    if rows // ROWS_IN_PART > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", rows // ROWS_IN_PART)
    sizes = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": MERGED_SIZE, "spark.sql.files.maxPartitionBytes": MERGED_SIZE,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SPLIT_SIZE,
    }
    for name, size in sizes.items():
        spark.conf.set(name, min(spark.conf.get(name, size), size, key=_bytes))


def _bytes(size: str) -> int:
    """The bytes that a size such as ``8m`` or ``64MB`` stands for."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def committed_folders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of the folders in ``base`` that start with ``prefix`` and that a
    Spark job finished writing, on any storage that Spark can read."""
    return folders(spark, base, prefix, holding="_SUCCESS")


def folders(spark: SparkSession, base: str, prefix: str, holding: str = ".") -> list[str]:
    """Names of the folders in ``base`` that start with ``prefix`` and have a file
    called ``holding``."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path)]
    return sorted(p.getName() for p in found if p.getName().startswith(prefix) and files.exists(jvm.org.apache.hadoop.fs.Path(p, holding)))


def default_session(app: str = "cardwatch", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution,
    UTC session time and no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
