"""Delimited feed files with a header line, bound to columns by header name.

Spark's CSV reader takes one header for all files and binds the rest by
position, so a file with reordered columns would silently swap values.  Here
every line is split into its fields, however many, each file's header line is found
by its content (at least half of the expected column names), and every data
line is bound by the position of each name in its own file's header.  Missing
columns are null, others are ignored, and a file without such a header stops
the job rather than losing its lines.  One scan, no
driver-side loop over files; the per-file header table has one row per file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal",
)


def relative_path(file_uri: Column, root: str) -> Column:
    """The path of a scanned file relative to ``root``, decoded from the
    URI Spark reports."""
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    marker = root.rstrip("/") + "/"
    return F.substring_index(decoded, marker, -1)


def split_fields(line: Column, sep: str) -> Column:
    """The fields of a line; quoted ones may hold separators and doubled quotes,
    and empty ones are null."""
    outside_quotes = re.escape(sep) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    fields = F.when(line.contains('"'), F.split(line, outside_quotes)).otherwise(F.split(line, re.escape(sep)))
    plain = lambda f: F.when(f.rlike(r'(?s)^".*"$') & (F.length(f) > 1), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(fields, lambda f: F.nullif(plain(f), F.lit("")))


def read_delimited(
    spark: SparkSession,
    root: str,
    pattern: str = "**/*.txt",
    columns: Sequence[str] = TRANSACTION_COLUMNS,
    sep: str = ";",
) -> DataFrame:
    """Read every file under ``root`` matching ``pattern`` (a glob on the
    file name, searched recursively).  Values stay text exactly as written;
    empty fields are null.  Adds ``source_file``, the path relative to ``root``."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern.split("/")[-1]).text(root).where("value != ''")
    tagged = lines.select(split_fields(F.col("value"), sep).alias("_fields"), relative_path(F.col("_metadata.file_path"), root).alias("source_file"))
    known = F.array(*[F.lit(c) for c in columns])
    tagged = tagged.withColumn("_is_header", 2 * F.size(F.array_intersect("_fields", known)) >= len(columns))
    headers = tagged.where("_is_header").select("source_file", F.col("_fields").alias("_header")).dropDuplicates(["source_file"])
    lines = tagged.where(~F.col("_is_header")).join(headers, "source_file", "left")
    header = F.coalesce("_header", F.raise_error(F.concat(F.lit("no header with known column names in "), "source_file")).cast("array<string>"))
    bound = [F.get("_fields", F.array_position(header, c).cast("int") - 1).alias(c) for c in columns]
    return lines.select(*bound, "source_file")
