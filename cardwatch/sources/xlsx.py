"""Excel workbooks (.xlsx), read in parallel, one workbook per task unit.

Spark has no Excel source.  Workbooks are listed and loaded with the
``binaryFile`` source, and ``mapInPandas`` parses each one with the standard
library (an .xlsx file is a zip of XML parts): the first sheet, shared and
inline strings, skipped cells, and date serials of the 1900 date system.  The
first row is the header; columns bind by header name.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text(node) -> str:
    """Concatenated ``<t>`` text of a string item, rich runs included."""
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("r:Relationship", PKG_REL_NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell text (numbers as written),
    empty cells as None."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            col = _column_index(ref) if ref else i
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", NS)
                value = _text(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            else:
                value = v.text
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def serial_to_date(value: str | None) -> dt.date | None:
    """A 1900-system date serial (days since 1899-12-30) as a date."""
    if value is None or value == "":
        return None
    return EXCEL_EPOCH + dt.timedelta(days=int(float(value)))


def _parser(columns: Sequence[tuple[str, str]]):
    def parse(files: pd.DataFrame) -> pd.DataFrame:
        out = []
        for path, content in zip(files["source_file"], files["content"]):
            header, *rows = sheet_rows(bytes(content)) or [[]]
            place = {str(h): i for i, h in enumerate(header) if h is not None}
            for row in rows:
                record = {"source_file": path}
                for name, kind in columns:
                    at = place.get(name, len(row))
                    value = row[at] if at < len(row) else None
                    record[name] = serial_to_date(value) if kind == "date" else value
                out.append(record)
        return pd.DataFrame(out, columns=[*(name for name, _ in columns), "source_file"])

    return parse


def read_workbooks(
    spark: SparkSession,
    root: str,
    columns: Sequence[tuple[str, str]],
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Rows of the first sheet of every workbook under ``root`` whose name
    matches ``pattern``, searched recursively.  ``columns`` lists
    ``(header name, 'string' | 'date')``; text is kept exactly, date cells
    become dates.  Adds ``source_file``, the path relative to ``root``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .select(F.substring_index("path", root.rstrip("/") + "/", -1).alias("source_file"), "content")
    )
    kinds = {"string": T.StringType(), "date": T.DateType()}
    schema = T.StructType(
        [T.StructField(n, kinds[k], True) for n, k in columns] + [T.StructField("source_file", T.StringType(), True)]
    )
    # A call gets one workbook, which keeps a task's memory to one file.
    return files.groupBy("source_file").applyInPandas(_parser(columns), schema)


TERMINAL_COLUMNS = (
    ("terminal_id", "string"), ("terminal_type", "string"), ("terminal_city", "string"), ("terminal_address", "string"),
)
BLACKLIST_COLUMNS = (("date", "date"), ("passport", "string"))
