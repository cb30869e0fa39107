"""Reference SQL of the named jobs, for DuckDB over views named after the
raw tables.  Each job's SQL lives in ``sql/<job>.sql``: a final ``SELECT``,
optionally preceded by extra CTEs.  All of them see the reference warehouse
CTEs of ``sql/warehouse.sql``.  The statements are written independently of the
Spark plans: recursive walks instead of folds, pair joins instead of
windows, so agreement between the two is a real check."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = {"warehouse"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str | None:
    """The full DuckDB statement for job ``name``, or None when it has none."""
    if not (SQL_DIR / f"{name}.sql").exists() or name in _SHARED:
        return None
    text = _read(name)
    head, query = ("", text)
    if "-- query" in text:
        head, query = text.split("-- query", 1)
    ctes = [_read("warehouse")]
    if head.strip():
        ctes.append(head.strip().rstrip(","))
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + query.strip()
