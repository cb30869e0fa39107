"""Date and time expressions.  Everything is time-zone free
(``timestamp_ntz``), as the feeds carry local wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

FEED_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a ``timestamp_ntz``; anything that
    does not name a real calendar date and time (``2026-02-30``, ``24:00:00``,
    other layouts) gives null.  The text is checked against the exact layout,
    then cast without any time zone."""
    c = _col(c)
    return F.when(c.rlike(FEED_TIMESTAMP), c.try_cast("timestamp_ntz"))


def date_from_groups(day: Column, month: Column, year: Column) -> Column:
    """A date from day, month and year text, null when they name no calendar
    date (``31.02``)."""
    return F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def midnight(d: ColumnOrName) -> Column:
    """A date as the timestamp of its first instant: a validity date counts
    from its midnight when compared with a transaction time."""
    return _col(d).cast("timestamp_ntz")


def to_micros(ts: ColumnOrName) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` (as if in UTC), for
    range frames and exact distances."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def from_micros(us: ColumnOrName) -> Column:
    """The ``timestamp_ntz`` that ``to_micros`` turns into ``us``."""
    seconds = (_col(us).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    none = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds)


def seconds_between(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Absolute distance in seconds, fractions kept."""
    return F.abs(F.timestamp_diff("MICROSECOND", _col(a), _col(b))) / F.lit(1_000_000.0)
