"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from cardwatch.functions.text import (
    amount_castable,
    clean_amount,
    full_name,
    to_amount,
    trim_key,
)
from cardwatch.functions.time import (
    date_from_groups,
    from_micros,
    midnight,
    parse_feed_timestamp,
    seconds_between,
    to_micros,
)

__all__ = [
    "amount_castable",
    "clean_amount",
    "date_from_groups",
    "from_micros",
    "full_name",
    "midnight",
    "parse_feed_timestamp",
    "seconds_between",
    "to_amount",
    "to_micros",
    "trim_key",
]
