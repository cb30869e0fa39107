"""Text expressions: card-key trimming, report names and amount cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schemas import AMOUNT_TYPE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: ColumnOrName) -> Column:
    """Card numbers arrive with and without trailing blanks; Spark's ``trim``
    strips only U+0020 from both ends, leaving tabs and other whitespace."""
    return F.trim(_col(c))


def full_name(last: ColumnOrName, first: ColumnOrName, patronymic: ColumnOrName) -> Column:
    """``last first patronymic`` joined by single spaces.  A missing part is
    empty text but keeps its separating space, and nothing is trimmed, so
    ``Doe, Sam, NULL`` gives ``'Doe Sam '``."""
    return F.concat_ws(
        " ",
        F.coalesce(_col(last), F.lit("")),
        F.coalesce(_col(first), F.lit("")),
        F.coalesce(_col(patronymic), F.lit("")),
    )


def clean_amount(raw: ColumnOrName) -> Column:
    """The loader's amount cleaning: every ``,`` becomes ``.``, then every
    character other than an ASCII digit or ``.`` is removed.  Signs and
    currency suffixes vanish; ``2.234,56`` turns into ``2.234.56``."""
    return F.regexp_replace(F.translate(_col(raw), ",", "."), r"[^0-9.]", "")


#: Up to 16 digits before the point, leading zeros aside, and two after it.
CASTABLE = r"^0*[0-9]{1,16}(\.[0-9]{1,2})?$"


def amount_castable(raw: ColumnOrName) -> Column:
    """True when the raw amount is missing, or its cleaned text is digits with
    at most two decimals and fits a decimal(18,2) column."""
    raw = _col(raw)
    return raw.isNull() | clean_amount(raw).rlike(CASTABLE)


def to_amount(raw: ColumnOrName) -> Column:
    """The cleaned amount as decimal(18,2), null when it cannot be cast."""
    raw = _col(raw)
    return F.when(amount_castable(raw), clean_amount(raw).try_cast(AMOUNT_TYPE))
