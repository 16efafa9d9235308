"""Missing-value rules for station measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.schemas import SENTINELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, sentinels=SENTINELS) -> Column:
    """True when a measure holds no value: null, NaN or one of the sentinel codes.

    The rule is by value, not by column, so a genuine 99-degree bearing is
    missing too; 9999 and 99.5 are kept.
    """
    c = _col(c)
    return c.isNull() | F.isnan(c) | c.isin(*sentinels)


def present(c: str | Column, sentinels=SENTINELS) -> Column:
    """Negation of :func:`is_missing` that is never null."""
    return ~is_missing(c, sentinels)


def masked(c: str | Column, sentinels=SENTINELS) -> Column:
    """The measure with missing codes turned into SQL NULL."""
    c = _col(c)
    return F.when(present(c, sentinels), c)
