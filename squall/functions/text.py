"""Parsing helpers for whitespace-aligned station text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A number as archives may write it: a decimal with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trim_line(c: str | Column) -> Column:
    """Strip surrounding blanks, tabs, carriage returns and line feeds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^[\s]+|[\s]+$", "")


def split_fields(trimmed: Column) -> Column:
    """Split an already trimmed line on runs of white space."""
    return F.split(trimmed, r"\s+")


def decimal_or_null(token: Column) -> Column:
    """A plain decimal token as double; anything else (MM, N/A, 7.5.1) is null."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))


def number_or_null(token: Column) -> Column:
    """A decimal or exponent-form token as double, else null."""
    return F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))


def integer_or_null(token: Column) -> Column:
    """An integer token as int, else null."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))
