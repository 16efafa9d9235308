"""Column expressions used across the package; all run inside the JVM."""

from squall.functions.masking import is_missing, masked, present
from squall.functions.text import decimal_or_null, integer_or_null, number_or_null, split_fields, trim_line
from squall.functions.timeparts import (
    day_of,
    hour_text,
    minutes_between,
    reading_ts,
    storm_begin_hour,
)

__all__ = [
    "day_of",
    "decimal_or_null",
    "hour_text",
    "integer_or_null",
    "is_missing",
    "masked",
    "minutes_between",
    "number_or_null",
    "present",
    "reading_ts",
    "split_fields",
    "storm_begin_hour",
    "trim_line",
]
