"""Reading and storm times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_ts(yr="yr", mo="mo", dy="dy", hr="hr", mi="mi") -> Column:
    """Reading time from five parts, or null when they form no valid date-time.

    Month 1-12, a day that exists in that month (leap years included), hour
    0-23 and minute 0-59; anything else, or a null part, gives null.
    """
    return F.try_make_timestamp_ntz(_col(yr), _col(mo), _col(dy), _col(hr), _col(mi), F.lit(0))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def hour_text(hhmm: str | Column) -> Column:
    """An HHMM integer floored to the hour and written as 'HH00'."""
    t = _col(hhmm)
    return F.concat(F.lpad(F.floor(t / 100).cast("string"), 2, "0"), F.lit("00"))


# month/day/year with or without zero padding
_DATE_PATTERN = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$"


def storm_begin_hour(begin_date: str | Column = "begin_date", begin_time: str | Column = "begin_time") -> Column:
    """The clock hour a storm report begins in.

    ``begin_date`` is month/day/year, padded or not; ``begin_time`` is HHMM
    without leading zeros (5 = 00:05, 130 = 01:30). Minutes are dropped. The
    result is null for an invalid date, a null or negative time, an hour above
    23 or minutes above 59.
    """
    d = _col(begin_date)
    t = _col(begin_time)
    month = F.regexp_extract(d, _DATE_PATTERN, 1)
    day = F.regexp_extract(d, _DATE_PATTERN, 2)
    year = F.regexp_extract(d, _DATE_PATTERN, 3)
    hour = F.floor(t / 100).cast("int")
    usable = t.isNotNull() & (t >= 0) & (hour <= 23) & (t % 100 <= 59) & d.rlike(_DATE_PATTERN)
    ts = F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"), hour, F.lit(0), F.lit(0)
    )
    return F.when(usable, ts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (floor)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def days_between_floor(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (floor)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The clock hour a reading lies in, the same in every session time zone."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.second(ts).cast("decimal(18,6)"))


def storm_minute(date: str | Column, time: str | Column) -> Column:
    """The minute a storm report names, by the rules of :func:`storm_begin_hour`."""
    return storm_begin_hour(date, time) + F.make_dt_interval(mins=(_col(time) % 100).cast("int"))


def day_start(ts: Column) -> Column:
    """Midnight of the day a time lies in."""
    return F.to_date(ts).cast("timestamp_ntz")
