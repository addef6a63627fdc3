"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shard_date(shard: Column | str) -> Column:
    """The calendar date of a ``yyyyMMdd`` shard string."""
    return F.to_date(_c(shard), "yyyyMMdd")


def shard_month(shard: Column | str) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` shard string, without parsing it."""
    return F.substring(_c(shard), 1, 6)


def monday_week_label(day: Column | str) -> Column:
    """Four-digit year followed by the Monday-first week number ``00``-``53``.

    Days before the year's first Monday are in week ``00`` (the C ``%W``
    convention), which is not the ISO week: 2017-01-01 is ``201700`` and
    2017-01-02 is ``201701``. ``weekday`` counts Monday as 0.
    """
    d = _c(day)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.concat(F.date_format(d, "yyyy"), F.lpad(week.cast("string"), 2, "0"))


def period_label(grain: str, day: Column | str) -> Column:
    """The ``WEEK`` (201701), ``MONTH`` (201701) or ``QUARTER`` (2017Q1) a date lies in."""
    d = _c(day)
    return {"WEEK": monday_week_label(d), "MONTH": F.date_format(d, "yyyyMM"),
            "QUARTER": F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string"))}[grain]


def period_before(grain: str, day: Column | str) -> Column:
    """The label of the period that ends the day before the date's own period starts.

    Weeks start on Monday and at New Year.
    """
    d = _c(day)
    start = F.trunc(d, grain)
    if grain == "WEEK":
        start = F.greatest(start, F.trunc(d, "YEAR"))
    return period_label(grain, F.date_sub(start, 1))


def midnight(ts: Column | str) -> Column:
    """Midnight starting the day of a wall-clock timestamp, as ``timestamp_ntz``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def plus_minutes(ts: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)
