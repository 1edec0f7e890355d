"""Calendar expressions and month ranges, all built-in Spark functions.

Times are ``TIMESTAMP_NTZ`` (shop wall-clock time), so no expression here depends on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first and Monday first.
WEEKDAYS_SUNDAY_FIRST = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
WEEKDAYS_MONDAY_FIRST = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal; constant-folded so it reaches the parquet scan."""
    return F.lit(text).cast("timestamp_ntz")


def date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def month_bounds(month: str) -> tuple[str, str]:
    """First instant of a 'yyyy-MM' month and of the month after it, as text."""
    first = _dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return f"{first.isoformat()} 00:00:00", f"{nxt.isoformat()} 00:00:00"


def month_days(month: str) -> tuple[str, str]:
    """First and last calendar day of a 'yyyy-MM' month, as 'yyyy-MM-dd' text."""
    first = _dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return first.isoformat(), (nxt - _dt.timedelta(days=1)).isoformat()


def in_month(ts: Column | str, month: str) -> Column:
    """Whole-month range predicate on a timestamp: [first day 00:00, next month 00:00).

    A range on the raw column (rather than ``date_format(ts) = month``) is pushed down to the
    parquet scan and prunes row groups by their min/max statistics.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = month_bounds(month)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' label of a timestamp or date (NULL stays NULL)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_date(c), "yyyy-MM")


def week_monday_first(d: Column) -> Column:
    """Week of the year, 0-53, weeks starting on Monday.

    Week 1 is the first week with four or more days of the year; days before it are week 0.
    Computed as floor((day_of_year + 9 - weekday) / 7) with weekday 0 for Monday.
    """
    return F.floor((F.dayofyear(d) + F.lit(9) - F.weekday(d)) / F.lit(7)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The date dimension's attributes of a date column, in table order."""
    return [
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        week_monday_first(d).alias("week"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    ]


def list_position(c: Column, values: list[str]) -> Column:
    """1-based position of a value in a fixed list, 0 when absent (for custom sort orders)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), c), F.lit(0))
