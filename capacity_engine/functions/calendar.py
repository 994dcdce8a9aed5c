"""Half-month planning periods and their labels."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def _as_date(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return d.cast("date")


def planning_period_start(d: Column | str) -> Column:
    """Start of the coming half-month for a run on day ``d``, as midnight.

    Days 1-14 plan the 15th to the month's end; later days plan the 1st to
    the 14th of the next month (December rolls into January).
    """
    day = _as_date(d)
    start = F.when(F.dayofmonth(day) <= 14, F.date_add(F.trunc(day, "MM"), 14)) \
        .otherwise(F.date_add(F.last_day(day), 1))
    return start.cast("timestamp_ntz")


def planning_period_end(d: Column | str) -> Column:
    """Midnight at the start of the last day of the coming half-month."""
    day = _as_date(d)
    end = F.when(F.dayofmonth(day) <= 14, F.last_day(day)) \
        .otherwise(F.date_add(F.last_day(day), 14))
    return end.cast("timestamp_ntz")


def period_label(start: Column | str) -> Column:
    """'Early March 2023' for the 1st, 'Late March 2023' for the 15th, else 'On 07March2023'."""
    day = _as_date(start)
    return (
        F.when(F.dayofmonth(day) == 1, F.concat(F.lit("Early "), F.date_format(day, "MMMM yyyy")))
        .when(F.dayofmonth(day) == 15, F.concat(F.lit("Late "), F.date_format(day, "MMMM yyyy")))
        .otherwise(F.concat(F.lit("On "), F.date_format(day, "ddMMMMyyyy")))
    )
