"""Scalar column expressions: dates and hours of wall-clock timestamps, missing-value
tests and the cent rounding of the headline figures.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def pickup_date(ts: Column | str = "pickup_datetime") -> Column:
    """Calendar date of a wall-clock (timestamp_ntz) value; no time-zone shift."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def pickup_hour(ts: Column | str = "pickup_datetime") -> Column:
    """Hour of day 0..23 of a wall-clock value, as int."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def month_start(ts: Column | str = "pickup_datetime") -> Column:
    """First day of the calendar month of a wall-clock value, as date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def timestamp_ntz_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a timestamp_ntz literal.

    A Python datetime literal would be a zoned timestamp and compare through the
    session time zone; a cast from text keeps wall-clock semantics.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True when a value is NULL or, for floating columns, NaN. Infinity is a value."""
    col = F.col(c) if isinstance(c, str) else c
    if floating:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def round_cents(x: Column | str) -> Column:
    """Round a double to cents the way the report's figures are rounded.

    The double is first reduced to 15 significant digits, then rounded to two
    places with halves away from zero, so 1.0049999999999997 gives 1.01 and
    -0.125 gives -0.13. A missing figure (no input rows) becomes 0.0. NaN and
    infinity pass through; magnitudes of 1e20 or more are only reduced to 15
    significant digits, which already leaves nothing below a cent.
    """
    c = F.col(x) if isinstance(x, str) else x
    digits15 = F.format_string("%.14e", c)
    cents = F.round(digits15.cast("decimal(38,18)"), 2).cast("double")
    return (
        F.when(c.isNull(), F.lit(0.0))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c)
        .when(F.abs(c) >= F.lit(1e20), digits15.cast("double"))
        .otherwise(cents)
    )
