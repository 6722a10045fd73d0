"""Report filters: the date range and the two caps, and the row filters they drive.

A filter set has a pickup date range and two caps. When either date is unset the
range becomes the table's whole pickup-date span, which keeps exactly the rows
with a pickup, so no pass over the table is needed to find the span.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import pickup_date, timestamp_ntz_literal
from tripflow.schema import PARTITION_COLUMN

DEFAULT_MAX_DISTANCE = 30
DEFAULT_MAX_FARE = 150


@dataclasses.dataclass(frozen=True)
class Filters:
    """One report filter set.

    ``start_date``/``end_date`` are inclusive calendar dates of the pickup; when
    either is None the range is the table's whole span. ``max_distance`` caps the
    distance panels, ``max_fare`` the fare-versus-distance panel; both caps are
    inclusive and affect no other panel.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    max_distance: float = DEFAULT_MAX_DISTANCE
    max_fare: float = DEFAULT_MAX_FARE

    def __post_init__(self) -> None:
        for name in ("start_date", "end_date"):
            value = getattr(self, name)
            if value is not None and (
                not isinstance(value, dt.date) or isinstance(value, dt.datetime)
            ):
                raise TypeError(f"{name} must be a datetime.date, got {value!r}")
        for name in ("max_distance", "max_fare"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                raise TypeError(f"{name} must be a number, got {value!r}")

    @property
    def full_span(self) -> bool:
        """True when the range falls back to the table's whole pickup-date span."""
        return self.start_date is None or self.end_date is None


def date_range_condition(
    f: Filters, ts: str = "pickup_datetime", partition: str | None = None
) -> Column:
    """Predicate of the inclusive pickup-date range.

    Written as a half-open wall-clock range, so it is pushed to the Parquet scan
    and prunes row groups; ``partition`` names a month partition column to prune
    directories as well. A reversed range keeps nothing; NULL pickups never pass.
    """
    c = F.col(ts)
    if f.full_span:
        return c.isNotNull()
    lo = timestamp_ntz_literal(f.start_date)
    hi = timestamp_ntz_literal(f.end_date + dt.timedelta(days=1))
    cond = (c >= lo) & (c < hi)
    if partition is not None:
        first = F.lit(f.start_date.replace(day=1))
        last = F.lit(f.end_date.replace(day=1))
        cond = cond & F.col(partition).between(first, last)
    return cond


def in_date_range(trips: DataFrame, f: Filters) -> DataFrame:
    """Stored trips whose pickup date lies in the filter's inclusive range."""
    partition = PARTITION_COLUMN if PARTITION_COLUMN in trips.columns else None
    return trips.where(date_range_condition(f, partition=partition))


def require(trips: DataFrame, *cols: str) -> DataFrame:
    """Rows with a value in every named column. NaN is a value and is kept."""
    cols = cols or ("passenger_count", "trip_distance", "fare_amount")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return trips.where(cond)


def distance_condition(max_distance: Column | float) -> Column:
    """0 <= trip_distance <= cap; NULL and NaN fail."""
    d = F.col("trip_distance")
    cap = max_distance if isinstance(max_distance, Column) else F.lit(float(max_distance))
    return d.isNotNull() & ~F.isnan(d) & (d >= 0) & (d <= cap)


def plausible_condition(max_distance: Column | float, max_fare: Column | float) -> Column:
    """0 < trip_distance <= distance cap and 0 < fare_amount <= fare cap."""
    d, fa = F.col("trip_distance"), F.col("fare_amount")
    dcap = max_distance if isinstance(max_distance, Column) else F.lit(float(max_distance))
    fcap = max_fare if isinstance(max_fare, Column) else F.lit(float(max_fare))
    return (
        d.isNotNull() & fa.isNotNull() & ~F.isnan(d) & ~F.isnan(fa)
        & (d > 0) & (d <= dcap) & (fa > 0) & (fa <= fcap)
    )


def distance_values(trips: DataFrame, f: Filters) -> DataFrame:
    """Every in-range trip distance between zero and the distance cap, repeats kept."""
    return in_date_range(trips, f).where(distance_condition(f.max_distance)).select(
        "trip_distance"
    )


def plausible_fares(trips: DataFrame, f: Filters) -> DataFrame:
    """In-range trips with positive distance and fare under both caps."""
    return in_date_range(trips, f).where(
        plausible_condition(f.max_distance, f.max_fare)
    ).select("id", "trip_distance", "fare_amount")


def date_bounds(trips: DataFrame) -> DataFrame:
    """Earliest and latest pickup date; NULLs for a table without pickups.

    Of a table in monthly folders, only the first and the last month are read.
    """
    day = pickup_date("pickup_datetime")
    if PARTITION_COLUMN in trips.columns:
        ends = [trips.agg(end(PARTITION_COLUMN)).scalar() for end in (F.min, F.max)]
        trips = trips.where(F.col(PARTITION_COLUMN).isin(*ends))
    return trips.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"))


def resolve_filters(trips: DataFrame, f: Filters) -> Filters:
    """The filter set with unset dates filled from the table's date bounds.

    This runs one aggregate (min and max of the pickup date) and fetches its single
    row; the report itself does not need it, since ``date_range_condition`` handles
    the whole span directly.
    """
    if not f.full_span:
        return f
    row = date_bounds(trips).first()
    return dataclasses.replace(f, start_date=row["min_date"], end_date=row["max_date"])
