"""A summary of the stored trips from which reports are answered without reading the trips.

It has one row per pickup date, hour and passenger count, with counts and sums only, so summaries of
different trips add up to that of all of them. Its size depends on the calendar, not on the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import pickup_date, pickup_hour, round_cents
from tripflow.operators.clean import COMPLETE_RECORD_SQL
from tripflow.operators.filters import Filters

KEYS = ["trip_date", "pickup_hour", "passenger_count"]
COUNTS = ["trip_count", "fare_count", "distance_count"]
SUMS = {"fare_sum": "fare_amount", "distance_sum": "trip_distance", "total_sum": "total_amount"}


def summarise(trips: DataFrame) -> DataFrame:
    """The summary of ``trips``; those without a pickup are left out."""
    return trips.where(F.col("pickup_datetime").isNotNull()).groupBy(
        pickup_date().alias("trip_date"), pickup_hour().alias("pickup_hour"), "passenger_count"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"), F.count("fare_amount").alias("fare_count"),
        F.count("trip_distance").alias("distance_count"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in SUMS.items()],
    )


def merge(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summary of the trips in either summary."""
    both = one.unionByName(other)
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in [*COUNTS, *SUMS]])


def report_from_summary(summary: DataFrame, f: Filters) -> dict[str, DataFrame]:
    """The panels that need no single trips, by name: ``kpis``, ``hourly``, ``daily``, ``passengers``.

    They equal those of ``tripflow.operators.report`` over the summarised trips. The caps play no part.
    """
    rows = summary if f.full_span else summary.where(F.col("trip_date").between(f.start_date, f.end_date))

    def mean(total: str, count: str) -> Column:
        return round_cents(F.try_divide(F.sum(total), F.sum(count)))

    def counts(key: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("trip_count").alias("trip_count")).orderBy(key)

    kpis = rows.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).alias("total_trips"), mean("fare_sum", "fare_count").alias("avg_fare"),
        mean("distance_sum", "distance_count").alias("avg_distance"), round_cents(F.sum("total_sum")).alias("total_revenue"),
    )
    panels = {"hourly": "pickup_hour", "daily": "trip_date", "passengers": "passenger_count"}
    return {"kpis": kpis, **{name: counts(key) for name, key in panels.items()}}


# Reference SQL (DuckDB): the summary made afresh from the stored trips and the clean new records.
REFRESH_REPORT_SUMMARY_SQL = f"""
WITH t AS (SELECT pickup_datetime, passenger_count, fare_amount, trip_distance, total_amount FROM taxi_trips
           UNION ALL
           SELECT tpep_pickup_datetime, CAST(trunc(passenger_count) AS INTEGER), fare_amount, trip_distance, total_amount
           FROM trip_records WHERE {COMPLETE_RECORD_SQL})
SELECT CAST(pickup_datetime AS DATE) AS trip_date, hour(pickup_datetime)::INTEGER AS pickup_hour, passenger_count,
       count(*)::BIGINT AS trip_count, count(fare_amount)::BIGINT AS fare_count,
       count(trip_distance)::BIGINT AS distance_count, coalesce(sum(fare_amount), 0.0) AS fare_sum,
       coalesce(sum(trip_distance), 0.0) AS distance_sum, coalesce(sum(total_amount), 0.0) AS total_sum
FROM t WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""
