"""Report panels over the stored trips: headline figures, grouped counts, the
fare-versus-distance points and the raw-row preview.

Each panel is one lazy DataFrame over the date-filtered trips. The grouped panels
are a single hash aggregate with map-side partial aggregation, so a hot date or
hour never gathers its rows in one task; only the small grouped result is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start, pickup_date, pickup_hour, round_cents
from tripflow.operators.clean import nan_sql
from tripflow.operators.filters import (
    Filters,
    in_date_range,
    plausible_fares,
    resolve_filters,
)
from tripflow.schema import PARTITION_COLUMN, STORED_COLUMNS

SCATTER_LIMIT = 5000
SAMPLE_LIMIT = 20


def kpi_columns() -> list[Column]:
    """Headline-figure aggregates: trips, average fare and distance, revenue."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        round_cents(F.avg("fare_amount")).alias("avg_fare"),
        round_cents(F.avg("trip_distance")).alias("avg_distance"),
        round_cents(F.sum("total_amount")).alias("total_revenue"),
    ]


def kpi_summary(trips: DataFrame, f: Filters) -> DataFrame:
    """One row of headline figures over the date range; caps play no part."""
    return in_date_range(trips, f).agg(*kpi_columns())


def has_data(trips: DataFrame, f: Filters) -> DataFrame:
    """One row: whether the date range holds any trip.

    Each scan task stops at its first row in range (a per-task limit of one), so
    this never counts the whole range.
    """
    return (
        in_date_range(trips, f)
        .select(F.lit(1).alias("one"))
        .limit(1)
        .agg((F.count(F.lit(1)) > 0).alias("has_data"))
    )


def trips_by_hour(trips: DataFrame, f: Filters) -> DataFrame:
    """Trips per hour of day, pooled over the dates in range, ascending."""
    return (
        in_date_range(trips, f)
        .groupBy(pickup_hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_hour")
    )


def daily_trend(trips: DataFrame, f: Filters) -> DataFrame:
    """Trips per pickup date in range, ascending; dates without trips have no row."""
    return (
        in_date_range(trips, f)
        .groupBy(pickup_date("pickup_datetime").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("trip_date")
    )


def passenger_distribution(trips: DataFrame, f: Filters) -> DataFrame:
    """Trips per non-NULL passenger count in range (zero included), ascending."""
    return (
        in_date_range(trips, f)
        .where(F.col("passenger_count").isNotNull())
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("passenger_count")
    )


def hour_by_date_counts(trips: DataFrame, f: Filters) -> DataFrame:
    """Trips per pickup date and hour of day in range."""
    return (
        in_date_range(trips, f)
        .groupBy(
            pickup_date("pickup_datetime").alias("trip_date"),
            pickup_hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("trip_date", "pickup_hour")
    )


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures for each pickup date of the table."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date("pickup_datetime").alias("trip_date"))
        .agg(*kpi_columns())
        .orderBy("trip_date")
    )


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures for each pickup month of the table."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(month_start("pickup_datetime").alias("month_start"))
        .agg(*kpi_columns())
        .orderBy("month_start")
    )


def fare_vs_distance(trips: DataFrame, f: Filters, n: int = SCATTER_LIMIT) -> DataFrame:
    """At most ``n`` distance and fare pairs from distinct plausible trips.

    Any qualifying rows are a valid answer, so this is a plain limit: Spark stops
    scanning once enough rows are found instead of ranking every qualifying trip.
    """
    return plausible_fares(trips, f).limit(n).select("trip_distance", "fare_amount")


def raw_sample(trips: DataFrame, f: Filters, n: int = SAMPLE_LIMIT) -> DataFrame:
    """At most ``n`` whole stored rows from the date range, as a preview."""
    return in_date_range(trips, f).select(*STORED_COLUMNS).limit(n)


def ordered_counts(counts: DataFrame, key: str) -> DataFrame:
    """A grouped result sorted by its key, ascending, NULLs last."""
    return counts.orderBy(F.asc_nulls_last(key))


# Headline figures as SQL text with named parameter markers. Values are bound by
# Spark as typed literals, never pasted into the text.
KPI_PARAMETER_SQL = """
SELECT count(1) AS total_trips,
       avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance,
       sum(total_amount) AS total_revenue
FROM {trips}
WHERE pickup_datetime >= CAST(:start_date AS TIMESTAMP_NTZ)
  AND pickup_datetime < CAST(date_add(:end_date, 1) AS TIMESTAMP_NTZ)
"""

# Added when the table is partitioned by pickup month, so whole months are skipped.
KPI_PARAMETER_MONTHS_SQL = """
  AND pickup_month BETWEEN trunc(:start_date, 'MM') AND trunc(:end_date, 'MM')
"""


def bound_parameter_query(spark: SparkSession, trips: DataFrame, f: Filters) -> DataFrame:
    """The headline-figures query run as SQL text with its filters bound by name.

    Dates must be ``datetime.date`` values and caps numbers (checked by
    ``Filters``); text such as an injection attempt is rejected before Spark sees it,
    and bound values are typed literals that can never change the query. Unset dates
    resolve to the table's date bounds first. The caps are bound too, though the
    headline figures do not use them.
    """
    resolved = resolve_filters(trips, f)
    if resolved.full_span:
        # The table has no pickups, so no date can be bound.
        return kpi_summary(trips, f)
    text = KPI_PARAMETER_SQL
    if PARTITION_COLUMN in trips.columns:
        text = text.rstrip() + KPI_PARAMETER_MONTHS_SQL
    raw = spark.sql(
        text,
        args={
            "start_date": resolved.start_date,
            "end_date": resolved.end_date,
            "max_distance": float(resolved.max_distance),
            "max_fare": float(resolved.max_fare),
        },
        trips=trips,
    )
    return raw.select(
        "total_trips",
        round_cents(F.col("avg_fare")).alias("avg_fare"),
        round_cents(F.col("avg_distance")).alias("avg_distance"),
        round_cents(F.col("total_revenue")).alias("total_revenue"),
    )


# Reference SQL (DuckDB) for the panels with default filters: the whole pickup-date
# span, distance cap 30, fare cap 150. Tests compare the Spark panels with it.
CENTS_SQL = "coalesce(round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2)::DOUBLE, 0.0)"

KPI_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_trips,
       {CENTS_SQL.format(x="avg(fare_amount)")} AS avg_fare,
       {CENTS_SQL.format(x="avg(trip_distance)")} AS avg_distance,
       {CENTS_SQL.format(x="sum(total_amount)")} AS total_revenue
FROM taxi_trips WHERE pickup_datetime IS NOT NULL
"""

HAS_DATA_SQL = "SELECT count(*) > 0 AS has_data FROM taxi_trips WHERE pickup_datetime IS NOT NULL"

TRIPS_BY_HOUR_SQL = """
SELECT hour(pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS trip_count
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAILY_TREND_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*)::BIGINT AS trip_count
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PASSENGER_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*)::BIGINT AS trip_count
FROM taxi_trips WHERE pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

HOUR_BY_DATE_COUNTS_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS trip_date, hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*)::BIGINT AS trip_count
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_KPIS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*)::BIGINT AS total_trips,
       {CENTS_SQL.format(x="avg(fare_amount)")} AS avg_fare,
       {CENTS_SQL.format(x="avg(trip_distance)")} AS avg_distance,
       {CENTS_SQL.format(x="sum(total_amount)")} AS total_revenue
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_KPIS_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start,
       count(*)::BIGINT AS total_trips,
       {CENTS_SQL.format(x="avg(fare_amount)")} AS avg_fare,
       {CENTS_SQL.format(x="avg(trip_distance)")} AS avg_distance,
       {CENTS_SQL.format(x="sum(total_amount)")} AS total_revenue
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DATE_BOUNDS_SQL = """
SELECT min(CAST(pickup_datetime AS DATE)) AS min_date, max(CAST(pickup_datetime AS DATE)) AS max_date
FROM taxi_trips
"""

DISTANCE_VALUES_SQL = f"""
SELECT trip_distance FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL AND NOT {nan_sql('trip_distance')}
  AND trip_distance >= 0 AND trip_distance <= 30
"""

PLAUSIBLE_FARE_DISTANCE_SQL = f"""
SELECT id, trip_distance, fare_amount FROM taxi_trips
WHERE pickup_datetime IS NOT NULL
  AND trip_distance > 0 AND trip_distance <= 30 AND NOT {nan_sql('trip_distance')}
  AND fare_amount > 0 AND fare_amount <= 150 AND NOT {nan_sql('fare_amount')}
"""

FILTER_NOT_NULL_SQL = """
SELECT * FROM taxi_trips
WHERE passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
"""

SCAN_STORED_TRIPS_SQL = "SELECT * FROM taxi_trips"

FILTER_DATE_RANGE_SQL = "SELECT * FROM taxi_trips WHERE pickup_datetime IS NOT NULL"

LOADED_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows_loaded FROM taxi_trips"
