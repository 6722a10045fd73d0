"""Data-quality profiles of raw deliveries and of the trips cleaning lets through.

Each profile is one grouped aggregate (map-side combined) over a single scan of
the needed columns, so a delivery file or a group of copies holding a large
share of the rows is reduced inside its tasks before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.scalar import month_start, pickup_date
from tripflow.operators.clean import clean_trips, missing_condition

_FLOATING = (T.FloatType, T.DoubleType)


def file_month(source_file: str = "source_file") -> Column:
    """First day of the month named YYYY-MM in a delivery file name; NULL if none."""
    ym = F.regexp_extract(F.col(source_file), r"(\d{4})-(\d{2})", 0)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _rows(agg_row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Unpivot a one-row aggregate into (key, value) rows, one per name."""
    entries = [F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names]
    return agg_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def delivery_summary(raw: DataFrame) -> DataFrame:
    """Per delivery file: records, distinct positions, kept and dropped records, pickup span.

    Two grouped aggregates: per (file, position), then per file. The first makes
    the distinct count a plain count, without expanding rows for it.
    """
    complete = ~missing_condition(raw)
    day = pickup_date("tpep_pickup_datetime")
    per_position = raw.groupBy("source_file", "src_row").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(complete).alias("kept"),
        F.min(day).alias("lo"),
        F.max(day).alias("hi"),
    )
    return (
        per_position.groupBy("source_file")
        .agg(
            F.sum("n").cast("bigint").alias("records"),
            F.count(F.lit(1)).alias("positions"),
            F.sum("kept").cast("bigint").alias("clean_records"),
            (F.sum("n") - F.sum("kept")).cast("bigint").alias("dropped_records"),
            F.min("lo").alias("min_pickup_date"),
            F.max("hi").alias("max_pickup_date"),
        )
        .orderBy("source_file")
    )


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Per delivery file: records, clean records, and clean pickups before or after its month."""
    complete = ~missing_condition(raw)
    pickup_month = month_start("tpep_pickup_datetime")
    own = file_month()
    return (
        raw.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            _count_if(complete).alias("clean_records"),
            _count_if(complete & (pickup_month < own)).alias("earlier_month"),
            _count_if(complete & (pickup_month > own)).alias("later_month"),
        )
        .orderBy("source_file")
    )


DIRTY_CHECKS = [
    "negative_fare",
    "zero_fare",
    "negative_total",
    "negative_distance",
    "zero_distance",
    "zero_passengers",
    "dropoff_before_pickup",
    "outside_file_month",
    "repeated_trip",
]


def dirty_value_profile(raw: DataFrame) -> DataFrame:
    """Counts of implausible values among the clean records, one row per check.

    Clean records are first grouped by their six values (so repeated trips are the
    rows beyond one per group); every other check depends on those values only,
    except the file-month check, which is counted inside each group.
    """
    six = ["pickup_datetime", "dropoff_datetime", "passenger_count",
           "trip_distance", "fare_amount", "total_amount"]
    groups = clean_trips(raw).groupBy(*six).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(month_start("pickup_datetime") != file_month()).alias("outside"),
    )

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    counts = groups.agg(
        rows_where(F.col("fare_amount") < 0).alias("negative_fare"),
        rows_where(F.col("fare_amount") == 0).alias("zero_fare"),
        rows_where(F.col("total_amount") < 0).alias("negative_total"),
        rows_where(F.col("trip_distance") < 0).alias("negative_distance"),
        rows_where(F.col("trip_distance") == 0).alias("zero_distance"),
        rows_where(F.col("passenger_count") == 0).alias("zero_passengers"),
        rows_where(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup"),
        F.coalesce(F.sum("outside"), F.lit(0)).cast("bigint").alias("outside_file_month"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("repeated_trip"),
    )
    return _rows(counts, DIRTY_CHECKS, "check_name", "row_count")


def duplicate_trip_profile(raw: DataFrame) -> DataFrame:
    """Number of groups of identical clean trips for each group size of two or more."""
    six = ["pickup_datetime", "dropoff_datetime", "passenger_count",
           "trip_distance", "fare_amount", "total_amount"]
    return (
        clean_trips(raw)
        .groupBy(*six)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .groupBy("copies")
        .agg(F.count(F.lit(1)).alias("groups"))
        .orderBy("copies")
    )


def null_rate_by_column(raw: DataFrame) -> DataFrame:
    """NULL and NaN counts for every column of the raw table; NaN never counts as NULL."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(raw.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(_count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(field.dataType, _FLOATING):
            aggs.append(_count_if(F.isnan(c)).alias(f"_nan{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_nan{i}"))
    counts = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"_null{i}").alias("null_count"),
            F.col(f"_nan{i}").alias("nan_count"),
        )
        for i, field in enumerate(raw.schema.fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def resent_record_counts(raw: DataFrame) -> DataFrame:
    """Distinct positions, positions delivered more than once, and the extra copies."""
    per_position = raw.groupBy("src_row").agg(F.count(F.lit(1)).alias("n"))
    return per_position.agg(
        F.count(F.lit(1)).alias("positions"),
        _count_if(F.col("n") >= 2).alias("repeated_positions"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_copies"),
    )


# Reference SQL (DuckDB) over the raw records.
_COMPLETE = """(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
 AND NOT isnan(CAST(passenger_count AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)
 AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(total_amount AS VARCHAR)::DOUBLE))"""
_FILE_MONTH = "CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 0) || '-01' AS DATE)"

DELIVERY_SUMMARY_SQL = f"""
SELECT source_file, count(*)::BIGINT AS records, count(DISTINCT src_row)::BIGINT AS positions,
       count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS clean_records,
       count(*) FILTER (WHERE NOT coalesce({_COMPLETE}, false))::BIGINT AS dropped_records,
       min(CAST(tpep_pickup_datetime AS DATE)) AS min_pickup_date,
       max(CAST(tpep_pickup_datetime AS DATE)) AS max_pickup_date
FROM trip_records GROUP BY source_file ORDER BY source_file
"""

LATE_ARRIVALS_BY_FILE_SQL = f"""
SELECT source_file, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS clean_records,
       count(*) FILTER (WHERE {_COMPLETE} AND date_trunc('month', tpep_pickup_datetime) < {_FILE_MONTH})::BIGINT AS earlier_month,
       count(*) FILTER (WHERE {_COMPLETE} AND date_trunc('month', tpep_pickup_datetime) > {_FILE_MONTH})::BIGINT AS later_month
FROM trip_records GROUP BY source_file ORDER BY source_file
"""

_CLEAN = f"""
SELECT source_file, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount
FROM trip_records WHERE {_COMPLETE}
"""

DIRTY_VALUE_PROFILE_SQL = f"""
WITH c AS ({_CLEAN}),
a AS (SELECT
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE CAST(date_trunc('month', pickup_datetime) AS DATE) <> {_FILE_MONTH}) AS outside_file_month,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT pickup_datetime, dropoff_datetime, passenger_count,
                                    trip_distance, fare_amount, total_amount FROM c)) AS repeated_trip
  FROM c)
SELECT check_name, row_count::BIGINT AS row_count FROM a
UNPIVOT (row_count FOR check_name IN (negative_fare, zero_fare, negative_total, negative_distance,
  zero_distance, zero_passengers, dropoff_before_pickup, outside_file_month, repeated_trip))
"""

DUPLICATE_TRIP_PROFILE_SQL = f"""
SELECT copies::BIGINT AS copies, count(*)::BIGINT AS groups FROM (
  SELECT count(*) AS copies FROM ({_CLEAN})
  GROUP BY pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
  HAVING count(*) >= 2)
GROUP BY copies ORDER BY copies
"""

RESENT_RECORD_COUNTS_SQL = """
SELECT count(*)::BIGINT AS positions, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated_positions,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_copies
FROM (SELECT src_row, count(*) AS n FROM trip_records GROUP BY src_row)
"""

# Columns of the raw delivery table and whether each is floating point.
TRIP_RECORD_COLUMNS = [
    ("src_row", False), ("source_file", False), ("vendor_id", False),
    ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", True), ("trip_distance", True), ("ratecode_id", True),
    ("store_and_fwd_flag", False), ("pu_location_id", False), ("do_location_id", False),
    ("payment_type", False), ("fare_amount", True), ("tip_amount", True),
    ("tolls_amount", True), ("congestion_surcharge", True), ("total_amount", True),
]

NULL_RATE_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, "
    + (
        f"count(*) FILTER (WHERE isnan(CAST({name} AS VARCHAR)::DOUBLE))::BIGINT"
        if floating
        else "0::BIGINT"
    )
    + " AS nan_count FROM trip_records"
    for name, floating in TRIP_RECORD_COLUMNS
)
