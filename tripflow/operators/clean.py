"""Cleaning of raw trip records into the stored table's rows.

Project the six needed columns, rename the two timestamps, drop records with a NULL
or NaN in any of them, truncate the passenger count to an integer and keep the
amounts as double. Nothing else is cleaned: copies, negative, zero and huge values
and odd dates all pass. Every step is a narrow transformation, so cleaning fuses
with the Parquet scan in one stage and only the six columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import is_missing
from tripflow.schema import DATA_COLUMNS, NEEDED_RAW, NUMERIC_COLUMNS, RENAMES

# Columns carried alongside the trip values when present: the record's position
# and its delivery file.
CARRIED = ("src_row", "source_file")


def _carried(df: DataFrame) -> list[str]:
    return [c for c in CARRIED if c in df.columns]


def select_columns(raw: DataFrame) -> DataFrame:
    """Keep the six needed raw columns (plus position columns); a missing one fails."""
    missing = [c for c in NEEDED_RAW if c not in raw.columns]
    if missing:
        raise ValueError(f"raw trips lack columns {missing}")
    return raw.select(*_carried(raw), *NEEDED_RAW)


def rename_columns(df: DataFrame) -> DataFrame:
    """Drop the tpep_ prefix from the two timestamp names."""
    return df.withColumnsRenamed(RENAMES)


def project_trip_columns(raw: DataFrame) -> DataFrame:
    """The six trip columns under their stored names, nothing dropped."""
    return rename_columns(select_columns(raw))


def missing_condition(df: DataFrame) -> Column:
    """True for records with a NULL or NaN in any of the six needed values."""
    names = [RENAMES.get(c, c) if RENAMES.get(c, c) in df.columns else c for c in NEEDED_RAW]
    tests = [is_missing(n, floating=n in NUMERIC_COLUMNS) for n in names]
    return reduce(lambda a, b: a | b, tests)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Records with none of the six needed values NULL or NaN; infinity is kept."""
    return df.where(~missing_condition(df))


def cast_passenger_count(df: DataFrame) -> DataFrame:
    """Passenger count as int, truncated toward zero (2.9 gives 2)."""
    return df.withColumn("passenger_count", F.col("passenger_count").cast("int"))


def cast_measures(df: DataFrame) -> DataFrame:
    """Distance, fare and total as double."""
    return df.withColumns(
        {c: F.col(c).cast("double") for c in ("trip_distance", "fare_amount", "total_amount")}
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Clean trips: renamed, incomplete records dropped, types of the stored table.

    Position columns (``src_row``, ``source_file``) pass through for numbering.
    """
    df = drop_incomplete(project_trip_columns(raw))
    df = cast_measures(cast_passenger_count(df))
    return df.select(*_carried(df), *DATA_COLUMNS)


def first_missing_column(raw: DataFrame) -> Column:
    """Name of the first needed raw column, in load order, that is NULL or NaN."""
    branches = None
    for name in NEEDED_RAW:
        test = is_missing(name, floating=name in NUMERIC_COLUMNS)
        branches = F.when(test, F.lit(name)) if branches is None else branches.when(
            test, F.lit(name)
        )
    return branches


def incomplete_records(raw: DataFrame) -> DataFrame:
    """Records cleaning drops, each with the first needed column it lacks."""
    return (
        raw.withColumn("missing_column", first_missing_column(raw))
        .where(F.col("missing_column").isNotNull())
        .select(*_carried(raw), "missing_column")
    )


def clean_row_count(clean: DataFrame) -> DataFrame:
    """One row: the number of records ready to load."""
    return clean.agg(F.count(F.lit(1)).alias("rows_ready"))


def loaded_row_count(trips: DataFrame) -> DataFrame:
    """One row: the number of rows in the stored table."""
    return trips.agg(F.count(F.lit(1)).alias("rows_loaded"))


# Reference SQL (DuckDB) over the raw records. The NaN test goes through text,
# because DuckDB folds ``isnan`` of a Parquet column to false from its statistics.
# ``NOT isnan(x)`` also rejects NULL.
def nan_sql(x: str) -> str:
    """DuckDB test for NaN that does not trust Parquet statistics."""
    return f"isnan(CAST({x} AS VARCHAR)::DOUBLE)"


COMPLETE_RECORD_SQL = f"""
tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
AND NOT {nan_sql("passenger_count")} AND NOT {nan_sql("trip_distance")}
AND NOT {nan_sql("fare_amount")} AND NOT {nan_sql("total_amount")}
"""

SCAN_RAW_TRIPS_SQL = """
SELECT src_row, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count::DOUBLE AS passenger_count,
       trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount,
       total_amount::DOUBLE AS total_amount
FROM trip_records
"""

PROJECT_TRIP_COLUMNS_SQL = """
SELECT src_row, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, fare_amount, total_amount
FROM trip_records
"""

DROP_INCOMPLETE_TRIPS_SQL = PROJECT_TRIP_COLUMNS_SQL + "WHERE " + COMPLETE_RECORD_SQL

CLEAN_TRIPS_SQL = f"""
SELECT src_row, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance, fare_amount, total_amount
FROM trip_records WHERE {COMPLETE_RECORD_SQL}
"""

CLEAN_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS rows_ready FROM trip_records WHERE {COMPLETE_RECORD_SQL}"

NUMBER_CLEAN_TRIPS_SQL = f"""
SELECT row_number() OVER (ORDER BY src_row)::BIGINT AS id,
       pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM ({CLEAN_TRIPS_SQL})
"""

QUARANTINE_INCOMPLETE_RECORDS_SQL = f"""
SELECT src_row, source_file,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime'
            WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime'
            WHEN passenger_count IS NULL OR {nan_sql('passenger_count')} THEN 'passenger_count'
            WHEN trip_distance IS NULL OR {nan_sql('trip_distance')} THEN 'trip_distance'
            WHEN fare_amount IS NULL OR {nan_sql('fare_amount')} THEN 'fare_amount'
            WHEN total_amount IS NULL OR {nan_sql('total_amount')} THEN 'total_amount' END AS missing_column
FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
   OR passenger_count IS NULL OR {nan_sql('passenger_count')} OR trip_distance IS NULL OR {nan_sql('trip_distance')}
   OR fare_amount IS NULL OR {nan_sql('fare_amount')} OR total_amount IS NULL OR {nan_sql('total_amount')}
"""
