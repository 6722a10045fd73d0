"""The report job: every panel for one filter set, and the load-then-report job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import pickup_date, pickup_hour, round_cents
from tripflow.operators import histogram, report
from tripflow.operators.filters import (
    Filters,
    distance_values,
    in_date_range,
    resolve_filters,
)
from tripflow.plans import load
from tripflow.schema import DATA_COLUMNS
from tripflow.sources import csv
from tripflow.sources.parquet import read_trips


def grouped_panels(spark: SparkSession, trips: DataFrame, f: Filters) -> dict[str, DataFrame]:
    """Headline figures and the hourly, daily and passenger counts from one pass.

    One grouping-sets aggregate over the date-filtered trips yields all four panels
    (a few dozen rows per hour, date and seat count, plus the overall row). It is
    checkpointed into the session's checkpoint folder, which cuts the lineage, so the
    four panels read that small result instead of scanning the trips four times.
    """
    rows = in_date_range(trips, f).select(
        pickup_hour("pickup_datetime").alias("pickup_hour"),
        pickup_date("pickup_datetime").alias("trip_date"),
        "passenger_count",
        "fare_amount",
        "trip_distance",
        "total_amount",
    )
    keys = ["pickup_hour", "trip_date", "passenger_count"]
    combined = rows.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("_avg_fare"),
        F.avg("trip_distance").alias("_avg_distance"),
        F.sum("total_amount").alias("_revenue"),
    )
    if spark.sparkContext.getCheckpointDir():
        combined = combined.checkpoint(eager=True)
    # grouping_id bits follow the key order: a set that groups only by key i has
    # every bit set except bit (2 - i).
    only = {k: 7 - (1 << (2 - i)) for i, k in enumerate(keys)}
    overall = combined.where(F.col("_set") == 7).agg(
        F.coalesce(F.max("trip_count"), F.lit(0)).cast("bigint").alias("total_trips"),
        round_cents(F.max("_avg_fare")).alias("avg_fare"),
        round_cents(F.max("_avg_distance")).alias("avg_distance"),
        round_cents(F.max("_revenue")).alias("total_revenue"),
    )

    def counts(key: str) -> DataFrame:
        part = combined.where((F.col("_set") == only[key]) & F.col(key).isNotNull())
        return part.select(key, "trip_count").orderBy(key)

    return {
        "kpis": overall,
        "hourly": counts("pickup_hour"),
        "daily": counts("trip_date"),
        "passengers": counts("passenger_count"),
    }


def report_panels(spark: SparkSession, trips: DataFrame, f: Filters) -> dict[str, DataFrame]:
    """All panels of the report for one filter set.

    The headline figures and the three grouped counts come from one shared pass
    (``grouped_panels``); the distance values, histogram, scatter points and
    preview are lazy DataFrames. Unset dates mean the table's whole span, which
    needs no pass over the table to resolve.
    """
    return {
        **grouped_panels(spark, trips, f),
        "distances": distance_values(trips, f),
        "histogram": histogram.distance_histogram(spark, trips, f),
        "fare_distance": report.fare_vs_distance(trips, f),
        "sample": report.raw_sample(trips, f),
    }


def panel_sizes(spark: SparkSession, trips: DataFrame, f: Filters) -> DataFrame:
    """Compute every report panel and return its row count.

    Unset dates are first resolved from the table's date bounds. All panels use the same
    DataFrame, whose file listing is fixed when it is created, so bounds and panels see one
    consistent table.
    """
    panels = report_panels(spark, trips, resolve_filters(trips, f))
    sizes = [
        panel.agg(F.lit(name).alias("panel"), F.count("*").alias("row_count"))
        for name, panel in panels.items()
    ]
    return reduce(DataFrame.unionAll, sizes)


def load_then_report(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Full-refresh load into ``path``, then the default report's panel sizes.

    The report reads the table after the load, so its date bounds are never stale.
    """
    load.full_refresh(spark, raw, path)
    return panel_sizes(spark, read_trips(spark, path, with_partition=True), Filters())


def csv_roundtrip(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Export ``trips`` to headerless CSV at ``path``, read it back and count differences."""
    csv.write_csv(trips, path)
    back = csv.read_csv(spark, path)
    diff = csv.compare_multisets(trips.select(*DATA_COLUMNS), back, DATA_COLUMNS)
    return diff.select(
        F.col("rows_a").alias("rows_written"), F.col("rows_b").alias("rows_read"), "rows_differing"
    )


# Reference SQL (DuckDB) for the default filters: whole span, caps 30 and 150.
def _panel_sizes_sql(source: str) -> str:
    return f"""
WITH t AS ({source}),
s AS (
  SELECT count(*) AS n,
         count(DISTINCT hour(pickup_datetime)) AS hourly,
         count(DISTINCT CAST(pickup_datetime AS DATE)) AS daily,
         count(DISTINCT passenger_count) AS passengers,
         count(*) FILTER (WHERE trip_distance >= 0 AND trip_distance <= 30
                          AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)) AS distances,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0
                          AND fare_amount <= 150 AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)
                          AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE)) AS plausible
  FROM t WHERE pickup_datetime IS NOT NULL)
SELECT panel, row_count::BIGINT AS row_count FROM (
  SELECT 'kpis' AS panel, 1 AS row_count FROM s
  UNION ALL SELECT 'hourly', hourly FROM s
  UNION ALL SELECT 'daily', daily FROM s
  UNION ALL SELECT 'passengers', passengers FROM s
  UNION ALL SELECT 'distances', distances FROM s
  UNION ALL SELECT 'histogram', 30 FROM s
  UNION ALL SELECT 'fare_distance', least(plausible, 5000) FROM s
  UNION ALL SELECT 'sample', least(n, 20) FROM s)
"""


TRIP_REPORT_SQL = _panel_sizes_sql("SELECT * FROM taxi_trips")

LOAD_THEN_REPORT_SQL = _panel_sizes_sql(
    "SELECT tpep_pickup_datetime AS pickup_datetime, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, "
    "trip_distance, fare_amount FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL "
    "AND tpep_dropoff_datetime IS NOT NULL AND NOT isnan(CAST(passenger_count AS VARCHAR)::DOUBLE) "
    "AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE) "
    "AND NOT isnan(CAST(total_amount AS VARCHAR)::DOUBLE)"
)

CSV_ROUNDTRIP_CHECK_SQL = """
SELECT count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read, 0::BIGINT AS rows_differing
FROM taxi_trips
"""
