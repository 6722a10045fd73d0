"""How the headline figures of each pickup month changed from one delivery file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start, round_cents
from tripflow.operators.clean import COMPLETE_RECORD_SQL
from tripflow.operators.report import CENTS_SQL


def monthly_kpi_revisions(clean: DataFrame) -> DataFrame:
    """One row per pickup month and delivery file that holds trips of it: the trips it added, and
    the month's figures after it. Files count in the order of their names.

    ``clean`` holds clean trips with their ``source_file``. They are reduced to one row per month and
    file before anything is put in order.
    """
    added = clean.groupBy(month_start("pickup_datetime").alias("month_start"), "source_file").agg(
        F.count(F.lit(1)).alias("added_trips"),
        *[F.sum(c).alias(c) for c in ("fare_amount", "trip_distance", "total_amount")],
    )
    so_far = Window.partitionBy("month_start").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    trips = F.sum("added_trips").over(so_far)
    return added.select(
        "month_start", "source_file", "added_trips", trips.alias("total_trips"),
        round_cents(F.sum("fare_amount").over(so_far) / trips).alias("avg_fare"),
        round_cents(F.sum("trip_distance").over(so_far) / trips).alias("avg_distance"),
        round_cents(F.sum("total_amount").over(so_far)).alias("total_revenue"),
    ).orderBy("month_start", "source_file")


# Reference SQL (DuckDB): each row's figures are taken anew from all clean records up to its file.
MONTHLY_KPI_REVISIONS_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month_start, * FROM trip_records
           WHERE {COMPLETE_RECORD_SQL}),
f AS (SELECT month_start, source_file, count(*) AS added_trips FROM t GROUP BY 1, 2)
SELECT f.month_start, f.source_file, any_value(f.added_trips)::BIGINT AS added_trips, count(*)::BIGINT AS total_trips,
       {CENTS_SQL.format(x="avg(fare_amount)")} AS avg_fare,
       {CENTS_SQL.format(x="avg(trip_distance)")} AS avg_distance,
       {CENTS_SQL.format(x="sum(total_amount)")} AS total_revenue
FROM f JOIN t ON t.month_start = f.month_start AND t.source_file <= f.source_file GROUP BY 1, 2 ORDER BY 1, 2
"""
