"""Equal-width histogram of trip distances, computed on the executors.

The bins span the filtered values' own minimum and maximum (not the cap), the way
a plotting call bins the values it is given: bins are half-open except the last,
which also holds the maximum; constant input ``v`` spans ``v - 0.5 .. v + 0.5`` and
empty input spans ``0 .. 1``. Empty bins are present.

Two passes: one aggregate finds the span (two numbers), then each value's bin is a
column expression and the counts are a grouped aggregate with map-side combine, so
no value leaves its task and at most ``bins`` rows are shuffled per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.filters import Filters, distance_values

DEFAULT_BINS = 30


def histogram_span(lo: float | None, hi: float | None) -> tuple[float, float]:
    """The bin range for values with minimum ``lo`` and maximum ``hi``."""
    if lo is None or hi is None:
        return 0.0, 1.0
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def bin_edges(lo: float, hi: float, bins: int = DEFAULT_BINS) -> list[float]:
    """Edges ``lo + k * ((hi - lo) / bins)`` in double, with the last edge exactly ``hi``."""
    step = (hi - lo) / bins
    return [lo + k * step for k in range(bins)] + [hi]


def bin_index(x: Column, lo: Column, hi: Column, edge, bins: int = DEFAULT_BINS) -> Column:
    """Bin of value ``x`` for the double edges ``edge(k)``.

    A first guess from the scaled offset is corrected by one against the edges, so
    assignment follows the double edges exactly rather than the rounding of the
    division. ``edge`` maps a bin-number Column to its edge Column.
    """
    guess = F.least(F.floor((x - lo) / (hi - lo) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (
        F.when(x < edge(guess), guess - 1)
        .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )


def edge_expression(lo: Column, hi: Column, bins: int = DEFAULT_BINS):
    """Column function for ``edge(k)`` given span columns ``lo`` and ``hi``."""
    step = (hi - lo) / F.lit(float(bins))

    def edge(k: Column) -> Column:
        return F.when(k >= bins, hi).otherwise(lo + k.cast("double") * step)

    return edge


def histogram_of(
    spark: SparkSession, values: DataFrame, column: str = "trip_distance",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """``bins`` equal-width bins over ``values[column]``: bin, bin_start, bin_end, trip_count."""
    row = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = histogram_span(row["lo"], row["hi"])
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    edge = edge_expression(lo_c, hi_c, bins)
    counts = (
        values.select(bin_index(F.col(column), lo_c, hi_c, edge, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    edges = bin_edges(lo, hi, bins)
    grid = spark.createDataFrame(
        [(b, edges[b], edges[b + 1]) for b in range(bins)],
        "bin int, bin_start double, bin_end double",
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce("trip_count", F.lit(0)).alias("trip_count"))
        .orderBy("bin")
    )


def distance_histogram(
    spark: SparkSession, trips: DataFrame, f: Filters, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Histogram of the in-range distances between zero and the distance cap."""
    return histogram_of(spark, distance_values(trips, f), "trip_distance", bins)


# Reference SQL (DuckDB) for the default filters: whole span, distance cap 30.
DISTANCE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT trip_distance AS x FROM taxi_trips
  WHERE pickup_datetime IS NOT NULL AND trip_distance >= 0 AND trip_distance <= 30
    AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)),
b AS (
  SELECT CASE WHEN count(x) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN count(x) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v),
g AS (SELECT x, lo, hi, (hi - lo) / 30 AS step,
             least(floor((x - lo) / (hi - lo) * 30), 29)::INTEGER AS i FROM v, b),
a AS (SELECT CASE WHEN x < lo + i * step THEN i - 1
                  WHEN i < 29 AND x >= lo + (i + 1) * step THEN i + 1
                  ELSE i END AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM a GROUP BY bin)
SELECT r.bin::INTEGER AS bin,
       lo + r.bin * ((hi - lo) / 30) AS bin_start,
       CASE WHEN r.bin = 29 THEN hi ELSE lo + (r.bin + 1) * ((hi - lo) / 30) END AS bin_end,
       coalesce(c.n, 0)::BIGINT AS trip_count
FROM range(30) r(bin) CROSS JOIN b LEFT JOIN c ON c.bin = r.bin
ORDER BY 1
"""
