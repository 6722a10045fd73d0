"""Distribution summaries over the report's trips: approximate quantiles, a
least-squares fit of fare on distance, fare outliers and a seeded uniform sample.

Quantiles use Spark's mergeable quantile sketch, the fit uses the built-in
regression aggregates (one pass, numerically stable co-moments), and the sample
ranks rows by a seeded hash and keeps only rows under a rank threshold, so all of
them run as distributed passes with bounded state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.filters import Filters, distance_values, in_date_range, plausible_fares

DISTANCE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
FARE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Sketch accuracy: relative rank error 1/10000, well inside one percent.
QUANTILE_ACCURACY = 10000
SAMPLE_SIZE = 5000
OUTLIER_K = 3.0


def _value(c: str):
    """The column with NaN turned into NULL, which aggregates skip."""
    return F.when(~F.isnan(c), F.col(c))


def _quantile_rows(sketch: DataFrame, measures: list[str], qs: list[float]) -> DataFrame:
    """Turn one row of per-measure quantile arrays into (measure, quantile, value) rows."""
    entries = [
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("quantile"), F.col(m)[i].alias("value"))
        for m in measures
        for i, q in enumerate(qs)
    ]
    return sketch.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_distance_quantiles(trips: DataFrame, f: Filters) -> DataFrame:
    """Approximate quantiles of the distance values behind the distance histogram."""
    values = distance_values(trips, f)
    qs = F.array(*[F.lit(q) for q in DISTANCE_QUANTILES])
    sketch = values.agg(
        F.percentile_approx("trip_distance", qs, QUANTILE_ACCURACY).alias("trip_distance")
    )
    return _quantile_rows(sketch, ["trip_distance"], DISTANCE_QUANTILES).select(
        "quantile", F.col("value").alias("trip_distance")
    )


def approx_fare_quantiles(trips: DataFrame, f: Filters) -> DataFrame:
    """Approximate quantiles of fare and total amount in range, refunds included."""
    qs = F.array(*[F.lit(q) for q in FARE_QUANTILES])
    measures = ["fare_amount", "total_amount"]
    sketch = in_date_range(trips, f).agg(
        *[F.percentile_approx(_value(m), qs, QUANTILE_ACCURACY).alias(m) for m in measures]
    )
    return _quantile_rows(sketch, measures, FARE_QUANTILES)


def fare_distance_fit(trips: DataFrame, f: Filters) -> DataFrame:
    """Least-squares line of fare on distance over the plausible trips.

    Intercept, slope and r_squared are NULL when fewer than two distinct distances
    occur (zero variance of distance).
    """
    y, x = F.col("fare_amount"), F.col("trip_distance")
    return plausible_fares(trips, f).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r_squared"),
    )


def fare_outliers(trips: DataFrame, f: Filters, k: float = OUTLIER_K) -> DataFrame:
    """Plausible trips whose fare is more than ``k`` residual deviations off the line.

    One aggregate pass gives intercept, slope and the residual deviation
    ``s = sqrt(var(fare) - cov(distance, fare)^2 / var(distance))`` (population
    moments); a second pass filters with those three numbers as literals.
    """
    points = plausible_fares(trips, f)
    y, x = F.col("fare_amount"), F.col("trip_distance")
    fit = points.agg(
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
    ).first()
    empty = points.select("id", "trip_distance", "fare_amount", F.lit(0.0).alias("residual")).limit(0)
    if fit["slope"] is None or not fit["vx"]:
        return empty
    s2 = max(fit["vy"] - fit["cxy"] * fit["cxy"] / fit["vx"], 0.0)
    s = s2 ** 0.5
    if s == 0.0:
        return empty
    residual = y - F.lit(fit["intercept"]) - F.lit(fit["slope"]) * x
    return (
        points.withColumn("residual", residual)
        .where(F.abs(F.col("residual")) > F.lit(k * s))
        .select("id", "trip_distance", "fare_amount", "residual")
    )


def sample_rank(seed: int, key: str = "id"):
    """A seeded pseudo-random number in [0, 1) per row, from a hash of ``key``.

    It does not depend on partitioning or order, so the same seed and input always
    give the same sample.
    """
    bits = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return bits.cast("double") / F.lit(float(2**63))


def sampled_fare_distance(
    trips: DataFrame, f: Filters, n: int = SAMPLE_SIZE, seed: int = 42
) -> DataFrame:
    """A seeded uniform sample of ``n`` distinct plausible trips (all when fewer).

    The sample is the ``n`` rows with the smallest seeded rank, so every subset of
    size ``n`` is equally likely. Rather than ranking all rows, a first pass counts
    the qualifying rows, and only rows whose rank falls under a threshold that keeps
    about ``n`` plus a wide margin are ranked; if fewer than ``n`` pass (very
    unlikely), the threshold is raised. No task or the Spark driver ever holds more than a
    few times ``n`` rows.
    """
    points = plausible_fares(trips, f).withColumn("_rank", sample_rank(seed))
    total = points.count()
    if total <= n:
        return points.select("id", "trip_distance", "fare_amount")
    fraction = min(1.0, (n + 10 * n**0.5 + 100) / total)
    while True:
        candidates = points.where(F.col("_rank") < F.lit(fraction))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    return candidates.orderBy("_rank", "id").limit(n).select("id", "trip_distance", "fare_amount")


# Reference SQL (DuckDB) for the default filters: whole span, caps 30 and 150.
PLAUSIBLE_ROWS_SQL = """
SELECT id, trip_distance, fare_amount FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND trip_distance > 0 AND trip_distance <= 30
  AND fare_amount > 0 AND fare_amount <= 150
  AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE)
"""

FARE_DISTANCE_FIT_SQL = f"""
SELECT count(*)::BIGINT AS n,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_slope(fare_amount, trip_distance) AS slope,
       CASE WHEN var_pop(trip_distance) > 0 THEN regr_r2(fare_amount, trip_distance) END AS r_squared
FROM ({PLAUSIBLE_ROWS_SQL})
"""

FARE_OUTLIER_TRIPS_SQL = f"""
WITH p AS ({PLAUSIBLE_ROWS_SQL}),
fit AS (SELECT regr_intercept(fare_amount, trip_distance) AS a, regr_slope(fare_amount, trip_distance) AS b FROM p),
r AS (SELECT id, trip_distance, fare_amount, fare_amount - a - b * trip_distance AS residual FROM p, fit),
s AS (SELECT sqrt(avg(residual * residual)) AS s FROM r)
SELECT id, trip_distance, fare_amount, residual FROM r, s
WHERE s.s > 0 AND abs(residual) > 3 * s.s
"""
