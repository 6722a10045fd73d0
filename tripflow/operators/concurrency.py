"""Trips under way at the same time: the busiest moment of each date.

A trip adds one from its pickup and takes one away at its dropoff, so the number under way is a
running sum over these changes. It is summed in three steps: over dates, over the minutes of a
date, and over the moments of a minute. No task holds more than one minute's moments, however long
the table is, and trips are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _minute(moment: str) -> Column:
    return F.hour(moment) * 60 + F.minute(moment)


def _sum_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def changes_under_way(trips: DataFrame) -> DataFrame:
    """``moment`` and ``change``: one more at each pickup, one less at each dropoff.

    Trips without either time, or whose dropoff isn't after the pickup, are never under way.
    """
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")),
    )
    return trips.filter("dropoff_datetime > pickup_datetime").select(F.inline(ends))


def opening_levels(minutes: DataFrame) -> DataFrame:
    """Trips under way when each date begins, for dates with a change or a trip that spans them."""
    by_date = Window.orderBy("trip_date")  # one row per date
    dates = minutes.groupBy("trip_date").agg(F.sum("change").alias("change")).select(
        "trip_date", "change", _sum_before("change", by_date).alias("opening"),
        F.lead("trip_date").over(by_date).alias("next"),
    )
    closing = F.col("opening") + F.col("change")
    quiet = dates.filter((closing > 0) & (F.datediff("next", "trip_date") > 1)).select(
        F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next", 1))).alias("trip_date"),
        closing.alias("opening"),
    )
    return dates.select("trip_date", "opening").unionByName(quiet)


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date with a trip under way: the largest number at once, and the first moment with it.

    A trip counts from its pickup up to, but not including, its dropoff, on every date it touches.
    """
    changes = changes_under_way(trips)
    of_minute = [F.to_date("moment").alias("trip_date"), _minute("moment").alias("minute")]
    minutes = changes.groupBy(*of_minute).agg(F.sum("change").alias("change")).checkpoint()
    openings = opening_levels(minutes).checkpoint()

    # Every date also has its first moment, at which trips from the day before are under way.
    midnight = openings.select("trip_date", F.lit(0).alias("minute"), F.lit(0).cast("bigint").alias("change"))
    by_minute = Window.partitionBy("trip_date").orderBy("minute")
    starts = (
        minutes.unionByName(midnight).groupBy("trip_date", "minute").agg(F.sum("change").alias("change"))
        .withColumn("earlier", _sum_before("change", by_minute))
        .join(openings, "trip_date")
        .select("trip_date", "minute", (F.col("opening") + F.col("earlier")).alias("start"))
    )
    first = openings.select(F.col("trip_date").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change"))
    moments = changes.unionByName(first).groupBy("moment").agg(F.sum("change").alias("change"))
    by_moment = Window.partitionBy("trip_date", "minute").orderBy("moment")
    levels = (
        moments.select("moment", "change", *of_minute)
        .withColumn("within", F.sum("change").over(by_moment.rowsBetween(Window.unboundedPreceding, 0)))
        .join(starts, ["trip_date", "minute"])
    )
    least = F.min(F.struct((-(F.col("start") + F.col("within"))).alias("level"), "moment"))
    return (
        levels.groupBy("trip_date").agg(least.alias("peak")).filter("peak.level < 0")
        .select("trip_date", (-F.col("peak.level")).alias("peak_trips"), F.col("peak.moment").alias("peak_start"))
    )


# Reference SQL (DuckDB): the running sum over all moments at once, and every midnight in between.
PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (SELECT * FROM taxi_trips WHERE dropoff_datetime > pickup_datetime),
changes AS (SELECT pickup_datetime AS moment, 1 AS change FROM trips
            UNION ALL SELECT dropoff_datetime, -1 FROM trips
            UNION ALL SELECT unnest(generate_series(
              (SELECT date_trunc('day', min(pickup_datetime)) FROM trips)::TIMESTAMP,
              (SELECT max(dropoff_datetime) FROM trips), INTERVAL 1 DAY)), 0),
moments AS (SELECT moment, sum(change) AS change FROM changes GROUP BY moment),
levels AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS level FROM moments)
SELECT CAST(moment AS DATE) AS trip_date, max(level)::BIGINT AS peak_trips,
       arg_min(moment, (-level, moment)) AS peak_start
FROM levels GROUP BY 1 HAVING max(level) > 0
"""
