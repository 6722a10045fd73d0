"""Quantiles of trip distance for any date range, from one small stored sketch per pickup date.

A date's KLL sketch holds a few thousand distances however many trips the date has, and sketches of
several dates merge into one. To answer a range, its dates are covered by blocks of 1, 2, 4, ...
days, so a range of years merges a few dozen sketches, and ranges share the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import pickup_date

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
#: Sketch size: a rank is off by about 0.15 % of a sketch's values. Each answer has two such errors.
SKETCH_K = 2000
#: A range's distances are read off its sketch at so many evenly spaced ranks.
STEPS = 1000
#: Blocks of 2**21 days and fewer cover every range of dates.
LEVELS = 22


def distance_sketches(trips: DataFrame) -> DataFrame:
    """Per pickup date: a sketch of its distances from 0 up, and the least of them. Trips without a
    pickup or with a missing or negative distance are left out."""
    usable = trips.where("pickup_datetime IS NOT NULL AND trip_distance >= 0 AND NOT isnan(trip_distance)")
    return usable.groupBy(pickup_date("pickup_datetime").alias("trip_date")).agg(
        F.min("trip_distance").alias("least"),
        F.kll_sketch_agg_double("trip_distance", F.lit(SKETCH_K)).alias("sketch"),
    )


def range_blocks(ranges: DataFrame) -> DataFrame:
    """``ranges`` (start_date, end_date) with the blocks (level, block) that cover each exactly once.

    On each level a block is taken at either end of what is left if the next level can't hold it.
    """
    size = F.pow(F.lit(2), F.col("level"))
    first = F.ceil(F.unix_date("start_date") / size)
    after = F.floor((F.unix_date("end_date") + 1) / size)
    ends = F.array(F.when(first % 2 != 0, first), F.when(after % 2 != 0, after - 1))
    levels = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    return levels.where(first < after).select("*", F.explode(F.array_compact(ends)).alias("block"))


def quantiles_for_requests(resolved: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each request (request_id, start_date, end_date, max_distance) the ``QUANTILES`` of its
    distances up to its cap, from the ``sketches`` alone; NULL where it has no distances."""
    covered = range_blocks(resolved.select("start_date", "end_date").where("start_date <= end_date").distinct())
    merged = [F.min("least").alias("least"), F.kll_merge_agg_double("sketch").alias("sketch")]
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    block = F.floor(F.unix_date("trip_date") / F.pow(F.lit(2), F.col("level"))).alias("block")
    placed = sketches.select("*", levels).select("least", "sketch", "level", block)
    blocks = placed.join(covered.select("level", "block").distinct(), ["level", "block"], "left_semi")
    blocks = blocks.groupBy("level", "block").agg(*merged)
    ranges = covered.join(blocks, ["level", "block"]).groupBy("start_date", "end_date").agg(*merged)

    ranks = F.lit([i / STEPS for i in range(1, STEPS + 1)])
    curves = ranges.select(
        "start_date", "end_date", "least", F.kll_sketch_get_quantile_double("sketch", ranks).alias("curve")
    )

    # The cap's own rank scales the ranks asked for, so every answer is a distance up to the cap.
    cap = F.col("max_distance")
    asked = resolved.join(curves, ["start_date", "end_date"], "left").select(
        "request_id", F.when(F.col("least") <= cap, F.col("least")).alias("least"),
        F.filter("curve", lambda distance: distance <= cap).alias("curve"),
        F.explode(F.lit(list(QUANTILES))).alias("quantile"),
    )
    place = F.ceil(F.col("quantile") * F.size("curve")).cast("int")
    return asked.select(
        "request_id", "quantile",
        F.when(F.size("curve") > 0, F.get("curve", place - 1)).otherwise(F.col("least")).alias("trip_distance"),
    )
