"""Stored distance sketches and the clustered table, against counts over all trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start
from tripflow.operators.sketches import (
    QUANTILES, distance_sketches, quantiles_for_requests, range_blocks,
)
from tripflow.plans import upkeep
from tripflow.schema import PARTITION_COLUMN, STORED_SCHEMA
from tripflow.scratch import fresh_path
from tripflow.sources.parquet import read_trips
from tripflow.sources.versions import current_folder


def day(n: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=n)


def test_blocks_cover_each_day_of_a_range_once(spark):
    ranges = [(a, a + n) for a in (-9, -1, 0, 1, 6, 20_000) for n in (0, 1, 2, 7, 30, 365)]
    frame = spark.createDataFrame([(day(a), day(b)) for a, b in ranges], "start_date date, end_date date")
    covered: dict[tuple, list[int]] = {}
    for r in range_blocks(frame).collect():
        days = range(r["block"] << r["level"], (r["block"] + 1) << r["level"])
        covered.setdefault((r["start_date"], r["end_date"]), []).extend(days)
    assert {k: sorted(v) for k, v in covered.items()} == {
        (day(a), day(b)): list(range(a, b + 1)) for a, b in ranges
    }


def made_up_trips(spark, count: int):
    """Trips of two months with skewed distances; some values are missing, zero, negative or NaN."""
    pickup = F.expr("timestamp_ntz'2025-01-01 08:00:00' + make_dt_interval(CAST(id % 59 AS INT))")
    odd = F.col("id") % 97
    spread = F.pmod(F.xxhash64("id"), F.lit(10_000)) / 100
    distance = F.when(odd == 1, float("nan")).when(odd == 2, -1.0).when(odd == 3, 0.0).when(odd != 4, spread)
    fare = F.when(odd == 5, float("nan")).when(odd != 6, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20_000)) / 100)
    return spark.range(count).select(
        "id", F.when(odd != 7, pickup).alias("pickup_datetime"), pickup.alias("dropoff_datetime"),
        F.lit(1).alias("passenger_count"), distance.alias("trip_distance"), fare.alias("fare_amount"),
        fare.alias("total_amount"),
    )


def test_quantiles_of_requests_keep_their_rank(spark):
    trips = made_up_trips(spark, 40_000).cache()
    ranges = [("2025-01-01", "2025-02-28", 50), ("2025-01-05", "2025-01-05", 5), ("2025-01-20", "2025-02-11", 200),
              ("2025-02-01", "2025-01-01", 50), ("2026-01-01", "2026-02-01", 50), ("2025-01-01", "2025-02-28", 0)]
    asked = [(i, dt.date.fromisoformat(a), dt.date.fromisoformat(b), cap) for i, (a, b, cap) in enumerate(ranges)]
    requests = spark.createDataFrame(asked, "request_id long, start_date date, end_date date, max_distance int")
    told = quantiles_for_requests(requests, distance_sketches(trips)).collect()
    assert len(told) == len(asked) * len(QUANTILES)
    rows = [(p.date(), d) for p, d in trips.select("pickup_datetime", "trip_distance").collect() if p and d is not None]
    for i, first, last, cap in asked:
        within = [d for p, d in rows if first <= p <= last and d >= 0]
        values = [d for d in within if d <= cap]
        answers = [r["trip_distance"] for r in sorted(r for r in told if r["request_id"] == i)]
        if not values:
            assert answers == [None] * len(QUANTILES)
            continue
        assert answers == sorted(answers) and set(answers) <= set(values)
        for q, value in zip(QUANTILES, answers, strict=True):
            assert sum(d < value for d in values) <= q * len(values) + 0.01 * len(within)
            assert sum(d <= value for d in values) >= q * len(values) - 0.01 * len(within)


def rows_in_reach(spark, path: str, column: str, low, high) -> int:
    """Rows in files whose least and largest values of ``column`` let the filter find something."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(current_folder(spark, path))
    usable = F.when((F.col(column) == F.col(column)) & ~F.col(column).cast("string").eqNullSafe("NaN"), F.col(column))
    files = rows.groupBy("_metadata.file_path").agg(
        F.min(usable).alias("low"), F.max(usable).alias("high"), F.count(F.lit(1)).alias("n")
    )
    return files.where((F.col("low") <= F.lit(high)) & (F.col("high") >= F.lit(low))).agg(F.sum("n")).first()[0]


def test_clustering_lets_each_filter_skip_files(spark):
    path = fresh_path(spark, "by_id")
    monthly = made_up_trips(spark, 20_000).withColumn(PARTITION_COLUMN, month_start("pickup_datetime"))
    monthly.repartitionByRange(64, PARTITION_COLUMN, "id").write.partitionBy(PARTITION_COLUMN).parquet(path)
    filters = [("trip_distance", 0.01, 5.0), ("fare_amount", 0.01, 10.0),
               ("pickup_datetime", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4))]
    before = [rows_in_reach(spark, path, *f) for f in filters]
    rows = sorted(map(str, read_trips(spark, path).collect()))
    for _ in range(2):  # clustering again changes no row
        upkeep.cluster_table(spark, path, files=64)
        assert sorted(map(str, read_trips(spark, path).collect())) == rows
    for f, all_rows in zip(filters, before, strict=True):
        assert rows_in_reach(spark, path, *f) < 0.6 * all_rows, f


def test_clustering_an_empty_table(spark):
    path = fresh_path(spark, "no_trips")
    made_up_trips(spark, 0).write.parquet(path)
    upkeep.cluster_table(spark, path)
    assert read_trips(spark, path).isEmpty()
