"""Queries with open answers: limits, samples and approximate quantiles, checked
against a brute-force computation of what qualifies."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.operators import report, requests, stats
from tripflow.operators.filters import Filters, distance_values, in_date_range, plausible_fares
from tripflow.sources.parquet import read_trips


@pytest.fixture(scope="module")
def trips(spark):
    return read_trips(spark, os.path.join(data_root(), "sf0.01", "taxi_trips.parquet")).cache()


def _rank_ok(values, q, v):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    not_larger = sum(1 for x in values if x <= v)
    return smaller <= (q + 0.01) * n and not_larger >= (q - 0.01) * n


def test_distance_quantiles_within_rank_error(trips):
    values = [r[0] for r in distance_values(trips, Filters()).collect()]
    for row in stats.approx_distance_quantiles(trips, Filters()).collect():
        assert _rank_ok(values, row["quantile"], row["trip_distance"])


def test_fare_quantiles_within_rank_error(trips):
    rows = in_date_range(trips, Filters()).select("fare_amount", "total_amount").collect()
    for row in stats.approx_fare_quantiles(trips, Filters()).collect():
        values = [r[row["measure"]] for r in rows if r[row["measure"]] is not None]
        assert _rank_ok(values, row["quantile"], row["value"])


def test_quantiles_of_nothing_are_null(trips):
    f = Filters(dt.date(2030, 1, 1), dt.date(2030, 1, 2))
    assert all(r["trip_distance"] is None for r in stats.approx_distance_quantiles(trips, f).collect())


def test_scatter_points_come_from_distinct_qualifying_rows(trips):
    qualifying = Counter(
        (r["trip_distance"], r["fare_amount"]) for r in plausible_fares(trips, Filters()).collect()
    )
    points = Counter(tuple(r) for r in report.fare_vs_distance(trips, Filters()).collect())
    assert sum(points.values()) == min(5000, sum(qualifying.values()))
    assert all(points[p] <= qualifying[p] for p in points)


def test_raw_sample_rows_are_stored_rows(trips):
    f = Filters(dt.date(2024, 11, 1), dt.date(2024, 11, 3))
    stored = {tuple(r) for r in in_date_range(trips, f).collect()}
    sample = [tuple(r) for r in report.raw_sample(trips, f).collect()]
    assert len(sample) == min(20, len(stored)) and len({r[0] for r in sample}) == len(sample)
    assert set(sample) <= stored


def test_seeded_sample_is_uniform_and_repeatable(trips):
    a = [r["id"] for r in stats.sampled_fare_distance(trips, Filters(), seed=7).collect()]
    b = [r["id"] for r in stats.sampled_fare_distance(trips.repartition(5), Filters(), seed=7).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 5000
    ranked = plausible_fares(trips, Filters()).withColumn("r", stats.sample_rank(7))
    brute = [r["id"] for r in ranked.orderBy("r", "id").limit(5000).collect()]
    assert sorted(a) == sorted(brute)
    rows = plausible_fares(trips, Filters()).join(
        trips.select("id", F.to_date("pickup_datetime").alias("d")), "id"
    ).collect()
    by_id = {r["id"]: r["d"] for r in rows}
    total = Counter(by_id.values())
    picked = Counter(by_id[i] for i in a)
    for day, n in total.items():
        assert abs(picked[day] / 5000 - n / len(by_id)) <= 0.03


def test_fit_is_null_for_one_distance(spark):
    # Made-up trips that all share one distance.
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1, 8), None, 1, 2.0, 10.0 + i, 12.0) for i in range(5)],
        "id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "passenger_count int, trip_distance double, fare_amount double, total_amount double",
    )
    row = stats.fare_distance_fit(df, Filters()).first()
    assert row["n"] == 5 and row["slope"] is None and row["r_squared"] is None
    assert stats.fare_outliers(df, Filters()).count() == 0


def test_request_rows_qualify(spark, trips):
    reqs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "report_requests.parquet"))
    batch = requests.RequestBatch(reqs, trips)
    resolved = {r["request_id"]: r for r in batch.resolved.collect()}
    stored = {r["id"]: r for r in trips.collect()}
    points = batch.fare_points().collect()
    samples = batch.sample_rows().collect()
    for rid, req in resolved.items():
        def in_range(t):
            return t["pickup_datetime"] is not None and req["start_date"] <= t["pickup_datetime"].date() <= req["end_date"]

        rows = [t for t in stored.values() if in_range(t)]
        plausible = Counter(
            (t["trip_distance"], t["fare_amount"]) for t in rows
            if t["trip_distance"] is not None and t["fare_amount"] is not None
            and 0 < t["trip_distance"] <= req["max_distance"] and 0 < t["fare_amount"] <= req["max_fare"]
        )
        got = Counter((p["trip_distance"], p["fare_amount"]) for p in points if p["request_id"] == rid)
        assert sum(got.values()) == min(5000, sum(plausible.values()))
        assert all(got[k] <= plausible[k] for k in got)
        mine = [s for s in samples if s["request_id"] == rid]
        assert len(mine) == min(20, len(rows)) and len({s["id"] for s in mine}) == len(mine)
        for s in mine:
            assert tuple(s)[1:] == tuple(stored[s["id"]]) and in_range(stored[s["id"]])
