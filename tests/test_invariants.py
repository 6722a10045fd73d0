"""Invariants across panels, and randomized checks of binning and numbering."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.operators import histogram, report
from tripflow.operators.filters import Filters, distance_values, in_date_range
from tripflow.operators.numbering import number_rows
from tripflow.sources.parquet import read_trips


@pytest.fixture(scope="module")
def trips(spark):
    return read_trips(spark, os.path.join(data_root(), "sf0.01", "taxi_trips.parquet")).cache()


@pytest.mark.parametrize(
    "f",
    [Filters(), Filters(dt.date(2024, 11, 1), dt.date(2024, 11, 30), 12, 40),
     Filters(dt.date(2024, 12, 31), dt.date(2024, 12, 31))],
)
def test_grouped_counts_sum_to_total(spark, trips, f):
    total = report.kpi_summary(trips, f).first()["total_trips"]
    hours = sum(r["trip_count"] for r in report.trips_by_hour(trips, f).collect())
    days = sum(r["trip_count"] for r in report.daily_trend(trips, f).collect())
    grid = sum(r["trip_count"] for r in report.hour_by_date_counts(trips, f).collect())
    nulls = in_date_range(trips, f).where(F.col("passenger_count").isNull()).count()
    seats = sum(r["trip_count"] for r in report.passenger_distribution(trips, f).collect())
    assert hours == days == grid == total
    assert seats + nulls == total
    values = distance_values(trips, f).count()
    hist = histogram.distance_histogram(spark, trips, f).collect()
    assert sum(r["trip_count"] for r in hist) == values


def test_caps_leave_headline_figures_unchanged(trips):
    a = report.kpi_summary(trips, Filters(max_distance=5, max_fare=20)).first()
    b = report.kpi_summary(trips, Filters(max_distance=50, max_fare=300)).first()
    assert tuple(a) == tuple(b)


def test_daily_figures_match_single_day_figures(trips):
    rows = {r["trip_date"]: r for r in report.daily_kpis(trips).collect()}
    for day in sorted(rows)[:: max(1, len(rows) // 5)]:
        single = report.kpi_summary(trips, Filters(day, day)).first()
        assert tuple(rows[day])[1:] == tuple(single)


finite = st.floats(min_value=-5.0, max_value=60.0, allow_nan=False, width=64)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(finite, min_size=0, max_size=40))
def test_histogram_matches_numpy_on_random_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "trip_distance double")
    rows = histogram.histogram_of(spark, df).collect()
    if values:
        want, edges = np.histogram(values, bins=30)
        assert [r["trip_count"] for r in rows] == list(want)
        assert [r["bin_start"] for r in rows] == list(edges[:-1])
    else:
        assert sum(r["trip_count"] for r in rows) == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    positions=st.lists(st.integers(min_value=-50, max_value=5000), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=6),
)
def test_numbering_is_a_stable_rank(spark, positions, parts):
    # Made-up positions; repeated positions stand for copies of one record.
    df = spark.createDataFrame([(p,) for p in positions], "src_row bigint").repartition(parts)
    rows = number_rows(df, ["src_row"], block_size=16).collect()
    got = sorted((r["id"], r["src_row"]) for r in rows)
    assert [i for i, _ in got] == list(range(1, len(positions) + 1))
    assert [p for _, p in got] == sorted(positions)
