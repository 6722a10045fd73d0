"""Cleaning and report rules on a small made-up delivery with one row per rule."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.edge_rows import edge_raw
from tripflow.operators import filters, histogram, report
from tripflow.operators.clean import clean_trips, incomplete_records
from tripflow.operators.filters import Filters
from tripflow.plans.load import numbered_trips

JAN1, JAN2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


@pytest.fixture(scope="module")
def trips(spark):
    return numbered_trips(edge_raw(spark)).cache()


def test_cleaning_keeps_twelve_and_truncates(spark, trips):
    raw = edge_raw(spark)
    assert clean_trips(raw).count() == 12
    dropped = {r["src_row"]: r["missing_column"] for r in incomplete_records(raw).collect()}
    assert dropped == {4: "passenger_count", 5: "tpep_dropoff_datetime", 6: "total_amount"}
    rows = {r["id"]: r for r in trips.collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[2]["passenger_count"] == 2 and rows[3]["passenger_count"] == 2


def test_date_bounds(trips):
    row = filters.date_bounds(trips).first()
    assert (row["min_date"], row["max_date"]) == (dt.date(2024, 12, 31), dt.date(2025, 1, 3))


def test_kpis_for_range_and_full_span(trips):
    row = report.kpi_summary(trips, Filters(JAN1, JAN2)).first()
    assert tuple(row) == (10, 42.60, 8.21, 461.25)
    row = report.kpi_summary(trips, Filters()).first()
    assert tuple(row) == (12, 37.00, 7.18, 483.25)


def test_grouped_panels(trips):
    f = Filters(JAN1, JAN2)
    hours = [tuple(r) for r in report.trips_by_hour(trips, f).collect()]
    assert hours == [(0, 1), (8, 3), (12, 2), (13, 1), (14, 1), (20, 1), (23, 1)]
    days = [tuple(r) for r in report.daily_trend(trips, f).collect()]
    assert days == [(JAN1, 4), (JAN2, 6)]
    seats = [tuple(r) for r in report.passenger_distribution(trips, f).collect()]
    assert seats == [(0, 1), (1, 5), (2, 2), (3, 1), (4, 1)]


def test_distance_values_and_histogram(spark, trips):
    f = Filters(JAN1, JAN2)
    values = sorted(r[0] for r in filters.distance_values(trips, f).collect())
    assert len(values) == 8
    hist = histogram.distance_histogram(spark, trips, f).collect()
    counts = {r["bin"]: r["trip_count"] for r in hist if r["trip_count"]}
    assert counts == {0: 1, 1: 1, 2: 2, 3: 1, 4: 1, 10: 1, 29: 1}
    assert hist[0]["bin_start"] == 0.0 and hist[-1]["bin_end"] == 30.0
    np_counts, np_edges = np.histogram(values, bins=30)
    assert [r["trip_count"] for r in hist] == list(np_counts)
    assert [r["bin_start"] for r in hist] == list(np_edges[:-1])


def test_limited_panels(trips):
    f = Filters(JAN1, JAN2)
    plausible_ids = sorted(r["id"] for r in filters.plausible_fares(trips, f).collect())
    assert plausible_ids == [1, 2, 3, 4]
    points = report.fare_vs_distance(trips, f).collect()
    assert len(points) == 4
    sample_ids = sorted(r["id"] for r in report.raw_sample(trips, f).collect())
    assert sample_ids == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12]


def test_reversed_range_is_empty(trips):
    f = Filters(JAN2, JAN1)
    assert tuple(report.kpi_summary(trips, f).first()) == (0, 0.0, 0.0, 0.0)
    assert report.has_data(trips, f).first()["has_data"] is False


def test_report_panels_agree_with_panel_sizes(spark, trips):
    from tripflow.plans.report import panel_sizes, report_panels

    for f in (Filters(JAN1, JAN2), Filters(), Filters(JAN2, JAN1, max_distance=5, max_fare=20)):
        panels = report_panels(spark, trips, f)
        sizes = {r["panel"]: r["row_count"] for r in panel_sizes(spark, trips, f).collect()}
        assert set(panels) == set(sizes)
        for name, df in panels.items():
            assert df.count() == sizes[name], name


def test_grouped_panels_match_the_single_panels(spark, trips):
    from tripflow.plans.report import grouped_panels

    for f in (Filters(JAN1, JAN2), Filters(), Filters(JAN2, JAN1)):
        shared = grouped_panels(spark, trips, f)
        assert tuple(shared["kpis"].first()) == tuple(report.kpi_summary(trips, f).first())
        for name, single in (
            ("hourly", report.trips_by_hour(trips, f)),
            ("daily", report.daily_trend(trips, f)),
            ("passengers", report.passenger_distribution(trips, f)),
        ):
            assert [tuple(r) for r in shared[name].collect()] == [tuple(r) for r in single.collect()]
            assert shared[name].columns == single.columns
