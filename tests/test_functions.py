"""Cent rounding, missing values and the histogram's span and bins."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.functions.scalar import round_cents
from tripflow.operators import histogram
from tripflow.operators.filters import Filters, distance_values
from tripflow.sources.parquet import read_trips


@pytest.mark.parametrize(
    "value, expected",
    [
        (0.125, 0.13),
        (-0.125, -0.13),
        (1.005, 1.01),
        (1.0049999999999997, 1.01),
        (1234567.1249999995, 1234567.13),
        (None, 0.0),
        (2.675, 2.68),
        (0.0, 0.0),
    ],
)
def test_round_cents(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_cents(F.col("x"))).first()[0] == expected


def test_round_cents_passes_nan_and_infinity(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (3.0e25,)], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    assert np.isnan(got[0]) and got[1] == float("inf") and got[2] == 3.0e25


def test_histogram_constant_and_empty(spark):
    same = spark.createDataFrame([(2.0,), (2.0,)], "trip_distance double")
    rows = histogram.histogram_of(spark, same).collect()
    assert rows[0]["bin_start"] == 1.5 and rows[-1]["bin_end"] == 2.5
    assert {r["bin"]: r["trip_count"] for r in rows if r["trip_count"]} == {15: 2}
    empty = spark.createDataFrame([], "trip_distance double")
    rows = histogram.histogram_of(spark, empty).collect()
    assert len(rows) == 30 and sum(r["trip_count"] for r in rows) == 0
    assert rows[0]["bin_start"] == 0.0 and rows[-1]["bin_end"] == 1.0


@pytest.mark.parametrize("cap", [5, 12, 30, 47])
def test_histogram_matches_numpy(spark, cap):
    trips = read_trips(spark, os.path.join(data_root(), "sf0.01", "taxi_trips.parquet"))
    f = Filters(max_distance=cap)
    values = [r[0] for r in distance_values(trips, f).collect()]
    want, edges = np.histogram(values, bins=30)
    rows = histogram.distance_histogram(spark, trips, f).collect()
    assert [r["trip_count"] for r in rows] == list(want)
    assert [r["bin_start"] for r in rows] == list(edges[:-1])
    assert rows[-1]["bin_end"] == edges[-1]
