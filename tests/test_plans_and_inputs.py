"""Plan shape (pushdown, pruning, no Python in the report path) and input checks."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from tests.conftest import data_root
from tripflow.operators import report
from tripflow.operators.filters import Filters, date_bounds
from tripflow.plans.load import full_refresh, numbered_trips
from tripflow.scratch import fresh_path
from tripflow.sources.parquet import (
    MissingColumnError,
    raw_schema_report,
    read_raw,
    read_trips,
)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def stored(spark):
    raw = read_raw(spark, os.path.join(data_root(), "sf0.01", "trip_records.parquet"))
    path = fresh_path(spark, "plans")
    full_refresh(spark, raw, path)
    return read_trips(spark, path, with_partition=True)


def test_date_filter_prunes_months_and_pushes_down(stored):
    f = Filters(dt.date(2025, 2, 3), dt.date(2025, 2, 9))
    plan = _plan(report.kpi_summary(stored, f))
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    assert "GreaterThanOrEqual(pickup_datetime" in plan and "LessThan(pickup_datetime" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "trip_distance" in read_schema and "passenger_count" not in read_schema


def test_date_bounds_read_two_months(stored):
    bounds = date_bounds(stored)
    plan = _plan(bounds)
    scan = next(n for n in plan.split("\n\n") if "ReadSchema: struct<pickup_datetime" in n)
    assert "PartitionFilters: [pickup_month" in scan and scan.count("Subquery") == 2
    assert bounds.collect() == date_bounds(stored.drop("pickup_month")).collect()
    assert date_bounds(stored.where("id < 0")).first()["min_date"] is None


def test_report_panels_run_without_python(stored):
    for df in (
        report.kpi_summary(stored, Filters()),
        report.trips_by_hour(stored, Filters()),
        report.daily_kpis(stored),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_numbering_gathers_only_totals_of_block_groups_in_one_partition(spark):
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001", "trip_records.parquet"))
    plan = _plan(numbered_trips(raw))
    nodes = plan.split("\n\n")
    single = [n for n in nodes if "Arguments: SinglePartition" in n]
    assert single
    assert all(re.search(r"Input \[2\]: \[_group#\d+L, _rows#\d+L\]", n) for n in single)


def test_bound_parameters_reject_text(spark, stored):
    with pytest.raises(TypeError):
        Filters("2024-12-01' OR '1'='1", dt.date(2024, 12, 31))
    f = Filters(dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    query = report.bound_parameter_query(spark, stored, f)
    assert tuple(query.first()) == tuple(report.kpi_summary(stored, f).first())
    assert "PartitionFilters: [isnotnull(pickup_month" in _plan(query)


def test_raw_schema_check_and_missing_column(spark):
    path = os.path.join(data_root(), "sf0.001", "trip_records.parquet")
    report_rows = raw_schema_report(spark, spark.read.parquet(path)).collect()
    assert all(r["present"] and r["usable"] for r in report_rows)
    broken = fresh_path(spark, "broken")
    spark.read.parquet(path).drop("fare_amount").write.parquet(broken)
    rows = {r["column_name"]: r for r in raw_schema_report(spark, spark.read.parquet(broken)).collect()}
    assert rows["fare_amount"]["present"] is False and rows["fare_amount"]["source_type"] is None
    with pytest.raises(MissingColumnError):
        read_raw(spark, broken)


def test_a_file_lacking_a_column_fails_the_scan(spark):
    path = os.path.join(data_root(), "sf0.001", "trip_records.parquet")
    folder = fresh_path(spark, "mixed")
    spark.read.parquet(path).write.parquet(f"{folder}/a")
    spark.read.parquet(path).drop("total_amount").write.parquet(f"{folder}/b")
    with pytest.raises(MissingColumnError):
        read_raw(spark, f"{folder}/a", f"{folder}/b")
