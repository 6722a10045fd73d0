"""The command-line subcommands, run in the test session."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tripflow.cli import run
from tripflow.scratch import fresh_path
from tripflow.sources.parquet import read_trips


def test_load_then_report_and_requests(spark):
    small = os.path.join(data_root(), "sf0.001")
    table = fresh_path(spark, "cli-table")
    summary = run(spark, ["load", os.path.join(small, "trip_records.parquet"), "--table", table])
    assert summary["rows_ready"] == summary["rows_loaded"] == read_trips(spark, table).count()
    out = fresh_path(spark, "cli-report")
    sizes = run(spark, ["report", "--table", table, "--out", out, "--start", "2025-02-01",
                        "--end", "2025-02-28", "--max-distance", "12"])
    assert sizes["histogram"] == 30
    assert spark.read.parquet(f"{out}/hourly").count() == sizes["hourly"]
    out2 = fresh_path(spark, "cli-requests")
    result = run(spark, ["requests", "--table", table, "--requests",
                         os.path.join(small, "report_requests.parquet"), "--out", out2])
    assert "kpis" in result["panels"]
    assert spark.read.parquet(f"{out2}/kpis").count() == spark.read.parquet(
        os.path.join(small, "report_requests.parquet")).count()
