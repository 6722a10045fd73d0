"""Streaming jobs over several delivery files, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from tripflow.operators.clean import clean_trips
from tripflow.plans import jobs
from tripflow.schema import RAW_SCHEMA
from tripflow.scratch import fresh_path
from tripflow.sources.parquet import read_raw, read_trips
from tripflow.streaming import trips as stream


@pytest.fixture(scope="module")
def deliveries(spark):
    """The small raw table split into one Parquet file per delivery file."""
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001", "trip_records.parquet"))
    folder = fresh_path(spark, "deliveries")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for i, name in enumerate(files):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/part{i}")
    return raw, f"{folder}/part*"


def test_ingest_survives_a_restart(spark, deliveries):
    raw, source = deliveries
    run = fresh_path(spark, "ingest")
    first = stream.ingest(spark, source, f"{run}/sink", f"{run}/ck", max_files_per_trigger=1,
                          available_now=False)
    # Stop after the first micro-batch, then resume from the checkpoint.
    deadline = time.time() + 120
    while first.lastProgress is None and first.exception() is None and time.time() < deadline:
        first.awaitTermination(0.2)
    assert first.exception() is None
    first.stop()
    second = stream.ingest(spark, source, f"{run}/sink", f"{run}/ck", max_files_per_trigger=1)
    stream.wait(second)
    out = read_trips(spark, f"{run}/sink")
    expected = clean_trips(raw).count()
    assert out.count() == expected
    assert out.select("id").distinct().count() == expected
    got = sorted(tuple(r)[1:] for r in out.collect())
    want = sorted(tuple(r)[1:] for r in clean_trips(raw).drop("source_file").collect())
    assert got == want


def test_running_figures_after_restart(spark, deliveries):
    raw, source = deliveries
    run = fresh_path(spark, "kpis")
    q = stream.running_kpis(spark, source, f"{run}/r", f"{run}/ck", max_files_per_trigger=2)
    stream.wait(q)
    q = stream.running_kpis(spark, source, f"{run}/r", f"{run}/ck", max_files_per_trigger=2)
    stream.wait(q)
    row = spark.read.parquet(f"{run}/r").first()
    assert row["total_trips"] == clean_trips(raw).count()
    hours_run = fresh_path(spark, "hours")
    q = stream.running_trips_by_hour(spark, source, f"{hours_run}/r", f"{hours_run}/ck",
                                     max_files_per_trigger=1)
    stream.wait(q)
    hours = spark.read.parquet(f"{hours_run}/r")
    assert hours.agg(F.sum("trip_count")).first()[0] == row["total_trips"]


def test_daily_counts_do_not_depend_on_batches(spark, deliveries):
    _, source = deliveries
    for files in (1, None):
        run = fresh_path(spark, "daily")
        stream.wait(stream.daily_trend_with_watermark(
            spark, source, f"{run}/sink", f"{run}/ck", max_files_per_trigger=files
        ))
        assert_same(stream.daily_trend(spark, f"{run}/sink"), stream.STREAMING_DAILY_TREND_SQL,
                    os.path.join(data_root(), "sf0.001"))


def test_ingest_stops_on_a_file_without_a_needed_column(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "trip_records.parquet"))
    folder = fresh_path(spark, "broken-deliveries")
    raw.limit(50).coalesce(1).write.parquet(f"{folder}/part0")
    raw.limit(50).drop("fare_amount").coalesce(1).write.parquet(f"{folder}/part1")
    run = fresh_path(spark, "ingest-broken")
    query = stream.ingest(spark, f"{folder}/part*", f"{run}/sink", f"{run}/ck")
    with pytest.raises(Exception, match="fare_amount"):
        stream.wait(query)


def test_late_and_future_pickups_close_no_date(spark):
    """Made-up deliveries: a clock that runs years ahead, and trips two and three months late."""
    folder, run = fresh_path(spark, "late-deliveries"), fresh_path(spark, "watermark")
    files = {
        "2025-01": [(2025, 1, 10), (2025, 1, 31), (2031, 5, 1)],
        "2025-03": [(2025, 3, 1), (2025, 1, 10), (2024, 12, 31)],
        "2025-04": [(2025, 4, 2), (2025, 1, 10), (2025, 2, 1)],
    }
    for i, (month, days) in enumerate(files.items()):
        rows = [
            (n, f"trips_{month}.parquet", dt.datetime(*day, 9), dt.datetime(*day, 10), 1.0, 2.0, 10.0, 12.0)
            for n, day in enumerate(days)
        ]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
        # One run for each delivery: every later one resumes from the checkpoint.
        stream.wait(stream.daily_trend_with_watermark(
            spark, f"{folder}/part*", f"{run}/sink", f"{run}/ck"
        ))
    assert sorted(map(tuple, stream.daily_trend(spark, f"{run}/sink").collect())) == [
        (dt.date(2025, 1, 10), 2, True), (dt.date(2025, 1, 31), 1, True), (dt.date(2025, 2, 1), 1, False),
        (dt.date(2025, 3, 1), 1, False), (dt.date(2025, 4, 2), 1, False),
    ]
    faults = spark.read.parquet(f"{run}/sink").filter("clock_faults > 0").select("trip_date", "clock_faults")
    assert faults.collect() == [(dt.date(2025, 1, 1), 1)]


def test_resent_records_after_a_restart(spark):
    """Copies in one batch, in later batches of the same file, and around a stop with input left."""
    run = fresh_path(spark, "resent")
    parts = [(1, [1, 2, 2, 3]), (1, [3, 4, 2]), (2, [11, 12, 11]), (2, [12, 13, 11])]
    for i, (month, positions) in enumerate(parts):
        rows = spark.createDataFrame([(p, f"trips_2025-0{month}.parquet") for p in positions], "src_row long, source_file string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name not in rows.columns]
        rows.select("*", *missing).coalesce(1).write.parquet(f"{run}/source/part{i}")
        if i in (1, 3):  # the first run ends before the last two parts arrive
            query = stream.watch_resent_records(
                spark, f"{run}/source/part*", f"{run}/sink", f"{run}/ck", max_files_per_trigger=1
            )
            stream.wait(query, 120)
    alarms = sorted((r["src_row"], r["copy_no"]) for r in stream.resent_records(spark, f"{run}/sink").collect())
    assert alarms == [(2, 2), (2, 3), (3, 2), (11, 2), (11, 3), (12, 2)]
    states = spark.read.format("statestore").load(f"{run}/ck")
    assert {r["key"]["source_file"] for r in states.collect()} == {"trips_2025-02.parquet"}


def test_resent_records_match_their_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same(jobs.streaming_resent_records(spark, folder), stream.STREAMING_RESENT_RECORDS_SQL, folder)
