"""CSV transfer: lossless export and strict line validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.schema import CSV_SCHEMA
from tripflow.scratch import fresh_path
from tripflow.sources import csv


def test_export_round_trip_is_exact(spark):
    # Made-up values covering microseconds, whole seconds, NULLs and special doubles.
    rows = [
        (dt.datetime(2025, 1, 1, 8, 0, 0, 1), dt.datetime(2025, 1, 1, 9), 1, 0.1, -0.0, 1e-300),
        (dt.datetime(2025, 1, 2), None, None, float("nan"), float("inf"), -float("inf")),
        (None, dt.datetime(2025, 1, 3, 23, 59, 59, 999999), 0, 1 / 3, 2.675, -12.5),
    ]
    df = spark.createDataFrame(rows, CSV_SCHEMA)
    path = fresh_path(spark, "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path)
    diff = csv.multiset_difference(df, back, list(df.columns)).first()["rows_differing"]
    assert diff == 0
    text = sorted(r[0] for r in spark.read.text(path).collect())
    assert "2025-01-01 08:00:00.000001,2025-01-01 09:00:00,1,0.1,-0.0,1.0E-300" in text
    assert ",2025-01-03 23:59:59.999999,0," in text[0]


def test_export_keeps_times_that_the_session_zone_skips(spark):
    skipped = "2025-03-09 02:30:00"  # summer time begins in the tests' zone
    one = spark.sql(f"SELECT timestamp_ntz'{skipped}' AS a, timestamp_ntz'{skipped}.5' AS b, 1, 1D, 1D, 1D")
    path = fresh_path(spark, "csv")
    csv.write_csv(one.toDF(*CSV_SCHEMA.names), path)
    assert [r[0] for r in spark.read.text(path).collect()] == [f"{skipped},{skipped}.500000,1,1.0,1.0,1.0"]
    back = csv.read_csv(spark, path).selectExpr("string(pickup_datetime)", "string(dropoff_datetime)")
    assert tuple(back.first()) == (skipped, f"{skipped}.5")


def test_multiset_difference_counts_both_sides(spark):
    a = spark.createDataFrame([(1.0,), (1.0,), (0.0,)], "x double")
    b = spark.createDataFrame([(1.0,), (-0.0,), (2.0,)], "x double")
    assert csv.multiset_difference(a, b, ["x"]).first()["rows_differing"] == 4


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_validation(spark):
    # Made-up transfer lines, good and bad.
    good = [
        "2025-01-03 19:25:58,2025-01-03 19:31:30,1,0.49,8.63,14.59",
        "2025-01-03 19:25:58.5,2025-01-03 19:31:30.123456,+2,-1e3,NaN,-Infinity",
        ",,,,,",
    ]
    bad = [
        "2025-01-03 19:25:58,2025-01-03 19:31:30,1,0.49,8.63",
        "2025-01-03 19:25:58,2025-01-03 19:31:30,2.0,0.49,8.63,14.59",
        "2025-02-30 19:25:58,2025-01-03 19:31:30,1,0.49,8.63,14.59",
        "2025-01-03T19:25:58,2025-01-03 19:31:30,1,0.49,8.63,14.59",
        "2025-01-03 19:25:58+01:00,2025-01-03 19:31:30,1,0.49,8.63,14.59",
        "2025-01-03 19:25:58,2025-01-03 19:31:30,1, 0.49,8.63,14.59",
        "2025-01-03 19:25:58,2025-01-03 19:31:30,1,ten,8.63,14.59",
        "2025-01-03 19:25:58,2025-01-03 19:31:30,１,0.49,8.63,14.59",
        "2025-01-03 19:25:58,2025-01-03 19:31:30,99999999999,0.49,8.63,14.59",
        "pickup_datetime,dropoff_datetime,passenger_count,trip_distance,fare_amount,total_amount",
        "",
    ]
    lines = _lines(spark, [("f", i + 1, t) for i, t in enumerate(good + bad)])
    parsed = {r["line_no"]: r for r in csv.parse_lines(lines).collect()}
    assert [n for n, r in sorted(parsed.items()) if r["reason"] is None] == [1, 2, 3]
    second = parsed[2]
    assert second["passenger_count"] == 2 and second["trip_distance"] == -1000.0
    assert second["dropoff_datetime"] == dt.datetime(2025, 1, 3, 19, 31, 30, 123456)
    assert all(parsed[3][c] is None for c in CSV_SCHEMA.fieldNames())


def test_bulk_load_rejects_whole_files(spark):
    ok = "2025-01-03 19:25:58,2025-01-03 19:31:30,1,0.49,8.63,14.59"
    lines = _lines(spark, [("a", 1, ok), ("a", 2, ok), ("b", 1, ok), ("b", 2, "junk"), ("b", 3, "")])
    good, rejected = csv.bulk_load_lines(lines)
    assert sorted((r["file_name"], r["line_no"]) for r in good.collect()) == [("a", 1), ("a", 2)]
    assert [(r["file_name"], r["first_bad_line"]) for r in rejected.collect()] == [("b", 2)]
    good, bad = csv.quarantine_load_lines(lines)
    assert good.count() == 3 and bad.count() == 2
    assert set(bad.columns) == {"file_name", "line_no", "line", "reason"}


def test_read_lines_numbers_lines(spark):
    path = fresh_path(spark, "lines")
    spark.createDataFrame([("x,1",), ("y,2",)], "v string").coalesce(1).write.text(path)
    lines = csv.read_lines(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "x,1"), (2, "y,2")]
    assert F is not None


def test_line_breaks_in_fields_are_bad(spark):
    # Made-up transfer lines whose last field ends in a carriage return or line feed.
    good = "2025-01-01 00:00:00,2025-01-01 00:10:00,1,2.5,10.0,14.59"
    rows = [("f", 1, good), ("f", 2, good + "\r"), ("f", 3, good + "\n")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    reasons = [r["reason"] for r in csv.parse_lines(lines).orderBy("line_no").collect()]
    assert reasons == [None, "bad total_amount", "bad total_amount"]


def test_equal_file_names_in_two_folders_stay_apart(spark, tmp_path):
    for folder, text in (("a", "1"), ("b", "2")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.csv").write_text(text)
    rows = csv.read_lines(spark, f"{tmp_path}/*/x.csv").collect()
    assert len({r["file_name"] for r in rows}) == 2
