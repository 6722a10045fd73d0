"""Full refresh, incremental loads and month refresh on fresh tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.edge_rows import edge_raw
from tripflow.plans import load
from tripflow.scratch import fresh_path
from tripflow.sources import table
from tripflow.sources.parquet import read_raw, read_trips


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw(spark, os.path.join(data_root(), "sf0.001", "trip_records.parquet"))


def _rows(spark, path):
    return sorted(tuple(r) for r in read_trips(spark, path).collect())


def test_create_if_absent_keeps_existing_rows(spark, raw):
    path = fresh_path(spark, "t")
    assert table.ensure_table(spark, path) is False
    assert read_trips(spark, path).count() == 0
    load.full_refresh(spark, raw, path)
    before = _rows(spark, path)
    assert table.ensure_table(spark, path) is True
    assert _rows(spark, path) == before


def test_reload_is_idempotent_and_removes_old_months(spark, raw):
    path = fresh_path(spark, "t")
    first = load.full_refresh(spark, raw, path).first()
    assert first["rows_ready"] == first["rows_loaded"]
    rows = _rows(spark, path)
    load.full_refresh(spark, raw, path)
    assert _rows(spark, path) == rows
    load.full_refresh(spark, edge_raw(spark), path)
    months = {r[0] for r in read_trips(spark, path, with_partition=True).select("pickup_month").distinct().collect()}
    assert len(_rows(spark, path)) == 12
    assert {m.isoformat()[:7] for m in months} <= {"2024-12", "2025-01"}


def test_full_refresh_of_an_empty_delivery(spark, raw):
    path = fresh_path(spark, "t")
    load.full_refresh(spark, raw, path)
    summary = load.full_refresh(spark, raw.limit(0), path).first()
    assert tuple(summary) == (0, 0)
    assert read_trips(spark, path).count() == 0


def test_replace_with_no_rows_leaves_empty_readable_table(spark, raw):
    path = fresh_path(spark, "t")
    load.full_refresh(spark, raw, path)
    table.replace_trips(table.empty_trips(spark), path)
    assert read_trips(spark, path).count() == 0
    load.full_refresh(spark, raw, path)
    table.truncate_trips(spark, path)
    assert read_trips(spark, path).count() == 0 and table.max_id(spark, path) == 0


def test_new_files_load_once_and_continue_ids(spark, raw):
    path = fresh_path(spark, "t")
    table.replace_trips(load.numbered_trips(edge_raw(spark)), path)
    first = raw.where(F.col("source_file") <= "trips_2025-03.parquet")
    added = load.load_new_files(spark, first, path).count()
    again = load.load_new_files(spark, first, path).count()
    assert again == 0
    more = load.load_new_files(spark, raw, path).count()
    logged = load._largest_id(spark, load.read_load_log(spark, path), path)
    assert logged == table.max_id(spark, path)
    total = read_trips(spark, path)
    ids = sorted(r["id"] for r in total.select("id").collect())
    assert ids == list(range(1, 13 + added + more))
    assert total.count() == 12 + load.numbered_trips(raw).count()


class Stopped(Exception):
    """Stands for a lost driver in these tests."""


def stop_in(monkeypatch, name: str, keep):
    """Let the table's write step ``name`` write only the rows that ``keep`` selects, then stop."""
    write = getattr(table, name)

    def part(rows, *args):
        write(rows.where(keep), args[0])
        raise Stopped

    monkeypatch.setattr(table, name, part)


def test_new_files_recover_from_a_stopped_run(spark, raw, monkeypatch):
    path = fresh_path(spark, "t")
    table.replace_trips(load.numbered_trips(edge_raw(spark)), path)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    planned = load.numbered_trips(raw, 12, by_file=True)
    # Stop after the plan is logged and half of the run's rows are written.
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_in(patch, "append_trips", F.pmod("id", F.lit(2)) == 0)
        load.load_new_files(spark, raw, path)
    status = load.load_log_status(spark, path).collect()
    assert len(status) == len(files) and not any(r["committed"] for r in status)
    # Another delivery can't take the stopped one's place.
    before = _rows(spark, path)
    with pytest.raises(load.UnfinishedLoadError):
        load.load_new_files(spark, raw.where(F.col("source_file") != files[0]), path)
    with pytest.raises(load.UnfinishedLoadError):
        load.refresh_months(spark, raw, path)
    assert _rows(spark, path) == before
    load.load_new_files(spark, raw, path)
    assert all(r["committed"] for r in load.load_log_status(spark, path).collect())
    expected = sorted(tuple(r) for r in load.numbered_trips(edge_raw(spark)).collect()) + sorted(
        tuple(r) for r in planned.collect()
    )
    assert _rows(spark, path) == sorted(expected)
    assert load.load_new_files(spark, raw, path).count() == 0


def test_readers_see_old_rows_while_a_full_refresh_is_stopped(spark, raw, monkeypatch):
    path = fresh_path(spark, "t")
    load.full_refresh(spark, edge_raw(spark), path)
    before = _rows(spark, path)
    for step, keep in (("write_rows", F.lit(False)), ("write_rows", F.col("id") < 50)):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_in(patch, step, keep)
            load.full_refresh(spark, raw, path)
        assert _rows(spark, path) == before
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(load, "_write_log", lambda *_: (_ for _ in ()).throw(Stopped))
        load.full_refresh(spark, raw, path)
    assert _rows(spark, path) == before
    load.full_refresh(spark, raw, path)
    assert _rows(spark, path) == sorted(tuple(r) for r in load.numbered_trips(raw).collect())
    # The log came with the rows, so nothing is loaded again.
    assert load.load_new_files(spark, raw, path).count() == 0


def test_files_of_a_month_refresh_are_not_appended_again(spark, raw):
    path = fresh_path(spark, "t")
    stored = load.refresh_months(spark, raw, path).count()
    assert load.load_new_files(spark, raw, path).count() == 0
    assert read_trips(spark, path).count() == stored


def test_corrected_month_gets_new_ids(spark, raw, monkeypatch):
    path = fresh_path(spark, "t")
    table.replace_trips(load.numbered_trips(edge_raw(spark)), path)
    first = load.refresh_months(spark, raw, path).count()
    largest = table.max_id(spark, path)
    # Made-up correction: the same files with one column changed and some records gone.
    corrected = raw.where(F.col("src_row") % 5 != 0).withColumn("fare_amount", F.col("fare_amount") + 1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_in(patch, "replace_months", F.col("pickup_datetime") < F.lit("2025-03-01").cast("timestamp_ntz"))
        load.refresh_months(spark, corrected, path)
    rows = load.refresh_months(spark, corrected, path).collect()
    ids = sorted(r["id"] for r in rows)
    new = [i for i in ids if i > largest]
    assert len(set(ids)) == len(ids) < first
    assert new == list(range(largest + 1, largest + 1 + load.numbered_trips(corrected).count()))


def test_month_refresh_keeps_other_months_and_reruns_the_same(spark, raw):
    path = fresh_path(spark, "t")
    stored = load.numbered_trips(edge_raw(spark))
    table.replace_trips(stored, path)
    delivery = raw.where(F.col("tpep_pickup_datetime") >= F.lit("2025-02-01").cast("timestamp_ntz"))
    once = sorted(tuple(r) for r in load.refresh_months(spark, delivery, path).collect())
    twice = sorted(tuple(r) for r in load.refresh_months(spark, delivery, path).collect())
    assert once == twice
    kept = [r for r in once if r[0] <= 12]
    assert len(kept) == 12
    new_ids = sorted(r[0] for r in once if r[0] > 12)
    assert new_ids == list(range(13, 13 + len(new_ids)))


def test_csv_lines_replace_table_in_file_and_line_order(spark):
    ok = "2025-01-03 19:25:58,2025-01-03 19:31:30,{},0.49,8.63,14.59"
    # Made-up transfer files: "b" holds a bad line and loads nothing.
    lines = spark.createDataFrame(
        [("c", 2, ok.format(3)), ("a", 1, ok.format(1)), ("c", 1, ok.format(2)),
         ("b", 1, ok.format(9)), ("b", 2, "bad")],
        "file_name string, line_no bigint, line string",
    )
    path = fresh_path(spark, "t")
    summary = load.load_csv_lines(spark, lines, path).first()
    assert tuple(summary) == (2, 1, 3)
    rows = read_trips(spark, path).orderBy("id").collect()
    assert [(r["id"], r["passenger_count"]) for r in rows] == [(1, 1), (2, 2), (3, 3)]


def test_scale_settings_size_partitions():
    from tripflow.settings import scale_settings

    conf = scale_settings(100 * (1 << 40), total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_files_without_positions_number_by_file_then_row(spark):
    src = os.path.join(data_root(), "sf0.001", "trip_records.parquet")
    folder = fresh_path(spark, "plain")
    full = spark.read.parquet(src).orderBy("src_row")
    first = full.where(F.col("src_row") <= 600).drop("src_row", "source_file")
    second = full.where(F.col("src_row") > 600).drop("src_row", "source_file")
    first.coalesce(1).write.parquet(f"{folder}/a")
    second.coalesce(1).write.parquet(f"{folder}/b")
    raw = read_raw(spark, f"{folder}/a", f"{folder}/b")
    path = fresh_path(spark, "t")
    load.full_refresh(spark, raw, path)
    got = [tuple(r)[1:] for r in read_trips(spark, path).orderBy("id").collect()]
    want = [tuple(r)[1:] for r in load.numbered_trips(
        read_raw(spark, src)).orderBy("id").collect()]
    assert got == want


def test_apply_settings_on_a_separate_session(spark):
    from tripflow.settings import apply_settings, scale_settings

    other = spark.newSession()
    apply_settings(other, scale_settings(1 << 30, total_cores=4))
    assert other.conf.get("spark.sql.shuffle.partitions") == "8"
    assert other.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == "5000"
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") != "5000"


def test_new_files_after_a_full_refresh_skip_the_refreshed_files(spark, raw):
    path = fresh_path(spark, "t")
    early = raw.where(F.col("source_file") <= "trips_2025-02.parquet")
    load.full_refresh(spark, early, path)
    added = load.load_new_files(spark, raw, path)
    assert added.count() == load.numbered_trips(raw).count() - load.numbered_trips(early).count()
    ids = sorted(r["id"] for r in read_trips(spark, path).select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
