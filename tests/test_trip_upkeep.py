"""Plain monthly files, packing, the stored summary, revisions and trips under way, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import NAN, edge_raw, ts
from tripflow.functions.scalar import month_start
from tripflow.operators import report
from tripflow.operators.changes import differing_blocks, in_blocks, version_changes
from tripflow.operators.clean import clean_trips
from tripflow.operators.concurrency import peak_trips_under_way
from tripflow.operators.filters import Filters
from tripflow.operators.revisions import monthly_kpi_revisions
from tripflow.operators.summary import report_from_summary, summarise
from tripflow.plans import load, summary, upkeep
from tripflow.schema import PARTITION_COLUMN, RAW_SCHEMA, STORED_SCHEMA
from tripflow.scratch import fresh_path
from tripflow.sources import table
from tripflow.sources.parquet import MissingColumnError, read_raw, read_trips
from tripflow.sources.versions import VERSIONS, current_folder, file_system

PLAIN = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count {}, "
    "trip_distance double, fare_amount {}, total_amount double, extra string"
)
DAY = "2025-01-0{} 10:00:00"


def plain_file(spark, path: str, whole: bool, rows: list) -> None:
    """One file without positions; ``rows`` hold day, passengers and distance (made up)."""
    kinds = ("bigint", "float") if whole else ("double", "decimal(8,2)")
    fares = [F.col("fare_amount").cast(kinds[1]).alias("fare_amount")]
    values = [(ts(DAY.format(d)), ts(DAY.format(d)), p, x, 1.5, 2.0, "x") for d, p, x in rows]
    df = spark.createDataFrame(values, PLAIN.format(kinds[0], "double")).coalesce(1)
    df.select(*[c for c in df.columns if c != "fare_amount"], *fares).write.parquet(path)


def test_files_with_different_types_load_in_order(spark):
    folder = fresh_path(spark, "monthly files")  # the name has a blank
    plain_file(spark, f"{folder}/b", True, [(3, 2, 3.0), (1, None, 4.0), (1, 4, 5.0)])
    plain_file(spark, f"{folder}/a", False, [(2, 2.9, 1.0), (2, 2.9, 1.0), (1, NAN, 2.0)])
    path = fresh_path(spark, "monthly table")
    for order in ("ab", "ba"):
        load.full_refresh(spark, read_raw(spark, *[f"{folder}/{f}" for f in order]), path)
        rows = [(r.id, r.pickup_datetime.day, r.passenger_count, r.trip_distance, r.fare_amount)
                for r in read_trips(spark, path).orderBy("id").collect()]
        assert rows == [(1, 2, 2, 1.0, 1.5), (2, 2, 2, 1.0, 1.5), (3, 3, 2, 3.0, 1.5), (4, 1, 4, 5.0, 1.5)]


def test_a_file_without_a_column_leaves_the_table_as_it_was(spark):
    folder, path = fresh_path(spark, "monthly_files"), fresh_path(spark, "monthly_table")
    plain_file(spark, f"{folder}/a", False, [(1, 1.0, 1.0)])
    load.full_refresh(spark, read_raw(spark, f"{folder}/a"), path)
    spark.read.parquet(f"{folder}/a").drop("total_amount").write.parquet(f"{folder}/b")
    with pytest.raises(MissingColumnError, match="total_amount"):
        load.full_refresh(spark, read_raw(spark, f"{folder}/a", f"{folder}/b"), path)
    assert read_trips(spark, path).count() == 1


def files_by_month(spark, path: str) -> dict:
    rows = spark.read.schema(STORED_SCHEMA).parquet(current_folder(spark, path))
    counts = rows.groupBy(PARTITION_COLUMN).agg(F.countDistinct("_metadata.file_path").alias("n"))
    return {r[PARTITION_COLUMN]: r["n"] for r in counts.collect()}


def small_files(spark) -> str:
    """A table of three months and trips without a pickup, each in several files."""
    path = fresh_path(spark, "small_files")
    pickup = F.expr("CASE WHEN id % 10 < 9 THEN timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(id % 85) END")
    trips = spark.range(1, 601).select(
        "id", pickup.alias("pickup_datetime"), pickup.alias("dropoff_datetime"), F.lit(1).alias("passenger_count"),
        *[(F.col("id") / 3).alias(c) for c in ("trip_distance", "fare_amount", "total_amount")],
    )
    months = trips.withColumn(PARTITION_COLUMN, month_start("pickup_datetime"))
    months.repartition(7).write.partitionBy(PARTITION_COLUMN).parquet(path)
    return path


def test_packing_leaves_fewer_files_and_the_same_rows(spark):
    path = small_files(spark)
    rows, before = sorted(map(str, read_trips(spark, path).collect())), files_by_month(spark, path)
    size = spark.read.parquet(path).select("_metadata.file_size").first()[0]
    told = upkeep.compact_table(spark, path, target_bytes=3 * size).collect()
    after = files_by_month(spark, path)
    assert {r[0]: (r[1], r[2]) for r in told} == {m: (before[m], after[m]) for m in before}
    assert len(after) == 4 and all(after[m] < before[m] == 7 for m in before)
    assert sorted(map(str, read_trips(spark, path).collect())) == rows
    folder = current_folder(spark, path)
    upkeep.compact_table(spark, path, target_bytes=1)
    assert current_folder(spark, path) == folder  # nothing to pack, nothing written


def test_packing_keeps_the_load_log_and_survives_a_stop(spark, monkeypatch):
    path = small_files(spark)
    added = load.load_new_files(spark, edge_raw(spark), path).count()
    rows = sorted(map(str, read_trips(spark, path).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(upkeep, "read_trips", stop)  # after the new files are written
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact_table(spark, path)
    fs, versions = file_system(spark, f"{path}/{VERSIONS}/*")
    assert sorted(map(str, read_trips(spark, path).collect())) == rows and not list(fs.globStatus(versions) or [])
    upkeep.compact_table(spark, path)
    assert sorted(map(str, read_trips(spark, path).collect())) == rows
    assert added and load.load_new_files(spark, edge_raw(spark), path).count() == 0  # still known as loaded


def figures(df) -> dict:
    return {tuple(r)[:3]: [None if x != x else round(x, 6) for x in tuple(r)[3:]] for r in df.collect()}


def test_summary_counts_each_delivery_once(spark, monkeypatch):
    old = spark.createDataFrame(
        [(1, ts("2025-01-01 08:01:00"), None, None, NAN, None, 5.0), (2, None, None, 1, 1.0, 1.0, 1.0),
         (3, ts("2025-01-01 08:02:00"), None, 2, 1.0, 2.0, 3.0)], STORED_SCHEMA,
    )
    raw, path = edge_raw(spark), fresh_path(spark, "summary")
    second = raw.where("src_row < 5").withColumn("source_file", F.lit("trips_2025-02.parquet"))
    summary.create_summary(old, path)
    before = figures(summary.read_summary(spark, path))
    assert before[(dt.date(2025, 1, 1), 8, None)] == [1, 0, 1, 0.0, None, 5.0]

    publish = summary.merge
    monkeypatch.setattr(summary, "merge", lambda *_: publish(*_).withColumn("fare_sum", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        summary.refresh_summary(raw, path)
    monkeypatch.undo()
    assert figures(summary.read_summary(spark, path)) == before

    summary.refresh_summary(raw, path)
    got = summary.refresh_summary(raw.unionByName(second), path)
    stored = old.drop("id")
    trips = stored.unionByName(clean_trips(raw).select(stored.columns)).unionByName(clean_trips(second).select(stored.columns))
    assert figures(got) == figures(summarise(trips))
    with pytest.raises(summary.ChangedDeliveryError):
        summary.refresh_summary(raw.where("src_row > 3"), path)

    for f in (Filters(), Filters(dt.date(2025, 1, 2), dt.date(2025, 1, 2)), Filters(dt.date(1999, 1, 1), dt.date(1999, 1, 1))):
        panels = report_from_summary(got, f)
        assert str(panels["kpis"].collect()) == str(report.kpi_summary(trips, f).collect())
        assert panels["hourly"].collect() == report.trips_by_hour(trips, f).collect()
        assert panels["daily"].collect() == report.daily_trend(trips, f).collect()
        assert panels["passengers"].collect() == report.passenger_distribution(trips, f).collect()


def test_summary_does_not_gather_a_delivery_by_file(spark, monkeypatch, capsys):
    raw, path = edge_raw(spark), fresh_path(spark, "summary")
    summary.create_summary(table.empty_trips(spark), path)
    clean, seen = summary.clean_trips, []
    monkeypatch.setattr(summary, "clean_trips", lambda batch: clean(seen.append(batch) or batch))
    summary.refresh_summary(raw, path)
    capsys.readouterr()
    seen[0].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_revisions_add_up_in_the_order_of_files(spark):
    trip = ("2025-01-31 23:59:59.999999", "2025-02-01 00:10:00", 1.0)
    rows = [
        (1, "trips_2025-01.parquet", *trip, 1.0, 10.0, 11.0), (2, "trips_2025-01.parquet", *trip, 2.0, 20.0, 21.0),
        (3, "trips_2025-03.parquet", *trip, 6.0, 0.005, -1.0), (4, "trips_2025-02.parquet", *trip, None, 1.0, 1.0),
    ]
    raw = spark.createDataFrame([(n, f, ts(p), ts(d), *rest) for n, f, p, d, *rest in rows], RAW_SCHEMA)
    month = dt.date(2025, 1, 1)
    assert [tuple(r) for r in monthly_kpi_revisions(clean_trips(raw)).collect()] == [
        (month, "trips_2025-01.parquet", 2, 2, 15.0, 1.5, 32.0), (month, "trips_2025-03.parquet", 1, 3, 10.0, 3.0, 31.0),
    ]


def test_trips_under_way(spark):
    # Pickup and dropoff of made-up trips.
    times = [
        ("2025-01-01 10:00:00", "2025-01-01 11:00:00"), ("2025-01-01 11:00:00", "2025-01-01 12:00:00"),
        ("2025-01-01 11:59:59.999999", "2025-01-01 12:00:00"),  # two for a microsecond
        ("2025-01-01 23:00:00", "2025-01-02 00:00:00"),  # doesn't touch the second
        ("2025-01-03 22:00:00", "2025-01-06 01:00:00"), ("2025-01-03 23:00:00", "2025-01-04 00:00:01"),  # past midnights
        ("2025-01-06 05:00:00", "2025-01-06 05:00:00"), ("2025-01-06 09:00:00", "2025-01-06 08:00:00"),
        ("2025-01-07 09:00:00", None), (None, "2025-01-07 09:00:00"),
    ]
    trips = spark.createDataFrame([(i, ts(a), ts(b), None, None, None, None) for i, (a, b) in enumerate(times)], STORED_SCHEMA)
    got = [(r.trip_date.day, r.peak_trips, r.peak_start) for r in peak_trips_under_way(trips).orderBy("trip_date").collect()]
    assert got == [
        (1, 2, ts("2025-01-01 11:59:59.999999")), (3, 2, ts("2025-01-03 23:00:00")), (4, 2, ts("2025-01-04 00:00:00")),
        (5, 1, ts("2025-01-05 00:00:00")), (6, 1, ts("2025-01-06 00:00:00")),
    ]
    assert peak_trips_under_way(table.empty_trips(spark)).count() == 0


def test_changes_between_versions(spark):
    feb, mar, apr = (ts(f"2025-0{m}-05 10:00:00") for m in (2, 3, 4))
    old = [(1, feb, None, 1, 0.0, NAN, 1.0), (2, feb, None, 1, 1.0, 1.0, 1.0), (3, mar, feb, None, 1.0, 1.0, 1.0),
           (4, None, feb, 1, 1.0, 1.0, 1.0), (5, mar, None, 1, 1.0, 1.0, 1.0), (6, feb, feb, 1, 1.0, 1.0, 1.0)]
    new = [(1, feb, None, 1, -0.0, NAN, 1.0), (2, apr, None, 1, 1.0, 1.0, 2.0), (3, mar, None, None, 1.0, 1.0, 1.0),
           (4, feb, None, 1, 1.0, 1.0, 1.0), (6, feb, feb, 1, 1.0, 1.0, 1.0), (70000, apr, None, 1, 1.0, 1.0, 1.0)]
    a, b = (spark.createDataFrame(rows, STORED_SCHEMA) for rows in (old, new))

    def changes(x, y) -> dict:
        return {r["id"]: (r["change"], r["changed_columns"]) for r in version_changes(x, y).collect()}

    found = {
        2: ("changed", ["pickup_datetime", "total_amount"]), 3: ("changed", ["dropoff_datetime"]),
        4: ("changed", ["pickup_datetime", "dropoff_datetime"]), 5: ("removed", []), 70000: ("added", []),
    }
    assert changes(a, b) == found
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(b, a) == {i: (swap[kind], columns) for i, (kind, columns) in found.items()}
    assert changes(a, a.repartition(3)) == {} == changes(table.empty_trips(spark), table.empty_trips(spark))
    # Only the month with another row is compared row by row.
    one = a.where("id <> 5")
    assert [r["month"] for r in differing_blocks(in_blocks(a), in_blocks(one)).collect()] == [dt.date(2025, 3, 1)]
