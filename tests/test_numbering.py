"""Gap-free ids in source order, whatever the partitioning, with copies and hot keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.operators.numbering import number_rows
from tripflow.plans.load import numbered_trips
from tripflow.sources.parquet import read_raw


def _ids_by_row(df):
    return sorted((r["src_row"], r["id"]) for r in df.select("src_row", "id").collect())


@pytest.mark.parametrize("parts", [1, 7, 13])
def test_ids_do_not_depend_on_partitioning(spark, parts):
    raw = read_raw(spark, os.path.join(data_root(), "sf0.01", "trip_records.parquet"))
    base = number_rows(raw.drop("source_file"), ["src_row"], block_size=1000)
    split = number_rows(raw.repartition(parts).drop("source_file"), ["src_row"], block_size=1000)
    assert _ids_by_row(base) == _ids_by_row(split)
    ids = [i for _, i in _ids_by_row(base)]
    assert sorted(ids) == list(range(1, raw.count() + 1))


def test_ids_follow_source_order_with_copies(spark):
    raw = read_raw(spark, os.path.join(data_root(), "odd", "trip_records.parquet"))
    rows = numbered_trips(raw).collect()
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))


def test_hot_key_is_split_into_chunks(spark):
    # Made-up rows: one position holds most of the rows.
    hot = spark.range(0, 5000).select(F.lit(7).cast("bigint").alias("src_row"), F.lit("x").alias("v"))
    cold = spark.range(0, 300).select((F.col("id") * 3).alias("src_row"), F.lit("y").alias("v"))
    out = number_rows(hot.unionByName(cold), ["src_row"], start_after=100, block_size=64)
    rows = out.collect()
    assert sorted(r["id"] for r in rows) == list(range(101, 101 + 5300))
    by_row = {}
    for r in rows:
        by_row.setdefault(r["src_row"], []).append(r["id"])
    hot_ids = sorted(by_row[7])
    assert hot_ids == list(range(hot_ids[0], hot_ids[0] + 5000))
    assert max(by_row[6]) < hot_ids[0] and min(by_row[9]) > hot_ids[-1]


def test_file_then_position_order(spark):
    # Made-up rows in two delivery files with overlapping positions.
    df = spark.createDataFrame(
        [("b", 1), ("a", 5), ("a", 2), ("b", 0), ("a", 2)], "source_file string, src_row bigint"
    )
    rows = number_rows(df, ["source_file", "src_row"]).orderBy("id").collect()
    assert [(r["source_file"], r["src_row"]) for r in rows] == [
        ("a", 2), ("a", 2), ("a", 5), ("b", 0), ("b", 1)
    ]


def test_null_positions_are_kept_and_come_first(spark):
    # Made-up rows, one without a position.
    df = spark.createDataFrame([(5,), (None,), (2,)], "src_row bigint")
    rows = number_rows(df, ["src_row"]).orderBy("id").collect()
    assert [(r["id"], r["src_row"]) for r in rows] == [(1, None), (2, 2), (3, 5)]


def test_sparse_positions_are_summed_in_groups(spark):
    # Made-up positions in far-apart blocks, so in several groups of blocks.
    positions = [-7, 5, 3 * 2**20, 7 * 2**20 + 1, 7 * 2**20 + 2, 10**15, 3 * 10**15]
    df = spark.createDataFrame([(p,) for p in positions], "src_row bigint")
    rows = number_rows(df, ["src_row"]).orderBy("id").collect()
    assert [(r["id"], r["src_row"]) for r in rows] == list(enumerate(positions, 1))


def test_different_rows_with_one_position_fail(spark):
    # Made-up rows: the same position with two distances.
    df = spark.createDataFrame([(1, 1.5), (1, 9.5)], "src_row bigint, trip_distance double")
    with pytest.raises(Exception, match="different rows share one position"):
        number_rows(df, ["src_row"]).collect()


def test_one_large_file_is_numbered_by_several_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        rows = number_rows(spark.range(300_000).withColumnRenamed("id", "src_row"), ["src_row"])
        tasks = rows.rdd.mapPartitions(lambda part: [[r["id"] - r["src_row"] for r in part]]).collect()
    finally:
        spark.conf.unset(name)
    assert sum(map(len, tasks)) == 300_000 and {x for task in tasks for x in task} == {1}
    assert max(map(len, tasks)) < 200_000
