"""Upkeep of the stored trip table: pack the small files that appends and streams leave, and lay
trips that are alike together so that filters can skip most of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start
from tripflow.plans.load import LOG_DIR, LoadMismatchError, read_load_log
from tripflow.schema import PARTITION_COLUMN, STORED_COLUMNS, STORED_SCHEMA
from tripflow.sources.parquet import read_trips
from tripflow.sources.versions import current_folder, new_version

TARGET_BYTES = 256 << 20
#: Distances and fares are cut into 2**BITS ranges with about as many trips each; a month has no more days.
BITS = 5


def _with_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with their month and the file that holds them."""
    trips = spark.read.schema(STORED_SCHEMA).parquet(folder)
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    month = [] if PARTITION_COLUMN in trips.columns else [month_start("pickup_datetime").alias(PARTITION_COLUMN)]
    return trips.select("*", *month, *file)


def packed_files(rows: DataFrame, target_bytes: int) -> DataFrame:
    """Each month's files with the ``pack`` that they are written to: files that follow each other in
    time share one until it holds ``target_bytes``. A month never has more packs than files."""
    files = rows.groupBy(PARTITION_COLUMN, "file").agg(
        F.max("bytes").alias("bytes"), F.min("pickup_datetime").alias("first")
    )
    before = Window.partitionBy(PARTITION_COLUMN).orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("bytes").over(before), F.lit(0))
    return files.select(PARTITION_COLUMN, "file", F.floor(filled / F.lit(target_bytes)).alias("pack"))


def _rewrite(spark: SparkSession, path: str, rows: DataFrame, folder: str) -> None:
    """Write all ``rows`` of the table at ``path`` and its load log to ``folder``, and count them."""
    log, observed = read_load_log(spark, path), Observation("rewrite")
    counted = rows.select(*STORED_COLUMNS, PARTITION_COLUMN).observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.partitionBy(PARTITION_COLUMN).parquet(folder)
    written, held = int(observed.get["rows"]), read_trips(spark, path).count()
    if written != held:
        raise LoadMismatchError(f"wrote {written} rows of {held}")
    if not log.isEmpty():
        log.coalesce(1).write.parquet(f"{folder}/{LOG_DIR}")


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the table at ``path`` into fewer, larger files; no row changes.

    The packed table is a new version, published in one step once its rows are counted: readers see
    either all old files or all new ones, also after a stop. A table that has nothing to pack is left
    as it is. The load log moves along. Run no load of the same table at the same time.

    Returns one row per pickup month: ``files_before`` and ``files_after``.
    """
    rows = _with_files(spark, current_folder(spark, path))
    packs = packed_files(rows, target_bytes).checkpoint()
    counts = packs.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("files_before"), F.countDistinct("pack").alias("files_after")
    )
    if counts.where("files_after < files_before").isEmpty():
        return counts
    packed = (
        rows.join(packs.withColumnRenamed(PARTITION_COLUMN, "of_month"),
                  ["file"]).where(F.col("of_month").eqNullSafe(F.col(PARTITION_COLUMN)))
        .repartition(PARTITION_COLUMN, "pack")
        .sortWithinPartitions(PARTITION_COLUMN, "pickup_datetime", "id")
    )
    with new_version(spark, path) as folder:
        _rewrite(spark, path, packed, folder)
        after = packed_files(_with_files(spark, folder), 1).groupBy(PARTITION_COLUMN).agg(
            F.count(F.lit(1)).alias("now")
        ).withColumnRenamed(PARTITION_COLUMN, "of_month").checkpoint()
    return counts.join(after, F.col("of_month").eqNullSafe(F.col(PARTITION_COLUMN))).select(
        PARTITION_COLUMN, "files_before", F.col("now").alias("files_after")
    )


def curve_key(splits: dict[str, list[float]]) -> Column:
    """Place of a trip on a curve through day of month, distance and fare.

    The key takes one bit of each in turn, the highest first, so trips near each other on the curve
    are alike in all three. Trips that the fare view never shows (a missing, zero or negative distance
    or fare) come last: one NaN in a row group would keep every filter from skipping it.
    """
    shown = F.lit(True)
    places = [F.day("pickup_datetime") - 1]
    for name, at in splits.items():
        shown &= (F.col(name) > 0) & ~F.isnan(name)
        places.append(sum(((F.col(name) > split).cast("int") for split in at), F.lit(0)))
    key = F.lit(0)
    for bit in reversed(range(BITS)):
        for place in places:
            key = key * 2 + F.shiftright(place, bit).bitwiseAND(1)
    return F.when(shown, key).otherwise(1 << BITS * len(places))


def cluster_table(spark: SparkSession, path: str, files: int | None = None) -> None:
    """Rewrite the table at ``path`` so that trips alike in pickup date, distance and fare lie together.

    A filter on any of the three then skips most row groups by their least and largest values. No row
    changes, months stay partitions, and the load log moves along. The new version is published in one
    step once its rows are counted. ``files`` is the number of parts that all rows are dealt over; left
    out, Spark chooses it by size. Run no load of the same table at the same time.
    """
    rows = _with_files(spark, current_folder(spark, path)).drop("file", "bytes")
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    names = ["trip_distance", "fare_amount"]
    found = rows.agg(*[
        F.percentile_approx(F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c)), shares, 1000).alias(c) for c in names
    ]).first()
    # Ids split a key that very many trips share over several parts.
    order = [PARTITION_COLUMN, "curve", "id"]
    keyed = rows.withColumn("curve", curve_key({c: found[c] or [] for c in names}))
    dealt = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    with new_version(spark, path) as folder:
        _rewrite(spark, path, dealt.sortWithinPartitions(*order), folder)
