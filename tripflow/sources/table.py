"""The stored trip table: Parquet files under one folder, partitioned by pickup month.

Month partitions let date filters skip whole folders and let a refresh replace
only the months a delivery touches. Inside a month, rows are range-partitioned and
sorted by pickup time before writing, so Parquet row-group statistics skip most
row groups of a date-range query, and a busy date is spread over several tasks
and files rather than landing in one.

Replacing the table writes a new version and then publishes it in one step (see
``tripflow.sources.versions``), so readers see all old or all new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start
from tripflow.schema import PARTITION_COLUMN, STORED_COLUMNS, STORED_SCHEMA
from tripflow.sources.parquet import read_trips
from tripflow.sources.versions import current_folder, file_system, new_version


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored trip table (or any Parquet folder) is at ``path``."""
    return path_exists(spark, path)


def empty_trips(spark: SparkSession) -> DataFrame:
    """An empty DataFrame with the stored table's schema."""
    return spark.createDataFrame([], STORED_SCHEMA)


def _layout(trips: DataFrame) -> DataFrame:
    """Rows arranged for writing: month column added, range-partitioned and sorted by time."""
    return (
        trips.select(*STORED_COLUMNS)
        .withColumn(PARTITION_COLUMN, month_start("pickup_datetime"))
        .repartitionByRange(PARTITION_COLUMN, "pickup_datetime", "id")
        .sortWithinPartitions(PARTITION_COLUMN, "pickup_datetime", "id")
    )


def ensure_table(spark: SparkSession, path: str) -> bool:
    """Create an empty stored table at ``path`` unless one is there; return whether it was.

    An existing table is left as it is: no rows change and its schema is neither
    checked nor migrated. Running it twice equals running it once.
    """
    if table_exists(spark, path):
        return True
    replace_trips(empty_trips(spark), path)
    return False


def write_rows(trips: DataFrame, folder: str, observation: Observation | None = None) -> None:
    """Write ``trips`` in the table's layout to a new folder.

    ``observation``, if given, receives ``rows_written``, counted as the files are
    written (after the range sampling pass, so each row counts once).
    """
    _observed(_layout(trips), observation).write.partitionBy(PARTITION_COLUMN).parquet(folder)


def replace_trips(trips: DataFrame, path: str) -> None:
    """Replace the whole table with ``trips``: no old row or month survives.

    Readers see the old rows until all new ones are written. Replacing with no rows
    leaves an empty readable table.
    """
    with new_version(trips.sparkSession, path) as folder:
        write_rows(trips, folder)


def truncate_trips(spark: SparkSession, path: str) -> None:
    """Remove every row, keeping an empty readable table at ``path``."""
    replace_trips(empty_trips(spark), path)


def _observed(rows: DataFrame, observation: Observation | None) -> DataFrame:
    if observation is None:
        return rows
    return rows.observe(observation, F.count(F.lit(1)).alias("rows_written"))


def append_trips(trips: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Add ``trips`` to the table; existing files are not touched.

    ``observation``, if given, receives ``rows_written``.
    """
    _observed(_layout(trips), observation).write.mode("append").partitionBy(
        PARTITION_COLUMN
    ).parquet(current_folder(trips.sparkSession, path))


def replace_months(trips: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Replace exactly the months present in ``trips``; all other months stay as they are.

    ``observation``, if given, receives ``rows_written``.
    """
    (
        _observed(_layout(trips), observation)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(current_folder(trips.sparkSession, path))
    )


def max_id(spark: SparkSession, path: str) -> int:
    """Largest id in the table, 0 when it is empty."""
    row = read_trips(spark, path).agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0)


# Reference SQL (DuckDB): create-if-absent on an existing table changes nothing.
CREATE_TRIP_TABLE_SQL = "SELECT true AS existed, count(*)::BIGINT AS table_rows FROM taxi_trips"
