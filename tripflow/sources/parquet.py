"""Parquet sources: raw delivery files and the stored trip table."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import (
    NEEDED_RAW,
    NUMERIC_COLUMNS,
    PARTITION_COLUMN,
    STORED_COLUMNS,
    STORED_SCHEMA,
    TIME_COLUMNS,
)
from tripflow.sources.versions import current_folder

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_TIMESTAMP = (T.TimestampNTZType, T.TimestampType)

#: File footers read at the same time.
FOOTERS_AT_ONCE = 16


class MissingColumnError(ValueError):
    """A raw delivery lacks a column the load needs, or holds it in an unusable type."""


def _type_name(dtype: T.DataType | None) -> str | None:
    return None if dtype is None else dtype.simpleString()


def _usable(name: str, dtype: T.DataType | None) -> bool:
    if dtype is None:
        return False
    if name in TIME_COLUMNS:
        return isinstance(dtype, _TIMESTAMP)
    return isinstance(dtype, _NUMERIC)


def raw_schema_report(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row per needed raw column: present, type as read and whether it is usable.

    Names must match exactly, case included; extra columns are not listed.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    rows = [
        (name, name in fields, _type_name(fields.get(name)), _usable(name, fields.get(name)))
        for name in NEEDED_RAW
    ]
    schema = "column_name string, present boolean, source_type string, usable boolean"
    return spark.createDataFrame(rows, schema)


def check_raw_schema(raw: DataFrame) -> None:
    """Raise before any row is loaded when a needed column is missing or unusable."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    bad = [n for n in NEEDED_RAW if not _usable(n, fields.get(n))]
    if bad:
        found = {n: _type_name(fields.get(n)) for n in bad}
        raise MissingColumnError(f"raw trips lack usable columns: {found}")


def file_schemas(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """Each Parquet file's own schema, from its footer. ``files`` are encoded as Spark lists them.

    Spark reads the footers, so files may be in any store that the session can reach.
    """
    def schema(file: str) -> T.StructType:
        return spark.read.parquet(unquote(file)).schema

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(zip(files, pool.map(schema, files), strict=True))


def check_files(schemas: dict[str, T.StructType], required: Iterable[str] = NEEDED_RAW) -> None:
    """Raise when a file lacks a required column: Spark would read it as NULL there."""
    lacking = {f: [c for c in required if c not in s.names] for f, s in schemas.items()}
    lacking = {f: columns for f, columns in lacking.items() if columns}
    if lacking:
        some = "; ".join(f"{f}: {', '.join(c)}" for f, c in sorted(lacking.items())[:5])
        raise MissingColumnError(f"{len(lacking)} files lack needed columns: {some}")


def _same_types(raw: DataFrame, files: list[str], schemas: dict[str, T.StructType]) -> list[DataFrame]:
    """``raw`` in parts whose files hold the needed columns in the same types."""
    groups: dict[tuple, list[str]] = {}
    for file in files:
        types = tuple(schemas[file][c].dataType.simpleString() for c in NEEDED_RAW)
        groups.setdefault(types, []).append(unquote(file))
    if len(groups) == 1:
        return [raw]
    return [raw.sparkSession.read.parquet(*group) for group in groups.values()]


#: Marks positions that start anew in every file.
PER_FILE = {"per_file": True}


def _raw_columns(raw: DataFrame) -> DataFrame:
    """Position, delivery file and the needed columns in the types of the load."""
    check_raw_schema(raw)
    position = "src_row" if "src_row" in raw.columns else "_metadata.row_index"
    file = "source_file" if "source_file" in raw.columns else "_metadata.file_path"
    return raw.select(
        F.col(position).cast("bigint").alias("src_row"),
        F.col(file).cast("string").alias("source_file"),
        *[F.col(name).cast("timestamp_ntz").alias(name) for name in TIME_COLUMNS],
        *[F.col(name).cast("double").alias(name) for name in NUMERIC_COLUMNS],
    )


def read_raw(spark: SparkSession, *paths: str, check: bool = True) -> DataFrame:
    """Raw trip records: position, delivery file and the six needed columns.

    Numeric columns of any numeric type are read as double and timestamps as
    wall-clock timestamp_ntz; the types may differ between files. Values pass through
    unchanged and other columns are dropped by the scan. A missing or unusable needed
    column, in any one file, fails the read. Files without ``src_row``/``source_file``
    columns get the row's index within its file and the file's path instead; source
    order is then the path, then the row.
    """
    raw = spark.read.parquet(*paths)
    parts = [raw]
    files = raw.inputFiles()
    # With one file the dataset schema is that file's own footer.
    if check and len(files) > 1:
        schemas = file_schemas(spark, files)
        recorded = [c for c in ("src_row", "source_file") if any(c in s.names for s in schemas.values())]
        check_files(schemas, [*NEEDED_RAW, *recorded])
        parts = _same_types(raw, files, schemas)
    records = reduce(DataFrame.unionByName, map(_raw_columns, parts))
    if "src_row" not in parts[0].columns:
        records = records.withColumn("src_row", F.col("src_row").alias("src_row", metadata=PER_FILE))
    return records


def read_trips(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """The stored trip table with its declared seven-column schema.

    When the table is partitioned by pickup month, ``with_partition`` keeps that
    column so date filters can prune directories; it is never part of an output.
    """
    trips = spark.read.schema(STORED_SCHEMA).parquet(current_folder(spark, path))
    if with_partition and PARTITION_COLUMN in trips.columns:
        return trips.select(*STORED_COLUMNS, PARTITION_COLUMN)
    return trips.select(*STORED_COLUMNS)


# Reference SQL (DuckDB): the needed columns as the raw table declares them.
VALIDATE_RAW_SCHEMA_SQL = """
WITH need(column_name, ord) AS (VALUES
  ('tpep_pickup_datetime', 1), ('tpep_dropoff_datetime', 2), ('passenger_count', 3),
  ('trip_distance', 4), ('fare_amount', 5), ('total_amount', 6)),
d AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'trip_records')
SELECT need.column_name,
       d.column_name IS NOT NULL AS present,
       CASE d.data_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
                        ELSE lower(d.data_type) END AS source_type,
       coalesce(CASE WHEN need.ord <= 2 THEN d.data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
                     ELSE d.data_type IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
                          OR d.data_type LIKE 'DECIMAL%' END, false) AS usable
FROM need LEFT JOIN d USING (column_name)
ORDER BY need.ord
"""
