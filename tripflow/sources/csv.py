"""Headerless positional CSV: the bulk transfer format of the trip table.

Six fields in the order pickup_datetime, dropoff_datetime, passenger_count,
trip_distance, fare_amount, total_amount; no header and no id. Writing is lossless:
timestamps keep their microseconds, doubles are written in a form that reads back
to the identical double, and NULL is an empty field.

Transfer files can also arrive as one row per line (file, line number, text). Those
are validated line by line with built-in string and cast expressions, strictly: a
field is good only if it has the exact shape of its type, so no value is silently
trimmed, rounded or guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schema import CSV_SCHEMA, CSV_TIMESTAMP_READ, DATA_COLUMNS

FIELDS = len(DATA_COLUMNS)
MICROSECOND_LENGTH = len("2025-01-01 00:00:00.000001")

# Shapes of good field text. Digits are ASCII only.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_SHAPE = r"^(?i)[+-]?(nan|infinity)\z"


def _timestamp_text(c: str) -> Column:
    """Wall-clock text with microseconds only when the value has them.

    Taken from the value's own text: a date format would shift times that the session's zone skips.
    """
    text = F.col(c).cast("string")
    return F.when(text.contains("."), F.rpad(text, MICROSECOND_LENGTH, "0")).otherwise(text).alias(c)


def write_csv(trips: DataFrame, path: str) -> None:
    """Write the six data columns of ``trips`` as headerless CSV files into ``path``."""
    out = trips.select(
        _timestamp_text("pickup_datetime"),
        _timestamp_text("dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    out.write.mode("errorifexists").option("header", False).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read headerless positional CSV with the declared six-column schema.

    ``FAILFAST`` makes any malformed line fail the whole read, as a bulk load
    should; timestamps are read with or without a fraction of up to six digits.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", False)
        .option("mode", mode)
        .option("timestampNTZFormat", CSV_TIMESTAMP_READ)
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (file_name, line_no, line), line numbers from 1.
    The name is the file's whole path, so files with equal names in two folders stay apart.

    Each file is read as one value and split, so this suits transfer files of
    moderate size; very large files are better loaded with ``read_csv``.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    return files.select(
        "file_name", F.posexplode(lines).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0), NULL when the line has fewer fields."""
    return F.get(parts, F.lit(i))


def _check(text: Column, good_shape: Column, typed: Column) -> Column:
    """True when a field is empty (NULL) or has a good shape and converts."""
    return (text == "") | (good_shape & typed.isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate and type transfer lines.

    Returns file_name, line_no, line, the six typed values (NULL when empty) and
    ``reason``: NULL for a good line, else why the line is bad.
    """
    parts = F.split(F.col("line"), ",", -1)
    fields = [_field(parts, i) for i in range(FIELDS)]
    typed = {}
    ok = {}
    for i, name in enumerate(DATA_COLUMNS):
        text = fields[i]
        if name.endswith("_datetime"):
            value = text.try_cast("timestamp_ntz")
            shape = text.rlike(TIMESTAMP_SHAPE)
        elif name == "passenger_count":
            value = text.try_cast("int")
            shape = text.rlike(INTEGER_SHAPE)
        else:
            value = text.try_cast("double")
            shape = text.rlike(NUMBER_SHAPE) | text.rlike(SPECIAL_SHAPE)
        typed[name] = F.when(text != "", value)
        ok[name] = F.coalesce(_check(text, shape, value), F.lit(False))
    reason = F.when(F.size(parts) != FIELDS, F.format_string("expected %d fields, found %d", F.lit(FIELDS), F.size(parts)))
    for name in DATA_COLUMNS:
        reason = reason.when(~ok[name], F.lit(f"bad {name}"))
    return lines.select(
        "file_name",
        "line_no",
        "line",
        *[typed[n].alias(n) for n in DATA_COLUMNS],
        reason.alias("reason"),
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files holding a bad line, each with its first bad line number and reason."""
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.groupBy("file_name").agg(
        F.min("line_no").alias("first_bad_line"),
        F.min_by("reason", "line_no").alias("reason"),
    )


def bulk_load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing load per file: (typed rows of clean files, rejected files).

    A file with any bad line contributes no row; repeated lines load repeatedly.
    """
    parsed = parse_lines(lines)
    rejected = rejected_files(parsed)
    good = parsed.join(rejected.select("file_name"), "file_name", "left_anti").select(
        "file_name", "line_no", *DATA_COLUMNS
    )
    return good, rejected


def quarantine_load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line-level load: (typed rows of good lines, bad lines with text and reason)."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *DATA_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def compare_multisets(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """One row: rows in ``a``, rows in ``b``, and rows of either without an equal partner.

    Doubles are compared bit for bit through their exact text (so -0.0 differs from
    0.0), timestamps to the microsecond and NULL equals NULL. One grouped aggregate
    over the union, combined map-side, so many identical rows cost one group.
    """
    def keyed(df: DataFrame, sign: int) -> DataFrame:
        keys = [F.col(c).cast("string").alias(c) for c in cols]
        return df.select(*keys, F.lit(sign).alias("_sign"))

    both = keyed(a, 1).unionByName(keyed(b, -1))
    per_row = both.groupBy(*cols).agg(
        F.sum("_sign").alias("_d"),
        F.count(F.when(F.col("_sign") > 0, F.lit(1))).alias("_a"),
        F.count(F.when(F.col("_sign") < 0, F.lit(1))).alias("_b"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("rows_differing"),
    )


def multiset_difference(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """One row: rows of ``a`` or ``b`` without an equal partner in the other."""
    return compare_multisets(a, b, cols).select("rows_differing")


# Reference SQL (DuckDB) for loading the transfer lines.
PARSED_LINES_SQL = r"""
WITH s AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM transfer_lines),
p AS (
  SELECT file_name, line_no, line, len(f) AS nf,
         f[1] AS a, f[2] AS b, f[3] AS c, f[4] AS d, f[5] AS e, f[6] AS g FROM s),
t AS (
  SELECT *,
    CASE WHEN a = '' THEN NULL ELSE try_cast(a AS TIMESTAMP) END AS pickup_datetime,
    CASE WHEN b = '' THEN NULL ELSE try_cast(b AS TIMESTAMP) END AS dropoff_datetime,
    CASE WHEN c = '' THEN NULL ELSE try_cast(c AS INTEGER) END AS passenger_count,
    CASE WHEN d = '' THEN NULL ELSE try_cast(d AS DOUBLE) END AS trip_distance,
    CASE WHEN e = '' THEN NULL ELSE try_cast(e AS DOUBLE) END AS fare_amount,
    CASE WHEN g = '' THEN NULL ELSE try_cast(g AS DOUBLE) END AS total_amount,
    nf = 6
    AND (a = '' OR (regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    AND try_cast(a AS TIMESTAMP) IS NOT NULL))
    AND (b = '' OR (regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    AND try_cast(b AS TIMESTAMP) IS NOT NULL))
    AND (c = '' OR (regexp_full_match(c, '[+-]?[0-9]+') AND try_cast(c AS INTEGER) IS NOT NULL))
    AND (d = '' OR regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(d), '[+-]?(nan|infinity)'))
    AND (e = '' OR regexp_full_match(e, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(e), '[+-]?(nan|infinity)'))
    AND (g = '' OR regexp_full_match(g, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(g), '[+-]?(nan|infinity)')) AS good
  FROM p)
"""

CSV_QUARANTINE_LOAD_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, fare_amount, total_amount
FROM t WHERE good
"""

CSV_BULK_LOAD_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, fare_amount, total_amount
FROM t WHERE file_name NOT IN (SELECT file_name FROM t WHERE NOT good)
"""

CSV_EXPORT_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM taxi_trips
"""
