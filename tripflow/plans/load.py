"""Load jobs: full refresh, incremental loads of new delivery files and month refresh.

Each load cleans the raw records, numbers the clean trips gap-free in source order
(see ``tripflow.operators.numbering``) and writes the stored table in one parallel
write. Row counts are observed during the write instead of by a second pass.

Loads keep a small load log inside the table folder (``_loads``, hidden from table
readers): the delivery files of every run with a fingerprint of their records, and the
largest id after it. Later runs skip loaded files and continue the ids without scanning
the table. A run first logs its plan, then writes, then logs the commit. After a stop the
same delivery must be loaded again before any other; it gets the same ids, and nothing is
added twice. A full refresh can follow at any time: its rows and its new log appear together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.clean import clean_trips
from tripflow.operators.numbering import number_rows
from tripflow.schema import STORED_COLUMNS
from tripflow.sources import csv, table
from tripflow.sources.parquet import read_trips
from tripflow.sources.versions import current_folder, new_version

LOG_DIR = "_loads"
LOG_SCHEMA = (
    "run bigint, kind string, stage string, source_file string, base_id bigint, token string, "
    "last_id bigint"
)


class LoadMismatchError(RuntimeError):
    """The table does not hold the rows the load wrote."""


class UnfinishedLoadError(RuntimeError):
    """An earlier load was stopped, and this delivery doesn't finish it."""


def numbered_trips(raw: DataFrame, start_after: int = 0, by_file: bool = False) -> DataFrame:
    """Clean trips with ids ``start_after + 1 ..`` in source order, as stored rows.

    Source order is ascending ``src_row``, or ``source_file`` then ``src_row`` when
    ``by_file`` is set or the positions were counted within each file.
    """
    by_file = by_file or raw.schema["src_row"].metadata.get("per_file", False)
    clean = clean_trips(raw)
    order = ["source_file", "src_row"] if by_file else ["src_row"]
    if not by_file:
        clean = clean.drop("source_file")
    return number_rows(clean, order, start_after=start_after).select(*STORED_COLUMNS)


def full_refresh(
    spark: SparkSession, raw: DataFrame, path: str, by_file: bool = False
) -> DataFrame:
    """Replace the stored table at ``path`` with the clean, numbered raw records.

    Creates the table if absent, replaces every old row, and returns one row:
    ``rows_ready`` (counted while writing) and ``rows_loaded`` (read back after).
    Ids follow ``src_row``, or file name then position with ``by_file`` (for files
    whose positions restart in every file).
    """
    files = []
    if "source_file" in raw.columns:
        files = [r["source_file"] for r in raw.select("source_file").distinct().collect()]
    observed = Observation("full_refresh")
    with new_version(spark, path) as folder:
        table.write_rows(numbered_trips(raw, by_file=by_file), folder, observed)
        ready = int(observed.get["rows_written"])
        loaded = read_trips(spark, folder).count()
        if ready != loaded:
            raise LoadMismatchError(f"wrote {ready} rows but the table holds {loaded}")
        _write_log(
            spark,
            folder,
            [(1, "refresh", "planned", f, 0, None, None) for f in files]
            + [(1, "refresh", "committed", None, 0, None, ready)],
        )
    return spark.createDataFrame([(ready, loaded)], "rows_ready bigint, rows_loaded bigint")


def load_csv_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Replace the stored table with the rows of every transfer file without a bad line.

    ``lines`` holds (file_name, line_no, line), e.g. from ``csv.read_lines``. A file
    with any bad line loads nothing; ids number the loaded rows 1..N in file-name
    then line order. Returns one row: files_loaded, files_rejected, rows_loaded.
    """
    good, rejected = csv.bulk_load_lines(lines)
    table.ensure_table(spark, path)
    rows = number_rows(good, ["file_name", "line_no"]).select(*STORED_COLUMNS)
    table.replace_trips(rows, path)
    loaded = read_trips(spark, path).count()
    files = lines.select("file_name").distinct().count()
    bad = rejected.count()
    return spark.createDataFrame(
        [(files - bad, bad, loaded)], "files_loaded bigint, files_rejected bigint, rows_loaded bigint"
    )


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """The table's load log (empty when none was written)."""
    log = f"{current_folder(spark, path).rstrip('/')}/{LOG_DIR}"
    if not table.path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def load_log_status(spark: SparkSession, path: str) -> DataFrame:
    """Delivery files recorded by incremental loads: run, file, starting id, committed.

    One row per planned file; ``committed`` tells whether its run finished.
    """
    log = read_load_log(spark, path)
    planned = log.where((F.col("kind") == "append") & (F.col("stage") == "planned"))
    done = log.where(F.col("stage") == "committed").select("run", F.lit(True).alias("committed")).distinct()
    return planned.join(done, "run", "left").select(
        "run", "source_file", "base_id", F.coalesce("committed", F.lit(False)).alias("committed")
    )


def _write_log(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    log = f"{folder.rstrip('/')}/{LOG_DIR}"
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def file_contents(raw: DataFrame) -> dict[str, str]:
    """The delivery's files, each with a fingerprint of its records in any order."""
    record = F.xxhash64(*[c for c in raw.columns if c != "source_file"]).cast("decimal(20,0)")
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(record).alias("sum"))
    return {r["source_file"]: f"{r['n']}:{r['sum']}" for r in files.collect()}


def _last_run(log: DataFrame) -> tuple[int, str, int, dict[str, str], bool] | None:
    """The newest run: number, kind, the id it continues after, its files, and if it ended."""
    newest = log.agg(F.max("run").alias("run")).first()["run"]
    if newest is None:
        return None
    rows = log.where(F.col("run") == newest).collect()
    files = {r["source_file"]: r["token"] for r in rows if r["stage"] == "planned"}
    ended = any(r["stage"] == "committed" for r in rows)
    return newest, rows[0]["kind"], int(rows[0]["base_id"]), files, ended


def _largest_id(spark: SparkSession, log: DataFrame, path: str) -> int:
    """Largest stored id: from the last committed run in the log, else a scan of the ids."""
    row = log.where(F.col("stage") == "committed").agg(F.max("last_id").alias("m")).first()
    return table.max_id(spark, path) if row["m"] is None else int(row["m"])


def _unfinished(kind: str, files: dict[str, str]) -> UnfinishedLoadError:
    names = ", ".join(sorted(files)[:5])
    return UnfinishedLoadError(
        f"a load of kind '{kind}' was stopped; first repeat it with its unchanged files "
        f"({len(files)}: {names}), or run a full refresh"
    )


def load_new_files(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Append the clean records of delivery files not loaded before; return the rows added.

    Ids continue gap-free after the largest stored id, ordered by delivery file and
    then position. Safe to rerun, and to rerun after a stop at any point. If the files of
    a stopped run are missing or changed, it raises UnfinishedLoadError and adds nothing.
    """
    table.ensure_table(spark, path)
    folder, log = current_folder(spark, path), read_load_log(spark, path)
    last = _last_run(log)
    if last is not None and not last[-1]:
        run, kind, start, files, _ = last
        batch = raw.where(F.col("source_file").isin(list(files)))
        if kind != "append" or file_contents(batch) != files:
            raise _unfinished(kind, files)
        # The stopped run may have written its rows already.
        present = read_trips(spark, path).where(F.col("id") > F.lit(start)).select("id")
        rows = numbered_trips(batch, start, by_file=True)
        table.append_trips(rows.join(present, "id", "left_anti"), path)
        base = table.max_id(spark, path)
        _write_log(spark, folder, [(run, "append", "committed", None, start, None, base)])
        log = read_load_log(spark, path)
    else:
        run = last[0] if last else 0
        start = base = _largest_id(spark, log, path)

    loaded = log.where(F.col("stage") == "planned").select("source_file")
    new_files = raw.select("source_file").distinct().join(loaded, "source_file", "left_anti")
    names = [r["source_file"] for r in new_files.collect()]
    if names:
        run += 1
        batch = raw.where(F.col("source_file").isin(names))
        plan = [(run, "append", "planned", f, base, c, None) for f, c in file_contents(batch).items()]
        _write_log(spark, folder, plan)
        observed = Observation(f"append-{run}")
        table.append_trips(numbered_trips(batch, base, by_file=True), path, observed)
        end = base + int(observed.get["rows_written"])
        _write_log(spark, folder, [(run, "append", "committed", None, base, None, end)])
    return read_trips(spark, path).where(F.col("id") > F.lit(start))


def refresh_months(
    spark: SparkSession, raw: DataFrame, path: str, by_file: bool = False
) -> DataFrame:
    """Replace the stored rows of every pickup month the delivery holds; return the table.

    Rows of other months (and rows without a pickup) stay with their ids; the new rows
    continue the ids after the largest one stored before. Repeating the last delivery,
    record for record, changes nothing; a corrected one is new even under the same names.
    """
    table.ensure_table(spark, path)
    folder, log = current_folder(spark, path), read_load_log(spark, path)
    files, last = file_contents(raw), _last_run(log)
    same = last is not None and last[1] == "months" and last[3] == files
    if not files or (same and last[-1]):
        return read_trips(spark, path)
    if last is not None and not last[-1]:
        if not same:
            raise _unfinished(last[1], last[3])
        run, base = last[0], last[2]
    else:
        run, base = (last[0] if last else 0) + 1, _largest_id(spark, log, path)
        _write_log(spark, folder, [(run, "months", "planned", f, base, c, None) for f, c in files.items()])
    observed = Observation(f"months-{run}")
    table.replace_months(numbered_trips(raw, base, by_file), path, observed)
    end = base + int(observed.get["rows_written"])
    _write_log(spark, folder, [(run, "months", "committed", None, base, None, end)])
    return read_trips(spark, path)


# Reference SQL (DuckDB) for a full refresh from the raw records.
LOAD_TRIPS_FULL_REFRESH_SQL = """
SELECT count(*)::BIGINT AS rows_ready, count(*)::BIGINT AS rows_loaded FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND NOT isnan(CAST(passenger_count AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)
  AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(total_amount AS VARCHAR)::DOUBLE)
"""

_CLEAN_RECORDS_SQL = """
SELECT source_file, src_row, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND NOT isnan(CAST(passenger_count AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)
  AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(total_amount AS VARCHAR)::DOUBLE)
"""

# Rows added when every delivery file is new to a table holding taxi_trips.
LOAD_NEW_DELIVERY_FILES_SQL = f"""
SELECT (SELECT max(id) FROM taxi_trips) + row_number() OVER (ORDER BY source_file, src_row) AS id,
       pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM ({_CLEAN_RECORDS_SQL})
"""

# The table after a full refresh from files whose positions restart in each.
LOAD_PLAIN_MONTHLY_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, src_row)::BIGINT AS id,
       pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM ({_CLEAN_RECORDS_SQL})
"""

# taxi_trips after replacing the months the delivery touches.
REPLACE_MONTH_PARTITIONS_SQL = f"""
WITH n AS ({_CLEAN_RECORDS_SQL}),
m AS (SELECT DISTINCT date_trunc('month', pickup_datetime) AS month FROM n)
SELECT id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM taxi_trips
WHERE pickup_datetime IS NULL OR date_trunc('month', pickup_datetime) NOT IN (SELECT month FROM m)
UNION ALL
SELECT (SELECT max(id) FROM taxi_trips) + row_number() OVER (ORDER BY src_row) AS id,
       pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM n
"""

# Files loaded and rejected, and rows loaded, when the transfer files replace the table.
CSV_TABLE_LOAD_SQL = csv.PARSED_LINES_SQL + """
SELECT (SELECT count(DISTINCT file_name) FROM t WHERE file_name NOT IN (SELECT file_name FROM t WHERE NOT good))::BIGINT
         AS files_loaded,
       (SELECT count(DISTINCT file_name) FROM t WHERE NOT good)::BIGINT AS files_rejected,
       (SELECT count(*) FROM t WHERE file_name NOT IN (SELECT file_name FROM t WHERE NOT good))::BIGINT
         AS rows_loaded
"""
