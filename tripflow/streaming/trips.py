"""Streaming ingest and running report figures over arriving delivery files.

Deliveries are read as a file stream with the raw schema declared up front (a
stream cannot infer it). Progress and aggregation state live in the checkpoint
folder, so a stopped query resumes where it left off. Sinks are idempotent per
micro-batch: each batch's output replaces exactly that batch's previous attempt,
so a batch replayed after a failure is written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.scalar import pickup_hour, round_cents
from tripflow.operators.clean import clean_trips
from tripflow.operators.numbering import number_rows
from tripflow.schema import NEEDED_RAW, RAW_SCHEMA, STORED_COLUMNS
from tripflow.sources.parquet import check_files, file_schemas

# Ids of one micro-batch start at batch_id * 2^40, leaving room for 2^40 rows each.
BATCH_ID_SHIFT = 40
#: Deliveries bring trips of their own month and of so many months before it.
MONTHS_LATE = 2


def read_deliveries(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Raw delivery files under ``path`` (a folder or a glob) as a stream.

    ``with_file`` adds ``_file``, the path of the file each record came from.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(path)
    if with_file:
        stream = stream.withColumn("_file", F.col("_metadata.file_path"))
    return stream


def _run(query: StreamingQuery, timeout_s: float | None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each arriving record and append it to the stored-trip sink exactly once.

    Each micro-batch is numbered in source order from ``batch_id << 40`` (ids are
    unique, gaps between batches are expected) and written to its own
    ``batch=<id>`` folder in overwrite mode, so a replayed batch replaces its own
    partial output instead of adding to it. A batch whose files lack a needed column
    stops the stream before anything of it is written (the declared schema would
    otherwise read the column as NULL and drop every record).
    """
    raw = read_deliveries(spark, source, max_files_per_trigger, with_file=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the batch twice (block sizes, then rows); keep it in memory.
        batch = batch.persist()
        try:
            files = [r["_file"] for r in batch.select("_file").distinct().collect()]
            # Positions are numbered within the batch, so they are required too.
            check_files(file_schemas(batch.sparkSession, files), ("src_row", *NEEDED_RAW))
            rows = number_rows(
                clean_trips(batch.drop("_file")).drop("source_file"),
                ["src_row"],
                start_after=batch_id << BATCH_ID_SHIFT,
            ).select(*STORED_COLUMNS)
            rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _snapshot_writer(result: str):
    """foreachBatch function that replaces ``result`` with the batch's full snapshot."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return write_snapshot


def _complete_query(
    frame: DataFrame, result: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def running_kpis(
    spark: SparkSession, source: str, result: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Headline figures over every clean record so far, kept current in ``result``.

    The state is four running sums and counts in the checkpoint; each batch
    rewrites the one-row result.
    """
    clean = clean_trips(read_deliveries(spark, source, max_files_per_trigger))
    figures = clean.agg(
        F.count(F.lit(1)).alias("total_trips"),
        round_cents(F.avg("fare_amount")).alias("avg_fare"),
        round_cents(F.avg("trip_distance")).alias("avg_distance"),
        round_cents(F.sum("total_amount")).alias("total_revenue"),
    )
    return _complete_query(figures, result, checkpoint, available_now)


def running_trips_by_hour(
    spark: SparkSession, source: str, result: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Clean trips per hour of day so far, kept current in ``result``."""
    clean = clean_trips(read_deliveries(spark, source, max_files_per_trigger))
    counts = clean.groupBy(pickup_hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return _complete_query(counts, result, checkpoint, available_now)


def event_time(ts: str) -> Column:
    """A wall-clock timestamp_ntz as an event-time timestamp (wall clock read as UTC).

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps day
    windows on wall-clock midnights and is free of daylight-saving gaps.
    """
    return F.timestamp_seconds(F.unix_timestamp(F.col(ts)))


def file_month(name: str = "source_file") -> Column:
    """First day of the month in a delivery file's name; a name without one fails."""
    month = F.regexp_extract(name, r"([0-9]{4}-[0-9]{2})[.]parquet$", 1)
    first = F.try_to_timestamp(month, F.lit("yyyy-MM")).cast("date")
    return F.coalesce(first, F.raise_error(F.concat(F.lit("no month in the file name "), name)))


def daily_trend_with_watermark(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Trips per pickup date, each date closed once no delivery can bring more trips for it.

    Files arrive in the order of their months. A trip counts if its pickup lies in its file's
    month or one of the ``MONTHS_LATE`` before. An earlier one is late and dropped. A later one
    comes from a broken clock: it is set aside (``clock_faults`` counts them under the first day
    of the file's month) and closes no date. The watermark only lets go of the state of closed
    dates. Each micro-batch writes the dates that it changed; ``daily_trend`` reads them.
    """
    clean = clean_trips(read_deliveries(spark, source, max_files_per_trigger))
    day, month = F.to_date("pickup_datetime"), F.col("file_month")
    dated = clean.withColumn("file_month", file_month()).select(
        "file_month",
        (day >= F.add_months(month, 1)).alias("ahead"),
        (day.between(F.add_months(month, -MONTHS_LATE), F.last_day(month))).alias("counts"),
        day.alias("day"),
    )
    counts = (
        dated.withColumn("at", F.when(F.col("counts"), F.col("day")).otherwise(month).cast("timestamp_ntz"))
        .withColumn("event", event_time("at"))
        .withWatermark("event", f"{31 * (MONTHS_LATE + 1)} days")
        .groupBy("event")
        .agg(
            F.count_if("counts").alias("trip_count"), F.count_if("ahead").alias("clock_faults"),
            F.max("file_month").alias("newest_file"),
        )
        .select(
            F.date_from_unix_date((F.unix_seconds("event") / 86400).cast("int")).alias("trip_date"),
            "trip_count", "clock_faults", "newest_file",
        )
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_trend(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of each date that ``daily_trend_with_watermark`` wrote to ``sink``, and
    whether it is final."""
    changes = spark.read.schema("trip_date date, trip_count bigint, newest_file date").parquet(sink)
    # Counts only grow, so the largest is the latest. One row per date remains.
    dates = changes.groupBy("trip_date").agg(
        F.max("trip_count").alias("trip_count"), F.max("newest_file").alias("newest_file")
    )
    newest = F.max("newest_file").over(Window.partitionBy())
    closed = F.col("trip_date") < F.add_months(newest, -MONTHS_LATE)
    return dates.select("trip_date", "trip_count", closed.alias("closed")).filter("trip_count > 0")


def watch_resent_records(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Count the copies of every record, so that ``resent_records`` can tell which came again.

    Copies share their position and delivery file, and files arrive in the order of their months.
    The state holds one count per record of the newest file; once a later file has arrived, the
    watermark lets go of the earlier ones. Each micro-batch writes the records that then had
    more than one copy, in place of what a stopped attempt at the same batch wrote.
    """
    records = read_deliveries(spark, source, max_files_per_trigger)
    copies = (
        records.select("src_row", "source_file", F.timestamp_seconds(F.unix_date(file_month()) * 86400).alias("month"))
        .withWatermark("month", "1 day")
        .groupBy("month", "source_file", "src_row").agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("src_row", "source_file", "copies")
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = (
        copies.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resent_records(spark: SparkSession, sink: str) -> DataFrame:
    """One alarm for each further copy of a record, from what ``watch_resent_records`` wrote: its
    second copy has ``copy_no`` 2, its third 3."""
    counts = spark.read.schema("src_row bigint, source_file string, copies bigint").parquet(sink)
    most = counts.groupBy("src_row", "source_file").agg(F.max("copies").alias("copies"))
    return most.select("src_row", "source_file", F.explode(F.sequence(F.lit(2).cast("long"), "copies")).alias("copy_no"))


def wait(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until ``query`` ends (an available-now query ends when input is drained)."""
    _run(query, timeout_s)


# Reference SQL (DuckDB): final results once every record has been processed.
_CLEAN_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND NOT isnan(CAST(passenger_count AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(trip_distance AS VARCHAR)::DOUBLE)
  AND NOT isnan(CAST(fare_amount AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(total_amount AS VARCHAR)::DOUBLE)
"""
_CENTS = "coalesce(round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2)::DOUBLE, 0.0)"

STREAMING_RUNNING_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS total_trips,
       {_CENTS.format(x="avg(fare_amount)")} AS avg_fare,
       {_CENTS.format(x="avg(trip_distance)")} AS avg_distance,
       {_CENTS.format(x="sum(total_amount)")} AS total_revenue
FROM ({_CLEAN_SQL})
"""

STREAMING_TRIPS_BY_HOUR_SQL = f"""
SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS trip_count
FROM ({_CLEAN_SQL}) GROUP BY 1
"""

STREAMING_DAILY_TREND_SQL = f"""
WITH trips AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         strptime(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})[.]parquet$', 1), '%Y-%m') AS file_month
  FROM ({_CLEAN_SQL}))
SELECT trip_date, count(*)::BIGINT AS trip_count,
       trip_date < (SELECT max(file_month) FROM trips) - INTERVAL 2 MONTH AS closed
FROM trips
WHERE trip_date >= file_month - INTERVAL 2 MONTH AND trip_date < file_month + INTERVAL 1 MONTH
GROUP BY trip_date
"""

STREAMING_RESENT_RECORDS_SQL = """
SELECT src_row, source_file, copy_no
FROM (SELECT src_row, source_file, row_number() OVER (PARTITION BY src_row)::BIGINT AS copy_no FROM trip_records)
WHERE copy_no > 1
"""
