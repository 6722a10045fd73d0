"""Jobs over a folder of input tables, one per query.

Each job takes a SparkSession and a folder holding the input tables as Parquet
(``trip_records``, ``taxi_trips``, ``transfer_lines``, ``report_requests``) and
returns a DataFrame. Report jobs use the default filter set: the whole pickup-date
span, distance cap 30 and fare cap 150.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import (
    clean, concurrency, filters, histogram, profile, report, requests, revisions, sketches, stats,
)
from tripflow.operators.filters import Filters
from tripflow.plans import load
from tripflow.plans import report as report_plan
from tripflow.schema import STORED_COLUMNS
from tripflow.scratch import fresh_path
from tripflow.sources import csv, table
from tripflow.sources.parquet import raw_schema_report, read_raw, read_trips
from tripflow.streaming import trips as stream_trips


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's stored trip table (with its month column when partitioned)."""
    return read_trips(spark, table_path(data_dir, "taxi_trips"), with_partition=True)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's raw delivery records, schema-checked."""
    return read_raw(spark, table_path(data_dir, "trip_records"))


# Report panels over the stored table.


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.kpi_summary(stored_trips(spark, data_dir), Filters())


def has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.has_data(stored_trips(spark, data_dir), Filters())


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.trips_by_hour(stored_trips(spark, data_dir), Filters())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_trend(stored_trips(spark, data_dir), Filters())


def passenger_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.passenger_distribution(stored_trips(spark, data_dir), Filters())


def hour_by_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.hour_by_date_counts(stored_trips(spark, data_dir), Filters())


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_kpis(stored_trips(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_kpis(stored_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each date, and how many trips were under way then."""
    return concurrency.peak_trips_under_way(read_trips(spark, table_path(data_dir, "taxi_trips")))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.date_bounds(stored_trips(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = stored_trips(spark, data_dir)
    f = filters.resolve_filters(trips, Filters())
    return filters.in_date_range(trips, f).select(*STORED_COLUMNS)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.require(read_trips(spark, table_path(data_dir, "taxi_trips")))


def distance_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.distance_values(stored_trips(spark, data_dir), Filters())


def plausible_fare_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.plausible_fares(stored_trips(spark, data_dir), Filters())


def fare_vs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.fare_vs_distance(stored_trips(spark, data_dir), Filters())


def raw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.raw_sample(stored_trips(spark, data_dir), Filters())


def bound_parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.bound_parameter_query(spark, stored_trips(spark, data_dir), Filters())


def scan_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "taxi_trips"))


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.loaded_row_count(read_trips(spark, table_path(data_dir, "taxi_trips")))


# Cleaning of raw deliveries.


def scan_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_trips(spark, data_dir).drop("source_file")


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_schema_report(spark, spark.read.parquet(table_path(data_dir, "trip_records")))


def project_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.project_trip_columns(raw_trips(spark, data_dir)).drop("source_file")


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = clean.project_trip_columns(raw_trips(spark, data_dir))
    return clean.drop_incomplete(projected).drop("source_file")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_trips(raw_trips(spark, data_dir)).drop("source_file")


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_row_count(clean.clean_trips(raw_trips(spark, data_dir)))


# Distributions of the report's trips.


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram.distance_histogram(spark, stored_trips(spark, data_dir), Filters())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distance_quantiles(stored_trips(spark, data_dir), Filters())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_fare_quantiles(stored_trips(spark, data_dir), Filters())


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fare_distance_fit(stored_trips(spark, data_dir), Filters())


def fare_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fare_outliers(stored_trips(spark, data_dir), Filters())


def sampled_fare_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sampled_fare_distance(stored_trips(spark, data_dir), Filters())


# Profiles of raw deliveries.


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delivery_summary(raw_trips(spark, data_dir))


def late_arrivals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrivals_by_file(raw_trips(spark, data_dir))


def dirty_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dirty_value_profile(raw_trips(spark, data_dir))


def duplicate_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_trip_profile(raw_trips(spark, data_dir))


def null_rate_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_rate_by_column(spark.read.parquet(table_path(data_dir, "trip_records")))


def monthly_kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of each pickup month after each delivery file."""
    return revisions.monthly_kpi_revisions(clean.clean_trips(raw_trips(spark, data_dir)))


def resent_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.resent_record_counts(raw_trips(spark, data_dir))


def quarantine_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records cleaning drops to a quarantine table and read it back."""
    path = fresh_path(spark, "quarantine")
    clean.incomplete_records(raw_trips(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("src_row", "source_file", "missing_column")


# Numbering and loading.


def number_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.numbered_trips(raw_trips(spark, data_dir))


def load_trips_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.full_refresh(spark, raw_trips(spark, data_dir), fresh_path(spark, "taxi_trips"))


def create_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-if-absent on the folder's stored table, which exists, so nothing changes."""
    path = table_path(data_dir, "taxi_trips")
    existed = table.ensure_table(spark, path)
    rows = read_trips(spark, path).agg(F.count(F.lit(1)).alias("table_rows"))
    return rows.select(F.lit(existed).alias("existed"), "table_rows")


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.panel_sizes(spark, stored_trips(spark, data_dir), Filters())


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.load_then_report(
        spark, raw_trips(spark, data_dir), fresh_path(spark, "taxi_trips")
    )


# CSV transfer.


def csv_export_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "csv_export")
    csv.write_csv(read_trips(spark, table_path(data_dir, "taxi_trips")), path)
    return csv.read_csv(spark, path)


def csv_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plan.csv_roundtrip(
        spark, read_trips(spark, table_path(data_dir, "taxi_trips")), fresh_path(spark, "csv_roundtrip")
    )


def _transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "transfer_lines")).select(
        "file_name", "line_no", "line"
    )


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the files without a bad line; rejected files and first bad lines are written."""
    good, rejected = csv.bulk_load_lines(_transfer_lines(spark, data_dir))
    rejected.write.parquet(fresh_path(spark, "csv_rejected_files"))
    return good


def csv_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good lines; write bad lines with their reason to a quarantine table."""
    good, bad = csv.quarantine_load_lines(_transfer_lines(spark, data_dir))
    bad.write.parquet(fresh_path(spark, "csv_quarantine"))
    return good


# Report requests in one batch.


def _batch(spark: SparkSession, data_dir: str) -> requests.RequestBatch:
    reqs = spark.read.parquet(table_path(data_dir, "report_requests"))
    return requests.RequestBatch(reqs, read_trips(spark, table_path(data_dir, "taxi_trips")))


def resolve_date_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).resolved


def distinct_filter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective filter sets of the submitted requests and how many share each."""
    return _batch(spark, data_dir).filter_set_counts()


def report_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).kpis()


def daily_counts_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).daily_counts()


def hourly_counts_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).hourly_counts()


def panel_sizes_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).panel_sizes()


def histogram_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).histograms()


def fare_points_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).fare_points()


def sample_rows_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).sample_rows()


# Streams over the raw deliveries.


def _delivery_stream_path(data_dir: str) -> str:
    # A file stream reads folders or globs; the glob matches the table's file(s).
    return table_path(data_dir, "trip_records") + "*"


def streaming_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "stream_ingest")
    query = stream_trips.ingest(spark, _delivery_stream_path(data_dir), f"{run}/sink", f"{run}/checkpoint")
    stream_trips.wait(query)
    return read_trips(spark, f"{run}/sink")


def streaming_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "stream_kpis")
    query = stream_trips.running_kpis(
        spark, _delivery_stream_path(data_dir), f"{run}/result", f"{run}/checkpoint"
    )
    stream_trips.wait(query)
    return spark.read.parquet(f"{run}/result")


def streaming_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "stream_hours")
    query = stream_trips.running_trips_by_hour(
        spark, _delivery_stream_path(data_dir), f"{run}/result", f"{run}/checkpoint"
    )
    stream_trips.wait(query)
    return spark.read.parquet(f"{run}/result")


def streaming_daily_trend_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "stream_daily")
    query = stream_trips.daily_trend_with_watermark(
        spark, _delivery_stream_path(data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    stream_trips.wait(query)
    return stream_trips.daily_trend(spark, f"{run}/sink")


def streaming_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alarm for every record that arrives again in the delivery stream."""
    run = fresh_path(spark, "stream_resent")
    query = stream_trips.watch_resent_records(
        spark, _delivery_stream_path(data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    stream_trips.wait(query)
    return stream_trips.resent_records(spark, f"{run}/sink")


def stored_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distance sketch per pickup date, then answer every report request from the sketches."""
    trips, path = stored_trips(spark, data_dir), fresh_path(spark, "distance_sketches")
    sketches.distance_sketches(trips).write.parquet(path)
    submitted = spark.read.parquet(table_path(data_dir, "report_requests"))
    return sketches.quantiles_for_requests(requests.resolve_requests(submitted, trips), spark.read.parquet(path))


def csv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a fresh stored table with the transfer files that have no bad line."""
    return load.load_csv_lines(spark, _transfer_lines(spark, data_dir), fresh_path(spark, "csv_table"))
