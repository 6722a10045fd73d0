"""Each job against its reference SQL in DuckDB, on every test scale and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tripflow.operators import (
    clean, concurrency, histogram, profile, report, requests, revisions, stats,
)
from tripflow.plans import jobs, load
from tripflow.plans import report as report_plan
from tripflow.sources import csv, parquet, table

CASES = {
    "peak_trips_under_way": (jobs.peak_trips_under_way, concurrency.PEAK_TRIPS_UNDER_WAY_SQL),
    "monthly_kpi_revisions": (jobs.monthly_kpi_revisions, revisions.MONTHLY_KPI_REVISIONS_SQL),
    "kpi_summary": (jobs.kpi_summary, report.KPI_SUMMARY_SQL),
    "has_data": (jobs.has_data, report.HAS_DATA_SQL),
    "trips_by_hour": (jobs.trips_by_hour, report.TRIPS_BY_HOUR_SQL),
    "daily_trend": (jobs.daily_trend, report.DAILY_TREND_SQL),
    "passenger_distribution": (jobs.passenger_distribution, report.PASSENGER_DISTRIBUTION_SQL),
    "hour_by_date_counts": (jobs.hour_by_date_counts, report.HOUR_BY_DATE_COUNTS_SQL),
    "daily_kpis": (jobs.daily_kpis, report.DAILY_KPIS_SQL),
    "monthly_kpis": (jobs.monthly_kpis, report.MONTHLY_KPIS_SQL),
    "date_bounds": (jobs.date_bounds, report.DATE_BOUNDS_SQL),
    "filter_date_range": (jobs.filter_date_range, report.FILTER_DATE_RANGE_SQL),
    "filter_not_null": (jobs.filter_not_null, report.FILTER_NOT_NULL_SQL),
    "distance_values": (jobs.distance_values, report.DISTANCE_VALUES_SQL),
    "plausible_fare_distance": (jobs.plausible_fare_distance, report.PLAUSIBLE_FARE_DISTANCE_SQL),
    "bound_parameter_query": (jobs.bound_parameter_query, report.KPI_SUMMARY_SQL),
    "scan_stored_trips": (jobs.scan_stored_trips, report.SCAN_STORED_TRIPS_SQL),
    "loaded_row_count": (jobs.loaded_row_count, report.LOADED_ROW_COUNT_SQL),
    "scan_raw_trips": (jobs.scan_raw_trips, clean.SCAN_RAW_TRIPS_SQL),
    "validate_raw_schema": (jobs.validate_raw_schema, parquet.VALIDATE_RAW_SCHEMA_SQL),
    "project_trip_columns": (jobs.project_trip_columns, clean.PROJECT_TRIP_COLUMNS_SQL),
    "drop_incomplete_trips": (jobs.drop_incomplete_trips, clean.DROP_INCOMPLETE_TRIPS_SQL),
    "clean_trips": (jobs.clean_trips, clean.CLEAN_TRIPS_SQL),
    "clean_row_count": (jobs.clean_row_count, clean.CLEAN_ROW_COUNT_SQL),
    "distance_histogram": (jobs.distance_histogram, histogram.DISTANCE_HISTOGRAM_SQL),
    "fare_distance_fit": (jobs.fare_distance_fit, stats.FARE_DISTANCE_FIT_SQL),
    "fare_outlier_trips": (jobs.fare_outlier_trips, stats.FARE_OUTLIER_TRIPS_SQL),
    "delivery_summary": (jobs.delivery_summary, profile.DELIVERY_SUMMARY_SQL),
    "late_arrivals_by_file": (jobs.late_arrivals_by_file, profile.LATE_ARRIVALS_BY_FILE_SQL),
    "dirty_value_profile": (jobs.dirty_value_profile, profile.DIRTY_VALUE_PROFILE_SQL),
    "duplicate_trip_profile": (jobs.duplicate_trip_profile, profile.DUPLICATE_TRIP_PROFILE_SQL),
    "null_rate_by_column": (jobs.null_rate_by_column, profile.NULL_RATE_BY_COLUMN_SQL),
    "resent_record_counts": (jobs.resent_record_counts, profile.RESENT_RECORD_COUNTS_SQL),
    "quarantine_incomplete_records": (
        jobs.quarantine_incomplete_records, clean.QUARANTINE_INCOMPLETE_RECORDS_SQL),
    "number_clean_trips": (jobs.number_clean_trips, clean.NUMBER_CLEAN_TRIPS_SQL),
    "load_trips_full_refresh": (jobs.load_trips_full_refresh, load.LOAD_TRIPS_FULL_REFRESH_SQL),
    "create_trip_table": (jobs.create_trip_table, table.CREATE_TRIP_TABLE_SQL),
    "trip_report": (jobs.trip_report, report_plan.TRIP_REPORT_SQL),
    "load_then_report": (jobs.load_then_report, report_plan.LOAD_THEN_REPORT_SQL),
    "csv_export_trips": (jobs.csv_export_trips, csv.CSV_EXPORT_TRIPS_SQL),
    "csv_roundtrip_check": (jobs.csv_roundtrip_check, report_plan.CSV_ROUNDTRIP_CHECK_SQL),
    "csv_bulk_load": (jobs.csv_bulk_load, csv.CSV_BULK_LOAD_SQL),
    "csv_quarantine_load": (jobs.csv_quarantine_load, csv.CSV_QUARANTINE_LOAD_SQL),
    "csv_table_load": (jobs.csv_table_load, load.CSV_TABLE_LOAD_SQL),
    "resolve_date_filters": (jobs.resolve_date_filters, requests.RESOLVE_DATE_FILTERS_SQL),
    "distinct_filter_sets": (jobs.distinct_filter_sets, requests.DISTINCT_FILTER_SETS_SQL),
    "report_for_requests": (jobs.report_for_requests, requests.REPORT_FOR_REQUESTS_SQL),
    "daily_counts_for_requests": (
        jobs.daily_counts_for_requests, requests.DAILY_COUNTS_FOR_REQUESTS_SQL),
    "hourly_counts_for_requests": (
        jobs.hourly_counts_for_requests, requests.HOURLY_COUNTS_FOR_REQUESTS_SQL),
    "panel_sizes_for_requests": (
        jobs.panel_sizes_for_requests, requests.PANEL_SIZES_FOR_REQUESTS_SQL),
    "histogram_for_requests": (jobs.histogram_for_requests, requests.HISTOGRAM_FOR_REQUESTS_SQL),
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    sf_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, sf_dir), sql, sf_dir)
