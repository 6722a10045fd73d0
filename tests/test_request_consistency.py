"""Each request's batch answer equals the single-filter answer for its filters."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tripflow.operators import histogram, report
from tripflow.operators.filters import Filters
from tripflow.operators.requests import RequestBatch
from tripflow.plans.report import panel_sizes
from tripflow.sources.parquet import read_trips


def test_batch_matches_single_filter_answers(spark):
    folder = os.path.join(data_root(), "sf0.001")
    trips = read_trips(spark, os.path.join(folder, "taxi_trips.parquet")).cache()
    batch = RequestBatch(spark.read.parquet(os.path.join(folder, "report_requests.parquet")), trips)
    kpis = {r["request_id"]: r for r in batch.kpis().collect()}
    sizes = {}
    for r in batch.panel_sizes().collect():
        sizes.setdefault(r["request_id"], {})[r["panel"]] = r["row_count"]
    hists = {}
    for r in batch.histograms().collect():
        hists.setdefault(r["request_id"], []).append(r)
    for req in batch.resolved.collect()[:8]:
        f = Filters(req["start_date"], req["end_date"], req["max_distance"], req["max_fare"])
        rid = req["request_id"]
        single = report.kpi_summary(trips, f).first()
        assert tuple(kpis[rid])[1:5] == tuple(single)
        assert kpis[rid]["has_data"] == (single["total_trips"] > 0)
        want = {r["panel"]: r["row_count"] for r in panel_sizes(spark, trips, f).collect()}
        assert sizes[rid] == want
        got = [tuple(r)[1:] for r in sorted(hists[rid], key=lambda r: r["bin"])]
        assert got == [tuple(r) for r in histogram.distance_histogram(spark, trips, f).collect()]
