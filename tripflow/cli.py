"""Command-line entry point for scheduled runs
(``spark-submit --py-files tripflow.zip tripflow/cli.py ...`` or ``python -m tripflow``).

Subcommands:

- ``load RAW... --table T``: full refresh of the stored table from raw deliveries.
- ``append RAW... --table T``: load delivery files not loaded before.
- ``refresh-months RAW... --table T``: replace the months a delivery touches.
- ``report --table T --out DIR [--start D --end D --max-distance N --max-fare N]``:
  write every report panel of one filter set as Parquet under DIR.
- ``requests --table T --requests R --out DIR``: answer a table of report requests in
  one batch and write each batch panel as Parquet under DIR.

Output folders must not exist yet; nothing already there is overwritten.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from tripflow.operators.filters import Filters
from tripflow.operators.requests import RequestBatch
from tripflow.plans import load, report
from tripflow.sources.parquet import read_raw, read_trips


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "append", "refresh-months"):
        s = sub.add_parser(name)
        s.add_argument("raw", nargs="+", help="raw delivery files or folders")
        s.add_argument("--table", required=True, help="stored table folder")
        s.add_argument("--by-file", action="store_true", help="positions restart in every file")
    r = sub.add_parser("report")
    r.add_argument("--table", required=True)
    r.add_argument("--out", required=True, help="folder for the panels")
    r.add_argument("--start", type=_date)
    r.add_argument("--end", type=_date)
    r.add_argument("--max-distance", type=int, default=30)
    r.add_argument("--max-fare", type=int, default=150)
    q = sub.add_parser("requests")
    q.add_argument("--table", required=True)
    q.add_argument("--requests", required=True, help="report requests table (Parquet)")
    q.add_argument("--out", required=True)
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one subcommand; returns a small summary that ``main`` prints as JSON."""
    args = parser().parse_args(argv)
    if args.command in ("load", "append", "refresh-months"):
        raw = read_raw(spark, *args.raw)
        if args.command == "load":
            row = load.full_refresh(spark, raw, args.table, by_file=args.by_file).first()
            return row.asDict()
        if args.command == "append":
            return {"rows_added": load.load_new_files(spark, raw, args.table).count()}
        return {"rows": load.refresh_months(spark, raw, args.table, args.by_file).count()}
    trips = read_trips(spark, args.table, with_partition=True)
    out = args.out.rstrip("/")
    if args.command == "report":
        f = Filters(args.start, args.end, args.max_distance, args.max_fare)
        for name, df in report.report_panels(spark, trips, f).items():
            df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return {r["panel"]: r["row_count"] for r in report.panel_sizes(spark, trips, f).collect()}
    batch = RequestBatch(spark.read.parquet(args.requests), trips)
    panels = {
        "kpis": batch.kpis(),
        "hourly": batch.hourly_counts(),
        "daily": batch.daily_counts(),
        "histogram": batch.histograms(),
        "fare_distance": batch.fare_points(),
        "sample": batch.sample_rows(),
        "panel_sizes": batch.panel_sizes(),
    }
    for name, df in panels.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return {"panels": sorted(panels)}


def main(argv: list[str] | None = None) -> None:
    import sys

    spark = SparkSession.builder.appName("tripflow").getOrCreate()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv), default=str))


if __name__ == "__main__":
    main()
