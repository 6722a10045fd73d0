"""A small made-up delivery with one row per cleaning and filtering rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import RAW_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


NAN = float("nan")

# (src_row, pickup, dropoff, passengers, distance, fare, total); all values made up.
EDGE_ROWS = [
    (1, "2025-01-01 00:00:00", "2025-01-01 00:10:00", 1.0, 1.0, 10.0, 12.5),
    (2, "2025-01-01 08:15:00", "2025-01-01 08:30:00", 2.9, 2.5, 14.0, 18.0),
    (3, "2025-01-01 08:15:00", "2025-01-01 08:30:00", 2.9, 2.5, 14.0, 18.0),
    (4, "2025-01-01 09:00:00", "2025-01-01 09:10:00", None, 2.0, 9.0, 11.0),
    (5, "2025-01-01 10:00:00", None, 1.0, 2.0, 9.0, 11.0),
    (6, "2025-01-01 11:00:00", "2025-01-01 11:10:00", 1.0, 2.0, 9.0, NAN),
    (7, "2025-01-02 23:59:59.999999", "2025-01-03 00:40:00", 1.0, 30.0, 150.0, 160.0),
    (8, "2025-01-03 00:00:00", "2025-01-03 00:10:00", 1.0, 2.0, 9.0, 11.0),
    (9, "2024-12-31 23:59:59", "2025-01-01 00:10:00", 1.0, 2.0, 9.0, 11.0),
    (10, "2025-01-02 08:45:00", "2025-01-02 08:46:00", 0.0, 0.0, 5.0, 6.0),
    (11, "2025-01-02 12:00:00", "2025-01-02 12:10:00", 1.0, 3.0, -10.0, -12.5),
    (12, "2025-01-02 12:30:00", "2025-01-02 13:30:00", 3.0, 30.1, 90.0, 100.0),
    (13, "2025-01-02 13:00:00", "2025-01-02 12:50:00", 1.0, -1.0, 3.0, 4.0),
    (14, "2025-01-02 14:00:00", "2025-01-02 14:40:00", 4.0, 10.0, 150.01, 155.25),
    (15, "2025-01-01 20:00:00", "2025-01-01 20:10:00", 1.0, 4.0, 0.0, 0.0),
]


def edge_raw(spark: SparkSession) -> DataFrame:
    rows = [
        (n, "trips_2025-01.parquet", ts(p), ts(d), pc, di, fa, ta)
        for n, p, d, pc, di, fa, ta in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)
