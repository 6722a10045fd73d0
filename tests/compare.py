"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

from tests.conftest import duck


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 9))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return ("3val", v.to_pydatetime())
    return ("3val", v)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(spark_df: DataFrame, sql: str, sf_dir: str) -> None:
    """The Spark result and the DuckDB result hold the same rows and column names."""
    con = duck(sf_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = spark_rows(spark_df)
    want = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first pairs: {diff}")
