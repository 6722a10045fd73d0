"""Scratch locations for jobs that write intermediate tables or files.

Scratch space lives under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. A job takes a fresh, uniquely named folder for each
run and never reuses or deletes folders it did not create.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.versions import file_system

#: Spark's setting that shuffle files go at the end of an action.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """DataFrames made in this block lose their shuffle files when an action on them ends. Otherwise
    the files stay until the driver collects its garbage, which can be after the whole job."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows`` that leaves no shuffle files behind."""
    with brief_shuffles(rows.sparkSession):
        return rows.select("*").checkpoint()


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as a table in a new folder, which is removed when the block ends."""
    spark = rows.sparkSession
    folder = fresh_path(spark, "rows")
    try:
        with brief_shuffles(spark):
            rows.select("*").write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        fs, own = file_system(spark, folder)
        fs.delete(own, True)
