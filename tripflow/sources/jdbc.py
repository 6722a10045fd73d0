"""Relational database source and sink over JDBC.

The stored trips can be bulk-written into a database table (replacing its
content) and read back in parallel id ranges. Connection settings come from
configuration: by default the ``POSTGRES_HOST``, ``POSTGRES_PORT``,
``POSTGRES_DB``, ``POSTGRES_USER`` and ``POSTGRES_PASSWORD`` environment
variables. The JDBC driver jar for the database must be on Spark's classpath.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schema import STORED_COLUMNS, STORED_SCHEMA


@dataclasses.dataclass(frozen=True)
class DatabaseSettings:
    """Where the trip table lives and how to log in."""

    host: str
    port: int
    database: str
    user: str
    password: str = dataclasses.field(repr=False)
    subprotocol: str = "postgresql"

    @classmethod
    def from_env(cls, prefix: str = "POSTGRES_", environ=None) -> "DatabaseSettings":
        env = os.environ if environ is None else environ
        missing = [k for k in ("HOST", "PORT", "DB", "USER", "PASSWORD") if f"{prefix}{k}" not in env]
        if missing:
            raise KeyError(f"database settings missing: {[prefix + k for k in missing]}")
        return cls(
            host=env[f"{prefix}HOST"],
            port=int(env[f"{prefix}PORT"]),
            database=env[f"{prefix}DB"],
            user=env[f"{prefix}USER"],
            password=env[f"{prefix}PASSWORD"],
        )

    @property
    def url(self) -> str:
        return f"jdbc:{self.subprotocol}://{self.host}:{self.port}/{self.database}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password}


def write_trips(
    trips: DataFrame,
    settings: DatabaseSettings,
    table: str = "public.taxi_trips",
    parallelism: int = 8,
    batch_size: int = 10000,
) -> None:
    """Replace the database table's content with ``trips``.

    The table is created if absent, with the column types that Spark derives from the stored
    schema, so times stay without a zone; otherwise it is truncated (keeping its
    definition) before ``parallelism`` tasks insert their rows in batches of
    ``batch_size``. Each task commits on its own, so a failed write must be rerun.
    """
    (
        trips.select(*STORED_COLUMNS)
        .repartition(parallelism)
        .write.format("jdbc")
        .options(**settings.options())
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .option("numPartitions", parallelism)
        .mode("overwrite")
        .save()
    )


def id_range(spark: SparkSession, settings: DatabaseSettings, table: str) -> tuple[int, int]:
    """Smallest and largest id in the database table (0, 0 when empty)."""
    bounds = (
        spark.read.format("jdbc")
        .options(**settings.options())
        .option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {table}")
        .load()
        .first()
    )
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def read_trips(
    spark: SparkSession,
    settings: DatabaseSettings,
    table: str = "public.taxi_trips",
    parallelism: int = 8,
) -> DataFrame:
    """The database table as stored trips, read as ``parallelism`` id ranges.

    The first and last ranges are open-ended, so ids outside the bounds (and NULL
    ids) are still read, each row exactly once. Timestamps are read as wall clock.
    """
    lo, hi = id_range(spark, settings, table)
    df = (
        spark.read.format("jdbc")
        .options(**settings.options())
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", lo)
        .option("upperBound", max(hi, lo + 1))
        .option("numPartitions", parallelism)
        .option("preferTimestampNTZ", "true")
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])
