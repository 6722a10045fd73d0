"""Database settings; no database is reachable here, so only configuration is tested."""

from __future__ import annotations

import pytest

from tripflow.sources.jdbc import DatabaseSettings
from tripflow.sources.table import empty_trips


def test_settings_from_environment():
    # Made-up connection settings.
    env = {
        "POSTGRES_HOST": "db.example", "POSTGRES_PORT": "5433", "POSTGRES_DB": "trips",
        "POSTGRES_USER": "loader", "POSTGRES_PASSWORD": "not-a-real-secret",
    }
    s = DatabaseSettings.from_env(environ=env)
    assert s.url == "jdbc:postgresql://db.example:5433/trips"
    assert s.options()["user"] == "loader"
    assert "not-a-real-secret" not in repr(s)


def test_missing_settings_fail():
    with pytest.raises(KeyError):
        DatabaseSettings.from_env(environ={"POSTGRES_HOST": "x"})


def test_created_columns_have_no_time_zone(spark):
    jvm = spark.sparkContext._jvm.org.apache.spark.sql
    dialect = jvm.jdbc.JdbcDialects.get("jdbc:postgresql://db.example/trips")
    none = spark.sparkContext._jvm.scala.Option.empty()
    schema = empty_trips(spark)._jdf.schema()
    columns = jvm.execution.datasources.jdbc.JdbcUtils.schemaString(dialect, schema, False, none)
    assert [c.split()[1:] for c in columns.split(",")] == [
        ["BIGINT", "NOT", "NULL"], ["TIMESTAMP"], ["TIMESTAMP"], ["INTEGER"], ["FLOAT8"], ["FLOAT8"], ["FLOAT8"],
    ]
