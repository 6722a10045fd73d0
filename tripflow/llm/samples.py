"""Bounded samples of texts for training. Only keys are ranked and sent around; texts are read
where they lie, and only the chosen ones leave the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_keys(rows: DataFrame, key: str, count: int, value: Column | None = None) -> DataFrame:
    """At most ``count`` distinct keys, the first in the order of a hash, as the column sample_key,
    with the largest ``value`` of each key. Null keys are never chosen."""
    keyed = rows.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("sample_key"), (F.lit(0) if value is None else value).alias("value")
    )
    one_each = keyed.groupBy("sample_key").agg(F.max("value").alias("value"))
    return one_each.orderBy(F.xxhash64("sample_key"), "sample_key").limit(count)


def texts_of(docs: DataFrame, chosen: DataFrame, text: str, key: str) -> list[tuple[str, int]]:
    """Each chosen key's text and value, in the order of the keys' hashes. Of several texts with
    one key the smallest counts. ``chosen`` is broadcast, as ``first_keys`` bounds it."""
    own = docs.select(F.col(key).alias("sample_key"), F.col(text).alias("text")).filter("text IS NOT NULL")
    found = own.join(F.broadcast(chosen), "sample_key").groupBy("sample_key", "value").agg(F.min("text").alias("text"))
    rows = found.select(F.xxhash64("sample_key"), "sample_key", "text", "value").collect()
    return [(r["text"], r["value"]) for r in sorted(rows, key=lambda r: (r[0], r[1]))]
