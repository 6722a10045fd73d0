"""What changed between two versions of the stored trip table.

Both versions are cut into the same blocks, by pickup month and range of ids, and each block is
reduced to a count and a hash. Only blocks that differ are read again and compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import month_start
from tripflow.schema import DATA_COLUMNS, PARTITION_COLUMN, STORED_COLUMNS, STORED_SCHEMA

#: Consecutive ids in a block.
BLOCK_IDS = 1 << 16


def in_blocks(trips: DataFrame) -> DataFrame:
    """Stored rows with their pickup month and block of ids."""
    month = F.col(PARTITION_COLUMN) if PARTITION_COLUMN in trips.columns else month_start("pickup_datetime")
    return trips.select(*STORED_COLUMNS, month.alias("month"), F.expr(f"id div {BLOCK_IDS}").alias("block"))


def block_hashes(blocks: DataFrame) -> DataFrame:
    """One row per block: its rows and the sum of their hashes, in any order."""
    # Adding 0.0 makes -0.0 the same as 0.0.
    doubles = {f.name for f in STORED_SCHEMA.fields if f.dataType.simpleString() == "double"}
    values = [F.col(c) + F.lit(0.0) if c in doubles else F.col(c) for c in STORED_COLUMNS]
    # A hash skips nulls, so they are hashed as such.
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in DATA_COLUMNS]).cast("decimal(20,0)")
    return blocks.groupBy("month", "block").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("hash"))


def differing_blocks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Blocks (``month``, ``block``) whose rows aren't the same in both versions. Checkpointed."""
    both = block_hashes(old).unionByName(block_hashes(new))
    seen = both.groupBy("month", "block", "rows", "hash").agg(F.count(F.lit(1)).alias("versions"))
    return seen.where("versions = 1").select("month", "block").distinct().checkpoint()


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id that differs: ``change`` (added, removed or changed) and ``changed_columns``.

    Two NULLs are equal, so are two NaN, and 0.0 and -0.0. A trip whose pickup moved to another month
    has changed. Ids must be unique in each version.
    """
    old, new = in_blocks(old), in_blocks(new)
    differing = differing_blocks(old, new)
    months = [r["month"] for r in differing.select("month").distinct().collect()]  # a few at most
    in_months = F.col("month").isin([m for m in months if m is not None])
    if None in months:
        in_months |= F.col("month").isNull()
    blocks = differing.select(F.col("month").alias("m"), F.col("block").alias("b"))
    same_block = F.col("month").eqNullSafe(F.col("m")) & (F.col("block") == F.col("b"))

    def rows(version: DataFrame, side: str) -> DataFrame:
        kept = version.where(in_months).join(blocks, same_block, "left_semi")
        return kept.select("id", F.struct(*DATA_COLUMNS).alias(side))

    def differs(column: str):
        return ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))

    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in DATA_COLUMNS]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        rows(old, "old").join(rows(new, "new"), "id", "full")
        .where(F.col("old").isNull() | F.col("new").isNull() | reduce(lambda a, b: a | b, map(differs, DATA_COLUMNS)))
        .select("id", change.alias("change"), F.when(change == "changed", changed).otherwise(
            F.array().cast("array<string>")).alias("changed_columns"))
    )
