"""Gap-free row ids in a given order, computed without a global sort in one task.

A global ``row_number()`` puts every row in one task and
``monotonically_increasing_id()`` leaves gaps. Instead:

1. Collapse rows that share the order key into one row with their multiplicity
   (rows sharing the key are copies). The hash aggregate combines map-side, so a
   key holding a third of all rows shrinks to one row before any shuffle. Rows that
   share the key but differ fail the job.
2. Cut the key space into blocks of ``block_size`` consecutive positions and count
   the input rows per block: a table with one row per block, combined map-side and
   checkpointed.
3. Running sums over groups of blocks and within each group give each block's first id; a running sum
   inside each block gives each key's first id. Blocks hold at most
   ``block_size`` keys, so no window partition grows with the data. The keys and
   the block starts are both partitioned by block, which the window needs anyway.
4. Expand each key back into its copies with consecutive ids, chunk by chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Positions in one block. A task sorts whole blocks, so small ones share the rows out evenly.
DEFAULT_BLOCK = 1 << 16
# Blocks whose row counts are summed together.
GROUP = 1 << 10
# Copies of one record that are numbered in one array.
CHUNK = 1 << 16


def number_rows(
    df: DataFrame,
    order_cols: list[str],
    start_after: int = 0,
    id_col: str = "id",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Give rows ids ``start_after + 1 .. start_after + N`` ascending in ``order_cols``.

    Rows that agree on every order column must be identical (copies of one
    record), else the job fails; they take consecutive ids in no particular order. The last order
    column must be integral; the others, if any, define coarser groups (such as the
    delivery file) ordered before it. Ids do not depend on how the input is split.
    The row counts of the blocks are checkpointed, so the session needs a checkpoint folder.
    """
    if not order_cols:
        raise ValueError("number_rows needs at least one order column")
    last = order_cols[-1]
    if not isinstance(df.schema[last].dataType, T.IntegralType):
        raise TypeError(f"the last order column {last!r} must be integral")
    values = [c for c in df.columns if c not in order_cols]
    prefix = order_cols[:-1]

    def block_of(column: str, width: int) -> Column:
        # Floor division in integer arithmetic, also right for negative positions.
        return F.expr(f"({column} - pmod({column}, {width})) div {width}")

    # Rows per block straight from the input: each task combines its rows into one
    # count per block before the (tiny) shuffle.
    block_rows = df.groupBy(*prefix, block_of(f"`{last}`", block_size).alias("_block")).agg(
        F.count(F.lit(1)).alias("_block_rows")
    ).checkpoint()

    block = block_of(f"`{last}`", block_size).alias("_block")
    block_keys = [*prefix, "_block"]
    same = F.xxhash64(*values) if values else None
    keyed = df.groupBy(*order_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.any_value(c).alias(c) for c in values],
        *([F.min(same).alias("_low"), F.max(same).alias("_high")] if values else []),
    ).withColumn("_block", block)
    if values:
        clash = F.raise_error(F.lit(f"different rows share one position in {order_cols}"))
        counted = F.when(F.col("_low") == F.col("_high"), F.col("_n")).otherwise(clash.cast("bigint"))
        keyed = keyed.withColumn("_n", counted).drop("_low", "_high")

    block_start = running_starts(block_rows, prefix, block_of("_block", GROUP))

    within = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Null-safe, so rows with a NULL position keep their place (first) and are kept.
    starts = block_start.select(
        *[F.col(c).alias(f"_start_{i}") for i, c in enumerate(block_keys)], "_block_start"
    )
    # The starts come from one task, and would keep all rows that join them there.
    starts = starts.repartition(*[f"_start_{i}" for i in range(len(block_keys))])
    on = [keyed[c].eqNullSafe(starts[f"_start_{i}"]) for i, c in enumerate(block_keys)]
    firsts = keyed.join(starts, on).drop(*[f"_start_{i}" for i in range(len(block_keys))]).withColumn(
        "_first",
        F.lit(start_after + 1)
        + F.col("_block_start")
        + F.coalesce(F.sum("_n").over(within), F.lit(0)),
    )

    # In two steps, so that no array of copies grows beyond one chunk.
    chunk = F.lit(CHUNK)
    copies = firsts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, chunk))
    ).withColumn(
        "_k", F.explode(F.sequence("_chunk", F.least(F.col("_chunk") + chunk, F.col("_n")) - 1))
    )
    out_cols = [(F.col("_first") + F.col("_k")).cast("bigint").alias(id_col), *order_cols, *values]
    return copies.select(*out_cols)


def running_starts(block_rows: DataFrame, prefix: list[str], group: Column) -> DataFrame:
    """``_block_start``: the rows in all blocks before each block.

    Summed over groups of blocks first, then within each group, so that no task sees all blocks.
    """
    grouped = block_rows.withColumn("_group", group)
    keys = [*prefix, "_group"]
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        grouped.groupBy(*keys).agg(F.sum("_block_rows").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select(*[F.col(c).alias(f"_of_{i}") for i, c in enumerate(keys)], "_before")
    )
    inside = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("_inside", F.coalesce(F.sum("_block_rows").over(inside), F.lit(0)))
    on = [placed[c].eqNullSafe(groups[f"_of_{i}"]) for i, c in enumerate(keys)]
    return placed.join(groups, on).select(
        *prefix, "_block", (F.col("_before") + F.col("_inside")).alias("_block_start")
    )
