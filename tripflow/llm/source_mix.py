"""Mix sources to target weights along a curriculum, with DataFrame functions only.

Every source gets a share of the words to train on by its weight, at most a few passes over
its own text. Its documents lie end to end in a shuffled order that is the same in every run;
the mix takes them from the start until the target is reached, pass after pass. Each source's
weight changes in a straight line during training. The integral of that line tells how many of
the source's words are used up by any moment; inverted, it gives each document its moment.
Documents are range-sorted by it.

Running sums over a source never gather it in one task: documents are summed in blocks of
their shuffled order, then within each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source's shuffled order is cut into two to the power of this many blocks.
BLOCK_BITS = 12


def cycle(values: tuple[float, ...], place: Column) -> Column:
    """The value at a place (from 1) of the endlessly repeated ``values``."""
    return F.element_at(F.array(*map(F.lit, values)), ((place - 1) % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int
) -> DataFrame:
    """Targets of the sources from their sizes (columns source and source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share ``share``
    times all words. No source goes above ``passes`` times its size; what it leaves is shared
    by weight among the others. One row per source; an empty table gives none.
    """
    everything = Window.partitionBy()
    named = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", cycle(weights, F.col("place")).cast("double"))
        .withColumn("most", passes * F.col("source_size").cast("double"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    # From the source that fills up first: does it, at the level that the later ones share?
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = named.withColumn("level", (F.col("wanted") - before) / after).withColumn(
        "full", F.col("level") * F.col("weight") >= F.col("most")
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target", "place")


def mix_sources(
    docs: DataFrame,
    size: Column,
    shuffle_by: list[str],
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    passes: int = 2,
    early: tuple[float, ...] = (1.5, 1.0, 0.5),
    into: str = "mix",
) -> DataFrame:
    """``docs`` with the struct column ``into``: what the mix takes from each document, and when.

    It holds size, source_size, target, taken (words used, over all passes) and moments: for
    each pass that uses the document, when training reaches it (from 0 to 1). ``early`` gives
    the sources in turn their weight at the start against its mean (above 0, below 2); it ends
    as much on the other side. ``shuffle_by`` names the columns whose hash sets the order;
    rows equal in them are interchangeable. A null size counts as 0. A column already named
    ``into`` is replaced; all other columns and repeated rows stay.
    """
    spread = F.xxhash64(*shuffle_by)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]).alias("row"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        spread.alias("spread"),
        F.shiftrightunsigned(spread, 64 - BLOCK_BITS).alias("block"),
    )
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("source").alias("of"), F.col("block").alias("at"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("block_start"),
    )
    within = (
        Window.partitionBy("source", "block").orderBy("spread", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        rows.withColumn("until", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .withColumn("start", F.col("block_start") + F.col("until") - F.col("size"))
        .drop("of", "at", "block_start", "until")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    )
    limit = F.round("target").cast("long")
    first = cycle(early, F.col("place"))

    def used(k: int) -> Column:
        left = limit - k * F.col("source_size") - F.col("start")
        return F.greatest(F.lit(0), F.least(F.col("size"), left))

    def moment(k: int) -> Column:
        """Where the integral of the weight, (2 - first) at the end, reaches this share."""
        done = (k * F.col("source_size") + F.col("start")) / F.col("target")
        slope = 2 * (2 - 2 * first)
        return F.when(used(k) > 0, 2 * done / (first + F.sqrt(first * first + slope * done)))

    moments = F.array_compact(F.array(*[moment(k) for k in range(passes)]))
    return placed.select(
        "row.*",
        F.struct(
            "size", "source_size", "target",
            sum((used(k) for k in range(1, passes)), used(0)).alias("taken"),
            moments.alias("moments"),
        ).alias(into),
    )


def in_training_order(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """One row for each use of a document, range-sorted by its moment; without the mix column."""
    used = mixed.select(
        F.struct(*[F.col(f"`{c}`") for c in mixed.columns if c.lower() != mix.lower()]).alias("row"),
        F.explode(F.col(mix)["moments"]).alias("moment"),
    )
    return used.orderBy("moment").select("row.*")
