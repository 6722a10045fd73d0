"""Connected components of a graph whose nodes are whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.scratch import brief_shuffles, stored

#: So many edges are no work for more than one task.
TASK_EDGES = 1 << 17


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``links`` (columns a, b) can reach.

    Alternating star contractions: larger neighbours, then smaller ones, are tied to the
    smallest neighbour, until nothing changes. No node's neighbours are ever gathered in one
    place, and the number of passes grows with the logarithm of the longest path. Each pass is
    checkpointed. Nodes without a link don't appear.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.filter("a <> b").distinct())
    before, now = None, fingerprint(edges)
    while now != before:
        # One partition needs no shuffle at all.
        edges = edges.coalesce(1 + now[0] // TASK_EDGES)
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = edges.select(F.inline(ends))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b"))
        )))
        edges = stored(tied.filter("a <> b").distinct())
        before, now = now, fingerprint(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def fingerprint(edges: DataFrame) -> Row:
    """The number of edges, and sums that tell whether they changed."""
    with brief_shuffles(edges.sparkSession):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
