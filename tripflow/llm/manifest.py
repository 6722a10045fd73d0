"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a top tree.
Nodes are labelled by group and place, and work moves along the labels: each block of a tree
takes its nodes in order, passes every digest on to its parent through a queue, and sends one
digest to the block above. Spark's sorted shuffles are the queue between blocks. A second sweep
runs the other way and hands each block the rest of its proof.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Nodes that share a parent.
FAN = 3
#: Levels of a tree that one block covers.
LEVELS = 7
#: One level of a proof: the digests left and right of the node.
PROOF = "array<struct<left: string, right: string>>"
PROVEN = f"subroot string, root string, proof {PROOF}"
NO_VALUE = "-"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each as its length in bytes, a colon and its text; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return digest_of(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit(NO_VALUE)) for t in texts
    ]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda at, level: digest_of(F.concat(level["left"], at, level["right"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf to the root."""
    return digest_of(F.array_join(F.transform(proof, lambda p: F.concat(p["left"], p["right"])), ""))


class Block:
    """The nodes of one block, worked off in the order of their labels.

    A label is (level, place). The queue always gives the least one; a parent's digest is known
    once all its children have come, as they lie just before it.
    """

    def __init__(self, digests: list[str], height: int):
        self.levels: list[list[str]] = [[] for _ in range(height + 1)]
        queue = [((0, i), d) for i, d in enumerate(digests)]  # in order, so already a heap
        while queue:
            (level, _), node = heapq.heappop(queue)
            row = self.levels[level]
            row.append(node)
            last = not queue or queue[0][0][0] > level
            if level < height and (len(row) % FAN == 0 or last):
                parent = (len(row) - 1) // FAN
                heapq.heappush(queue, ((level + 1, parent), digest(*row[parent * FAN :])))

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def proof(self, place: int) -> list[dict[str, str]]:
        """Digests beside the node on each level, up to the block's top."""
        steps = []
        for row in self.levels[:-1]:
            run = place - place % FAN
            steps.append({"left": "".join(row[run:place]), "right": "".join(row[place + 1 : run + FAN])})
            place //= FAN
        return steps


def block_height(nodes: int, levels: int) -> int:
    """Levels from this many nodes to one, but no more than a block covers."""
    height = 0
    while nodes > 1 and height < levels:
        nodes, height = -(-nodes // FAN), height + 1
    return height


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and its number of ``nodes``.

    Ordered by ranges, so that a large tree is spread over many tasks; only the counts of the
    ranges are summed. Rows that are equal in ``order`` must be interchangeable.
    """
    ranged = rows.repartitionByRange("tree", *order)
    ranged = ranged.sortWithinPartitions("tree", *order).withColumn("range", F.spark_partition_id())
    ranged = ranged.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    parts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("of_tree"), F.col("range").alias("of_range"), "first",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("nodes"),
    )
    here = (F.col("range") == F.col("of_range")) & (F.col("tree") == F.col("of_tree"))
    return ranged.join(parts, here).withColumn("place", F.col("before") + F.col("at") - F.col("first")).drop(
        "of_tree", "of_range", "range", "at", "first", "before"
    )


def block_of(place: str, levels: int) -> Column:
    return F.expr(f"{place} div {FAN**levels}")


def tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next round of ``nodes`` (tree, place, nodes, digest): one for each block, its top."""
    def close(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes, place = block["nodes"][0].as_py(), block["place"][0].as_py()
        top = Block(block["digest"].to_pylist(), block_height(nodes, levels)).top
        return pa.table({
            "tree": block["tree"][:1].combine_chunks(), "place": pa.array([place // FAN**levels]),
            "nodes": pa.array([-(-nodes // FAN**levels)]), "digest": pa.array([top]),
        })

    blocks = nodes.select("tree", "place", "nodes", "digest", block_of("place", levels).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(close, "tree binary, place long, nodes long, digest string")


def all_rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, block by block, until each tree has one left."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].filter("nodes > 1").isEmpty():
        rounds.append(tops(rounds[-1], levels).checkpoint())
    return rounds


def hand_down(nodes: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with subroot, root and their whole ``proof``: the part within their block, then
    that of the block's own node in ``upper``."""
    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    own = nodes.columns

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block, rest = block.sort_by("place"), above["proof"][0].as_py()
        done = Block(block["digest"].to_pylist(), block_height(block["nodes"][0].as_py(), levels))
        out = block.select(own)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([above[name][0].as_py()] * len(block), pa.string()))
        return out.append_column("proof", pa.array([done.proof(i) + rest for i in range(len(block))], steps))

    result = StructType(nodes.schema.fields + StructType.fromDDL(PROVEN).fields)
    below = nodes.withColumn("block", block_of("place", levels)).groupBy("tree", "block")
    above = upper.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
    return below.cogroup(above.groupBy("tree", "block")).applyInArrow(prove, result)


def prove_rows(
    rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", levels: int = LEVELS
) -> DataFrame:
    """``rows`` with ``subroot`` (the root of their group), ``root`` (of all) and ``proof``.

    ``leaf`` holds each row's digest. In a group, leaves ascend by ``order``; groups ascend by the
    bytes of their names, null first. Each ``FAN`` consecutive nodes have one parent, the digest of
    theirs joined; the last may have fewer children. ``fold`` gives the root from a leaf and its proof.

    Rows with equal ``order`` (null comes first) ascend by leaf, so repeated rows and ties give the
    same root in every run. No rows give no rows. All columns are carried through two shuffles, so
    drop long texts first; columns named like the three new ones are replaced. Each task holds blocks
    of ``levels`` levels.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.concat(F.lit(b"\x01"), F.col(group).cast("string").cast("binary"))
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce(name, F.lit(b"\x00")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("digest"),
    )
    groups = all_rounds(placed(packed.checkpoint(), ["order", "digest"]), levels)
    heads = groups[-1].select(F.lit(b"").alias("tree"), F.col("tree").alias("group"), "digest")
    top = all_rounds(placed(heads, ["group"]), levels)
    none = F.array().cast(PROOF)
    proven = top[-1].withColumns({"subroot": F.lit(""), "root": F.col("digest"), "proof": none})
    for nodes in reversed(top[:-1]):
        proven = hand_down(nodes, proven, levels)
    proven = proven.select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof"
    )
    for nodes in reversed(groups[:-1]):
        proven = hand_down(nodes, proven, levels)
    return proven.select("row.*", "subroot", "root", "proof")
