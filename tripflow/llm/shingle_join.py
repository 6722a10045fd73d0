"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Sets that are alike to 90 %, say, differ in few shingles. Each set's list of shingles is cut into
blocks by their place in the hash range, one block more than two such sets can differ in, so
at least one whole block is equal. Sets meet only where the hash of a whole block is the same,
and all other blocks are skipped; a passage that very many texts share makes no two of them
meet, since their other shingles fall into the same blocks. Some blocks are spare, so alike sets
share several, and sets with too few blocks in common with others are left out early.

Among the sets that share a block, the one with most such company answers for all: the others
are compared with it once, and what they differ in from it is kept. Whether two of the others
are alike follows from those differences alone, so no two large sets are ever compared again,
and copies of one text give as many comparisons as there are copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tripflow.llm.components import connected_components
from tripflow.llm.prefilter import Prefilter, recurring_keys
from tripflow.scratch import stored

WORDS, PERCENT = 3, 90
#: One block is spare for so many that are needed.
SPARE = 4
#: Sets without enough company go, then those that had only their company, and so on.
PRUNINGS = 2
#: A difference that so many followers of one leader have is common.
COMMON = 4
#: Sizes of sets that are blocked alike: up to the first limit, to the next, and so on.
LIMITS = [9]
while LIMITS[-1] < 2**40:
    LIMITS.append(LIMITS[-1] * 3 // 2)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``words`` words; A to Z count as small letters.
    A shorter text is one run."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i : len(tokens) - size + 1 + i])
    return np.unique(runs)


def block_keys(hashes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """Hashes of whole blocks, and how many of them this set shares at least with any other that
    has a similarity of ``percent`` or more."""
    n, keys, least = len(hashes), [], []
    if not n:
        return hashes, 1
    level = int(np.searchsorted(LIMITS, n))
    # A set close under its limit also meets the sets just above it.
    for limit in LIMITS[level : level + 1 + (100 * n > percent * LIMITS[level])]:
        # More than the shingles that two such sets can differ in, and some to spare.
        needed = 2 * limit * (100 - percent) // (100 + percent) + 1
        spare = needed // SPARE
        blocks = needed + spare
        place = (((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(blocks, np.uint64)
        np.add.at(sums, place, mixed(hashes))
        own = mixed(sums + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(limit << 20)))
        # Such sets share more blocks than are spare. The emptiest blocks say little, so half as
        # many as are spare can go, and further ones if they are empty: in both sets, then.
        filled = np.bincount(place, minlength=blocks)
        gone = min(max(int(np.count_nonzero(filled == 0)), spare // 2), spare)
        keys.append(own[np.lexsort((own, filled))[gone:]])
        least.append(spare + 1 - gone)
    return np.concatenate(keys), min(least)


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    sizes = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values.view(np.int64)))


def profile_of(words: int, percent: int, recurs: Prefilter):
    """For each text: the size of its set, a hash of the whole set, the block keys that may recur,
    and how many of them it shares at least with a set like it."""

    @F.arrow_udf(
        StructType().add("n", IntegerType()).add("id", LongType()).add("least", IntegerType())
        .add("keys", ArrayType(LongType()))
    )
    def profile(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py(), words) for t in texts]
        keys, least = zip(*(block_keys(s, percent) for s in sets), strict=True) if sets else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int32()), pa.array(map(set_hash, sets), pa.int64()),
             pa.array(least, pa.int32()), long_lists([k[recurs(k)] for k in keys])], ["n", "id", "least", "keys"],
        )

    return profile


def set_hash(hashes: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None


def set_of(words: int):
    """For each text: a hash of its whole set, as in its profile, and the set."""

    @F.arrow_udf(StructType().add("id", LongType()).add("set", ArrayType(LongType())))
    def whole(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py(), words) for t in texts]
        ids = pa.array([set_hash(s) for s in sets], pa.int64())
        return pa.StructArray.from_arrays([ids, long_lists(sets)], ["id", "set"])

    return whole


def alike(different: Column, sizes: Column, percent: int) -> Column:
    """100 * shared >= percent * united, from what differs and the sum of the sizes."""
    return (100 + percent) * different <= (100 - percent) * sizes


def similar_sets(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: its ``key``, n_shingles, and component_id.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` (70 to 100) or more; component_id is the smallest ``key`` that links lead to, the text's own included. A
    text without words has an empty set and no links. Repeated rows stay; null keys are never the
    smallest unless all are null.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    recurs = Prefilter(recurring_keys(
        own.select("text"), lambda texts: [block_keys(shingles(t.as_py(), words), percent)[0] for t in texts]
    ))
    profiles = own.select("key", profile_of(words, percent, recurs)("text").alias("p")).select("key", "p.*").transform(stored)
    members = profiles.filter("size(keys) >= least").select(F.explode("keys").alias("block"), "id", "least")
    members = members.repartition("block").distinct()
    for _ in range(PRUNINGS):
        members = in_company(members).transform(stored)
    members = members.select("block", "id")

    # The set with most company leads each of its blocks. Then every set takes the foremost of its
    # leaders, and every block that of its sets, so that few leaders are left for each set.
    company = members.groupBy("block").agg(F.count("*").alias("n"))
    standing = members.join(company, "block").groupBy("id").agg(F.sum("n").alias("company"))
    leaders = standing.select("id", F.struct("company", F.col("id").alias("leader")).alias("first"))
    for _ in range(2):
        blocks = members.join(leaders, "id").groupBy("block").agg(F.max("first").alias("first"))
        led_by = members.join(blocks, "block").select("id", "first").distinct()
        leaders = led_by.groupBy("id").agg(F.max("first").alias("first"))
    pairs = led_by.select("id", "first.leader").filter("id <> leader").transform(stored)

    one_text = profiles.groupBy("id").agg(F.min("key").alias("key"))
    roles = pairs.select("id", F.lit(False).alias("leads")).union(pairs.select("leader", F.lit(True)))
    wanted = roles.groupBy("id").agg(F.max("leads").alias("leads")).join(one_text, "id").transform(stored)
    likely = Prefilter(wanted.select(F.xxhash64("key"))).may_have(F.xxhash64("key"))
    # Keys only narrow down where to look: they can be null, or stand for several texts.
    found = own.filter(likely).select(set_of(words)("text").alias("s")).select("s.*")
    sets = found.join(wanted, "id").select("id", "leads", "set").dropDuplicates(["id"]).transform(stored)
    led = (
        pairs.join(sets.drop("leads"), "id")
        .join(sets.filter("leads").select(F.col("id").alias("leader"), F.col("set").alias("leading")), "leader")
        .select(
            "id", "leader", F.size("set").alias("n"), F.size("leading").alias("leading_n"),
            F.array_except("set", "leading").alias("more"), F.array_except("leading", "set").alias("less"),
        )
        .withColumn("linked", alike(F.size("more") + F.size("less"), F.col("n") + F.col("leading_n"), percent))
        .transform(stored)
    )
    links = led.filter("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    links = links.union(derived_links(led, connected_components(links), sets, percent))
    roots = connected_components(links)

    grouped = one_text.join(roots, one_text["id"] == roots["node"], "left")
    named = grouped.withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    classes = named.join(smallest, "root").select("id", "component_id")
    return profiles.join(classes, "id", "left").select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
    )


def in_company(members: DataFrame) -> DataFrame:
    """``members`` without blocks that only one set has, and then without sets that share too few
    blocks to be like any other."""
    shared = members.groupBy("block").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a <> b")
    met = members.join(shared.select("block"), "block", "left_semi")
    enough = met.groupBy("id", "least").agg(F.count("*").alias("n")).filter("n >= least").select("id")
    return met.join(enough, "id", "left_semi")


def likely_pairs(led: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (id, id_2) of sets with the same leader that may be alike and aren't connected yet.

    A set that isn't alike its leader can only be alike a set that shares more than a certain number
    of its differences from the leader. With all differences in one order, two such sets then share
    one near the start of both lists. Differences that few followers have stand first, and additions
    before gaps, so what a whole group adds or lacks makes hardly any of them meet. Sets whose
    leader has no other followers, or whose leader's followers are all connected, are done.
    """
    roots = roots.select(F.col("node").alias("id"), "root")
    placed = led.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    unsettled = placed.groupBy("leader").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.bool_and("linked").alias("all")
    ).filter("low <> high AND NOT all").select("leader")
    # Additions get negative keys, which are sorted first.
    added = F.transform("more", lambda shingle: F.xxhash64("leader", shingle).bitwiseOR(-(2**63)))
    lacking = F.transform("less", lambda shingle: F.xxhash64("leader", shingle).bitwiseAND(2**63 - 1))
    open_sets = placed.join(unsettled, "leader", "left_semi").select(
        "id", "root", "n", "leading_n", "linked", F.concat(added, lacking).alias("keys")
    ).transform(stored)
    times = open_sets.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("times"))
    common = Prefilter(times.filter(F.col("times") >= COMMON).select("key")).those_with(F.col("keys"))
    # What a set can lack of any other alike to it, and what it can lack of one that isn't alike the leader.
    most = F.floor(F.col("n") * (100 - percent) / percent).cast("int")
    shared = F.expr(
        f"({100 + percent} * size(keys) + {100 - percent} * (leading_n - n)) div {2 * (100 + percent)}"
    )
    lists = open_sets.withColumn("common", common).select(
        "id", "root", "n", "linked", (most + 1).alias("most"),
        F.least(most + 1, F.size("keys") - F.greatest(shared, F.lit(0))).cast("int").alias("first"),
        F.concat(F.sort_array(F.array_except("keys", "common")), F.sort_array("common")).alias("keys"),
    )
    one = lists.filter("NOT linked").select(
        F.posexplode(F.slice("keys", 1, F.col("most"))).alias("at", "meet"), "id", "root", "n", "first"
    )
    other = lists.select(
        F.explode(F.slice("keys", 1, F.col("first"))).alias("meet"),
        *[F.col(c).alias(f"{c}_2") for c in ("id", "root", "n", "linked")],
    )
    return one.join(other, "meet").filter(
        "root <> root_2 AND (linked_2 OR (id < id_2 AND at < first))"
        f" AND 100 * n >= {percent} * n_2 AND 100 * n_2 >= {percent} * n"
    ).select("id", "id_2").distinct()


def derived_links(led: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets with the same leader that aren't connected yet."""
    met = likely_pairs(led, roots, percent).transform(stored)
    likely = Prefilter(met.select("id").union(met.select("id_2"))).may_have(F.col("id"))
    first = sets.filter(likely).select("id", "set")
    second = first.select(F.col("id").alias("id_2"), F.col("set").alias("set_2"))
    sizes = F.size("set") + F.size("set_2")
    return (
        met.join(first, "id").join(second, "id_2")
        .filter(alike(sizes - 2 * F.size(F.array_intersect("set", "set_2")), sizes, percent))
        .select(F.col("id").alias("a"), F.col("id_2").alias("b"))
    )
