"""Phrases whose words occur together far more often than apart, per group of texts.

The texts form a graph: each sequence of ``longest`` words is an edge between the two shorter
sequences that it overlaps, weighted by how often it occurs. Only these edges are counted from
the text. Every shorter count is a node's flow: the edges that begin with it, plus the pieces of
text that end too early for a whole edge. An edge with a word too rare for any phrase is folded into
its node before it is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.prefilter import Prefilter
from tripflow.scratch import stored

#: Marks that no phrase crosses: sentence and clause signs, and line ends.
PIECE_END = r"[.,;:!?\n\x0B\f\r]"
NO_GROUP = "und"
#: Parts of a group, or of a busy node, that are worked off apart before they meet.
PARTS = 64
#: Bytes of text that a task counts at once; a longer text is counted whole.
TEXT_BYTES = 4 << 20
#: Numbers for runs are given anew before they pass this.
MOST_KEY = 1 << 62
#: A node with this share of all runs is spread over tasks; the share of texts that tells.
BUSY, SAMPLE = 0.001, 0.01


def first_words(run: str, n: Column | int) -> Column:
    return F.call_function("substring_index", F.col(run), F.lit(" "), n if isinstance(n, Column) else F.lit(n))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """All words of the texts, the piece of text that each is in, and the text of each piece."""
    spaced = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
    pieces = pc.split_pattern_regex(spaced, PIECE_END)
    words = pc.split_pattern(pc.list_flatten(pieces), " ")
    of_text, of_piece = pc.list_parent_indices(pieces), pc.list_parent_indices(words)
    words = pc.list_flatten(words)
    real = pc.not_equal(words, "")
    return words.filter(real), of_piece.filter(real).to_numpy(zero_copy_only=False), of_text


def word_keys(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)


def runs_of(
    groups: pa.Array, texts: pa.Array, longest: int, known: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """The distinct runs of words in these texts and how often each starts, by group: a run's
    ``node`` is its group and all words but the last of ``longest``; shorter runs are nodes. A run
    ends before a word that isn't ``known``."""
    words, piece, of_text = words_of(texts)
    of_group = groups.take(of_text.take(pa.array(piece))).dictionary_encode()
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    codes *= known(word_keys(coded.dictionary))[codes - 1]
    n, wide = len(codes), len(coded.dictionary) + 1
    key = of_group.indices.to_numpy(zero_copy_only=False) * wide + codes
    goes_on = codes > 0
    size = goes_on.astype(np.int32)
    for step in range(1, longest):
        if len(key) and key.max() >= MOST_KEY // wide:
            key = np.unique(key, return_inverse=True)[1]
        later = np.zeros(n, np.int64)
        if step < n:
            later[:-step] = np.where(goes_on[:-step] & (piece[:-step] == piece[step:]), codes[step:], 0)
        key = key * wide + later
        goes_on = later > 0
        size += goes_on
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    times = np.diff(starts, append=n)
    at = order[starts]
    near = np.argsort(at)  # words are fetched faster in the order of the text
    first, times = at[near], times[near]
    size = size[first]
    parts = [words.take(pa.array(first + i, mask=size <= i)) for i in range(longest)]
    group = of_group.dictionary.take(of_group.indices.take(pa.array(first)))
    node = pc.binary_join_element_wise(group, *parts[:-1], " ", null_handling="skip")
    return pa.RecordBatch.from_arrays([node, parts[-1], pa.array(times)], names=["node", "last", "times"])


def in_portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TEXT_BYTES`` in its last column."""
    ends = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
    for start, end in itertools.pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def known_words(docs: DataFrame, text: str, least_times: int) -> Prefilter:
    """Marks the words that occur ``least_times``. No run with another word can be a phrase. Some
    rarer words may be marked too, which changes no result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(map(in_portions, batches)):
            seen = words_of(part.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays(
                [pa.array(word_keys(seen.field("values"))), seen.field("counts")], names=["word", "times"]
            )

    words = docs.select(F.coalesce(F.col(text), F.lit(""))).mapInArrow(count, "word long, times long")
    times = words.groupBy("word").agg(F.sum("times").alias("times"))
    return Prefilter(times.filter(F.col("times") >= least_times).select("word"))


def counted_runs(
    docs: DataFrame, text: str, group: str, longest: int, known: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Runs of words by ``node`` and ``last`` word, counted within portions of each task's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(map(in_portions, batches)):
            yield runs_of(part.column(0), part.column(1), longest, known)

    # An encoded group has no blanks, so it can stand as the first word of its runs.
    name = F.url_encode(F.coalesce(F.col(group).cast("string"), F.lit(NO_GROUP)))
    texts = docs.select(name, F.coalesce(F.col(text), F.lit("")))
    return texts.mapInArrow(count, "node string, last string, times long")


def busy_nodes(runs: DataFrame) -> list[str]:
    """The nodes that make up a ``BUSY`` share of a sample of runs, at most 1 / ``BUSY`` of them.
    They only decide where rows go, not what is counted."""
    nodes = runs.groupBy("node").agg(F.sum("times").alias("times")).transform(stored)
    all_times = nodes.agg(F.sum("times")).first()[0] or 0
    return [r["node"] for r in nodes.filter(F.col("times") > BUSY * all_times).collect()]


def frequent_runs(docs: DataFrame, text: str, group: str, longest: int, least_times: int) -> DataFrame:
    """Runs of 1 to ``longest`` words that occur ``least_times`` or more, and as size 0 the number
    of all words in each group. Checkpointed: it is far smaller than the edges.

    All edges of a node meet in one task, so that its flow needs no further shuffle; the edges of
    busy nodes are spread over ``PARTS`` tasks and their flows added up.
    """
    def at_least(condition: Column, times: int = least_times) -> Column:
        # Tied to the count, so that Spark reads one shuffle for all levels instead of filtering before it.
        return F.when(condition, F.col("times")) >= times

    known = known_words(docs, text, least_times)
    sample = counted_runs(docs.sample(SAMPLE, seed=1), text, group, longest, known)
    busy = F.col("node").isin(busy_nodes(sample))
    part = F.when(busy, F.pmod(F.hash("last"), F.lit(PARTS)) + 1).otherwise(0)
    met = counted_runs(docs, text, group, longest, known).withColumn("part", part).repartition("node", "part")
    edges = met.groupBy("node", "part", "last").agg(F.sum("times").alias("times"))
    flow = edges.groupBy("node", "part").agg(F.sum("times").alias("times"))
    spread = flow.filter(at_least(F.col("part") > 0, 1)).groupBy("node").agg(F.sum("times").alias("times"))

    def has_size(size: int) -> Column:
        return F.length("node") - F.length(F.translate("node", " ", "")) == size

    levels = [
        edges.filter(at_least(F.col("last").isNotNull())).select(F.concat_ws(" ", "node", "last").alias("node"), "times"),
        flow.filter(at_least((F.col("part") == 0) & has_size(longest - 1))).select("node", "times"),
        spread.filter(at_least(has_size(longest - 1))),
    ]
    for size in range(longest - 2, -1, -1):
        # Runs that begin with the same words flow together; ends of pieces are short already.
        flow = flow.groupBy(first_words("node", size + 1).alias("node")).agg(F.sum("times").alias("times"))
        levels.append(flow.filter(at_least(has_size(size), least_times if size else 1)))
    runs = reduce(DataFrame.unionByName, levels)
    name = first_words("node", 1)
    return runs.select(
        F.url_decode(name).alias("group"), F.expr("substring(node, instr(concat(node, ' '), ' ') + 1)").alias("phrase"),
        "times", (F.size(F.split("node", " ")) - 1).alias("size"),
    ).transform(stored)


def weakest_cuts(runs: DataFrame) -> DataFrame:
    """Every phrase with the cut into two parts that scores lowest, the earliest of equal ones.

    The score is a million times a * a / (left * right), rounded down, in exact arithmetic.
    """
    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    part = runs.filter("size > 0")
    left = part.select("group", F.col("phrase").alias("left"), F.col("times").alias("l"))
    right = part.select("group", F.col("phrase").alias("right"), F.col("times").alias("r"))
    cuts = (
        runs.filter("size > 1")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("left", first_words("phrase", F.col("k")))
        .withColumn("right", first_words("phrase", F.col("k") - F.col("size")))
    )
    scored = cuts.join(left, ["group", "left"]).join(right, ["group", "right"]).withColumns(
        {"top": whole("times") * whole("times") * F.lit(1_000_000), "below": whole("l") * whole("r")}
    )
    cut = F.struct(F.expr("top div below").alias("score"), "k", "l", "r")
    return scored.groupBy("group", "phrase").agg(
        F.first("times").alias("a"), F.first("size").alias("size"), F.min(cut).alias("cut")
    )


def inside_longer(runs: DataFrame, longest: int) -> DataFrame:
    """The phrases inside longer ones, with the count of the most frequent longer one."""
    pairs = runs.filter("size > 2").select(
        "group", "times", "size", F.split("phrase", " ").alias("words"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"),
    )
    start = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start")
    inner = pairs.select("group", "times", "words", "length", start).select(
        "group", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "times"
    )
    return inner.groupBy("group", "phrase").agg(F.max("times").alias("longer"))


def first_ranked(rows: DataFrame, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``. Parts of a group are cut first, so
    that no task sorts a whole group."""
    parts = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    inner = Window.partitionBy("group", parts).orderBy(*order)
    kept = rows.withColumn("rank", F.row_number().over(inner)).filter(F.col("rank") <= most)
    outer = Window.partitionBy("group").orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(outer)).filter(F.col("rank") <= most)


def find_phrases(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    longest: int = 3,
    least_times: int = 10,
    absorbed_percent: int = 50,
    most: int = 2000,
) -> DataFrame:
    """The best phrases of 2 to ``longest`` words in each group: group, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and ``n`` all words of
    the group. Only phrases that occur ``least_times`` count. A phrase is left out when a longer
    one that holds it occurs at least ``absorbed_percent`` as often. Letters A-Z count as a-z.

    A null group is named ``und`` and joins a group of that name. Null and empty texts have no
    words; repeated rows count each time; equal scores are ordered by count, then by the bytes of
    the phrase. Other columns aren't read. A group without phrases has no rows.
    """
    if longest < 2:
        raise ValueError("a phrase has two words or more")
    runs = frequent_runs(docs, text, group, longest, least_times)
    longer = inside_longer(runs, longest)
    absorbed = F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False))
    own = weakest_cuts(runs).join(longer, ["group", "phrase"], "left").filter(~absorbed)
    scored = own.select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = first_ranked(scored, [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    words = runs.filter("size = 0").select("group", F.col("times").alias("n"))
    return best.join(words, "group").select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
