"""Exact search for the nearest vectors by integer inner product.

Queries and candidates are cut into blocks of a fixed size, and each pair of blocks is one
group of rows. Within it, scores build up term by term: each component of the queries is
multiplied into that component's posting list and added to dense score arrays. The best of
each block are then merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 8192
QUERIES = 2048
#: Queries scored at once; their score arrays fit a core's cache.
AT_ONCE = 32


def scaled(vector: Column, by: int) -> Column:
    """Whole-number components; null if the vector or any component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * by).cast("double")))


def postings(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows and values of each component that isn't zero everywhere; short vectors end in zeros."""
    sizes = vectors.map(len).to_numpy()
    flat = np.concatenate(vectors.to_list())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = np.flatnonzero(flat)
    keep = keep[np.argsort(terms[keep], kind="stable")]
    cuts = np.flatnonzero(np.diff(terms[keep], prepend=-1))
    for part in np.split(keep, cuts[1:]) if len(keep) else []:
        yield int(terms[part[0]]), rows[part], flat[part]


def block_best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query, ties to the smaller id."""
    out = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("id", kind="stable")
        ids = candidates["id"].to_numpy()
        lists = list(postings(candidates["vector"]))
        for at in range(0, len(queries), AT_ONCE):
            part = queries.iloc[at : at + AT_ONCE]
            scores = np.zeros((len(part), len(ids)))
            terms = {t: (rows, values) for t, rows, values in postings(part["vector"])}
            for term, rows, values in lists:
                if term in terms:
                    by, weights = terms[term]
                    if len(rows) == len(ids) and len(by) == len(part):
                        scores += np.outer(weights, values)
                    else:
                        scores[np.ix_(by, rows)] += np.outer(weights, values)
            for own, row in zip(part["id"], scores, strict=True):
                row[ids == own] = -np.inf
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= least) & (row > -np.inf))
                near = near[np.argsort(-row[near], kind="stable")][:k]
                out.append((np.full(len(near), own), ids[near], row[near].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["query_id", "id", "score"], columns, strict=True)))


def top_k(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
    vector: str = "embedding", scale: int = 1024,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` selects.

    Components become whole numbers: ``scale`` times the value, rounded down. Scores are exact
    below 2**53. Returns query_id, rank (from 1), the candidate's id under the name of ``key``,
    and score; ties go to the smaller id. A query's own id is no candidate; repeated rows are
    candidates each, and of several vectors with a query's id the least (by its components) asks. Rows with a null id, or a vector that is null or has null or infinite
    components, take no part. Fewer than ``k`` candidates give fewer rows.
    """
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("vector"),
        queries.alias("asks"),
    ).filter("id IS NOT NULL AND vector IS NOT NULL")
    asking = usable.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries, n_rows = asking.count(), usable.count()
    over, across = -(-n_queries // QUERIES) or 1, -(-n_rows // CANDIDATES) or 1
    spread = F.pmod(F.xxhash64("id"), F.lit(over)).cast("int")
    left = asking.select(
        "id", "vector", spread.alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("c"),
    )
    right = usable.select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(over - 1))).alias("q"),
        F.pmod(F.xxhash64("id", "vector"), F.lit(across)).cast("int").alias("c"),
    )
    best = (
        left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
        .applyInPandas(lambda a, b: block_best(a, b, k), "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
