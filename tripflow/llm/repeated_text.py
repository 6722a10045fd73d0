"""Remove byte strings that already occurred earlier, anywhere in the collection.

A repeated string of 100 bytes is found by sorting all suffixes of a collection of texts, built
column by column: every round puts one more symbol in front of each text, and the order of the
grown suffixes follows from the collection's Burrows-Wheeler transform of the round before.
Neighbours in the final order that share 100 bytes are repeats.

Whole documents can't be sorted in one place, so they are cut first. Each 100-byte window has an
anchor, the stretch in it with the least hash; equal windows have equal anchors. Neighbouring
windows with one anchor form a piece of at most 176 bytes. Only pieces whose anchor recurs matter;
of equal pieces only the first goes on, and the rest meet by anchor in small collections.
An anchor with very many different pieces, as at the edges of a widespread passage, is split by
all that two neighbouring windows share, which leaves few different pieces for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StructType,
)

from tripflow.llm.prefilter import Prefilter, recurring_keys
from tripflow.llm.shingle_join import mixed
from tripflow.scratch import passing_table, stored

SIZE = 100
ANCHOR = 24
REACH = SIZE - ANCHOR + 1
#: Windows looked at together in one text.
CHUNK = 1 << 22
#: An anchor with more different pieces is split.
CROWD = 400
#: Pieces in one collection, on average: few enough for a processor's cache, where sorting is fastest.
COLLECTION = 1_000


def anchor_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of windows with one anchor: its hash, the first window, the number of windows,
    and the anchor's place."""
    for begin in range(0, len(text) - SIZE + 1, CHUNK):
        part = np.frombuffer(text, np.uint8)[begin : begin + CHUNK + SIZE - 1]
        powers, factor, size = {}, np.array([0x9E3779B97F4A7C15], np.uint64), 1
        hashes = part.astype(np.uint64) + np.uint64(1)
        while size <= ANCHOR:
            powers[size] = hashes, factor
            hashes = hashes[:-size] * factor + hashes[size:]
            factor, size = factor * factor, 2 * size
        (long, _), (short, shift) = powers[16], powers[8]
        n = len(part) - ANCHOR + 1
        hashes = mixed(long[:n] * shift + short[16 : 16 + n])
        place = np.arange(n, dtype=np.uint64)
        least = (hashes >> np.uint64(23) << np.uint64(23)) | place
        span = 1
        while 2 * span <= REACH:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = REACH - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & np.uint64(2**23 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        # The least of many hashes is a small number; mixed again, it can stand anywhere.
        yield (
            mixed(hashes[anchor[first]]), first + begin, np.diff(first, append=len(anchor)),
            anchor[first] + begin,
        )


def anchors(texts: pa.Array) -> list[np.ndarray]:
    return [run[0] for t in texts for run in anchor_runs((t.as_py() or "").encode())]


PIECE = (
    StructType().add("anchor", LongType()).add("whole", LongType()).add("start", IntegerType())
    .add("size", IntegerType()).add("at", IntegerType())
)


def pieces(texts: pa.Array, recurs: Prefilter) -> pa.Array:
    """Anchor, hash of the whole piece, start and size, and the anchor's place in the text, for
    anchors that may recur."""
    columns, counts = [[] for _ in range(5)], [0]
    for value in texts:
        text, n = (value.as_py() or "").encode(), 0
        for run in anchor_runs(text):
            likely = recurs(run[0])
            hashes, first, windows, at = (column[likely] for column in run)
            sizes = windows + SIZE - 1
            bounds = zip(first.tolist(), (first + sizes).tolist(), strict=True)
            whole = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in bounds], np.uint64)
            for column, values in zip(columns, (hashes, whole, first, sizes, at), strict=True):
                column.append(values.view(np.int64))
            n += len(first)
        counts.append(counts[-1] + n)
    arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
    types = [pa.int64()] * 2 + [pa.int32()] * 3
    values = pa.StructArray.from_arrays(
        [pa.array(a).cast(t) for a, t in zip(arrays, types, strict=True)], PIECE.names
    )
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)


PART = StructType().add("key", LongType()).add("start", IntegerType()).add("string", BinaryType())


@F.arrow_udf(ArrayType(PART))
def cut_out(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of the wanted pieces; those of crowded anchors two windows at a time."""
    out = []
    for value, items in zip(texts, wanted, strict=True):
        text, parts = (value.as_py() or "").encode(), []
        for piece in items.as_py():
            start, end, at = piece["start"], piece["start"] + piece["size"], piece["at"]
            if not piece["crowded"]:
                parts.append((piece["anchor"], start, text[start:end]))
                continue
            for pair in range((at - (end - SIZE)) // 2, (at - start) // 2 + 1):
                # Both windows of a pair hold the 99 bytes from here on.
                shared = at - 2 * pair
                key = xxhash.xxh3_64_intdigest(text[shared : shared + SIZE - 1], seed=pair + 1)
                low, high = max(start, shared - 1), min(end, shared + SIZE)
                parts.append((key - 2**63, low, text[low:high]))
        out.append([dict(zip(PART.names, p, strict=True)) for p in parts])
    return pa.array(out, pa.list_(pa.struct(
        [("key", pa.int64()), ("start", pa.int32()), ("string", pa.binary())]
    )))


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of a collection in sorted order, as text number and start.

    Each round has every text's suffixes up to one more symbol. ``before`` is the collection's
    Burrows-Wheeler transform: the symbol in front of each suffix, 0 at a text's start. A stable
    sort of it gives the order of the suffixes that start with those symbols.
    """
    flat = np.frombuffer(b"".join(b"\xff" + t for t in texts), np.uint8) + np.uint8(1)
    sizes = np.array([len(t) for t in texts], np.int32)
    ends = (np.cumsum(sizes + 1) - 1).astype(np.int32)
    place, empty = ends, ends  # of the last symbol before the suffix
    while True:
        before = flat[place]
        order = np.argsort(before, kind="stable")
        order = order[np.count_nonzero(before == 0) :]
        grown = np.concatenate([empty, place[order] - 1])
        if len(grown) == len(place):
            break
        place = grown
    owner = np.searchsorted(ends, place)
    return owner, place - (ends - sizes)[owner]


def later_repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Bytes of the strings in one collection that are covered by earlier 100-byte strings."""
    group = group.reset_index(drop=True)
    strings = group["string"].to_list()
    owner, start = suffix_order(strings)
    sizes = np.array([len(s) for s in strings])
    windows = sizes[owner] - start >= SIZE
    owner, start = owner[windows], start[windows]
    flat = np.frombuffer(b"".join(strings), np.uint8)
    at = (np.cumsum(sizes) - sizes)[owner] + start
    views = np.lib.stride_tricks.sliding_window_view(flat, SIZE)
    new = np.ones(len(at), bool)
    for i in range(1, len(at), 50_000):
        rows = slice(i, i + 50_000)
        new[rows] = (views[at[rows]] != views[at[i - 1 : i - 1 + len(at[rows])]]).any(1)
    same = np.cumsum(new)
    place = group["start"].to_numpy()[owner] + start
    doc, text_id = group["doc"].to_numpy()[owner], group["text_id"].to_numpy()[owner]
    order = np.lexsort((place, text_id, doc, same))
    late = order[1:][np.diff(same[order]) == 0]
    late = late[np.lexsort((place[late], owner[late]))]
    gap = (np.diff(owner[late], prepend=-1) != 0) | (np.diff(place[late], prepend=-9) != 1)
    first, last = late[gap], late[np.append(np.flatnonzero(gap)[1:] - 1, -1)] if len(late) else late
    return pd.DataFrame({
        "doc": doc[first], "text_id": text_id[first], "start": place[first],
        "size": place[last] - place[first] + SIZE,
    })


def covered(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes in overlapping or touching spans."""
    runs: list[list[int]] = []
    for start, size in sorted((s["start"], s["size"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + size)
        else:
            runs.append([start, start + size])
    return [(a, b) for a, b in runs]


KEPT = (
    StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())
    .add("kept", BinaryType())
)


@F.arrow_udf(KEPT)
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, found in zip(texts, spans, strict=True):
        text, runs = (value.as_py() or "").encode(), covered(found.as_py() or [])
        edges = [0, *(x for run in runs for x in run), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(runs), "kept": kept})
    return pa.array(out, pa.struct(
        [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    ))


def remove_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "repeats"
) -> DataFrame:
    """``docs`` with the struct column ``into``: n_bytes, n_removed, n_spans and the kept bytes.

    A byte goes if a 100-byte string that covers it also starts earlier: in a row with a smaller
    ``key`` (null keys come last), or earlier in the same text. Strings are judged on the input,
    not on what is left. Rows with equal keys are ordered by a hash of their text; with equal
    texts too they count as one document. A null text counts as empty. A column already named
    ``into`` is replaced; all other columns and repeated rows stay.
    """
    ids = [F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)), F.xxhash64(text)]
    own = docs.select(ids[0].alias("doc"), ids[1].alias("text_id"), F.col(text).alias("text"))
    own = own.filter(F.octet_length("text") >= SIZE)

    recurs = Prefilter(recurring_keys(own.select("text"), anchors))
    cut = F.arrow_udf(ArrayType(PIECE))(lambda texts: pieces(texts, recurs))
    members = own.select("doc", "text_id", F.explode(cut("text")).alias("piece")).select("doc", "text_id", "piece.*")
    with passing_table(members) as members, passing_table(first_places(members, ["anchor", "whole"], "at")) as firsts:
        repeated = later_than_first(members, firsts, ["anchor", "whole"]).transform(stored)
        crowds = firsts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
        wanted = (
            firsts.join(crowds, "anchor").select("anchor", "first.*", (F.col("n") > CROWD).alias("crowded"))
            .groupBy("doc", "text_id")
            .agg(F.collect_list(F.struct("anchor", "start", "size", "at", "crowded")).alias("wanted"))
            .transform(stored)
        )
    place_id = F.xxhash64("doc", "text_id")
    strings = (
        own.filter(Prefilter(wanted.select(place_id)).may_have(place_id)).join(wanted, ["doc", "text_id"]).dropDuplicates(["doc", "text_id"])
        .select("doc", "text_id", F.explode(cut_out("text", "wanted")).alias("part"))
        .select("doc", "text_id", "part.*")
        .withColumns({"size": F.octet_length("string"), "whole": F.xxhash64("string")})
    )
    with passing_table(strings) as strings, passing_table(first_places(strings, ["key", "whole"], "string")) as different:
        repeated = repeated.union(later_than_first(strings, different, ["key", "whole"]).transform(stored))
        collections = max(1, different.count() // COLLECTION)
        compared = (
            different.select("first.*", F.pmod("key", F.lit(collections)).alias("collection"))
            .groupBy("collection")
            .applyInPandas(later_repeats, "doc long, text_id long, start int, size int")
        )
        spans = (
            repeated.union(compared)
            .groupBy("doc", "text_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
            .transform(stored)
        )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]).alias("row"),
        F.col(text).alias("text"), ids[0].alias("doc"), ids[1].alias("text_id"),
    )
    rows = rows.withColumn("likely", Prefilter(spans.select(place_id)).may_have(place_id))
    changed = rows.filter("likely").join(spans, ["doc", "text_id"], "left").select("row", "text", "spans")
    same = rows.filter("NOT likely").select("row", "text", F.lit(None).cast(spans.schema["spans"].dataType))
    return changed.union(same).select("row.*", without("text", "spans").alias(into))


def first_places(rows: DataFrame, by: list[str], more: str) -> DataFrame:
    """The first place of each different string, with the column ``more``."""
    return rows.groupBy(*by).agg(F.min(F.struct("doc", "text_id", "start", "size", more)).alias("first"))


def later_than_first(rows: DataFrame, firsts: DataFrame, by: list[str]) -> DataFrame:
    """Places of all strings that equal another one placed earlier."""
    place = ["doc", "text_id", "start"]
    same = rows.select(*by, *place, "size").join(firsts.select(*by, F.struct(*[f"first.{c}" for c in place]).alias("first")), by)
    later = F.struct(*place) != F.struct(*[F.col("first")[c].alias(c) for c in place])
    return same.filter(later).select(*place, "size")
