"""Drop most rows that have no partner before a join shuffles them.

A bitmap of fixed size marks the hashes of the keys on one side. Rows of the other side whose
bit is unset can't have a partner. The join itself still decides, so a full bitmap, as with very
many keys, costs only the saving.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from tripflow.scratch import brief_shuffles

#: 2 MB, whatever the number of keys.
BITS = 24
ROW_BITS = 15
#: Keys are compared by their first 44 bits: 12 name a bucket, and 32 are listed in it.
BUCKET_BITS, CUT_BITS = 12, 20
#: Keys that a task holds before it passes them on.
HELD = 1 << 22


def occurring_twice(keys: np.ndarray) -> np.ndarray:
    """For sorted keys: whether each equals the one before it."""
    return np.concatenate([[False], keys[1:] == keys[:-1]])[: len(keys)]


def recurring_keys(rows: DataFrame, keys_of: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """The 64-bit keys, without their last 20 bits, that occur twice or more among all that
    ``keys_of`` finds in the one column of ``rows``.

    Keys are shuffled as packed lists of 4 bytes each. A few keys that only begin alike may be
    among the results, which is all that a ``Prefilter`` needs.
    """
    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held) >> np.uint64(CUT_BITS))
        again = occurring_twice(keys)
        keys = keys[~(again & np.concatenate([[False], again[:-1]]))]  # two of a kind tell enough
        buckets = np.arange(2**BUCKET_BITS, dtype=np.uint64)
        cuts = np.append(np.searchsorted(keys, buckets << np.uint64(32)), len(keys))
        values = keys.astype("<u4").tobytes()
        packed = pa.Array.from_buffers(
            pa.binary(), len(buckets), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(values)]
        )
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), packed], names=["bucket", "packed"])

    def shared_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch.column(0)):
                held.append(keys)
                size += len(keys)
                if size >= HELD:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    def recurring(bucket: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(bucket["packed"].to_pylist()), "<u4"))
        found = np.unique(keys[occurring_twice(keys)]).astype(np.uint64) | np.uint64(bucket["bucket"][0].as_py() << 32)
        return pa.table({"key": (found << np.uint64(CUT_BITS)).view(np.int64)})

    packed = rows.mapInArrow(shared_out, "bucket int, packed binary")
    return packed.filter("length(packed) > 0").groupBy("bucket").applyInArrow(recurring, "key long")


class Prefilter:
    """Marks the 64-bit keys in the one column of ``keys``."""

    def __init__(self, keys: DataFrame):
        bit = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - BITS)
        rows = keys.select(F.shiftright(bit, ROW_BITS).alias("row"), bit.alias("bit")).groupBy("row")
        table = np.zeros((2 ** (BITS - ROW_BITS), 2**ROW_BITS // 8), np.uint8)
        with brief_shuffles(keys.sparkSession):
            marks = rows.agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(2**ROW_BITS - 1)).alias("bits")).collect()
        for row in marks:
            table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
        self.table = keys.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        bit = (keys.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.table.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1

    def may_have(self, key: Column) -> Column:
        """False where the 64-bit ``key`` has no partner."""
        marked = self

        @F.arrow_udf(BooleanType())
        def test(keys: pa.Array) -> pa.Array:
            return pa.array(marked(keys.to_numpy(zero_copy_only=False).astype(np.int64)))

        return test(key)

    def those_with(self, keys: Column) -> Column:
        """The array ``keys`` without those that have no partner."""
        marked = self

        @F.arrow_udf(ArrayType(LongType()))
        def keep(lists: pa.Array) -> pa.Array:
            kept = marked(lists.values.to_numpy(zero_copy_only=False))
            at = np.concatenate([[0], np.cumsum(kept)])[lists.offsets.to_numpy()]
            return pa.ListArray.from_arrays(pa.array(at, pa.int32()), lists.values.filter(pa.array(kept)))

        return keep(keys)
