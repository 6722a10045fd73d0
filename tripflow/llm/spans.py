"""Found spans: an array of (kind, start, end), in code points with an exclusive end."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPANS = ArrayType(
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
)
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def to_arrow(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    """One list of spans per text as an Arrow array."""
    offsets, kinds, starts, ends = [0], [], [], []
    for spans in found:
        for kind, start, end in spans:
            kinds.append(kind)
            starts.append(start)
            ends.append(end)
        offsets.append(len(kinds))
    values = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        fields=list(SPANS_ARROW.value_type),
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values).cast(SPANS_ARROW)


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def count(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def as_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas; an empty string without spans."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
