"""Byte-level BPE: token ids of whole texts, their character offsets, and decoding.

The ranks come from a file with one base64 token and its rank per line. The tiktoken
library merges each distinct pre-token once per worker; texts are joined from those.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: Pre-tokens: contractions, letters, digits, other signs (each with one space before), space.
#: Letters are tried first, as most pre-tokens are words.
PRE_TOKEN = regex.compile(
    r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for ASCII texts, in which it is found faster.
ASCII_PRE_TOKEN = re.compile(
    r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)
#: A worker forgets its encoded pre-tokens beyond this many, and encodes them again.
MAX_REMEMBERED = 200_000
#: Longer pre-tokens are not remembered.
MAX_REMEMBERED_CHARS = 64
#: Characters of texts that are split at the same time: few enough for a processor's cache.
PORTION = 1 << 18
#: Rows that are decoded at the same time.
DECODED_ROWS = 256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The rank of each token's bytes."""
    with open(ranks_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@cache
def token_bytes(ranks_file: str) -> dict[int, bytes]:
    """The bytes of each token."""
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def pre_tokens(text: str | None) -> list[str]:
    return (ASCII_PRE_TOKEN if text.isascii() else PRE_TOKEN).findall(text) if text else []


class Encoder:
    """The encoder of one rank file."""

    def __init__(self, ranks_file: str):
        # Texts are split before, so a pre-token is matched whole.
        self.model = tiktoken.Encoding(
            "pre-tokens", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_file), special_tokens={}
        )
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers."""
        split = [pre_tokens(t) for t in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known = {}
        new = set(chain.from_iterable(split)).difference(self.known)
        for piece in new:
            self.known[piece] = array("I", self.model.encode_ordinary(piece)).tobytes()
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > MAX_REMEMBERED_CHARS:
                del self.known[piece]
        return out

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The same for any number of texts, of which few are in memory at once."""
        portion, size = [], 0
        for text in texts:
            portion.append(text)
            size += len(text or "")
            if size >= PORTION:
                yield from self.encode(portion)
                portion, size = [], 0
        yield from self.encode(portion)


def character_offsets(text: str, ids: np.ndarray, table: dict[int, bytes]) -> np.ndarray:
    """First character and exclusive last character of each token, one row each. Tokens
    that share a split character all cover it."""
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(table[i]) for i in ids], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return np.stack([character[starts], character[ends - 1] + 1], axis=1)


@cache
def encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def id_arrays(ids: pa.Array) -> list[np.ndarray]:
    """The ids of each row; none for a null row."""
    flat = ids.values.to_numpy(zero_copy_only=False)
    at = ids.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def encode_text(
    docs: DataFrame, text: str = "text", into: str = "ids", ranks_file: str | None = None
) -> DataFrame:
    """``docs`` with the column ``into``: the token ids of each whole text, without special
    tokens. A null or empty text has no tokens. A column named ``into`` is replaced; all others and
    repeated rows stay as they are."""
    path = ranks_file or default_ranks()

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        packed = list(encoder(path).encode_all(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, packed)]) // 4
        values = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return docs.withColumn(into, encode(F.col(text)))


@cache
def token_array(ranks_file: str) -> pa.Array:
    """The bytes of each token at the place of its id."""
    table = token_bytes(ranks_file)
    return pa.array([table.get(i) for i in range(max(table) + 1)], pa.binary())


def decoded(rows: pa.Array, tokens: pa.Array) -> pa.Array:
    """The joined bytes of each row's ids; none for a null row."""
    out = []
    for start in range(0, len(rows), DECODED_ROWS):
        part = rows.slice(start, DECODED_ROWS)
        at = part.offsets.to_numpy()
        joined = tokens.take(part.values.slice(at[0], at[-1] - at[0]))
        if joined.null_count:
            raise ValueError("an id has no token")
        ends, data = joined.buffers()[1:]
        cuts = np.frombuffer(ends, np.int32)[at - at[0]]
        out += [data[a:b].to_pybytes() for a, b in pairwise(cuts.tolist())]
    return pa.array(out, pa.binary())


def decode_ids(
    docs: DataFrame, ids: str = "ids", into: str = "decoded", ranks_file: str | None = None
) -> DataFrame:
    """``docs`` with the column ``into``: the bytes that each row's ids stand for, so that a
    slice of ids that starts or ends inside a character loses nothing. Null ids give no bytes. A column
    named ``into`` is replaced."""
    path = ranks_file or default_ranks()

    @F.arrow_udf(BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        return decoded(rows, token_array(path))

    return docs.withColumn(into, decode(F.col(ids)))


def token_offsets(
    docs: DataFrame,
    text: str = "text",
    ids: str = "ids",
    into: str = "offsets",
    ranks_file: str | None = None,
) -> DataFrame:
    """``docs`` with the column ``into``: a (start, end) pair of characters for each token."""
    path = ranks_file or default_ranks()

    @F.arrow_udf(ArrayType(ArrayType(IntegerType())))
    def offsets(texts: pa.Array, rows: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), id_arrays(rows), strict=True)
        return pa.array(
            [character_offsets(t, r, token_bytes(path)).tolist() if t and len(r) else [] for t, r in pairs],
            pa.list_(pa.list_(pa.int32())),
        )

    return docs.withColumn(into, offsets(F.col(text), F.col(ids)))


@F.arrow_udf(BinaryType())
def packed(ids: pa.Array) -> pa.Array:
    """Ids as little-endian unsigned 32-bit integers."""
    return pa.array([r.astype("<u4").tobytes() for r in id_arrays(ids)], pa.binary())
