"""Find credentials in text.

One Aho-Corasick pass over a text finds the keywords that credentials start with; a
regular expression is tried only at those places, anchored there. Tokens that carry a
checksum (their last six characters encode the CRC-32 of the rest) are reported only
when it is right. Long runs of hex digits have no keyword: they are found as sixteen
hex-digit classes in a row.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.spans import SPANS, to_arrow

BASE_KINDS = ["assign", "access", "hex"]
#: All kinds, in the order in which spans with equal starts are listed.
KINDS = [*BASE_KINDS, "checksummed"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKSUMMED = re.compile(r"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checksummed": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
HEX_RUN = b"h" * MIN_HEX


@cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(body: str) -> str:
    """CRC-32 of ``body`` in base 62, six characters with leading zeros."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """The credentials in one text, by start, then kind. Kinds don't hide each other."""
    if not text:
        return []
    found = []
    # One byte for each code point, so that offsets hold; other scripts can't match.
    plain = text.encode("latin-1", "replace")
    done = dict.fromkeys(KINDS, 0)
    hits = keyword_automaton().iter(plain.lower().decode("latin-1"))
    for start, kind in sorted((end - size + 1, kind) for end, (kind, size) in hits):
        if start < done[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= MIN_ASSIGNED
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= MIN_ACCESS
        else:
            match = CHECKSUMMED.match(text, start)
            good = match and checksum(match[2]) == match[3]
        if match:
            done[kind] = match.end()
        if good:
            found.append((kind, start, match.end()))
    classes = plain.translate(HEX_CLASS)
    start = classes.find(HEX_RUN)
    while start >= 0:
        end = HEX.match(text, start).end()
        found.append(("hex", start, end))
        start = classes.find(HEX_RUN, end)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def scan_batch(texts: pa.Array) -> pa.Array:
    return to_arrow([scan(t) for t in texts.to_pylist()])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: the credentials found in each whole text.

    A null or empty text has none. A column already named ``into`` is replaced; all
    other columns and repeated rows stay as they are.
    """
    return docs.withColumn(into, scan_batch(F.col(text)))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every character of a span taken out and ``mark`` in place of each span
    that starts outside the spans before it. ``spans`` are ordered by start."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.when(fresh, F.concat(state["out"], before, F.lit(mark)))
            .otherwise(state["out"])
            .alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
