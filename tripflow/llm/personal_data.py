"""Find personal data in text: fixed patterns, and a conditional random field beside them.

The linear-chain model reads the shapes of words (``+1 (269) 555-3296`` has the shapes
``+9 (9) 9-9``), learns from a small labelled table, and is decoded by Viterbi over numpy
batches. It adds spans that the patterns miss, under kinds of their own (``likely_phone``);
spans of the patterns always stay. Words without a digit or ``@`` are never personal data to
it; they serve as context only.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.personal_patterns import BASE_KINDS, DIGIT, base_spans, luhn
from tripflow.llm.samples import first_keys, texts_of
from tripflow.llm.spans import SPANS, to_arrow

#: All kinds, in the order in which spans are listed: by the patterns, then by the model.
KINDS = [*BASE_KINDS, *(f"likely_{kind}" for kind in BASE_KINDS)]
#: Outside, then the first and the later words of each kind.
LABELS = ["O", *(f"{part}-{kind}" for kind in BASE_KINDS for part in "BI")]
SPACE = " \t\n\v\f\r"
#: Words with a digit or @; each word is tried once, so long words cost linear time.
SIGNAL = re.compile(r"(?<![^\x20\x09-\x0D])(?=[^0-9@\x20\x09-\x0D]*+[0-9@])[^\x20\x09-\x0D]++")
LAST_WORD = re.compile(r"[^\x20\x09-\x0D]+(?=[\x20\x09-\x0D]*\Z)")
FIRST_WORD = re.compile(r"[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)")
#: Characters looked at beside a signal word for its neighbour, and the length of a shape.
NEAR, SHAPE = 48, 24
SHAPES = [
    (re.compile("[0-9]+"), "9"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\s+"), " ")
]
#: Punctuation around a word that is no part of the data in it.
EDGES = ".,;:!?\"'"

Word = tuple[str, int, int]


def shape(word: str) -> str:
    for pattern, mark in SHAPES:
        word = pattern.sub(mark, word[:NEAR])
    size = "" if word != "9" else "+"
    return word[:SHAPE].rstrip(EDGES) + size


def sequences(text: str) -> list[list[Word]]:
    """Runs of neighbouring signal words, each with one word of context on either side."""
    runs: list[list[Word]] = []
    for m in SIGNAL.finditer(text):
        if runs and not text[runs[-1][-1][2] : m.start()].strip(SPACE):
            runs[-1].append((m[0], *m.span()))
        else:
            runs.append([(m[0], *m.span())])
    for run in runs:
        start, end = run[0][1], run[-1][2]
        if before := LAST_WORD.search(text[max(0, start - NEAR) : start]):
            run.insert(0, (before[0], -1, -1))
        if after := FIRST_WORD.match(text[end : end + NEAR]):
            run.append((after[1], -1, -1))
    return runs


class ShapeField:
    """Linear-chain conditional random field over word shapes."""

    def __init__(self, shapes: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.shapes, self.emit, self.move = shapes, emit, move

    @staticmethod
    def features(runs: list[list[Word]], shapes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Shape ids of each word and its neighbours (0: unknown or none), and which words exist."""
        ids = np.zeros((len(runs), max(map(len, runs)), 3), np.int64)
        real = np.zeros(ids.shape[:2], bool)
        for i, run in enumerate(runs):
            own = [shapes.get(shape(w[0]), 0) for w in run]
            ids[i, : len(run), 0] = own
            ids[i, 1 : len(run), 1] = own[:-1]
            ids[i, : len(run) - 1, 2] = own[1:]
            real[i, : len(run)] = True
        return ids, real

    @classmethod
    def train(cls, runs, labels, steps: int = 80, rate: float = 0.3, decay: float = 1e-3):
        """Maximise the likelihood of the labels by gradient steps with adaptive rates."""
        shapes = {s: i + 1 for i, s in enumerate(sorted({shape(w[0]) for r in runs for w in r}))}
        n = len(LABELS)
        weights = [np.zeros((3, len(shapes) + 1, n)), np.zeros((n, n))]
        if not runs:
            return cls(shapes, *weights)
        ids, real = cls.features(runs, shapes)
        gold = np.zeros(real.shape, np.int64)
        for i, row in enumerate(labels):
            gold[i, : len(row)] = row
        hot = np.eye(n)[gold] * real[..., None]
        both = real[:, 1:, None, None] * 1.0
        pairs = (hot[:, :-1, :, None] * hot[:, 1:, None, :]).sum((0, 1))
        sums = [np.zeros_like(w) for w in weights]
        for _ in range(steps):
            scores = sum(weights[0][k][ids[..., k]] for k in range(3))
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, scores.shape[1]):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + weights[1], axis=1)
                forward[:, t] += np.where(real[:, t, None], step, 0)
            for t in range(scores.shape[1] - 2, -1, -1):
                ahead = (scores + backward)[:, t + 1, None, :] + weights[1]
                step = np.logaddexp.reduce(ahead, axis=2)
                backward[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)[:, None, None]
            single = np.exp(np.minimum(0, forward + backward - total)) * real[..., None]
            joint = (
                forward[:, :-1, :, None] + weights[1]
                + (scores + backward)[:, 1:, None, :] - total[..., None]
            )
            gradient = [np.zeros_like(w) for w in weights]
            for k in range(3):
                np.add.at(gradient[0][k], ids[..., k], hot - single)
            gradient[1] = pairs - (np.exp(np.minimum(0, joint)) * both).sum((0, 1))
            for w, g, s in zip(weights, gradient, sums, strict=True):
                g -= decay * w
                s += g * g
                w += rate * g / np.sqrt(s + 1e-9)
        weights[0][:, 0] = 0
        return cls(shapes, *weights)

    def decode(self, runs: list[list[Word]], cells: int = 50_000) -> list[list[int]]:
        """The best label sequence of each run, by Viterbi over batches of similar length."""
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        out: list[list[int]] = [[]] * len(runs)
        while order:
            size = max(1, cells // len(runs[order[-1]]))
            part, order = order[-size:], order[:-size]
            ids, real = self.features([runs[i] for i in part], self.shapes)
            best = sum(self.emit[k][ids[..., k]] for k in range(3))
            back = np.zeros(best.shape, np.int8)
            for t in range(1, best.shape[1]):
                step = best[:, t - 1, :, None] + self.move
                back[:, t] = step.argmax(1)
                best[:, t] += step.max(1)
            lengths = real.sum(1)
            for row, i in enumerate(part):
                label = int(best[row, lengths[row] - 1].argmax())
                labels = [label]
                for t in range(lengths[row] - 1, 0, -1):
                    label = int(back[row, t, label])
                    labels.append(label)
                out[i] = labels[::-1]
        return out


def plausible(kind: str, found: str) -> bool:
    """Whether the words labelled as ``kind`` hold what such data must hold. Numbers must pass the
    checks that the patterns make, or what those drop would come back."""
    if kind == "email":
        return "@" in found.strip("@")
    digits = "".join(DIGIT.findall(found))
    if kind == "ip":
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", found)]
        return len(digits) >= 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def label_runs(text: str) -> tuple[list[list[Word]], list[list[int]]]:
    """Runs of a text and their labels by the fixed patterns."""
    spans, runs = sorted(base_spans(text), key=lambda s: s[1:]), sequences(text)
    labels, first = [], 0
    for run in runs:
        row, last = [], None
        for _, start, end in run:
            hit = None
            if end > 0:
                while first < len(spans) and spans[first][2] <= start:
                    first += 1
                if first < len(spans) and spans[first][1] < end:
                    hit = spans[first]
            row.append(LABELS.index(f"{'I' if hit == last else 'B'}-{hit[0]}") if hit else 0)
            last = hit
        labels.append(row)
    return runs, labels


def labelled_runs(
    docs: DataFrame, text: str = "text", key: str = "doc_id", texts: int = 2000, rows: int = 8000
):
    """A labelled table for training: at most ``rows`` runs of words with labels from the fixed
    patterns. They come from at most ``texts`` whole texts, the first in the order of a hash of
    their key; runs of more than 30 words are cut into rows of 30."""
    chosen = first_keys(docs.filter(F.col(text).rlike("[0-9@]")), key, texts)
    table = []
    for whole, _ in texts_of(docs, chosen, text, key):
        for run, labels in zip(*label_runs(whole), strict=True):
            table += [(run[i : i + 30], labels[i : i + 30]) for i in range(0, len(run), 30)]
    table.sort(key=lambda row: zlib.crc32(repr(row).encode()))
    return [run for run, _ in table[:rows]], [labels for _, labels in table[:rows]]


def find_spans(texts: list[str | None], field: ShapeField) -> list[list[tuple[str, int, int]]]:
    """Spans of every text, by kind, then start."""
    found = [base_spans(t) if t else [] for t in texts]
    where = [(i, run) for i, t in enumerate(texts) if t for run in sequences(t)]
    added: dict[int, list[tuple[str, int, int]]] = {}
    for (i, run), labels in zip(where, field.decode([r for _, r in where]), strict=True):
        at = 0
        while at < len(run):
            name = LABELS[labels[at]]
            end = at + 1
            if name == "O" or run[at][1] < 0:
                at = end
                continue
            while end < len(run) and LABELS[labels[end]] == f"I-{name[2:]}" and run[end][1] >= 0:
                end += 1
            words = texts[i][run[at][1] : run[end - 1][2]]
            start = run[at][1] + len(words) - len(words.lstrip(EDGES))
            stop = run[at][1] + len(words.rstrip(EDGES))
            if start < stop and plausible(name[2:], texts[i][start:stop]):
                added.setdefault(i, []).append((f"likely_{name[2:]}", start, stop))
            at = end
    for i, more in added.items():
        base = sorted((s, e) for _, s, e in found[i])
        starts = np.array([s for s, _ in base], np.int64)
        ends = np.maximum.accumulate([e for _, e in base]) if base else np.zeros(0)
        for kind, s, e in more:
            before = int(np.searchsorted(starts, e))
            if not before or ends[before - 1] <= s:
                found[i].append((kind, s, e))
        found[i].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


def find_personal_data(
    docs: DataFrame, field: ShapeField, text: str = "text", into: str = "personal"
) -> DataFrame:
    """``docs`` with the column ``into``: spans of personal data in each whole text.

    A null or empty text has none. A column already named ``into`` is replaced; all other
    columns and repeated rows stay. The trained ``field`` is a few thousand numbers (one row
    of weights for each shape in the bounded training table) and travels with the tasks.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return to_arrow(find_spans(texts.to_pylist(), field))

    return docs.withColumn(into, spans(F.col(text)))
