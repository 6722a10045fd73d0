"""Score toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text. A window is one
word; it counts as toxic when the toxic dictionary shortens it much more than the ordinary one
does. So short a window shows no gain as plain letters, so every three letters become four bytes
of a checksum first, which only a dictionary that knows the word can compress. Both the least
gain and the score's dependence on the number of toxic windows are calibrated on labelled text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripflow.llm.samples import first_keys, texts_of

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a window, and how far the next one starts in a longer run of letters.
LONGEST, STEP = 40, 20
MAX_REMEMBERED = 500_000
ORDINARY_BYTES = 65536
#: A toxic word is in at least so many toxic texts, however many there are.
LEAST_TEXTS = 5


def words_of(text: str) -> list[str]:
    """The words of a text. Longer runs of letters, as in scripts without spaces, are cut into
    overlapping parts, so that each word in them of up to 21 letters is whole in one."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, max(1, len(w) - STEP), STEP)]


def window(word: str) -> bytes:
    spaced = f" {word} "
    return b"".join(
        zlib.crc32(spaced[i : i + 3].encode()).to_bytes(4, "little") for i in range(len(spaced) - 2)
    )


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; with too few samples to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=4, write_content_size=False, write_dict_id=False
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content), compression_params=parameters
    )


@dataclass
class ToxicityModel:
    """Dictionaries, the least gain of a toxic window, and the score's intercept and slope."""

    ordinary: bytes = b""
    toxic: bytes = b""
    least_gain: int = 1
    intercept: float = -2.0
    slope: float = 0.0
    gains: dict[str, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"gains": {}, "_all": None}

    def gain(self, word: str) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one. More than ``STEP`` letters
        can be several words, of which one is toxic; there it is what both save over the ordinary
        one, or else the ordinary words would outweigh the toxic one."""
        known = self.gains.get(word)
        if known is None:
            if not self.__dict__.get("_all"):
                self._all = [compressor(d) for d in (self.ordinary, self.toxic, self.ordinary + self.toxic)]
            data = window(word)
            if len(self.gains) > MAX_REMEMBERED:
                self.gains.clear()
            plain, toxic = self._all[0], self._all[2 if len(word) > STEP else 1]
            known = self.gains[word] = len(plain.compress(data)) - len(toxic.compress(data))
        return known

    def toxic_windows(self, text: str, least: int) -> int:
        return sum(self.gain(w) >= least for w in words_of(text))

    def score(self, text: str | None) -> float:
        n = self.toxic_windows(text or "", self.least_gain)
        return float(1 / (1 + np.exp(-self.intercept - self.slope * np.log1p(n))))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Intercept, slope and log-likelihood of a lightly damped logistic fit."""
    a = np.stack([np.ones_like(x), x], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, a.T @ (y - p) - 0.05 * w), -3, 3)
    p = np.clip(1 / (1 + np.exp(-np.clip(a @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w[0], max(0.0, w[1]), float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())


def text_counts(texts: list[str]) -> dict[str, int]:
    """In how many texts each word is, without those where it only has the same neighbours as in
    texts before: copies and shared passages count once."""
    ids = {"": 0}
    words = np.fromiter(
        (ids.setdefault(w, len(ids)) for t in texts for w in ("", *words_of(t))), np.uint64
    )
    places = np.roll(words, 1) * np.uint64(0xFF51AFD7ED558CCD) + words * np.uint64(0xC4CEB9FE1A85EC53)
    places += np.roll(words, -1) * np.uint64(0x9E3779B97F4A7C15)
    first = np.unique(places, return_index=True)[1]
    text = np.cumsum(words == 0)
    once = np.unique(text[first] * len(ids) + words[first].astype(np.int64))
    counts = np.bincount(once % len(ids), minlength=len(ids))
    return {w: n for w, n in zip(ids, counts.tolist(), strict=True) if w}


def surprise(toxic: int, ordinary: int, share: float) -> float:
    """How unlikely chance puts a word in so many toxic texts when ``share`` of all are toxic:
    minus the logarithm of the Chernoff bound."""
    found = toxic / (toxic + ordinary)
    rest = ordinary * math.log((1 - found) / (1 - share)) if ordinary else 0.0
    return toxic * math.log(found / share) + rest


def fit(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Train on texts with labels (1: toxic): two thirds for dictionaries, the rest to calibrate.

    The toxic dictionary holds the windows that occur in toxic texts eight times as often as in
    ordinary ones, or more, unless chance would do that to one of so many words. How many texts
    that takes hardly depends on the size of the sample, so words of smaller languages get in
    as well. zstandard's own trainer leaves out some of so few windows, so all of them make up the
    dictionary as they are, the most frequent last.
    """
    rows = [(t, y) for t, y in rows if t and y is not None]
    learn, check = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    texts = {y: [t for t, label in learn if label == y] for y in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel()
    often = {y: text_counts(texts[y]) for y in (0, 1)}
    common = [window(w) for w, n in sorted(often[0].items()) for _ in range(min(n, 20)) if n > 1]
    model = ToxicityModel(ordinary=train_dictionary(common, ORDINARY_BYTES))
    odds, share = 8 * len(texts[1]) / len(texts[0]), len(texts[1]) / len(learn)
    marked = []
    for word, n in often[1].items():
        others = often[0].get(word, 0)
        if n >= LEAST_TEXTS and n > odds * (others + 1) and surprise(n, others, share) > math.log(len(often[1])):
            marked.append((n, word))
    model.toxic = b"".join(window(w) for _, w in sorted(marked))
    labels = np.array([y for _, y in check], float)
    gains = [Counter(map(model.gain, words_of(t))) for t, _ in check]
    fits = []
    for least in range(4, 20):
        counts = np.log1p([sum(n for gain, n in g.items() if gain >= least) for g in gains])
        intercept, slope, likelihood = logistic(counts, labels)
        fits.append((likelihood, least, intercept, slope))
    _, model.least_gain, model.intercept, model.slope = max(fits)
    return model


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id", rows: int = 3000
) -> list[tuple[str, int]]:
    """At most ``rows`` whole texts of each label, the first in the order of a hash of their key.

    ``labels`` alone decides which texts are taken, so ``docs`` is neither sorted nor shuffled. A
    key with both labels counts as toxic. Keys that are null or have no text give no row. Only
    training uses this sample.
    """
    one_each = labels.groupBy(key).agg(F.max(label).alias("label"))
    parts = [first_keys(one_each.filter(F.col("label") == v), key, rows, F.col("label")) for v in (0, 1)]
    return texts_of(docs, parts[0].union(parts[1]), text, key)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity"
) -> DataFrame:
    """``docs`` with the column ``into``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text scores as one without toxic windows. A column already named ``into``
    is replaced; all other columns and repeated rows stay. The model is two dictionaries, one of
    at most 64 kB and one of the few words that mark toxic text, and travels with the tasks.
    """

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, score(F.col(text)))
