"""Count the tokens of a unigram vocabulary in whole texts.

Each worker inserts the distinct pre-tokens that it meets into a trie. Every node keeps the best
score of any split of its prefix into pieces, and that split's number of pieces, so a prefix that
many words share is worked out once. A word's count is read at its last node.
"""

from __future__ import annotations

import math
import os
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

#: Stands for the space before a word.
WORD_START = "▁"
#: A worker starts a new trie beyond this many nodes.
MAX_NODES = 1_500_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTrie:
    """Best splits of all prefixes seen. A character that no piece covers counts as one piece
    for each of its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.best = [0.0]
        self.pieces = [0]
        self.words: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces in the best split of ``word``; of equal splits, one with the fewest."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked, path = WORD_START + word, [0]
        for end in range(1, len(marked) + 1):
            node = self.next[path[-1]].get(marked[end - 1])
            if node is None:
                size = len(marked[end - 1].encode())
                options = [(self.best[path[-1]] + size * self.unknown, -self.pieces[path[-1]] - size)]
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(marked[start:end])
                    if score is not None:
                        options.append((self.best[path[start]] + score, -self.pieces[path[start]] - 1))
                score, pieces = max(options)
                node = self.next[path[-1]][marked[end - 1]] = len(self.next)
                self.next.append({})
                self.best.append(score)
                self.pieces.append(-pieces)
            path.append(node)
        self.words[word] = self.pieces[path[-1]]
        return self.words[word]


def zipf_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a vocabulary that lists them by falling frequency."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ids)}


@cache
def trie(model_file: str) -> PieceTrie:
    return PieceTrie(zipf_scores(model_file))


def count_tokens(
    docs: DataFrame, text: str = "text", into: str = "n_tokens", model_file: str | None = None
) -> DataFrame:
    """``docs`` with the column ``into``: pieces in each whole text, word by word.

    A null or empty text has 0. A column already named ``into`` is replaced; all other columns
    and repeated rows stay.
    """
    path = model_file or default_model()

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        pieces, out = trie(path), []
        for value in texts:
            if len(pieces.next) > MAX_NODES:
                pieces.clear()
            out.append(sum(map(pieces.count, (value.as_py() or "").split())))
        return pa.array(out, pa.int64())

    return docs.withColumn(into, count(F.col(text)))
