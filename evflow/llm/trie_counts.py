"""Token counts under a unigram model, shared over common prefixes.

A text is split into pre-tokens by a pattern. Each is cut into vocabulary
pieces so that the sum of their log-probabilities is largest; of equally
likely cuts the one with fewer pieces counts. The best score of a prefix
doesn't depend on what follows, so a batch's new distinct pre-tokens form a
trie that is walked depth first: scores are computed once for each node, and a
pre-token's piece count is read off where it ends.

The vocabulary's ranks stand for frequencies by Zipf's law: a piece's
probability is proportional to 1 / (rank + ``RANK_OFFSET``).
"""

from __future__ import annotations

import base64
import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from evflow.llm.byte_bpe import SPLIT_PATTERN
from evflow.llm.storage import shared_object
from evflow.llm.texts import read_documents

RANK_OFFSET = 10
REMEMBERED = 500_000


class UnigramCounter:
    """Piece counts of pre-tokens for one vocabulary of byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        total = sum(1 / (rank + RANK_OFFSET) for rank in ranks.values())
        self.scores = {token: -math.log((rank + RANK_OFFSET) * total) for token, rank in ranks.items()}
        self.unknown = min(self.scores.values(), default=0.0) - 10
        self.widest = max(map(len, ranks), default=1)
        self.pattern = pattern
        self._open()

    def _open(self):
        import regex
        self.split = regex.compile(self.pattern).findall
        self.counts: dict[str, int] = {}

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("scores", "unknown", "widest", "pattern")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._open()

    def insert(self, pieces: set[str]) -> None:
        """Walk the trie of these pre-tokens and store the count at each end."""
        known, widest, unknown = self.scores.get, self.widest, self.unknown
        last, best, parts = b"", [0.0], [0]
        for word, piece in sorted((piece.encode(), piece) for piece in pieces):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], parts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, fewest = best[end - 1] + unknown, parts[end - 1] + 1
                for start in range(max(0, end - widest), end):
                    score = known(word[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and parts[start] < fewest - 1:
                            top, fewest = score, parts[start] + 1
                best.append(top)
                parts.append(fewest)
            self.counts[piece] = parts[-1]
            last = word

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        split = [self.split(text) for text in texts]
        new = set().union(*split)
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts.clear()
        self.insert(new.difference(self.counts))
        return [sum(map(self.counts.__getitem__, pieces)) for pieces in split]


def load_counter(tokenizer_dir: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken") -> UnigramCounter:
    """Read ``base64(token) rank`` lines; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        return UnigramCounter({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})


def count_tokens(docs: DataFrame, counter: UnigramCounter, batch: int = 512) -> DataFrame:
    """(doc_id, n_tokens) for every row; a null or empty text has none."""
    shared = shared_object(docs.sparkSession, counter)

    def run(batches):
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                counts = shared().count([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    used = docs.select("doc_id", "text")
    return used.mapInArrow(run, used.select("doc_id").schema.add("n_tokens", "long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(read_documents(spark, data_dir), load_counter())
