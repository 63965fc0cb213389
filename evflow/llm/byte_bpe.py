"""Byte-level BPE in linear time, and back to text.

A vocabulary is a file of ``base64(token) rank`` lines; the rank is both the
id and the merge order. Each piece that the split pattern finds in a text is
encoded on its own. The Aho-Corasick library's tree of all tokens gives the
longest match at a position (bytes are mapped to Latin-1 characters for it).
A first pass takes longest matches as far as they fit together. From there on,
the longest token is taken that merging could really leave beside the token
before it; when none fits, the last token is given up for a
shorter one. A pair can stand side by side if no merge across its border
comes before the merges that made the two tokens; such answers are memoised.
No position is tried twice, so the work grows with the piece's length, and
the ids are those of merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from evflow.llm.storage import shared_object
from evflow.llm.texts import read_documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 500_000
RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Remembered(dict):
    """Values made by a function when they are first asked for."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class BytePairCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {i: t for t, i in self.ids.items()}
        self._start()

    def __getstate__(self):
        return {"pattern": self.pattern, "ids": self.ids, "tokens": self.tokens,
                "parts": self.parts, "merges": self.merges, "shorter": self.shorter}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._open()

    def _open(self):
        import ahocorasick
        import regex
        self.split = regex.compile(self.pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        if self.ids:
            self.automaton.make_automaton()
        self.beside: dict[tuple[int, int], bool] = {}
        self.by_text = {token.decode("latin-1"): i for token, i in self.ids.items()}
        self.sizes = {i: len(token) for token, i in self.ids.items()}
        self.widest = max(self.sizes.values(), default=1)
        self.longest = Remembered(lambda start: next(self.by_text[start[:n]] for n in range(len(start), 0, -1) if start[:n] in self.by_text))
        self.names = {i: str(i) for i in self.tokens}
        self.decoded: dict[str, bytes] = {}
        self.id_texts = Remembered(self._id_text)

    def _id_text(self, piece: str) -> str:
        """The ids of a piece as text; also decodes them."""
        ids = self.encode_piece(piece.encode())
        self.decoded[piece] = self.decode(ids)
        return " ".join(map(self.names.__getitem__, ids))

    def _start(self):
        """Find for each token the two tokens whose merge made it."""
        self.shorter: dict[int, int | None] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self._open()
        for token, i in self.ids.items():
            self.shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
        for i in sorted(self.tokens):
            token, left = self.tokens[i], self.shorter[i]
            while left is not None:
                right = self.ids.get(token[len(self.tokens[left]):])
                if right is not None and left < i and right < i and self._fits(left, right):
                    self.parts[i] = (left, right)
                    self.merges[left, right] = i
                    break
                left = self.shorter[left]
        self.beside.clear()

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undo the merges of both tokens from the latest to the earliest. At
        each moment the two tokens at the border must not have a merge of
        their own that would have come first.
        """
        known = self.beside.get((left, right))
        if known is not None:
            return known
        a, b, before, answer = left, right, float("inf"), True
        while True:
            if self.merges.get((a, b), before) < before:
                answer = False
                break
            # Undo the later merge; on equal ranks the left one was made first.
            undo_left = a in self.parts and (a > b or b not in self.parts)
            if not undo_left and b not in self.parts:
                break
            if undo_left:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]
        if len(self.beside) > 2_000_000:
            self.beside.clear()
        self.beside[left, right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        text, longest = piece.decode("latin-1"), self.longest
        token = self.by_text.get(text)
        if token is not None:
            return [token]
        shorter, sizes, beside = self.shorter, self.sizes, self.beside
        matched, widest = self.automaton.longest_prefix, self.widest
        # The longest matches in a row are the answer as far as they fit.
        ids: list[int] = []
        at = 0
        for _, token in self.automaton.iter_long(text):
            if ids and not ((fits := beside.get((ids[-1], token))) or fits is None and self._fits(ids[-1], token)):
                break
            ids.append(token)
            at += sizes[token]
        else:
            return ids
        end_of_text = len(text)
        open_at = bytearray(b"\1") * (end_of_text + 1)
        while at < end_of_text:
            if token is None:
                ahead = text[at:at + widest]
                token = longest[ahead[:matched(ahead)]]
            end = at + sizes[token]
            if open_at[end]:
                if not ids or (fits := beside.get((ids[-1], token))) or fits is None and self._fits(ids[-1], token):
                    ids.append(token)
                    at, token = end, None
                    continue
            token = shorter[token]
            if token is None:
                open_at[at] = 0
                token = ids.pop()
                at -= sizes[token]
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.split(text) for i in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids as text, SHA-256 of the decoded bytes."""
        return self._digests(*self._joined(text))

    def encode_with_digest(self, text: str) -> tuple[list[int], int, str, str]:
        """The ids, and what ``digest`` gives."""
        ids, decoded = self._joined(text)
        return [*map(int, ids.split())], *self._digests(ids, decoded)

    def _joined(self, text: str) -> tuple[str, bytes]:
        """The ids as text and the bytes that they decode to."""
        parts = self.split(text)
        if len(self.id_texts) >= REMEMBERED_PIECES:
            self.id_texts.clear()
            self.decoded.clear()
        ids = " ".join(map(self.id_texts.__getitem__, parts))
        return ids, b"".join(map(self.decoded.__getitem__, parts))

    @staticmethod
    def _digests(ids: str, decoded: bytes) -> tuple[int, str, str]:
        return (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded).hexdigest())


def load_codec(tokenizer_dir: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken") -> BytePairCodec:
    """Read a vocabulary; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        return BytePairCodec(file.read())


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Append ``ids``, their count and the digests of ``round_trip`` to every
    row; a null text has no ids. Input columns with these names are replaced."""
    shared = shared_object(docs.sparkSession, codec)
    fields = f"ids array<int>, {RESULT}"
    made = {field.split()[0] for field in fields.split(", ")}
    return _map_texts(docs, [c for c in docs.columns if c.lower() not in made], fields, lambda text: shared().encode_with_digest(text))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """doc_id with token count and digests of the ids and of the text that
    they decode to; a null text counts as empty. Repeated rows stay."""
    shared = shared_object(docs.sparkSession, codec)
    return _map_texts(docs, ["doc_id"], RESULT, lambda text: shared().digest(text))


def _map_texts(docs: DataFrame, keep: list[str], fields: str, convert) -> DataFrame:
    """The kept columns and the columns that ``convert`` makes of each text."""
    used = docs.select(*[f"`{c}`" for c in dict.fromkeys([*keep, "text"])])
    new = list(docs.sparkSession.createDataFrame([], fields).schema)
    schema = used.select(*[f"`{c}`" for c in keep]).schema
    for field in new:
        schema = schema.add(field)
    at, places = used.columns.index("text"), [used.columns.index(c) for c in keep]
    types = [pa.list_(pa.int32()), pa.int64(), pa.string(), pa.string()][-len(new):]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [convert(text or "") for text in part.column(at).to_pylist()]
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(p) for p in places] + made, names=schema.names)

    return used.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return round_trip(read_documents(spark, data_dir), load_codec())
