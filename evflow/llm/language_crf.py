"""Language labels for every word by a linear-chain conditional random field.

A word's features are the word itself (the learned lexicon), its first and
last three bytes and all its byte trigrams with their borders, hashed into
one weight table. Learned transitions tie neighbouring words together, and
forward-backward gives each word a distribution over languages, so texts that
switch language are followed word by word. A document takes the language with
the largest expected number of words.

A text is one chain, however long. It is computed in stretches of ``STRETCH``
words, all at once, after the messages between neighbouring stretches are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.texts import (SPACES, U64, byte_table, is_space, map_chunks, read_documents,
                              run_hashes, text_chunks, words_of)

STRETCH = 64
TRAINING_WORDS = 48
BUCKETS = 1 << 16
UNKNOWN = "und"
RUNS = "runs array<struct<start: int, end: int, lang: string, probability: double>>"


class WordFeatures:
    """Hashed features of the words in a chunk of lower-case texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.row = words_of(data, offsets)
        if not len(self.starts):
            return
        code = np.where(is_space()[data], 32, data).astype(np.uint32)
        framed = np.concatenate([[32, 32, 32], code, [32, 32, 32]]).astype(np.uint32)
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        before, after = framed[2:-4].copy(), framed[4:-2].copy()
        before[edges], after[edges - 1] = 32, 32
        trigram = (before << 16 | code << 8 | after) * np.uint32(2654435761) >> np.uint32(16)
        trigram[code == 32] = BUCKETS
        self.first = int(self.starts[0])
        self.trigrams = trigram[self.first:].astype(np.int32)
        piece = lambda a, b, c, salt: (((a << 16 | b << 8 | c) + np.uint32(salt)) * np.uint32(2246822519) >> np.uint32(16)).astype(np.int32)
        s, e, size = self.starts, self.ends, self.ends - self.starts
        at = lambda places, needed: np.where(size >= needed, code[np.clip(places, 0, len(code) - 1)], 32).astype(np.uint32)
        self.words = [
            (run_hashes(data, s, byte_table(SPACES)) & U64(BUCKETS - 1)).astype(np.int32),
            piece(at(s, 1), at(s + 1, 2), at(s + 2, 3), 77 << 24), piece(at(e - 3, 3), at(e - 2, 2), at(e - 1, 1), 99 << 24)]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(weights[self.trigrams], self.starts - self.first, axis=0)
        for feature in self.words:
            total += weights[feature]
        return total

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum of the words' errors over each feature."""
        lengths = np.diff(np.append(self.starts - self.first, len(self.trigrams)))
        out = np.empty((BUCKETS + 1, errors.shape[1]), np.float32)
        for k in range(errors.shape[1]):
            column = np.bincount(self.trigrams, np.repeat(errors[:, k], lengths), BUCKETS + 1)
            for feature in self.words:
                column += np.bincount(feature, errors[:, k], BUCKETS + 1)
            out[:, k] = column
        out[BUCKETS] = 0
        return out


def stretches(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and place of each word, and the number of sequences."""
    new_row = np.concatenate([[True], row[1:] != row[:-1]])
    begins = np.flatnonzero(new_row)
    place = np.arange(len(row)) - np.repeat(begins, np.diff(np.append(begins, len(row))))
    sequence = np.cumsum(place % STRETCH == 0) - 1
    return sequence, place % STRETCH, int(sequence[-1]) + 1


def border_messages(potential: np.ndarray, move: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch hears from the words before it and from those after it.

    ``order`` numbers the stretches of each text. The product of a stretch's
    steps carries a message across it.
    """
    steps, count, labels = potential.shape
    before, after = np.ones((count, labels), np.float32), np.ones((count, labels), np.float32)
    if not order.any():
        return before, after
    across = np.tile(np.eye(labels, dtype=np.float32), (count, 1, 1))
    for t in range(steps):
        step = (across @ move if t else across) * potential[t][:, None, :]
        across = np.where((lengths > t)[:, None, None], step / step.max(axis=(1, 2), keepdims=True), across)
    scaled = lambda message: message / message.sum(axis=1, keepdims=True)
    for k in range(1, int(order.max()) + 1):
        here = np.flatnonzero(order == k)
        before[here] = scaled(np.einsum("si,sij->sj", before[here - 1], across[here - 1]) @ move)
    for k in range(int(order.max()), 0, -1):
        here = np.flatnonzero(order == k)
        after[here - 1] = scaled(np.einsum("sij,sj->si", across[here], after[here]) @ move.T)
    return before, after


def forward_backward(scores: np.ndarray, transitions: np.ndarray, row: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's distribution over labels, and the expected transitions.

    ``row`` numbers the text of every word. All stretches advance together,
    one word at a time. Transitions between stretches are not among the
    expected ones.
    """
    sequence, place, count = stretches(row)
    labels = scores.shape[1]
    steps = int(place.max()) + 1
    potential = np.ones((steps, count, labels), np.float32)
    potential[place, sequence] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    lengths = np.bincount(sequence)
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    text = row[np.searchsorted(sequence, np.arange(count))]
    order = np.arange(count) - np.searchsorted(text, text)
    before, after = border_messages(potential, move, lengths, order)
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    forward[0] = before * potential[0]
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    backward[-1] = after
    for t in range(1, steps):
        step = (forward[t - 1] @ move) * potential[t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        step = (potential[t + 1] * backward[t + 1]) @ move.T
        step /= step.sum(axis=1, keepdims=True)
        backward[t] = np.where((lengths > t + 1)[:, None], step, after)
    both = forward[place, sequence] * backward[place, sequence]
    both /= both.sum(axis=1, keepdims=True)
    if not pairs:
        return both, None
    expected = np.zeros((labels, labels))
    for t in range(1, steps):
        live = lengths > t
        joint = forward[t - 1][live][:, :, None] * move * (potential[t] * backward[t])[live][:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both, expected


def train(texts: list[tuple[str, str]], passes: int = 8, batch: int = 256, rate: float = 0.3, seed: int = 3) -> dict:
    """Fit the field on (language, stretch of text) pairs.

    Half of the training texts are made of two stretches in different order,
    so that transitions between languages are seen too.
    """
    labels = sorted({lang for lang, _ in texts})
    index = {lang: i for i, lang in enumerate(labels)}
    random = np.random.default_rng(seed)
    weights = np.zeros((BUCKETS + 1, len(labels)), np.float32)
    transitions = np.zeros((len(labels), len(labels)))
    seen, seen_moves = np.full_like(weights, 1e-4), np.full_like(transitions, 1e-4)
    for _ in range(passes if len(labels) > 1 else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = [texts[i] for i in order[at:at + batch]]
            _, _, data, offsets = next(text_chunks(pa.array([text + " " for _, text in chosen]), 1 << 30))
            features = WordFeatures(data, offsets)
            if not len(features.starts):
                continue
            truth = np.array([index[lang] for lang, _ in chosen])[features.row]
            # Two texts in a row form one sequence in the first half of the batch.
            joined = np.where(features.row < len(chosen) // 2, features.row // 2, features.row)
            found, expected = forward_backward(features.scores(weights), transitions, joined, pairs=True)
            errors = -found
            errors[np.arange(len(truth)), truth] += 1
            sequence, _, count = stretches(joined)
            inside = sequence[1:] == sequence[:-1]
            moves = np.zeros_like(transitions)
            np.add.at(moves, (truth[:-1][inside], truth[1:][inside]), 1)
            step = features.gradient(errors) / count
            seen += step ** 2
            weights += rate * step / np.sqrt(seen) * (step != 0)
            step = (moves - expected) / count
            seen_moves += step ** 2
            transitions += rate * step / np.sqrt(seen_moves)
    return {"labels": labels, "weights": weights, "transitions": transitions}


def language_runs(found: np.ndarray, row: np.ndarray, rows: int, labels: list[str]) -> pa.Array:
    """Each text's runs of words with the same most likely language."""
    best = found.argmax(axis=1) if len(row) else row
    begins = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (row[1:] != row[:-1])])) if len(row) else row
    ends = np.append(begins[1:], len(row)) if len(row) else row
    first = np.searchsorted(row, row[begins])
    sure = np.add.reduceat(found.max(axis=1), begins) / (ends - begins) if len(row) else np.zeros(0)
    runs = pa.StructArray.from_arrays(
        [pa.array((begins - first).astype(np.int32)), pa.array((ends - first).astype(np.int32)),
         pa.array([labels[k] for k in best[begins].tolist()], pa.string()), pa.array(np.clip(sure, 0, 1).astype(np.float64))],
        names=["start", "end", "lang", "probability"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[begins], np.arange(rows + 1)).astype(np.int32)), runs)


def label_texts(data: np.ndarray, offsets: np.ndarray, model: dict) -> list[pa.Array]:
    """Language, its expected share of the words, and the runs of words in one
    language, for each text."""
    rows, labels = len(offsets) - 1, model["labels"]
    share = np.zeros((rows, len(labels)))
    features = WordFeatures(data, offsets)
    found, row = np.zeros((0, len(labels))), np.zeros(0, np.int64)
    if len(features.starts) and labels:
        row = features.row
        found, _ = forward_backward(features.scores(model["weights"]), model["transitions"], features.row)
        for k in range(len(labels)):
            share[:, k] = np.bincount(features.row, found[:, k], rows)
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
    runs = language_runs(found, row, rows, labels)
    if not labels:
        return [pa.array([UNKNOWN] * rows), pa.array(np.zeros(rows)), runs]
    best = share.argmax(axis=1)
    return [pa.array(np.array(labels, object)[best], pa.string()), pa.array(np.clip(share.max(axis=1), 0, 1)), runs]


def training_stretches(docs: DataFrame, documents: int = 4000, per_document: int = 2) -> list[tuple[str, str]]:
    """A bounded training sample: at most ``per_document`` stretches of
    ``TRAINING_WORDS`` words from each of at most ``documents`` documents, about as
    many for each language. Stretches lie evenly in the whole text."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n"))
    lot = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 30))
    chosen = (known.select("doc_id", "lang").join(sizes, F.col("lang") == F.col("of"))
              .orderBy(lot * F.col("n"), "doc_id").limit(documents).select(F.col("doc_id").alias("chosen")).distinct())
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    stretch = lambda i: F.array_join(F.slice("words", (F.floor(F.greatest(F.size("words") - TRAINING_WORDS, F.lit(0)) * i / max(1, per_document - 1)) + 1).cast("int"), TRAINING_WORDS), " ")
    rows = (known.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("doc_id", "lang", words.alias("words"))
            .where(F.size("words") > 0).select("doc_id", "lang", F.explode(F.array_distinct(F.array(*[stretch(i) for i in range(per_document)]))).alias("part"))
            .orderBy("doc_id", "part").limit(documents * per_document).collect())
    return [(r["lang"], r["part"]) for r in rows]


def label_documents(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id with ``lang_pred``, ``score`` and ``runs``; ``und`` with score 0 and
    no runs where the text is null or has no letter. Only the text is looked at.

    ``runs`` has the words from number ``start`` up to ``end`` (not included) that
    are in one language, with its mean probability. ``lang_pred`` is the language
    with the largest sum of the same word probabilities.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", F.lower("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    found = map_chunks(rows, "text", lambda data, offsets: label_texts(data, offsets, model.value),
                       f"lang_pred string, score double, {RUNS}", ["doc_id", "has_letter"])
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
                        F.when(F.col("has_letter"), F.col("runs")).otherwise(F.array()).alias("runs"))


def held_out() -> F.Column:
    """A quarter of the documents, by their id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model of the others."""
    docs = read_documents(spark, data_dir)
    model = train(training_stretches(docs.where(~held_out())))
    return label_documents(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
