"""A quality classifier on learned subword embeddings.

Every word and each of its character n-grams has a vector, found by hash.  A document is the average of its
vectors, and a softmax layer turns that into class probabilities.  Vectors and layer are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled documents.  For scoring, the product of
vector and layer is a single number per hash, so a word costs one look-up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4)
# Largest number of labelled documents used for training.
TRAINING_DOCUMENTS = 4000
EPOCHS = 6
RATE = 0.4
# Stands for a word equal to the one before it.
AGAIN = b"\0again"
MAX_WORDS = 1_000_000
# Longer words, such as paragraphs in scripts without spaces, are computed in numpy and not remembered.
LONG_WORD = 64
CRC_TABLE = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)


def gram_hashes(marked: bytes, n: int) -> np.ndarray:
    """``zlib.crc32(gram, n)`` of every ``n`` neighbouring characters."""
    data = np.frombuffer(marked, np.uint8)
    if not marked.isascii():
        starts = [*np.flatnonzero(data & 0xC0 != 0x80).tolist(), len(marked)]
        return np.fromiter((zlib.crc32(marked[a:b], n) for a, b in zip(starts, starts[n:])), np.uint32)
    crc = np.full(len(data) - n + 1, n ^ 0xFFFFFFFF, np.uint32)
    for i in range(n):
        crc = CRC_TABLE[(crc ^ data[i:i + len(crc)]) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def features(word: bytes) -> list[int] | np.ndarray:
    """Buckets of the word and of all its character n-grams, its ends marked."""
    marked = b"<" + word + b">"
    if len(word) > LONG_WORD or not word.isascii():
        return np.concatenate([[zlib.crc32(word)], *(gram_hashes(marked, n) for n in GRAMS)]) % BUCKETS
    return [zlib.crc32(word) % BUCKETS, *(zlib.crc32(marked[i:i + n], n) % BUCKETS
                                          for n in GRAMS for i in range(len(marked) - n + 1))]


def forget_long(known: dict, new: set[bytes]) -> None:
    for w in new:
        if len(w) > LONG_WORD:
            del known[w]


@dataclass
class QualityModel:
    """Per-bucket scores in favour of label 1 and the layer's bias."""
    scores: np.ndarray
    bias: float

    def scorer(self):
        """A function from text to the probability of label 1, with its own memory of words."""
        scores, known = self.scores, {}

        def value(word: bytes) -> complex:
            buckets = features(word)
            return complex(float(scores[buckets].sum()), len(buckets))  # sum of scores, number of features

        def score(text: bytes | None) -> float:
            found = (text or b"").split()
            if len(known) > MAX_WORDS:
                known.clear()
            new = set(found).difference(known)
            for w in new:
                known[w] = value(w)
            total = sum(map(known.__getitem__, found)) + sum(map(eq, found, found[1:])) * value(AGAIN)
            forget_long(known, new)
            logit = self.bias + (total.real / total.imag if found else 0.0)
            return float(1 / (1 + np.exp(-np.clip(logit, -60, 60))))

        return score


def train(texts: list[bytes | None], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer; both classes weigh the same in total."""
    known: dict[bytes, np.ndarray] = {}
    again = np.array(features(AGAIN), np.int32)
    bags = []
    for text in texts:
        found = (text or b"").split()
        new = set(found).difference(known)
        for w in new:
            known[w] = np.array(features(w), np.int32)
        buckets = np.concatenate([again[:0], *map(known.__getitem__, found), np.tile(again, sum(map(eq, found, found[1:])))])
        forget_long(known, new)
        ids, counts = np.unique(buckets, return_counts=True)
        bags.append((ids, (counts / max(1, len(buckets))).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    y = np.array(labels, np.int64)
    share = np.bincount(y, minlength=2) / max(1, len(y))
    weight = 0.5 / np.maximum(share, 1e-3)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            ids, part = bags[i]
            rate = RATE * (1 - done / steps) * min(weight[y[i]], 4.0)
            hidden = part @ vectors[ids]
            z = layer @ hidden + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[y[i]] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, hidden)
            bias -= rate * error
            vectors[ids] -= rate * len(ids) ** 0.5 * part[:, None] * back
            done += 1
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label_column: str, documents: int = TRAINING_DOCUMENTS,
        id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Train on at most ``documents`` labelled rows, chosen by a hash of their ids.

    Rows without a label are left out.  With no labelled rows the model gives 0.5 throughout.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("__id"), F.col(label_column).alias("__y"))
              .orderBy(F.xxhash64("__id"), "__id").limit(documents))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("t")).join(
        F.broadcast(chosen), F.col("id") == F.col("__id")).select("__id", "t", "__y").orderBy("__id", "t").limit(documents).toArrow()
    return train(rows.column("t").to_pylist(), rows.column("__y").to_pylist())


def score_documents(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, score)``: the probability of label 1 for every row, from its whole text alone.

    A null or empty text gets the layer's bias.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [score(t.as_py()) for t in batch.column(1)], pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        scored, "doc_id long, score double")
