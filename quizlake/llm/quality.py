"""Text quality scores from pooled random-indexing word vectors and a small network.

Each word has a fixed sparse random index vector; its word vector is the sum of
its neighbours' index vectors over the training texts. A document is the mean
vector of its known words next to the mean vector of its words' written forms
(letters folded, so that unseen words count too). A two-layer network scores
it, and a temperature fitted on texts kept out of training calibrates the score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.workers import ship_package

#: Bounds of the training sample, which alone reaches the driver.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 4000, 50_000
DIMENSIONS, NONZERO, VOCABULARY, HIDDEN = 48, 6, 4000, 24
KEEP_SCORE = 0.3
FORM = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256))
REPEAT = re.compile(rb"(.)\1+")


def index_vector(word: bytes) -> np.ndarray:
    """The word's sparse vector of ones and minus ones."""
    random = np.random.default_rng(zlib.crc32(word))
    vector = np.zeros(DIMENSIONS, np.float32)
    vector[random.choice(DIMENSIONS, NONZERO, replace=False)] = random.choice((-1, 1), NONZERO)
    return vector


def word_vectors(texts: list[list[bytes]], least_texts: int = 3) -> dict[bytes, np.ndarray]:
    """Unit context vectors of the words that occur in most texts."""
    spread = Counter(w for words in texts for w in set(words))
    known = [w for w, n in sorted(spread.items(), key=lambda x: (-x[1], x[0]))[:VOCABULARY] if n >= least_texts]
    place = {w: i for i, w in enumerate(known)}
    index = np.array([index_vector(w) for w in known] or np.zeros((0, DIMENSIONS)), np.float32)
    sums = np.zeros_like(index)
    for words in texts:
        at = np.array([place.get(w, -1) for w in words])
        for step in (1, 2):
            left, right = at[:-step], at[step:]
            both = (left >= 0) & (right >= 0)
            np.add.at(sums, left[both], index[right[both]])
            np.add.at(sums, right[both], index[left[both]])
    sums += index  # a word without known neighbours still has a direction of its own
    return dict(zip(known, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)))


@dataclass
class QualityModel:
    """Word vectors, form vectors and the network's weights."""

    words: dict[bytes, np.ndarray]
    forms: dict[bytes, np.ndarray]
    layers: tuple = ()
    temperature: float = 1.0

    def features(self, text: bytes) -> np.ndarray:
        """Pooled vectors of a whole text, with the shares of known and of repeated words."""
        words = text.split()
        counts = Counter(words)
        total = max(1, len(words))
        pooled = np.zeros(2 * DIMENSIONS + 3, np.float32)
        known = counts.keys() & self.words.keys()
        if known:
            n = np.array([counts[w] for w in known], np.float32)
            pooled[:DIMENSIONS] = n @ np.array([self.words[w] for w in known]) / total
            pooled[-3] = n.sum() / total
        for form, n in Counter(text.translate(FORM).split()).items():
            vector = self.forms.get(form)
            if vector is None:
                vector = index_vector(REPEAT.sub(rb"\1", form))
                if len(self.forms) < 50_000:
                    self.forms[form] = vector
            pooled[DIMENSIONS:2 * DIMENSIONS] += vector * (n / total)
        pooled[-2] = sum(map(eq, words, words[1:])) / total
        pooled[-1] = len(counts) / total
        return pooled

    def logits(self, x: np.ndarray) -> np.ndarray:
        mean, scale, w1, b1, w2, b2 = self.layers
        return np.maximum((x - mean) / scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Calibrated probabilities that the texts are of good quality."""
        x = np.array([self.features(t) for t in texts], np.float64).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(texts: list[bytes], good: np.ndarray, epochs: int = 150, rate: float = 0.01) -> QualityModel:
    """Fit word vectors, network and temperature; one text in five only calibrates.

    Without labels of both kinds every score is the share of good texts, or one half without any.
    """
    model = QualityModel(word_vectors([t.split() for t in texts]), {})
    random = np.random.default_rng(5)
    x = np.array([model.features(t) for t in texts], np.float64).reshape(len(texts), 2 * DIMENSIONS + 3)
    y = good.astype(np.float64)
    model.forms.clear()
    if not 0 < y.sum() < len(y):
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        zero = np.zeros((x.shape[1], 1))
        model.layers = (0.0, 1.0, zero, np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return model
    held = np.arange(len(y)) % 5 == 4
    fit_x, fit_y = x[~held], y[~held]
    mean, scale = fit_x.mean(0), fit_x.std(0) + 1e-3
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.2, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    fit_x, step = (fit_x - mean) / scale, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(fit_y)), max(1, len(fit_y) // 256)):
            step += 1
            w1, b1, w2, b2 = weights
            hidden = np.maximum(fit_x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - fit_y[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [fit_x[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            for w, g, (m, v) in zip(weights, slopes, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.layers = (mean, scale, *weights)
    if held.any():
        logits, sign = model.logits(x[held]), np.where(y[held] > 0, 1, -1)
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).sum()))
    return model


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for measuring."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Train on a repeatable random sample of at most ``sample`` labelled texts outside the held-out fifth."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("text").cast("binary"), "quality").orderBy(F.xxhash64("doc_id"), "text").limit(sample).collect())
    return train([bytes(r.text) for r in rows], np.array([r.quality for r in rows], int))


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores([t or b"" for t in batch.column(1).to_pylist()]))],
                                  ["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the documents that score below ``least``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(at)]
            yield batch.filter(pa.array(model.scores(texts) >= least))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)
