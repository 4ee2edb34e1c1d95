"""Quality classifier: random-indexing word vectors, pooled and fed to a small network.

Word vectors come from one pass over all documents. Every word has a fixed,
sparse index vector of a few signs; the vector of a word is the sum of the index
vectors of its neighbours. Words share ``BUCKETS`` rows by hash, so the table
has one size whatever the corpus. A document is described by the mean and the
spread of its words' vectors and by how often it repeats itself. A two-layer
network in numpy learns labels from these, and a temperature fitted on rows that
it has not seen makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.llm.samples import fold, labelled_texts, summed
from cupline.llm.storage import map_batches
from cupline.llm.words import Words, word_slices

BUCKETS = 1 << 14
SIZE = 32  # dimensions of a word vector
SIGNS = 2  # non-zero entries of an index vector
TRAINING_ROWS = 20_000
HELD_OUT = 0  # fold that never trains
HIDDEN = 32
EPOCHS = 30
THRESHOLD = 0.3
FEATURES = 2 * SIZE + 3


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(50)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of each bucket's index vector."""
    draw = np.random.Generator(np.random.PCG64(7))
    return draw.integers(0, SIZE, (BUCKETS, SIGNS)), draw.choice([-1.0, 1.0], (BUCKETS, SIGNS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, from the neighbours of every word in ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sign = _index_vectors()
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for words in word_slices(batch["text"], punctuation=True):
                bucket, row = _buckets(words), words.row_of_word()
                pair = np.flatnonzero(row[1:] == row[:-1])
                left, right = bucket[pair], bucket[pair + 1]
                for word, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        np.add.at(total, word * SIZE + at[other, k], sign[other, k])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    total = summed(map_batches(docs.select("text"), run, "part binary"), "f8")
    vectors = (np.zeros(BUCKETS * SIZE) if total is None else total).reshape(BUCKETS, SIZE)
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return (vectors / np.maximum(length, 1.0)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text; a text without words has zeros."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for words in word_slices(texts, punctuation=True):
        bucket = _buckets(words)
        count = np.diff(words.bounds)
        some = np.flatnonzero(count)
        if not len(some):
            continue
        starts = words.bounds[:-1][some]
        n = count[some][:, None].astype(np.float32)
        own = vectors[bucket]
        mean = np.add.reduceat(own, starts) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean**2, 0))
        row = words.row_of_word()
        order = np.sort(row * BUCKETS + bucket)
        fresh = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        distinct = np.bincount(order[fresh] // BUCKETS, minlength=words.rows)[some][:, None] / n
        size = np.add.reduceat((words.end - words.begin).astype(np.float32), starts)[:, None] / n
        out[words.first_row + some] = np.hstack([mean, spread, distinct, np.log1p(n), np.log1p(size)])
    return out


@dataclass
class Network:
    """Two layers and a temperature; without training rows every score is 0.5."""

    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.shift) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray) -> Network:
    """Trains on six sevenths of the rows and fits the temperature on the rest."""
    draw = np.random.Generator(np.random.PCG64(11))
    width = x.shape[1]
    net = Network(np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if not len(x):
        return net
    net.shift, net.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    net.layers[0] = draw.normal(0, width**-0.5, (width, HIDDEN))
    net.layers[2] = draw.normal(0, HIDDEN**-0.5, HIDDEN)
    apart = np.arange(len(x)) % 7 == 0 if len(x) >= 70 else np.zeros(len(x), bool)
    train, label = (x[~apart] - net.shift) / net.scale, y[~apart]
    first, second = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
    step = 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(train))
        rate = 0.01 * (1 - epoch / EPOCHS)
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            w1, b1, w2, b2 = net.layers
            hidden = np.tanh(train[rows] @ w1 + b1)
            error = (_sigmoid(hidden @ w2 + b2) - label[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [train[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(net.layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if apart.any():
        logits, label = net.logits(x[apart]), y[apart]
        loss = lambda t: np.mean(np.logaddexp(0, logits / t) - label * logits / t)
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors of all documents and the network fitted to ``labels.quality``."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch["text"], shared.value)
            rows = pa.array([r.tobytes() for r in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows, batch["label"]], ["doc_id", "x", "label"])

    chosen = labelled_texts(docs, labels, "quality", HELD_OUT, TRAINING_ROWS)
    rows = map_batches(chosen, describe, f"doc_id {dict(docs.dtypes)['doc_id']}, x binary, label double").toArrow()
    rows = rows.sort_by([("doc_id", "ascending")])
    x = np.array([np.frombuffer(r.as_py(), np.float32) for r in rows["x"]]).reshape(-1, FEATURES)
    # Neighbouring ids may be related, so a fixed shuffle decides who trains and who calibrates.
    order = np.random.Generator(np.random.PCG64(5)).permutation(len(x))
    return vectors, fit(x[order], rows["label"].to_numpy()[order])


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of good quality for every document row.

    Returns doc_id, held_out (its label was never used), score and predicted (1
    from a score of THRESHOLD on). A null text counts as empty and is scored like
    any other. Repeated or null doc_ids give one row each; other columns are
    ignored. Without labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, net = model.value
            scores = pa.array(net.scores(pooled(batch["text"], vectors)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    scored = map_batches(docs.select("doc_id", "text"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(True))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of THRESHOLD or more, all columns unchanged.

    Only the texts go to the Python workers.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        vectors, net = model.value
        return pa.array(net.scores(pooled(texts, vectors)), pa.float64())

    return docs.where(scores("text") >= THRESHOLD)
