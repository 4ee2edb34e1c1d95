"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

Grades are ordered: 0 clean, 1 mild, 2 clear, 3 severe. One weight per word is
shared by all grades; the grades differ only in their thresholds:
P(grade > k) = sigmoid(w.x - threshold_k). The result is the expected grade.

Labels only say toxic or not. The grade of a toxic training document follows from
its toxic vocabulary: words that toxic labels have far more often than others
are counted, and the toxic documents are cut into thirds by that count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupline.llm.samples import labelled_texts
from cupline.llm.storage import map_batches
from cupline.llm.words import word_slices

BUCKETS = 1 << 20
GRADES = 3
TRAINING_ROWS = 20_000
HELD_OUT = 0
MIN_DOCS = 5  # training documents that must have a word for it to get a weight
MIN_SIGNAL = 5.0  # standard deviations by which its toxic share must differ from the mean
MARKER_RATIO = 8.0  # times more frequent in toxic documents
EPOCHS = 40
TOXIC_FROM = 0.3  # probability of grade 1 or more


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, word buckets and counts of the distinct words of each text, in row order."""
    parts = [(np.empty(0, np.int64),) * 3]
    for words in word_slices(texts, lower=True, punctuation=True):
        code = (words.row_of_word() << 20) | (words.hashes >> np.uint64(44)).astype(np.int64)
        code, count = np.unique(code, return_counts=True)
        parts.append((words.first_row + (code >> 20), code & (BUCKETS - 1), count))
    return tuple(map(np.concatenate, zip(*parts)))


@dataclass
class OrdinalModel:
    """Shared weights by bucket and one rising threshold per grade."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, row: np.ndarray, bucket: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
        """P(grade > k) for k = 0..GRADES-1, one row per text."""
        z = np.bincount(row, self.weights[bucket] * np.log1p(count), rows)
        return 1 / (1 + np.exp(np.clip(self.thresholds - z[:, None], -40, 40)))


def grades(row: np.ndarray, bucket: np.ndarray, count: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ordered grades of training documents from yes/no labels and their toxic vocabulary."""
    hits = np.bincount(bucket, toxic[row], BUCKETS)
    others = np.bincount(bucket, 1 - toxic[row], BUCKETS)
    share = max(toxic.mean(), 1e-6) / max(1 - toxic.mean(), 1e-6)
    marker = (hits >= MIN_DOCS) & (hits > MARKER_RATIO * share * (others + 1))
    found = np.bincount(row, marker[bucket] * count, len(toxic))
    bad = toxic > 0
    cuts = np.quantile(found[bad], [1 / 3, 2 / 3]) if bad.any() else [0, 0]
    return np.where(bad, 1 + (found > cuts[0]) + (found > cuts[1]), 0)


def fit(row: np.ndarray, bucket: np.ndarray, count: np.ndarray, toxic: np.ndarray) -> OrdinalModel:
    """Gradient descent with a step size per weight, over all cumulative links at once."""
    grade = grades(row, bucket, count, toxic)
    seen_in = np.bincount(bucket, minlength=BUCKETS)
    expected = seen_in * toxic.mean() if len(toxic) else seen_in
    spread = np.sqrt(expected * (1 - toxic.mean()) + 1) if len(toxic) else np.ones(BUCKETS)
    telling = np.abs(np.bincount(bucket, toxic[row], BUCKETS) - expected) >= MIN_SIGNAL * spread
    keep = ((seen_in >= MIN_DOCS) & telling)[bucket]
    row, bucket, value = row[keep], bucket[keep], np.log1p(count[keep])
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    above = grade[:, None] > np.arange(GRADES)
    rate = np.clip(above.mean(axis=0) if len(grade) else np.full(GRADES, 0.01), 1e-4, 1 - 1e-4)
    thresholds, moved = -np.log(rate / (1 - rate)), np.full(GRADES, 1e-3)
    bounds = np.searchsorted(row, np.arange(len(grade) + 1))
    for epoch in range(EPOCHS):
        for at in range(0, len(grade), 64):
            to = min(at + 64, len(grade))
            part = slice(bounds[at], bounds[to])
            own, b, v = row[part] - at, bucket[part], value[part]
            z = np.bincount(own, weights[b] * v, to - at)
            error = 1 / (1 + np.exp(np.clip(thresholds - z[:, None], -40, 40))) - above[at:to]
            used, place = np.unique(b, return_inverse=True)
            slope = np.bincount(place, error.sum(axis=1)[own] * v, len(used)) / (to - at) + 1e-5 * weights[used]
            seen[used] += slope**2
            weights[used] -= 1.0 * slope / np.sqrt(seen[used])
            slope = -error.mean(axis=0)
            moved += slope**2
            thresholds = np.maximum.accumulate(thresholds - 0.3 * slope / np.sqrt(moved))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def train(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fits the model to ``labels.toxic`` on a bounded sample outside the held-out fold."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket, count = features(batch["text"])
            cut = np.searchsorted(row, np.arange(batch.num_rows + 1))
            blobs = [[x[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])] for x in (bucket, count)]
            columns = [batch["doc_id"], *(pa.array(b, pa.binary()) for b in blobs), batch["label"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "buckets", "counts", "label"])

    chosen = labelled_texts(docs, labels, "toxic", HELD_OUT, TRAINING_ROWS)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, buckets binary, counts binary, label double"
    rows = map_batches(chosen, describe, schema).toArrow().sort_by([("doc_id", "ascending")])
    # A fixed shuffle keeps neighbouring ids, which may be related, out of one step.
    rows = rows.take(np.random.Generator(np.random.PCG64(5)).permutation(len(rows)))
    buckets, counts = ([np.frombuffer(r.as_py(), np.int32) for r in rows[c]] for c in ("buckets", "counts"))
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets]).astype(np.int64)
    joined = lambda parts: np.concatenate([np.empty(0, np.int32), *parts]).astype(np.int64)
    return fit(row, joined(buckets), joined(counts), rows["label"].to_numpy())


def severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected toxicity grade of every document row.

    Returns doc_id, severity (0 to GRADES), p_toxic (probability of grade 1 or
    more) and toxic. A null text counts as empty. Repeated or null doc_ids give
    one row each; other columns are ignored. Without toxic labels nothing is toxic.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exceed = model.value.exceed(*features(batch["text"]), batch.num_rows)
            expected, risk = exceed.sum(axis=1), exceed[:, 0]
            columns = [batch["doc_id"], pa.array(expected), pa.array(risk), pa.array(risk >= TOXIC_FROM)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "p_toxic", "toxic"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, severity double, p_toxic double, toxic boolean"
    return map_batches(docs.select("doc_id", "text"), run, schema)
