"""Scores texts with a smoothed bigram model kept in log-frequency Bloom filters.

The model is a table of segments. Tokens and bigrams are hashed, and the first bits
of a hash name the segment. Each segment holds, from all training documents:

* the exact counts of its tokens;
* a Bloom filter with the counts of its bigrams, quantised on a log scale. A count of
  level n is stored as n members, (bigram, 1) to (bigram, n); asking for one level
  after the other until one is missing gives it back.

A segment has one size however large the corpus is; only their number grows. So the
filter is never whole in one place, and the same way serves every size. Documents are
scored in batches: a batch sends each of its distinct tokens and bigrams once to their
segments and gets counts and levels back. A token that is everywhere is one entry of
each batch, so it is no more work than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.llm.samples import fold
from cupline.llm.storage import land, map_batches
from cupline.llm.words import Words, mix, word_slices

HELD_OUT = 1  # fold that is never counted
PART_BYTES = 1 << 23  # text in a batch of documents, and text for each segment of the model
LOG_BASE = 1.5  # ratio between neighbouring levels of a count
BITS = 12  # per member of a filter
PROBES = 6
SMOOTHING = 50.0  # weight of the single-token probability beside the bigram counts
_END = np.uint64(0xE2D0F7E87)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(32)  # bits that tell the bigrams of a segment apart


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with an end token after each text, and the row of each token."""
    row = words.row_of_word()
    at = np.arange(len(row)) + row
    hashes = np.full(len(row) + words.rows, _END)
    hashes[at] = words.hashes
    rows = np.repeat(np.arange(words.rows), np.diff(words.bounds) + 1)
    return hashes, rows


def _bigrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """The segment and 32 more bits for each token with the one before it; each text begins after an end token."""
    before = np.concatenate(([_END], hashes[:-1]))
    return mix(before * _ODD + hashes) >> np.uint64(32 - width)


def _read(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, bigram and row of every token of the texts."""
    tokens, bigrams, rows = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for words in word_slices(texts, lower=True):
        hashes, row = _tokens(words)
        tokens.append(hashes)
        bigrams.append(_bigrams(hashes, width))
        rows.append(row + words.first_row)
    return np.concatenate(tokens), np.concatenate(bigrams), np.concatenate(rows)


def _counted(keys: np.ndarray, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs (or the sum of its values)."""
    order = np.argsort(keys) if values is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    ends = np.r_[first[1:], len(keys)]
    return keys[first], np.add.reduceat(values[order], first) if order is not None and len(keys) else ends - first


def _segments(tokens: np.ndarray, bigrams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of sorted keys, and where the tokens and the bigrams of each begin and end."""
    own = tokens >> np.uint64(64 - width), bigrams >> _LOW
    found = np.unique(np.concatenate(own))
    return found.astype(np.int32), *(np.r_[np.searchsorted(s, found), len(s)] for s in own)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the values between neighbouring edges, as binary values."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(np.frombuffer(v.as_buffer(), dtype) for v in column)])


def _edges(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Where the values of each row begin and end once they are unpacked."""
    return np.r_[0, np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64))] // np.dtype(dtype).itemsize


def _probes(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits, below ``size``, that stand for the members (key, level)."""
    seed = mix(keys + _ODD * np.uint64(level))
    step = mix(seed) | np.uint64(1)
    for _ in range(PROBES):
        yield ((seed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        seed = seed + step


def build_filter(keys: np.ndarray, counts: np.ndarray, bits: int = BITS) -> np.ndarray:
    """A Bloom filter of the quantised counts, as bytes, with ``bits`` for each member."""
    levels = 1 + np.floor(np.log(counts) / math.log(LOG_BASE) + 1e-9).astype(np.int64)
    held = np.zeros(-(-int(levels.sum()) * bits // 8) * 8 + 8, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _probes(keys[levels >= level].astype(np.uint64), level, len(held)):
            held[at] = 1
    return np.packbits(held, bitorder="little")


def levels_in(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each key's count in a filter; 0 for keys that it does not hold."""
    found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left):
        level += 1
        hit = np.ones(len(left), bool)
        for at in _probes(keys[left].astype(np.uint64), level, len(held) * 8):
            hit &= (held[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        left = left[hit]
        found[left] = level
    return found


def train(texts: DataFrame, width: int, bits: int = BITS) -> DataFrame:
    """The stored model, one row for each of up to 2**width segments.

    Columns: segment, tokens (sorted hashes), counts, filter, total (occurrences of its
    tokens) and distinct (number of its tokens).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, bigrams, _ = _read(batch["text"], width)
            (tokens, n), (bigrams, m) = _counted(tokens), _counted(bigrams)
            segment, first, second = _segments(tokens, bigrams, width)
            columns = [_packed(tokens, first), _packed(n.astype(np.uint32), first)]
            columns += [_packed(bigrams.astype(np.uint32), second), _packed(m.astype(np.uint32), second)]
            yield pa.RecordBatch.from_arrays([pa.array(segment), *columns], ["segment", "tokens", "n", "bigrams", "m"])

    def build(parts: pa.Table) -> pa.Table:
        tokens, counts = _counted(_unpacked(parts["tokens"], np.uint64), _unpacked(parts["n"], np.uint32).astype(np.int64))
        pairs = _counted(_unpacked(parts["bigrams"], np.uint32), _unpacked(parts["m"], np.uint32).astype(np.int64))
        values = [v.tobytes() for v in (tokens, counts, build_filter(*pairs, bits))]
        columns = [*(pa.array([v], pa.binary()) for v in values), pa.array([int(counts.sum())]), pa.array([len(tokens)])]
        return pa.Table.from_arrays([parts["segment"][:1], *columns], ["segment", "tokens", "counts", "filter", "total", "distinct"])

    parts = map_batches(texts.select("text"), count, "segment int, tokens binary, n binary, bigrams binary, m binary")
    schema = "segment int, tokens binary, counts binary, filter binary, total long, distinct long"
    return land(parts.groupBy("segment").applyInArrow(build, schema), "language-model")


def _looked_up(texts: DataFrame, model: DataFrame, width: int) -> DataFrame:
    """Counts of the distinct tokens and levels of the distinct bigrams of each batch, in the order of their hashes.

    ``texts`` has the columns doc_id, text and batch. Returns batch, segment, counts and levels.
    """

    def ask(texts: pa.Table) -> pa.Table:
        tokens, bigrams, _ = _read(texts["text"], width)
        tokens, bigrams = np.unique(tokens), np.unique(bigrams)
        segment, first, second = _segments(tokens, bigrams, width)
        batch = pa.array(np.full(len(segment), texts["batch"][0].as_py(), np.int64))
        columns = [batch, pa.array(segment), _packed(tokens, first), _packed(bigrams.astype(np.uint32), second)]
        return pa.Table.from_arrays(columns, ["batch", "segment", "tokens", "bigrams"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        tokens, bigrams = _unpacked(asked["tokens"], np.uint64), _unpacked(asked["bigrams"], np.uint32)
        counts, levels = np.zeros(len(tokens), np.int64), np.zeros(len(bigrams), np.uint8)
        if known.num_rows and asked.num_rows:
            own = _unpacked(known["tokens"], np.uint64)
            if len(own):
                at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
                counts = np.where(own[at] == tokens, _unpacked(known["counts"], np.int64)[at], 0)
            levels = levels_in(_unpacked(known["filter"], np.uint8), bigrams)
        columns = [_packed(counts, _edges(asked["tokens"], np.uint64)), _packed(levels, _edges(asked["bigrams"], np.uint32))]
        return pa.Table.from_arrays([asked["batch"], asked["segment"], *columns], ["batch", "segment", "counts", "levels"])

    asked = texts.groupBy("batch").applyInArrow(ask, "batch long, segment int, tokens binary, bigrams binary")
    segments = model.select("segment", "tokens", "counts", "filter").groupBy("segment")
    return asked.groupBy("segment").cogroup(segments).applyInArrow(answer, "batch long, segment int, counts binary, levels binary")


def score(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """log10 probabilities of every document row.

    The model learns from the documents outside the held-out fold. Returns
    doc_id, held_out, n_tokens (words and one end), n_known (tokens that training
    saw), train_tokens, base_score (single-token model) and score (bigram model).
    A null text counts as empty: it has the end token only. Repeated or null
    doc_ids give one row each; a null doc_id is never trained on. Other columns
    are ignored. With more ``bits`` for each member, the filters give fewer bigrams
    a level too many.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    width = min(max(1, (size // PART_BYTES).bit_length()), 31)
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << width)).alias("batch")
    texts = docs.select("doc_id", "text", batch)
    model = train(docs.where(fold(F.col("doc_id")) != HELD_OUT), width, bits)
    total, distinct = model.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    norm = total + 0.5 * (distinct + 1)

    def rate(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """A token's score is log10(pair + SMOOTHING * chance) - log10(count of the token before + SMOOTHING).

        The tokens before are the text's own tokens in another order, so each token is
        charged with its own count instead; the sum is the same.
        """
        answers = answers.sort_by("segment")
        tokens, bigrams, row = _read(docs["text"], width)
        count = _unpacked(answers["counts"], np.int64)[np.unique(tokens, return_inverse=True)[1]]
        level = _unpacked(answers["levels"], np.uint8)[np.unique(bigrams, return_inverse=True)[1]]
        pair = np.r_[0.0, LOG_BASE ** (np.arange(1, 256) - 0.5)][level]
        per_row = lambda values: np.bincount(row, values, docs.num_rows)
        scores = np.log10(pair + SMOOTHING * (count + 0.5) / norm) - np.log10(count + SMOOTHING)
        whole = [np.bincount(row, minlength=docs.num_rows), per_row(count > 0).astype(np.int64)]
        columns = [*whole, per_row(np.log10((count + 0.5) / norm)), per_row(scores)]
        return pa.Table.from_arrays([docs["doc_id"], *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double"
    answers = _looked_up(texts, model, width).groupBy("batch")
    rated = texts.groupBy("batch").cogroup(answers).applyInArrow(rate, schema)
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(True)).alias("held_out")
    train_tokens = F.lit(total).cast("long").alias("train_tokens")
    return rated.select("doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score")
