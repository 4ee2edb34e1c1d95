"""Removes passages that an earlier document already has.

A passage is a window of ``WINDOW`` words. A word is removed if a window that
covers it also starts in a document with a smaller doc_id.

Shuffling every window would move far more than the texts. So each window is
first named by its seed, the smallest hash of its ``SEED``-word runs. Equal windows
have equal seeds, and neighbouring windows mostly share one, so there are about
four times fewer. Only windows whose seed occurs in two documents or more are
then compared by their own hash. Rare seeds and windows are compared in blocks.
Windows that very many documents have are few, so they are summed up with their
first document and sent to all tasks; their occurrences are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.llm.ngram_join import bucket_of, frequent_from, frequent_rows, hash_lists, rare_rows, shingle_ranks
from cupline.llm.storage import land, landed_for_now, map_batches, small_side
from cupline.llm.words import Words, window_hashes, word_slices

WINDOW = 13
SEED = 7
COMMON = 1 << 16  # most windows that are sent to all tasks


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and seed of every window."""
    starts, hashes = words.windows(WINDOW)
    if not len(starts):
        return starts, hashes, hashes
    runs = window_hashes(words.hashes, SEED)
    seeds = runs[starts]
    for i in range(1, WINDOW - SEED + 1):
        np.minimum(seeds, runs[starts + i], out=seeds)
    return starts, hashes, seeds


def _distinct(row: np.ndarray, hashes: np.ndarray, late: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash), in the order of row, ``late`` and hash."""
    order = np.lexsort((hashes, row) if late is None else (hashes, late, row))
    row, hashes = row[order], hashes[order]
    fresh = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][: len(row)]
    return row[fresh], hashes[fresh]


def _seed_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, _, seeds = _windows(words)
    return _distinct(words.row_of_word()[starts], seeds)


def _hashes(texts: DataFrame, ranks: np.ndarray, whole: bool) -> DataFrame:
    """Per text its distinct seeds, or with ``whole`` the distinct windows that have a listed or frequent seed.

    The columns are those that ``rare_rows`` takes, with the doc_id as class.
    """
    limit = frequent_from(ranks)
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                starts, hashes, seeds = _windows(words)
                row = words.row_of_word()[starts]
                late = shared.value[bucket_of(seeds)] >= limit
                if whole:
                    listed = batch["listed"].slice(words.first_row, words.rows)
                    keep = late | _members(row, seeds, listed, words.rows)
                    row, hashes, late = row[keep], hashes[keep], late[keep]
                order_row, values = _distinct(row, hashes if whole else seeds, late)
                # A window's seed decides whether it is frequent, so the count per row is taken before.
                rare_row, _ = _distinct(row[~late], (hashes if whole else seeds)[~late])
                columns = [
                    batch["doc_id"].slice(words.first_row, words.rows),
                    pa.array(np.zeros(words.rows, np.int64)),
                    pa.array(np.bincount(rare_row, minlength=words.rows), pa.int64()),
                    hash_lists(values, order_row, words.rows),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["class", "size", "n_rare", "prefix"])

    return map_batches(texts, run, "class long, size long, n_rare long, prefix array<long>")


def _members(row: np.ndarray, hashes: np.ndarray, listed: pa.Array, rows: int) -> np.ndarray:
    """Whether each hash is in the list of its row."""
    found = np.zeros(len(row), dtype=bool)
    cuts = np.searchsorted(row, np.arange(rows + 1))
    for i in range(rows):
        if listed[i].is_valid and cuts[i] < cuts[i + 1]:
            own = listed[i].values.to_numpy().view(np.uint64)
            found[cuts[i] : cuts[i + 1]] = np.isin(hashes[cuts[i] : cuts[i + 1]], own)
    return found


def _lists(rows: DataFrame, label: str) -> DataFrame:
    """The hashes of each document as one array, stored."""
    return land(rows.groupBy(F.col("class").alias("doc_id")).agg(F.collect_set("shingle").alias("listed")), label)


def _common_windows(windows: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Frequent windows that an earlier document has: rows of the less common, and the most common.

    The most common ones come as sorted hashes with the first document of each.
    Each of them takes more than a COMMON-th of all rows, so there are fewer than COMMON.
    """
    total = windows.agg(F.sum(F.size("prefix"))).first()[0] or 0
    rows = frequent_rows(windows)
    first = land(rows.groupBy("shingle").agg(F.min("class").alias("first"), F.count("*").alias("n")).where("n > 1"), "first-documents")
    common = F.col("n") > total / COMMON
    most = first.where(common).select("shingle", "first").toArrow()
    hashes, documents = most["shingle"].to_numpy().view(np.uint64), most["first"].to_numpy()
    order = np.argsort(hashes)
    less = rows.join(first.where(~common), "shingle").where("class > first").select("shingle", "class")
    return less, hashes[order], documents[order]


def _repeats_common(row: np.ndarray, hashes: np.ndarray, ids: np.ndarray, common: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each hash is a common window that started in a document before its own."""
    if not len(common):
        return np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return (common[at] == hashes) & (first[at] < ids[row])


def remove_repeats(docs: DataFrame, digests: bool = False) -> DataFrame:
    """Every document row without the passages that smaller doc_ids have.

    Words are separated by white space and unchanged. Returns doc_id, n_words,
    n_removed and kept, the words that stay joined by one space; with ``digests``
    kept_sha256 in its place. Windows are judged on the input. A null text has no
    words. Rows with the same doc_id do not remove each other's words. A row with a
    null doc_id stays whole and removes nothing. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    ranks = shingle_ranks(named, _seed_sets, lower=False)
    with landed_for_now(_hashes(named, ranks, whole=False), "seeds") as seeds:
        lists = _lists(rare_rows(seeds).where("low <> high"), "shared-seeds")
        often = seeds.where(F.size("prefix") > F.col("n_rare")).select(F.col("class").alias("doc_id"))
        ids = small_side(land(lists.select("doc_id").union(often).distinct(), "documents-with-shared-seeds"))
    some = named.join(ids, "doc_id", "left_semi").join(lists, "doc_id", "left")
    with landed_for_now(_hashes(some, ranks, whole=True), "windows") as windows:
        less, *common = _common_windows(windows)
        rare = rare_rows(windows).where("class > low").select("shingle", "class")
        lists = _lists(rare.union(less), "repeated-windows")
    ids = small_side(lists.select("doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                gone = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                starts, hashes = words.windows(WINDOW)
                listed = batch["listed"].slice(words.first_row, words.rows)
                own_ids = batch["doc_id"].slice(words.first_row, words.rows).fill_null(np.iinfo(np.int64).min).to_numpy()
                row = words.row_of_word()[starts]
                hit = _members(row, hashes, listed, words.rows) | _repeats_common(row, hashes, own_ids, *shared.value)
                hit = starts[hit]
                np.add.at(gone, hit, 1)
                np.add.at(gone, hit + WINDOW, -1)
                stays = np.cumsum(gone)[:-1] == 0
                count = np.diff(words.bounds)
                kept = []
                own = batch["text"].slice(words.first_row, words.rows)
                for text, a, b in zip(own, words.bounds, words.bounds[1:]):
                    parts = (text.as_py() or "").encode().split()
                    kept.append(b" ".join(parts if stays[a:b].all() else compress(parts, stays[a:b])))
                removed = count - np.bincount(words.row_of_word()[stays], minlength=words.rows)
                kept = [hashlib.sha256(k).hexdigest() if digests else k.decode() for k in kept]
                columns = [batch["doc_id"].slice(words.first_row, words.rows), pa.array(count, pa.int64())]
                columns += [pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", name])

    name = "kept_sha256" if digests else "kept"
    untouched = texts.join(ids, "doc_id", "left_anti").withColumn("listed", F.lit(None).cast("array<long>"))
    cut = texts.join(ids, "doc_id", "left_semi").join(lists, "doc_id").select("doc_id", "text", "listed")
    result = map_batches(untouched.unionByName(cut), run, f"doc_id long, n_words long, n_removed long, {name} string")
    return result.withColumn("doc_id", F.col("doc_id").cast(id_type))
