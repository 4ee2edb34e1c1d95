"""Finds stretches of words that repeat over and over, and reduces them to one period.

A run is a stretch of at least ``LEAST`` words and three periods in which words one
period apart are equal, as long as it can be. Two steps find all runs of a text:

* **Splitting.** Each word of a run occurs three times in it. So a word that occurs
  less often in the stretch around it belongs to no run and splits the stretch. The
  parts are counted again until nothing changes. Little of an ordinary text is left.
* **Lag scan.** In what is left, each window of words looks for its next equal one.
  Where windows are as long as the period or longer, that distance is the period at
  every place of a run, and the places where it stays the same are the run. Windows
  double from scan to scan, so all periods are found in few scans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupline.llm.storage import map_batches
from cupline.llm.words import Words, mix, word_slices

LEAST = 24  # words of the shortest run
REPEATS = 3  # periods of the shortest run
WINDOW = 8  # words of the first scan's windows; a run must hold one of them and a period


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words that can be part of runs, and the number of the stretch of each."""
    row = words.row_of_word()
    at, part = np.arange(len(row)), row.astype(np.int64)
    settled = [np.empty(0, np.int64)]
    while len(at):
        # Two words with one key only delay a split; the scan is exact.
        _, which, count = np.unique(mix(words.hashes[at] ^ mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        often = count[which] >= REPEATS
        left = at[often]
        begins = np.r_[True, (left[1:] != left[:-1] + 1) | (row[left[1:]] != row[left[:-1]])][: len(left)]
        number = np.cumsum(begins) - 1
        fits = np.bincount(number, minlength=1)[number] >= LEAST
        whole = np.bincount(part, weights=~often) == 0  # stretches that lost no word
        done = fits & whole[part[often]]
        settled.append(left[done])
        at, part = left[fits & ~done], number[fits & ~done]
    at = np.sort(np.concatenate(settled))
    begins = np.r_[True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])][: len(at)]
    return at, np.cumsum(begins) - 1


def _next_equal(names: np.ndarray) -> np.ndarray:
    """Distance from each place to the next one with the same name, or 0."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    distance = np.zeros(len(names), np.int64)
    distance[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return distance


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and period."""
    at, part = _stretches(words)
    found = [np.empty((3, 0), np.int64)]
    if len(at):
        # One line of word numbers, with a number of its own between any two stretches.
        place = np.arange(len(at)) + part
        _, number = np.unique(words.hashes[at], return_inverse=True)
        names = len(at) + np.arange(place[-1] + 1)
        names[place] = number
        word_at = np.zeros(len(names), np.int64)
        word_at[place] = at
        longest, width = int(np.bincount(part).max()), 1
        while width < WINDOW or REPEATS * (width // 2 + 1) <= longest:
            if width >= WINDOW:
                period = _next_equal(names)
                period[(period > width) | (period <= (width // 2 if width > WINDOW else 0))] = 0
                edge = np.flatnonzero(np.r_[True, period[1:] != period[:-1], True])
                begin, end = edge[:-1], edge[1:]
                begin, end = begin[period[begin] > 0], end[period[begin] > 0]
                length = end - 1 + period[begin] + width - begin
                fits = length >= np.maximum(LEAST, REPEATS * period[begin])
                found.append(np.array([word_at[begin], length, period[begin]])[:, fits])
            if len(names) <= width:
                break
            # Names of windows twice as long, from the names of their halves.
            pairs = names[:-width] * (names.max() + 1) + names[width:]
            _, names = np.unique(pairs, return_inverse=True)
            width *= 2
    begin, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, begin))
    return begin[order], length[order], period[order]


def collapse_runs(docs: DataFrame, digests: bool = False) -> DataFrame:
    """Every document row with its runs, and its text with each run cut to its first period.

    Words are separated by white space and unchanged. Returns doc_id, n_runs; start,
    length, period and exponent_milli (1000 * length / period, rounded down) of the run
    with the most periods, of several the first one; runs, all runs as (start, length,
    period); and collapsed, the words that are left joined by one space. With
    ``digests`` runs_sha256 and collapsed_sha256 take the place of the last two. A text
    without runs has nulls for the run. A null text has no words. Other columns are
    ignored and repeated rows are rows of their own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                begin, length, period = find_runs(words)
                covered = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(covered, begin + period, 1)
                np.add.at(covered, begin + length, -1)
                stays = np.cumsum(covered)[:-1] == 0
                cuts = np.searchsorted(begin, words.bounds)
                texts = batch["text"].slice(words.first_row, words.rows)
                rows = []
                for i, text in enumerate(texts):
                    a, b = words.bounds[i : i + 2]
                    parts = (text.as_py() or "").encode().split()
                    kept = b" ".join(parts if stays[a:b].all() else compress(parts, stays[a:b]))
                    own = slice(cuts[i], cuts[i + 1])
                    runs = list(zip((begin[own] - a).tolist(), length[own].tolist(), period[own].tolist()))
                    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
                    exponent = 1000 * best[1] // best[2] if runs else None
                    if digests:
                        lines = "".join("%d,%d,%d\n" % r for r in runs).encode()
                        ends = hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()
                    else:
                        ends = [dict(zip(("start", "length", "period"), r)) for r in runs], kept.decode()
                    rows.append((len(runs), *best, exponent, *ends))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), shape)]
                ids = batch["doc_id"].slice(words.first_row, words.rows)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *[f.name for f in shape]])

    whole = ["n_runs", "start", "length", "period", "exponent_milli"]
    if digests:
        ends = {"runs_sha256": "string", "collapsed_sha256": "string"}
    else:
        ends = {"runs": "array<struct<start:long,length:long,period:long>>", "collapsed": "string"}
    triple = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
    types = [pa.string() if t == "string" else pa.list_(triple) for t in ends.values()]
    shape = [pa.field(n, pa.int64()) for n in whole] + [pa.field(n, t) for n, t in zip(ends, types)]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{n} long" for n in whole)
    return map_batches(docs.select("doc_id", "text"), run, schema + "".join(f", {n} {t}" for n, t in ends.items()))
