"""Mines the phrases of two to four words that belong together, for each language.

Phrases are counted in suffix trees cut off at four words. No single tree would fit,
so it is built in parts that fit a budget of memory:

1. Words and pairs of neighbouring words are counted. Only pairs that are frequent
   enough can begin or continue a phrase.
2. Pairs are dealt into groups by how many suffixes begin with them, each within the
   budget. A pair with more than that is split further by the third word.
3. Every place of a text sends the up to four words that begin there to the group of
   its pair, if that pair is frequent. Equal ones of a slice of text are sent once.
4. Each group sorts its suffixes into a subtree and reads the count of every phrase
   from the totals of the leaves below it.

Frequent pairs are known to all tasks as bits of a table of fixed size. Pairs that
share a bit cost some room and change no count. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupline.llm.storage import land, map_batches, ship_library, small_side
from cupline.llm.words import Words, mix, window_hashes, word_slices

LEAST = 30  # occurrences of a candidate
LONGEST = 4  # words of a phrase
COVERED = 80  # percent of a phrase's occurrences inside a longer one from which it is left out
TOP = 2000  # phrases reported for each language
BUDGET = 1 << 20  # suffixes of a group, about 40 bytes each
NO_LANGUAGE = "und"
BREAKS = b".,;:!?"
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*BREAKS, 10, 11, 12, 13]] = True  # no phrase goes across these
FILTER_BITS = 25
BIN_BITS = 14
_SUFFIX = ["a", "b", "c", "d"]


def _keys(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Slices of text: their words, a key for each word and language, and the pair at each word.

    The pair is 0 where the next word is not in the same piece of text.
    """
    for words in word_slices(batch["text"], lower=True, breaks=BREAKS):
        if not len(words.hashes):
            continue
        row = words.row_of_word()
        language = batch["language"].slice(words.first_row, words.rows).to_numpy().view(np.uint64)
        keys = mix(words.hashes ^ mix(language)[row])
        piece = np.cumsum(_ENDS[words.data])[words.begin]
        pairs = np.zeros(len(keys), np.uint64)
        together = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
        pairs[:-1] = np.where(together, window_hashes(keys, 2), np.uint64(0))
        yield words, keys, pairs


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")


def _word_counts(texts: DataFrame) -> DataFrame:
    """word (its key), lang, spelling and n of every word of a language, stored."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, keys, _ in _keys(batch):
                known, first, count = np.unique(keys, return_index=True, return_counts=True)
                data = words.data.copy()
                data[(data >= 65) & (data <= 90)] += 32
                data = data.tobytes()
                spelled = [data[a:b] for a, b in zip(words.begin[first], words.end[first])]
                rows = pa.array(words.row_of_word()[first] + words.first_row)
                columns = [pa.array(known.view(np.int64)), batch["lang"].take(rows), pa.array(spelled, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(count)], ["word", "lang", "spelling", "n"])

    counts = map_batches(texts, run, "word long, lang string, spelling string, n long")
    return land(counts.groupBy("word").agg(F.min("lang").alias("lang"), F.min("spelling").alias("spelling"), F.sum("n").alias("n")), "word-counts")


def _frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """pair and n of every pair of neighbouring words with ``least`` occurrences or more, stored."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, pairs in _keys(batch):
                pairs, count = np.unique(pairs[pairs > 0], return_counts=True)
                block = (mix(pairs) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                bounds = pa.array(np.searchsorted(block[order], np.arange(parts + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (pairs[order].view(np.int64), count[order].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *lists], ["block", "pair", "n"])

    # Packed by block, a pair takes half the room of a row; each block lies in one partition.
    packed = map_batches(texts, run, "block int, pair array<long>, n array<int>").where(F.size("pair") > 0)
    rows = packed.repartition(parts, "block").select("block", F.inline(F.arrays_zip("pair", "n")))
    counts = rows.groupBy("block", "pair").agg(F.sum("n").alias("n"))
    return land(counts.where(F.col("n") >= least).select("pair", "n"), "frequent-pairs")


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each value of the pairs' last FILTER_BITS bits."""
    at = F.col("pair").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(pair & 63 as int))")
    rows = pairs.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _groups(pairs: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the pairs' first BIN_BITS bits, its first group and its number of groups."""
    found = pairs.groupBy(F.shiftrightunsigned("pair", 64 - BIN_BITS).alias("bin")).agg(F.sum("n").alias("n")).toArrow()
    load = np.zeros(1 << BIN_BITS, np.int64)
    load[found["bin"].to_numpy()] = found["n"].to_numpy()
    first, parts = np.zeros_like(load), np.maximum(-(-load // budget), 1)
    group, room = 0, budget
    for i, size in enumerate(load):
        if size > room:
            group, room = group + 1, budget
        first[i] = group
        if parts[i] > 1:
            group, room = group + int(parts[i]), budget
        else:
            room -= size
    return first, parts


def _subtree(suffixes: pa.Table) -> pa.Table:
    """The phrases that the suffixes of a group begin with, with their counts.

    Counts of pairs may be parts of a total, as a pair can be split over groups.
    """
    columns = [suffixes[c].to_numpy() for c in _SUFFIX]
    order = np.lexsort(columns[::-1])
    columns, leaf = [c[order] for c in columns], suffixes["n"].to_numpy()[order]
    fresh = np.zeros(len(leaf), dtype=bool)
    fresh[:1] = True
    phrases, counts = [], []
    for depth, column in enumerate(columns, 1):
        fresh[1:] |= column[1:] != column[:-1]
        if depth == 1:
            continue
        begin = np.flatnonzero(fresh)
        total = np.add.reduceat(leaf, begin)
        begin, total = begin[column[begin] != 0], total[column[begin] != 0]
        words = np.stack([c[begin] for c in columns[:depth]], axis=1)
        phrases.append(pa.ListArray.from_arrays(np.arange(0, words.size + 1, depth, dtype=np.int32), pa.array(words.ravel())))
        counts.append(total)
    return pa.table({"words": pa.chunked_array(phrases), "n": pa.array(np.concatenate(counts))})


def phrase_counts(texts: DataFrame, least: int = LEAST, budget: int = BUDGET) -> DataFrame:
    """words (keys) and n of all phrases of two to four words that occur ``least`` times or more, stored."""
    pairs = _frequent_pairs(texts, least)
    shared = texts.sparkSession.sparkContext.broadcast((_pair_filter(pairs), *_groups(pairs, budget)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, first, parts = shared.value
        for batch in batches:
            for _, keys, pairs in _keys(batch):
                at = pairs & np.uint64((1 << FILTER_BITS) - 1)
                often = (pairs > 0) & (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0)
                suffix = np.zeros((LONGEST, len(keys)), np.uint64)
                suffix[0], goes_on = keys, np.ones(len(keys), dtype=bool)
                for i in range(1, LONGEST):
                    goes_on[: len(keys) - i + 1] &= often[i - 1 :]
                    goes_on[max(len(keys) - i, 0) :] = False
                    suffix[i, : len(keys) - i] = np.where(goes_on[: len(keys) - i], keys[i:], 0)
                suffix, pair = suffix[:, often], pairs[often]
                name = np.zeros(len(pair), np.uint64)
                for word in suffix:
                    name = mix(name) ^ mix(word)
                _, one, count = np.unique(mix(name), return_index=True, return_counts=True)
                suffix, which = suffix[:, one], (pair[one] >> np.uint64(64 - BIN_BITS)).astype(np.int64)
                group = first[which] + (mix(suffix[2]) % parts[which].astype(np.uint64)).astype(np.int64)
                columns = [pa.array(group), *[pa.array(x.view(np.int64)) for x in np.ascontiguousarray(suffix)], pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["group", *_SUFFIX, "n"])

    suffixes = map_batches(texts, run, "group long, a long, b long, c long, d long, n long")
    ship_library(texts.sparkSession)
    found = suffixes.groupBy("group").applyInArrow(_subtree, "words array<long>, n long")
    return land(found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")


def _part_of_longer(phrases: DataFrame) -> DataFrame:
    """Each phrase inside longer ones, with the count of the most frequent of these."""
    inside = "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    parts = phrases.where(F.size("words") > 2).select(F.explode(F.expr(inside)).alias("words"), "n")
    return parts.groupBy("words").agg(F.max("n").alias("longer"))


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with the score of their weakest cut: words, a, l, r, score."""
    counts = land(phrases.union(words.select(F.array("word"), "n")), "part-counts")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("slice(words, 1, k)"), "tail": F.expr("slice(words, k + 1, size(words))")})
    cuts = cuts.join(small_side(counts.toDF("head", "l")), "head").join(small_side(counts.toDF("tail", "r")), "tail")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "a").agg(weakest).select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of each language.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line breaks, and
    into words at spaces and tabs. A phrase lies within one piece. Cut in two, its score
    is 2,000,000 times its count over the sum of its parts' counts, rounded down; the
    lowest cut counts. Phrases that mostly occur inside a longer one are left out.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (words of
    the language) and score. A null language is ``und``, a null text is empty. Repeated
    rows count each time. Other columns are ignored.
    """
    texts = _texts(docs)
    every = _word_counts(texts)
    phrases = phrase_counts(texts, least, budget)
    words = every.where(F.col("n") >= least)
    longer = _part_of_longer(phrases)
    found = _scored(phrases, words).join(longer, "words", "left")
    found = found.where("longer is null or 100 * longer < %d * a" % COVERED).withColumn("word", F.col("words")[0])
    found = found.join(small_side(words.select("word", "lang")), "word")
    # Ties at the border stay until the phrases can be compared as text.
    nearly = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = land(found.withColumn("nearly", F.rank().over(nearly)).where(F.col("nearly") <= top).drop("nearly", "word", "longer"), "best-phrases")
    spelled = found.select("words", F.posexplode("words").alias("at", "word")).join(words.select("word", "spelling"), "word")
    spelled = spelled.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "spelling"))).alias("spelled"))
    found = found.join(spelled.select("words", F.array_join("spelled.spelling", " ").alias("phrase")), "words")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    sizes = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(small_side(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
