"""Near-duplicate documents: an exact Jaccard join on five-word shingles.

Documents and shingles form a sparse matrix of ones. Its product with its own
transpose holds the overlap of every pair of documents. The join computes this
product in blocks of shingles and leaves out what cannot matter:

* Documents with equal sets are one class and one row of the matrix.
* Shingles are ordered from rare to frequent. Two sets that overlap by three
  quarters must meet within the first quarter of each, so only that part enters.
* Shingles that one class alone has are dropped before the product.
* Pairs are discarded once sizes and positions show that they cannot reach the
  threshold. The rest are compared exactly.

Only links between groups matter for the result. So each class is first compared
with a few likely ones: those next to it in size among the classes that share a
shingle, and the one that looks most like the text the others were copied from.
The product then skips pairs that are already in one group. A large group of near
copies costs a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupline.llm.components import components
from cupline.llm.samples import summed
from cupline.llm.storage import land, landed_for_now, map_batches, small_side
from cupline.llm.words import Words, mix, window_hashes, word_slices

SHINGLE = 5
RANK_BITS = 21
RANK_BUCKETS = 1 << RANK_BITS
MAP_BITS = 2048
LIKELY = 2  # partners of each kind that a class is compared with before the product
FREQUENT = 16  # times the mean bucket from which a shingle is split over tasks
_ENTRY = ["shingle", "class", "size", "at"]
_HASH = "__text_hash"  # helper column, dropped again


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct shingles, sorted; a shorter text is one shingle."""
    starts, hashes = words.windows(SHINGLE)
    row = words.row_of_word()[starts]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = [window_hashes(words.hashes[a : a + n], n)[0] + np.uint64(n) for a, n in zip(words.bounds[short], count[short])]
    row, hashes = np.r_[row, short], np.r_[hashes, np.array(whole, np.uint64)]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][: len(row)]
    return row[fresh], hashes[fresh]


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RANK_BITS)).astype(np.int64)


def shingle_ranks(docs: DataFrame, sets=shingle_sets, lower: bool = True) -> np.ndarray:
    """How many documents have a shingle, summed by hash bucket over all documents.

    It only sets the order of shingles: the result is exact whatever it holds, so
    short floats will do.
    ``sets`` gives row and hash of each text's distinct shingles.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RANK_BUCKETS, np.int32)
        for batch in batches:
            for words in word_slices(batch["text"], lower=lower):
                np.add.at(total, bucket_of(sets(words)[1]), 1)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])

    total = summed(map_batches(docs.select("text"), run, "part binary"), "f4")
    return np.zeros(RANK_BUCKETS, np.float32) if total is None else total


def frequent_from(ranks: np.ndarray) -> float:
    """The bucket total from which shingles are split over tasks."""
    return max(1000.0, FREQUENT * float(ranks.mean()))


def hash_lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    bounds = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _maps(row: np.ndarray, hashes: np.ndarray, rows: int) -> pa.Array:
    bits, place = np.zeros(rows * MAP_BITS // 64, np.uint64), hashes % np.uint64(MAP_BITS)
    np.bitwise_or.at(bits, row * (MAP_BITS // 64) + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, MAP_BITS // 64, dtype=np.int32), pa.array(bits.view(np.int64)))


def _signatures(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """doc_id, text_hash, size of the set, class of equal sets, map, and the rarest quarter of the set.

    A map has a bit for each of MAP_BITS groups of shingles, set if the text has one
    of them. The first ``n_rare`` shingles of the quarter are not frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    limit = frequent_from(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], lower=True):
                row, hashes = shingle_sets(words)
                size = np.bincount(row, minlength=words.rows)
                sums = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
                ends = np.cumsum(size)
                equal = mix(sums[ends] - sums[ends - size] + size.astype(np.uint64))
                order = np.lexsort((hashes, shared.value[bucket_of(hashes)], row))
                place = np.arange(len(row)) - (ends - size)[row]
                first = place < size[row] // 4 + 1
                rare = first & (shared.value[bucket_of(hashes[order])] < limit)
                part = batch.slice(words.first_row, words.rows)
                columns = [
                    part["doc_id"], part["text_hash"], pa.array(size, pa.int64()), pa.array(equal.view(np.int64)),
                    _maps(row, hashes, words.rows),
                    pa.array(np.bincount(row[rare], minlength=words.rows), pa.int64()),
                    hash_lists(hashes[order][first], row[first], words.rows),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "size", "class", "map", "n_rare", "prefix"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, size long, class long"
    schema += ", map array<long>, n_rare long, prefix array<long>"
    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), run, schema)


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted classes with one text of each."""
    one = wanted.select("class", "one.*").toDF("class", "id", "hash")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(small_side(one), texts["doc_id"].eqNullSafe(one["id"]) & (texts["text_hash"] == one["hash"]))
    return texts.select("class", "text").dropDuplicates(["class"])  # a row may be repeated


def _overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of shingles that the texts of each pair share."""
    for batch in batches:
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for words in word_slices(pa.concat_arrays([batch["text_a"], batch["text_b"]]), lower=True):
            row, hashes = shingle_sets(words)
            found.append(((row + words.first_row) % batch.num_rows, hashes))
        pair, hashes = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((hashes, pair))
        pair, hashes = pair[order], hashes[order]
        twice = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
        overlap = np.bincount(pair[1:][twice], minlength=batch.num_rows)
        columns = [batch[c] for c in ("a", "b", "size_a", "size_b")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(overlap)], ["a", "b", "size_a", "size_b", "overlap"])


def _alike(overlap: Column, a: str, b: str) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with this overlap have a similarity of 0.75 or more."""
    return 175 * overlap >= 75 * (F.col(a) + F.col(b))


def _possible(pairs: DataFrame) -> DataFrame:
    """Adds up the overlap within the prefixes and drops pairs that cannot reach the threshold."""
    rest = F.least(F.col("size_a") - F.max("at_a") - 1, F.col("size_b") - F.max("at_b") - 1)
    found = pairs.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("met"), rest.alias("rest"))
    return found.where(_alike(F.col("met") + F.col("rest"), "size_a", "size_b"))


def _neighbours(matrix: DataFrame) -> DataFrame:
    """Each row of the matrix with the one before it that has the same shingle, in the order of size.

    Rows are sorted as a whole, so a shingle of very many classes spreads over tasks.
    """
    order = ["shingle", "size", "class"]
    parts = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.empty(0, np.int64)] * len(_ENTRY)
        for batch in batches:
            shingle, *rest = rows = [np.r_[before, batch[c].to_numpy()] for before, c in zip(last, _ENTRY)]
            same = shingle[1:] == shingle[:-1]
            columns = [pa.array(x.astype(np.int64)[part][same]) for x in rest for part in (slice(-1), slice(1, None))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "size_a", "size_b", "at_a", "at_b"])
            last = [x[-1:] for x in rows]

    rows = matrix.select(_ENTRY).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return map_batches(rows, run, "a long, b long, size_a long, size_b long, at_a long, at_b long")


def _originals(matrix: DataFrame) -> DataFrame:
    """Each row of the matrix with that row of its shingle whose class shares most of its own shingles.

    A copy has shingles of its own wherever it was changed; the text it was made from has none.
    """
    first = F.max_by(F.struct("class", "size", "at"), F.struct(F.col("shared") / F.col("size"), "class"))
    pairs = matrix.join(matrix.groupBy("shingle").agg(first.alias("first")), "shingle").where("class <> first.class")
    pairs = pairs.select("first.class", "class", "first.size", "size", "first.at", "at")
    return pairs.toDF("a", "b", "size_a", "size_b", "at_a", "at_b")


def _likely(pairs: DataFrame) -> DataFrame:
    best = Window.partitionBy("b").orderBy(F.desc("met"), "a")
    return _possible(pairs).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= LIKELY)


def _linked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, stored.

    Every group of shingles that only one side has takes one from the largest
    possible overlap. That settles most pairs by their maps, so few texts are
    needed for full sets. Texts travel instead of sets, as they compress well. Pairs
    are narrow: up to a checked number they go to the texts of ``b``, which then move
    only once.
    """
    both = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    alone = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, bits: n + bits
    )
    most = F.least(F.col("size_a") - alone("map_a", "map_b"), F.col("size_b") - alone("map_b", "map_a"))
    with landed_for_now(pairs.select("a", "b", "size_a", "size_b"), "possible-pairs") as pairs:
        maps = signed.select("class", "map").join(small_side(both(pairs)), "class").dropDuplicates(["class"])
        with landed_for_now(maps, "maps") as maps:
            map_a, map_b = (maps.toDF(c, f"map_{c}") for c in "ab")
            close = map_b.join(small_side(pairs), "b").join(map_a, "a").where(_alike(most, "size_a", "size_b"))
            close = land(close.drop("map_a", "map_b"), "close-pairs")
    text_a, text_b = (_texts(docs, classes.join(both(close), "class")).toDF(c, f"text_{c}") for c in "ab")
    sizes = [F.col(c).cast("long").alias(c) for c in ("size_a", "size_b")]
    texts = text_b.join(small_side(close), "b").join(text_a, "a").select("a", "b", *sizes, "text_a", "text_b")
    found = map_batches(texts, _overlaps, "a long, b long, size_a long, size_b long, overlap long")
    return land(found.where(_alike(F.col("overlap"), "size_a", "size_b")).select("a", "b"), "links")


def _blocks(signed: DataFrame, blocks: int) -> DataFrame:
    """The rare part of each prefix, dealt into blocks of shingles, one row for each batch and block.

    Entries travel as packed arrays, which takes half the room of a row each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["prefix"].flatten().to_numpy().view(np.uint64)
            sizes = np.diff(batch["prefix"].offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rare = np.flatnonzero(at < batch["n_rare"].to_numpy()[row])
            block = (mix(shingles[rare]) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            rare, bounds = rare[order], np.searchsorted(block[order], np.arange(blocks + 1)).astype(np.int32)
            values = [
                shingles[rare].view(np.int64), batch["class"].to_numpy()[row[rare]],
                batch["size"].to_numpy()[row[rare]].astype(np.int32), at[rare].astype(np.int32),
            ]
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v)) for v in values]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks, dtype=np.int32)), *lists], ["block", *_ENTRY])

    schema = "block int, shingle array<long>, class array<long>, size array<int>, at array<int>"
    return map_batches(signed.select("class", "size", "n_rare", "prefix"), run, schema)


def rare_rows(signed: DataFrame) -> DataFrame:
    """The rare part of each prefix as rows, with the lowest and highest class of each shingle."""
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rare = _blocks(signed, 2 * parts).repartition(parts, "block").select("block", F.inline(F.arrays_zip(*_ENTRY)))
    group = Window.partitionBy("block", "shingle")  # a block lies in one partition already
    return rare.select(*_ENTRY, F.min("class").over(group).alias("low"), F.max("class").over(group).alias("high"))


def frequent_rows(signed: DataFrame) -> DataFrame:
    """The frequent part of each prefix as rows."""
    rows = signed.select("class", F.col("size").cast("int"), "n_rare", F.posexplode("prefix").alias("at", "shingle"))
    return rows.where("at >= n_rare").select(_ENTRY)


def shared_shingles(signed: DataFrame) -> DataFrame:
    """Prefix shingles that two classes or more have, and all frequent ones: shingle, class, size, at and shared.

    Rare shingles are shuffled once and looked at side by side. Frequent ones may be
    in a third of all documents, so they are never brought together. ``shared`` is the
    number of a class's rows. Those are gathered by class, which one text bounds.
    """
    rows = rare_rows(signed).where("low <> high").select(_ENTRY).union(frequent_rows(signed))
    entries = F.collect_set(F.struct("shingle", "at")).alias("entries")
    whole = rows.groupBy("class", "size").agg(entries)
    return whole.select("class", "size", F.size("entries").alias("shared"), F.inline("entries")).select(*_ENTRY, "shared")


@contextmanager
def _between_groups(matrix: DataFrame, groups: DataFrame) -> Iterator[DataFrame]:
    """The product of the matrix with itself, without pairs inside one of the groups."""
    rows = matrix.join(small_side(groups), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mains = rows.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")
    )
    rows = rows.join(mains.where("roots > 1").drop("roots"), "shingle").select(*_ENTRY, "root", "main")
    with landed_for_now(rows, "open-shingles") as rows:
        left = rows.where("root <> main").toDF("shingle", "a", "size_a", "at_a", "root_a", "main_a")
        right = rows.toDF("shingle", "b", "size_b", "at_b", "root_b", "main_b")
        # Of two rows outside the largest group one order is enough.
        new = (F.col("root_a") != F.col("root_b")) & ((F.col("root_b") == F.col("main_b")) | (F.col("a") < F.col("b")))
        # The first shingle that two similar sets share leaves enough of both behind it.
        behind = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
        others = left.join(right, "shingle").where(new & _alike(behind, "size_a", "size_b"))
        ordered = F.col("a") < F.col("b")
        pick = lambda x, y: F.when(ordered, F.col(x)).otherwise(F.col(y)).alias(x)
        names = [("a", "b"), ("b", "a"), ("size_a", "size_b"), ("size_b", "size_a"), ("at_a", "at_b"), ("at_b", "at_a")]
        yield _possible(others.select(*(pick(*n) for n in names)))


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, size, root (null without shingles) and smallest doc_id of each row's group."""
    with landed_for_now(_signatures(docs, shingle_ranks(docs)), "shingle-prefixes") as prefixes:
        signed = land(prefixes.drop("prefix", "n_rare"), "shingle-classes")
        matrix = land(shared_shingles(prefixes), "shared-shingles")
    classes = signed.where("size > 0").groupBy("class").agg(
        F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_hash")).alias("one")
    )
    likely = _likely(_neighbours(matrix)).union(_likely(_originals(matrix)))
    links = _linked(likely, docs, signed, classes)
    with _between_groups(matrix, components(links).withColumnRenamed("node", "class")) as pairs:
        links = links.union(_linked(pairs, docs, signed, classes))

    groups = components(links).withColumnRenamed("node", "class")
    named = classes.join(groups, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("smallest").alias("component"))
    named = land(named.join(least, "root").select("class", "root", "component"), "groups")
    return signed.select("doc_id", "text_hash", "size", "class").join(named, "class", "left")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document row with the group of near duplicates it belongs to.

    Words are separated by white space, with A-Z in lower case. Documents link when
    their shingle sets have a similarity of 0.75 or more; groups are everything
    that links connect. Returns doc_id, n_shingles and component_id, the smallest
    doc_id of the group. A null or empty text has no shingles and its own doc_id as
    group. Repeated rows and doc_ids are rows of their own; a null doc_id never
    names a group unless all of the group are null. Other columns are ignored.
    """
    own = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return _grouped(docs).select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Texts without words are in no group and stay. A row that is repeated with the
    same doc_id and text stays once. Columns are unchanged.
    """
    rows = _grouped(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = rows.where("size > 0").groupBy("root").agg(F.min(order).alias("one")).select("one.doc_id", "one.text_hash")
    chosen = chosen.union(rows.where("size = 0").select("doc_id", "text_hash").distinct()).toDF("kept_id", "kept_hash")
    keyed = docs.withColumn(_HASH, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(chosen["kept_id"]) & (keyed[_HASH] == chosen["kept_hash"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", _HASH]).drop(_HASH)
