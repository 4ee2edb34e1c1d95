"""Finds benchmark passages in documents: an exact, prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` words (a shorter item is one
window). A window is treated as the set of its short shingles. A document can
only hold the window if it holds all of them, so it is enough to join on one:
the shingle that is rarest over all documents. What the join finds is cut by
position (the window must begin and end inside the text) and then compared word
by word with the document.

All steps are DataFrame functions. Common shingles never meet each other: they
are only counted, and the join uses the rarest one of each window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupline.llm.storage import land, small_side

WINDOW = 10
SHINGLE = 3
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(map(chr, [*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))


def benchmark_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, with A-Z in lower case."""
    plain = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _shingles(words: str, width: int) -> Column:
    """Hash of the ``width`` words at each position; empty if there are fewer words."""
    last = F.size(words) - width
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(width)]))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with the items that hold them: window, length, width, items, words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), benchmark_words("text").alias("all"))
    items = items.where(F.size("all") > 0).withColumn("length", F.least(F.size("all"), F.lit(WINDOW)))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1))
    windows = items.select("item", "length", "all", starts.alias("start"))
    windows = windows.select("item", "length", F.slice("all", F.col("start"), F.col("length")).alias("words"))
    return (
        windows.groupBy("words", "length")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("window", F.array_join("words", " "))
        .withColumn("width", F.least("length", F.lit(SHINGLE)))
    )


def _judged(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``contamination`` and the hash of the text."""
    windows = land(benchmark_windows(benchmark), "benchmark-windows")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    elements, hits = [], []
    for (width,) in windows.select("width").distinct().collect():  # at most SHINGLE values
        own = windows.where(F.col("width") == width)
        own = own.select("window", "length", F.posexplode(_shingles("words", width)).alias("offset", "shingle"))
        elements.append(own)
        worded = texts.select("doc_id", "text_hash", benchmark_words("text").alias("words"))
        found = worded.select(
            "doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode(_shingles("words", width)).alias("at", "shingle")
        )
        hits.append(found.join(small_side(own.select("shingle").distinct()), "shingle"))
    if not elements:
        marks = texts.select("doc_id", "text_hash", F.array().cast("array<struct<start:int,length:int,window:string,items:array<string>>>").alias("marks")).limit(0)
    else:
        marks = _candidates(windows, reduce(DataFrame.union, elements), land(reduce(DataFrame.union, hits), "benchmark-hits"))
    return _verified(texts, marks)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row: its words inside benchmark windows and the items they come from.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items, items (sorted item ids as text) and contaminated. A null or empty
    text has no words and is clean; an item without words is ignored; a null
    item_id marks words but is not listed. Repeated rows and repeated or null
    doc_ids are judged row by row. Other columns are ignored.
    """
    return _judged(docs, benchmark).drop("text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; columns are unchanged."""
    found = _judged(docs, benchmark).where("contaminated").select("doc_id", "text_hash").distinct()
    found = small_side(land(found.toDF("bad_id", "bad_hash"), "contaminated"))
    same = docs["doc_id"].eqNullSafe(found["bad_id"]) & (F.xxhash64(docs["text"]) == found["bad_hash"])
    return docs.join(found, same, "left_anti")


def _candidates(windows: DataFrame, elements: DataFrame, hits: DataFrame) -> DataFrame:
    """Windows that a document may hold, per document, found by each window's rarest shingle."""
    seen = hits.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = (
        elements.join(seen, "shingle", "left")
        .groupBy("window")
        .agg(
            F.min(F.coalesce("seen", F.lit(0))).alias("least"),
            F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("seen", F.lit(0)), "offset")).alias("first"),
        )
        .where("least > 0")  # a shingle that no document has rules its window out
    )
    prefix = rarest.join(windows, "window").select("first.*", "window", "length", "items")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    return (
        hits.join(small_side(land(prefix, "benchmark-prefixes")), "shingle")
        .where(fits)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct(start.alias("start"), "length", "window", "items")).alias("marks"))
    )


def _verified(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Compares each candidate window with the document's words and sums up what is left."""
    keyed = marks.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "marks")
    same = texts["doc_id"].eqNullSafe(keyed["id"]) & (texts["text_hash"] == keyed["hash"])
    rows = texts.join(keyed, same, "left").select("doc_id", "text_hash", "marks", benchmark_words("text").alias("words"))
    real = F.filter(
        "marks", lambda m: F.array_join(F.slice("words", m["start"] + 1, m["length"]), " ") == m["window"]
    )
    rows = rows.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.array_sort(F.coalesce(real, F.array())).alias("found"))
    covered = F.aggregate(
        "found",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda sofar, m: F.struct(
            F.greatest(sofar["end"], m["start"] + m["length"]).alias("end"),
            (sofar["n"] + F.greatest(F.lit(0), m["start"] + m["length"] - F.greatest(sofar["end"], m["start"]))).alias("n"),
        ),
        lambda sofar: sofar["n"],
    )
    items = F.sort_array(F.array_distinct(F.flatten(F.transform("found", lambda m: m["items"]))))
    return rows.select(
        "doc_id", "text_hash", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"), items.alias("items")
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
        (F.col("n_hit") > 0).alias("contaminated"), "text_hash",
    )
