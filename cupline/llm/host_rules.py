"""Quality rules judged per host.

Each document is measured and tested against simple rules. The share of failing
documents of a host is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so a host with three documents is not condemned
by two of them. The host's verdict then decides how its documents are treated:

* ``trusted``: every document that passes the base rules stays;
* ``strict``: documents must also pass the soft rules;
* ``rejected``: no document stays.

All steps are DataFrame functions. Texts are read once; what follows works on a
stored table of counts. Hosts are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupline.llm.storage import land, small_side

MIN_WORDS = 50
MAX_REPEATED = 0.50  # share of words in repeated three-word windows
MAX_SYMBOLS = 0.10  # symbols per word
MAX_DUP_LINES = 0.30  # repeated lines per line
MEAN_WORD = (2.0, 15.0)  # characters per word
STRICT_RATE = 0.30
REJECT_RATE = 0.80
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    """Length of a text without the given characters, in code points."""
    return F.char_length(F.translate(text, characters, ""))


def _repeat_words(words: str) -> Column:
    """Words inside three-word windows that occur twice or more in the array ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    word = lambda i: F.get(F.col(words), i)
    hashes = F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    # Sorting windows with their positions brings equal ones side by side.
    ordered = F.sort_array(
        F.transform(starts, lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("at")))
    )
    return hashes, ordered


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document row: doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACE) > 0)
    rows = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        words.alias("words"),
        _without(text, _SPACE).cast("long").alias("word_chars"),
        (F.char_length(text) - _without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    hashes, ordered = _repeat_words("words")
    enough = F.size("words") >= 4
    rows = rows.select(
        "*",
        F.when(enough, F.size(F.array_distinct(hashes)) < F.size("words") - 2).otherwise(False).alias("repeats"),
    )
    rows = rows.select("*", F.when(F.col("repeats"), ordered).alias("ordered"))
    same = lambda x, i, step: F.coalesce(F.get("ordered", i + step)["h"] == x["h"], F.lit(False))
    repeated = F.filter("ordered", lambda x, i: same(x, i, -1) | same(x, i, 1))
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda sofar, at: F.struct((at + 3).alias("end"), (sofar["n"] + at + 3 - F.greatest(sofar["end"], at)).alias("n")),
        lambda sofar: sofar["n"],
    )
    return rows.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict."""
    failed = F.col("base_failed") | F.col("soft_failed")
    hosts = measured.groupBy("host").agg(F.count("*").alias("docs"), F.count_if(failed).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    # Beta prior by the method of moments; equal rates everywhere make it strong.
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    weight = min(max(mean * (1 - mean) / max(spread or 0.0, 1e-9) - 1, 1.0), 1e6)
    shrunk = (F.col("failures") + mean * weight) / (F.col("docs") + weight)
    verdict = F.when(shrunk > REJECT_RATE, "rejected").when(shrunk > STRICT_RATE, "strict").otherwise("trusted")
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_verdict", verdict)


def judge(docs: DataFrame) -> DataFrame:
    """Counts, rule results and verdict of every document row.

    A null text has no words and fails. Documents with a null ``source`` form one
    host. Repeated rows and doc_ids are judged row by row. Other columns are ignored.
    """
    words = F.greatest("n_words", F.lit(1))
    mean_word = F.col("word_chars") / words
    counts = measure(docs).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
            "soft_failed": (F.col("n_symbols") > MAX_SYMBOLS * words)
            | (F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))
            | ~mean_word.between(*MEAN_WORD),
        }
    )
    counts = land(counts, "document-counts")
    hosts = land(host_verdicts(counts), "host-verdicts").withColumnRenamed("host", "judged")
    rows = counts.join(small_side(hosts), counts["host"].eqNullSafe(hosts["judged"]), "left")
    kept = ~F.col("base_failed") & (
        (F.col("host_verdict") == "trusted") | ((F.col("host_verdict") == "strict") & ~F.col("soft_failed"))
    )
    return rows.select(*counts.columns, "failure_rate", "host_verdict", kept.alias("kept"))
