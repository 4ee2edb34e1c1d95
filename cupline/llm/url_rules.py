"""Allow and block rules for urls: a sort-merge range join over reversed hosts.

``www.example.com`` becomes the key ``com.example.www.``. All hosts below
``example.com`` then lie in one interval of keys, so a rule is an interval and
rules are nested or apart, never crossing. Pages and rules are sorted together,
and one sweep keeps a stack of the rules whose interval holds the current key.

The keys are dealt into ranges of about equal size. Ties are broken by a hash of
the page, so a host with a third of all pages is spread over many ranges. A rule
is copied to each range that its interval meets: wide rules are few, because
each range meets at most one interval for each label of its hosts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cupline.llm.storage import map_batches

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CUT_SAMPLE = 100_000  # keys looked at to place the borders of the ranges
_LAST = "\U0010ffff"


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _cuts(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Borders between ranges of about equal numbers of rows; they only balance the work."""
    sample = keyed.orderBy(F.xxhash64("salt")).limit(_CUT_SAMPLE).select("key", "salt").collect()
    ordered = sorted((r["key"], r["salt"]) for r in sample)
    return sorted({ordered[len(ordered) * i // ranges] for i in range(1, ranges)}) if ordered else []


def _dealt(rows: DataFrame, cuts: list[tuple[str, int]]) -> DataFrame:
    """Adds ``range``: one row for a page, one for each range that a rule's interval meets."""
    names = rows.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, to = [], []
            for i, (key, salt, rule) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "salt", "rule")))):
                first = bisect_right(cuts, (key, salt)) if rule is None else bisect_left(cuts, (key,))
                last = first if rule is None else bisect_right(cuts, (key + _LAST,))
                to += range(first, last + 1)
                at += [i] * (last + 1 - first)
            out = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(to, pa.int32())], [*names, "range"])

    return map_batches(rows, run, StructType([*rows.schema.fields, StructField("range", IntegerType())]))


class _Stack:
    """The rules whose interval holds the current key, outermost first."""

    def __init__(self) -> None:
        self.frames: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        while self.frames and not key.startswith(self.frames[-1][0]):
            self.frames.pop()

    def push(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.frames or self.frames[-1][0] != key:
            self.frames.append((key, {}, []))
        _, paths, lengths = self.frames[-1]
        known = paths.get(path)
        paths[path] = min(known or (rule, verdict), (rule, verdict), key=lambda r: r[1] != "block")
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        fits = []
        for _, paths, lengths in self.frames:
            fits += next(([paths[path[:n]]] for n in lengths if path[:n] in paths), [])
        return max(reversed(fits), key=lambda r: len(r[0]), default=None)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each page's url, or ``default``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains
    if the url's path starts with the rule's path. Of rules of equal length the one
    with the longer host counts. Of two verdicts for the same
    host and path, ``block`` counts. A url that is null or has no ``://`` has an
    empty host and path and fits no rule. Returns page_id, host, path, rule (host
    and path of the rule, or null) and verdict for every row of ``pages``;
    repeated rows stay, other columns are ignored.
    """
    id_type = dict(pages.dtypes)["page_id"]
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    nothing = F.lit(None).cast("string")
    urls = urls.select(
        "*", _key("host").alias("key"), F.xxhash64("page_id", "path").alias("salt"), nothing.alias("rule"), nothing.alias("verdict")
    )
    rows = rules.where("host is not null and path is not null and verdict is not null").select(
        F.lit(None).cast(id_type).alias("page_id"), "host", "path", _key("host").alias("key"),
        F.lit(0).cast("long").alias("salt"), F.concat("host", "path").alias("rule"), "verdict",
    )
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _dealt(urls.unionByName(rows), _cuts(urls, ranges)).repartition(ranges, "range")
    # Of equal keys the rules come first.
    ordered = dealt.sortWithinPartitions("range", "key", F.col("rule").isNull())

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, current = _Stack(), None
        for batch in batches:
            keep, found = [], []
            columns = [batch[c].to_pylist() for c in ("range", "key", "path", "rule", "verdict")]
            for i, (part, key, path, rule, verdict) in enumerate(zip(*columns)):
                if part != current:
                    stack, current = _Stack(), part
                stack.move_to(key)
                if rule is None:
                    keep.append(i)
                    found.append(stack.longest(path) or (None, default))
                else:
                    stack.push(key, path, rule, verdict)
            out = batch.take(pa.array(keep, pa.int64()))
            rule, verdict = (pa.array([f[k] for f in found], pa.string()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [out["page_id"], out["host"], out["path"], rule, verdict], ["page_id", "host", "path", "rule", "verdict"]
            )

    return map_batches(ordered, sweep, f"page_id {id_type}, host string, path string, rule string, verdict string")
