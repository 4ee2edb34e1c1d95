"""Deals documents into shards of nearly equal size, equal texts together.

Equal texts are one group that is never split. Groups stand in the order of a hash
of their text and each shard takes a stretch of them. The plan looks for the smallest
capacity with which filling shard after shard takes no more shards than asked for.

The groups never leave the executors. The search knows the sizes of ranges of
hashes, at first a thousand. It runs twice for each candidate capacity: once as if a
range could be cut anywhere, once as if it could not be cut. While both answers
differ, the ranges that a cut may fall into are looked at in more detail, down to
single groups. So the plan is exact, and only some thousand sums reach the driver
for any number of documents.

A group that is larger than an even share gets a shard of its own. The other shards
then stay even.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupline.llm.storage import land

SHARDS = 8
DETAIL_BITS = 10  # a range that is looked at again is split into 2**DETAIL_BITS
_HASH_BITS = 64


@dataclass(frozen=True)
class Range:
    """Neighbouring groups: those whose hash begins at ``low`` and differs in the last ``bits`` bits only."""

    low: int
    bits: int
    size: int
    groups: int


@dataclass(frozen=True)
class Plan:
    """``alone``: hashes of the groups with a shard of their own, the first shards.
    ``starts``: the first hash of each later shard but the first of them."""

    alone: tuple[int, ...]
    starts: tuple[int, ...]

    def shard(self, text: Column) -> Column:
        """The shard of a text."""
        return self._shard_of(group_hash(text))

    def _shard_of(self, place: Column) -> Column:
        shard = F.lit(len(self.alone))
        for start in self.starts:
            shard = shard + (place >= F.lit(start)).cast("int")
        for i, own in enumerate(self.alone):
            shard = F.when(place == F.lit(own), F.lit(i)).otherwise(shard)
        return shard


def group_hash(text: Column) -> Column:
    """Equal texts have equal hashes; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _fill(ranges: list[Range], capacity: int, anywhere: bool) -> list[int]:
    """Index of the range in which each new shard begins, filling one shard after the other.

    With ``anywhere`` a range of several groups can be cut at any byte.
    """
    cuts, used = [], 0
    for i, r in enumerate(ranges):
        used += r.size
        if used <= capacity:
            continue
        if anywhere and r.groups > 1:
            full, rest = divmod(used, capacity)
            more = full if rest else full - 1
            cuts += [i] * more
            used -= more * capacity
        else:
            cuts.append(i)
            used = r.size
    return cuts


def _smallest_capacity(ranges: list[Range], shards: int, least: int, anywhere: bool) -> int:
    low = max([least] + [r.size for r in ranges if not anywhere or r.groups == 1])
    high = max(low, sum(r.size for r in ranges))
    while low < high:
        middle = (low + high) // 2
        if len(_fill(ranges, middle, anywhere)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _details(groups: DataFrame, ranges: list[Range]) -> list[Range]:
    """The given ranges, each as up to 2**DETAIL_BITS smaller ones."""
    place, low = F.col("place"), None
    for r in ranges:
        bits = max(r.bits - DETAIL_BITS, 0)
        inside = place.between(r.low, r.low + (1 << r.bits) - 1)
        begin = place.bitwiseAND(F.lit(-(1 << bits)))
        low = F.when(inside, begin) if low is None else low.when(inside, begin)
    rows = groups.select(low.alias("low"), "size").where("low is not null")
    sums = rows.groupBy("low").agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    starts = [r.low for r in ranges]
    return [
        Range(s["low"], max(ranges[bisect_right(starts, s["low"]) - 1].bits - DETAIL_BITS, 0), s["size"], s["groups"])
        for s in sums
    ]


def _plan_groups(groups: DataFrame, shards: int) -> Plan:
    """The plan for groups given as ``place`` (their hash, unique) and ``size``."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone, free, largest = [], shards, 0
    for place, size in groups.orderBy(F.desc("size"), "place").limit(shards).collect():
        if size * free <= total:
            largest = size
            break
        alone.append(place)
        total, free = total - size, free - 1
    rest = groups.where(~F.col("place").isin(alone)) if alone else groups
    ranges = _details(rest, [Range(-(1 << _HASH_BITS - 1), _HASH_BITS, total, 2)]) if total else []
    while True:
        ranges.sort(key=lambda r: r.low)
        least = max(largest, -(-total // max(free, 1)))
        low, high = (_smallest_capacity(ranges, free, least, anywhere) for anywhere in (True, False))
        if low == high:
            return Plan(tuple(alone), tuple(ranges[i].low for i in _fill(ranges, high, False)))
        first, last = (_fill(ranges, capacity, True) for capacity in (low, high))
        last += [len(ranges) - 1] * (len(first) - len(last))
        near = {i for a, b in zip(first, last) for i in range(a, b + 1) if ranges[i].groups > 1}
        ranges = [r for i, r in enumerate(ranges) if i not in near] + _details(rest, [ranges[i] for i in sorted(near)])


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        group_hash(F.col("text")).alias("place"), F.monotonically_increasing_id().alias("row"),
    )


def _plan_rows(rows: DataFrame, shards: int) -> Plan:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    return _plan_groups(land(rows.groupBy("place").agg(F.sum("size").alias("size")), "text-groups"), shards)


def plan_shards(docs: DataFrame, shards: int = SHARDS) -> Plan:
    """The plan with the smallest possible largest shard; see the module's description."""
    return _plan_rows(_measured(docs), shards)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document row and its slot in it.

    Returns doc_id, size (bytes of the text and one more), text_crc32, shard (from 0)
    and slot (from 0 without gaps in each shard). A null text is an empty one. Rows
    may repeat; each gets a slot. With fewer groups than shards some shards are empty.
    Other columns are ignored.

    Slots are counted in blocks of a shard, by row, so neither a large group of copies
    nor a repeated doc_id gathers in one task. Which row gets which slot may differ
    from run to run; the shards do not.
    """
    rows = land(_measured(docs), "document-sizes")
    plan = _plan_rows(rows, shards)
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumns({"shard": plan._shard_of(F.col("place")), "block": F.pmod(F.xxhash64("row"), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "block").count()  # at most shards * blocks rows
    first = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    numbered = dealt.withColumn("place", place).join(F.broadcast(first), ["shard", "block"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> Plan:
    """Writes the documents with all their columns to ``path/shard=<n>`` and returns the plan.

    A column of the documents that is named ``shard`` is replaced. The folder must not exist.
    """
    plan = plan_shards(docs, shards)
    docs.withColumn("shard", plan.shard(F.col("text"))).write.partitionBy("shard").parquet(path)
    return plan
