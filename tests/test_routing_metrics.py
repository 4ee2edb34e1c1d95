"""Routing, aggregates and running totals against brute-force Python."""

import math
import struct

import model
from logs_for_tests import make_log

from cupline.operators import decode as D
from cupline.operators import routing as R
from cupline.plans import batch


def _merged(spark, values):
    log = make_log(spark, [(f"k{i % 3}" if i % 5 else None, v) for i, v in enumerate(values)])
    return D.ingest_products(log)


# Made-up direct-feed bodies with boundary calories and odd milk codes.
BODIES = [
    '{"calories":200,"milk":1}',
    '{"calories":200.01,"milk":4}',
    '{"calories":300}',
    '{"milk":4.5,"calories":150}',
    "{}",
    '{"calories":"NaN","milk":0}',
    '{"calories":"Infinity","milk":-1}',
    '{"calories":250,"milk":"NaN"}',
    '{"calories":-0.0,"milk":-0.0}',
    '{"calories":201,"milk":4}',
    '{"calories":201,"milk":4}',
]


def test_routes_partition_and_high_calorie(spark):
    merged = _merged(spark, BODIES)
    rows = merged.collect()
    routed = R.route_by_milk(merged).collect()
    assert sorted(r["route"] for r in routed) == sorted(model.milk_route(r["milk"]) for r in rows)
    n = {name: f(merged).count() for name, f in [("no", R.no_milk), ("coco", R.coconut_milk), ("other", R.other_milk)]}
    assert sum(n.values()) == len(rows)
    high = R.high_calorie(merged).collect()
    assert len(high) == sum(1 for r in rows if model.is_high_calorie(r["calories"]))
    assert any(math.isinf(r["calories"]) for r in high)
    writes = R.route_records(merged).collect()
    assert len(writes) == len(rows) + len(high)


def test_changelog_bytes(spark, small_tables):
    rows = {r["key"]: r["value"] for r in batch.aggregate_changelog(spark, small_tables).collect()}
    count = batch.high_calorie_count(spark, small_tables).collect()[0]["value"]
    total = batch.no_milk_calories(spark, small_tables).collect()[0]["value"]
    assert struct.unpack(">q", rows["high_calorie"])[0] == count
    decoded = struct.unpack(">d", rows["no_milk_calorie"])[0]
    assert (math.isnan(decoded) and math.isnan(total)) or math.isclose(decoded, total)


def test_route_counts_law(spark, small_tables):
    counts = {r["topic"]: r["rows"] for r in batch.route_counts(spark, small_tables).collect()}
    merged = batch.merge_feeds(spark, small_tables).count()
    high = batch.high_calorie(spark, small_tables).count()
    assert sum(counts.values()) == merged + high
    assert counts["high_calorie"] == high
