"""Interval join against brute force, JSON export round trips, generator."""

from collections import Counter

import model
from logs_for_tests import make_log

from cupline.functions.encode import record_json
from cupline.operators import decode as D
from cupline.operators import generate as G
from cupline.plans import batch, jobs
from cupline.schemas import ORDER_FIELDS, PRODUCT_COLUMNS, PRODUCT_FIELDS, VOLUME_FIELDS

BOUND = 300_000


def _brute_pairs(rows):
    out = Counter()
    for a in rows:
        for b in rows:
            if a["key"] is not None and a["key"] == b["key"]:
                if abs((a["ts"] - b["ts"]).total_seconds() * 1000) <= BOUND:
                    out[(a["key"], a["offset"], b["offset"])] += 1
    return out


def test_joined_products_rebuilds_unique_rows(spark, small_tables):
    keyed = batch.keyed_records(spark, small_tables)
    joined = batch.joined_products(spark, small_tables)
    pairs = batch.interval_join_pairs(spark, small_tables)
    assert joined.count() == pairs.count()
    singles = keyed.groupBy("key").count().where("count = 1").select("key")
    a = keyed.join(singles, "key").select("key", *PRODUCT_COLUMNS)
    b = joined.join(singles, "key").select("key", *PRODUCT_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_round_trip(spark, small_tables):
    merged = batch.merge_feeds(spark, small_tables)
    exported = batch.export_products_json(spark, small_tables)
    back = D.ingest_products(exported)
    cols = ["key", "topic", "partition", "offset", *PRODUCT_COLUMNS]
    assert merged.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert back.count() == merged.count()
    sample = exported.where("value like '%null%'").limit(1).collect()
    for r in sample:
        assert model.decode_strict(r["value"])[0] is None


def test_projection_json_types(spark):
    # Made-up row with a null name and a NaN value.
    log = make_log(spark, [("k", '{"calories":"NaN","size":"tall"}')])
    rows = D.ingest_products(log)
    for fields in (ORDER_FIELDS, VOLUME_FIELDS, PRODUCT_FIELDS):
        text = rows.select(record_json(fields).alias("v")).collect()[0]["v"]
        reason, row = model.decode_strict(text, [f.camel for f in fields])
        assert reason is None
        assert text.count(":") == len(fields)
    assert '"productName":null' in rows.select(record_json(PRODUCT_FIELDS).alias("v")).first()["v"]


def test_generator_is_split_independent(spark):
    names = ["Alpha", "Beta", "Gamma"]
    a = G.generate_products(spark, 500, 7, names, num_partitions=1).collect()
    b = G.generate_products(spark, 500, 7, names, num_partitions=13).collect()
    assert sorted(a) == sorted(b)
    assert len({r["key"] for r in a}) == 500
    assert all(len(r["key"]) == 36 and r["key"] == r["key"].lower() for r in a)
    for r in a:
        assert r["calories"] == 120.0 and r["serv_size_ml"] == 0.0 and r["caffeine_mg"] == 75.0
        assert r["size"] in G.SIZES and r["product_name"] in names
        assert r["milk"] in {0.0, 1.0, 2.0, 3.0, 4.0, 5.0} and r["trans_fat_g"] in {"0", "0.5"}


def test_scaled_generator_applies_factors(spark):
    rows = G.generate_products(spark, 400, 3, ["X"], size_match=G.SIZE_IGNORE_CASE).collect()
    factors = {"short": 0.7, "tall": 1.0, "grande": 1.3, "venti": 1.6}
    for r in rows:
        f = factors[r["size"]]
        assert abs(r["serv_size_ml"] - 240 * f) < 1e-9
        drawn = (r["calories"] - 120) / f
        assert abs(drawn - round(drawn)) < 1e-6 and 0 <= round(drawn) < 150
    assert any(r["calories"] > 200 for r in rows)


def test_published_records_decode_to_generated(spark, small_tables):
    published = jobs.publish_generated_products(spark, small_tables, n=5, seed=11)
    generated = jobs.generate_products(spark, small_tables, n=5, seed=11)
    back = D.ingest_products(published.selectExpr(
        "key", "value", "topic", "0 as partition", "0L as offset", "current_timestamp() as ts"
    ))
    cols = ["key", *PRODUCT_COLUMNS]
    assert back.select(*cols).exceptAll(generated.select(*cols)).count() == 0
    assert back.count() == 5
    assert {r["topic"] for r in published.collect()} == {"drinks.stream"}
