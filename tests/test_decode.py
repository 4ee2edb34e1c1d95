"""Decoding rules: made-up edge cases, and whole small tables against the model."""

import math

import model
import pytest
from logs_for_tests import make_log
from pyspark.sql import functions as F

from cupline.functions import json_fields as J
from cupline.operators import decode as D
from cupline.plans import batch, feeds
from cupline.schemas import ORDER_FIELDS, PRODUCT_COLUMNS, VOLUME_FIELDS
from cupline.sources import logs


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _strict_results(spark, values, fields=D.PRODUCT_FIELDS):
    frame = D.decode_strict(make_log(spark, [("k", v) for v in values]), fields)
    rows = sorted(frame.collect(), key=lambda r: r["offset"])
    return [(r["reason"], r) for r in rows]


# Made-up direct-feed bodies covering every rule of the strict decoder.
STRICT_CASES = [
    '{"calories":200,"milk":1}',
    '{"calories":200.01,"milk":4}',
    '{"milk":4.5}',
    "{}",
    '{"product_name":"x"}',
    '{"calories":true}',
    '{"calories":"abc"}',
    '{"calories":" 12 "}',
    '{"calories":"NaN"}',
    '{"calories":null,"productName":null}',
    '{"calories":{"v":1}}',
    '{"calories":[1]}',
    '{"productName":{"text":"x"}}',
    '{"productName":["x"]}',
    '{"productName":1.50,"size":1,"fiberG":1.0,"transFatG":true}',
    '{"productName":"  Caf\\u00e9 ","size":"GRANDE"}',
    '{"caffeineMg":240.0,"caffeineMg":1.0}',
    '{"calories":"abc","calories":210}',
    "{'milk':1}",
    '{"x":',
    "plain text",
    "[1,2]",
    "5",
    None,
    '{"calories":"1e3","sugarG":"-0.5"}',
    '{"calories":"Infinity"}',
    '{"calories":""}',
    '{\n  "productName" : "Pretty",\n  "calories" : 230.5\n}',
]


def test_strict_decoder_matches_model(spark):
    got = _strict_results(spark, STRICT_CASES)
    for value, (reason, row) in zip(STRICT_CASES, got):
        exp_reason, exp_row = model.decode_strict(value)
        assert reason == exp_reason, value
        if reason is None:
            for c in PRODUCT_COLUMNS:
                assert _same(row[c], exp_row[c]), (value, c, row[c], exp_row[c])


def test_strict_specific_values(spark):
    got = dict(zip(STRICT_CASES, _strict_results(spark, STRICT_CASES)))
    assert got['{"product_name":"x"}'][0] == "unknown_field"
    assert got['{"calories":true}'][0] == "bad_type"
    assert got["{'milk':1}"][0] == "malformed"
    assert got[None][0] == "tombstone"
    assert got["[1,2]"][0] == "malformed"
    row = got['{"productName":1.50,"size":1,"fiberG":1.0,"transFatG":true}'][1]
    assert (row["product_name"], row["size"], row["fiber_g"], row["trans_fat_g"]) == (
        "1.5", "1", "1.0", "true",
    )
    assert got['{"caffeineMg":240.0,"caffeineMg":1.0}'][1]["caffeine_mg"] == 1.0
    assert got['{"calories":"abc","calories":210}'][1]["calories"] == 210.0
    assert math.isnan(got['{"calories":"NaN"}'][1]["calories"])
    empty = got["{}"][1]
    assert empty["milk"] == 0.0 and empty["product_name"] is None


# Made-up change-data-capture envelopes covering the lenient rules.
CDC_CASES = [
    '{"payload":{"after":{"calories":"250","id":7}}}',
    '{"payload":{"after":{"calories":"NaN"}}}',
    '{"payload":{"after":{"size":null,"fiber_g":1.0}}}',
    '{"payload":{"op":"u","before":{"calories":300},"after":{"calories":310}}}',
    '{"payload":{"op":"d","after":null}}',
    '{"after":{"calories":300}}',
    '{"payload":{}}',
    '{"payload":5}',
    "[1]",
    "{'milk':1}",
    None,
    '{"payload":{"after":{}}}',
    '{"payload":{"after":[1,2]}}',
    '{"payload":{"after":"text"}}',
    '{"payload":{"after":{"calories":true,"milk":false,"whip":"x","sugar_g":{"a":1}}}}',
    '{"payload":{"after":{"product_name":{"a":1},"size":[1],"trans_fat_g":0.0,"fiber_g":2}}}',
    '{"payload":{"after":{"calories":"210.00","Calories":999,"sodium_mg":"ANI="}}}',
    '{"payload":{"after":{"calories":1,"calories":2}}}',
    '{"payload":{"after":{"product_name":true,"size":""}}}',
]


def test_cdc_decoder_matches_model(spark):
    frame = D.decode_cdc(make_log(spark, [("k", v) for v in CDC_CASES]))
    rows = sorted(frame.collect(), key=lambda r: r["offset"])
    for value, row in zip(CDC_CASES, rows):
        exp_reason, exp_row, exp_obj = model.decode_cdc(value)
        assert row["reason"] == exp_reason, value
        if exp_reason is None:
            assert row["after_is_object"] == exp_obj, value
            for c in PRODUCT_COLUMNS:
                assert _same(row[c], exp_row[c]), (value, c, row[c], exp_row[c])


def test_cdc_specific_values(spark):
    frame = D.decode_cdc(make_log(spark, [("k", v) for v in CDC_CASES]))
    rows = {CDC_CASES[r["offset"]]: r for r in frame.collect()}
    r = rows['{"payload":{"after":{"size":null,"fiber_g":1.0}}}']
    assert r["size"] == "null" and r["fiber_g"] == "1.0" and r["product_name"] is None
    assert rows['{"after":{"calories":300}}']["reason"] == "missing_after"
    assert rows['{"payload":{"op":"d","after":null}}']["reason"] is None
    r = rows['{"payload":{"after":{"product_name":{"a":1},"size":[1],"trans_fat_g":0.0,"fiber_g":2}}}']
    assert (r["product_name"], r["size"], r["trans_fat_g"], r["fiber_g"]) == ("", "", "0.0", "2")
    r = rows['{"payload":{"after":{"calories":"210.00","Calories":999,"sodium_mg":"ANI="}}}']
    assert r["calories"] == 210.0 and r["sodium_mg"] == 0.0


def test_deletes_dropped_on_request(spark):
    log = make_log(spark, [("k", v) for v in CDC_CASES])
    kept = D.ingest_cdc(log).count()
    without = D.ingest_cdc(log, on_delete=D.ON_DELETE_DROP).count()
    non_objects = sum(
        1 for v in CDC_CASES if model.decode_cdc(v)[0] is None and not model.decode_cdc(v)[2]
    )
    assert kept == without + non_objects


def test_projection_logs_reject_other_fields(spark):
    values = ['{"productName":"a","milk":1}', '{"productName":"a","calories":1}', '{"calories":1}']
    order = [r[0] for r in _strict_results(spark, values, ORDER_FIELDS)]
    volume = [r[0] for r in _strict_results(spark, values, VOLUME_FIELDS)]
    assert order == [None, "unknown_field", "unknown_field"]
    assert volume == ["unknown_field", "unknown_field", None]


@pytest.mark.parametrize(
    "table,decoder",
    [
        (logs.DIRECT_TABLE, lambda v: model.decode_strict(v)),
        (logs.CDC_TABLE, lambda v: model.decode_cdc(v)[:2]),
    ],
)
def test_whole_table_matches_model(spark, small_tables, table, decoder):
    raw = logs.read_log(spark, small_tables, table).collect()
    frame = feeds.direct_frame if table == logs.DIRECT_TABLE else feeds.cdc_frame
    got = {(r["partition"], r["offset"]): r for r in frame(spark, small_tables).collect()}
    assert len(got) == len({(r["partition"], r["offset"]) for r in raw})
    for r in raw:
        reason, row = decoder(r["value"])
        out = got[(r["partition"], r["offset"])]
        assert out["reason"] == reason
        if reason is None:
            for c in PRODUCT_COLUMNS:
                assert _same(out[c], row[c]), (r["value"], c)


def test_decoded_plus_rejected_is_input(spark, small_tables):
    rec = batch.feed_reconciliation(spark, small_tables).collect()
    assert len(rec) == 2
    for r in rec:
        assert r["input_rows"] == r["decoded_rows"] + r["rejected_rows"]
    merged = batch.merge_feeds(spark, small_tables).count()
    assert merged == sum(r["decoded_rows"] for r in rec)
    rejected = batch.rejected_rows(spark, small_tables).count()
    assert rejected == sum(r["rejected_rows"] for r in rec)


def test_text_after_an_object(spark):
    """Records end with their object; a change event must be the whole text."""
    # Made-up bodies: one object, then objects followed by more text.
    bodies = ['{"calories":1} \n', '{"calories":1}{"calories":2}', '{"calories":1} x', '{"calories":1},{"milk":1}', '{"calories":1}] x']
    rows = D.decode_strict(make_log(spark, [(str(i), b) for i, b in enumerate(bodies)])).collect()
    assert [(r["reason"], r["calories"]) for r in rows] == [(None, 1.0)] * 5
    events = [b.replace("{", '{"payload":{"after":{', 1).replace("}", "}}}", 1) for b in bodies]
    rows = D.decode_cdc(make_log(spark, [(str(i), b) for i, b in enumerate(events)])).orderBy("key").collect()
    assert [r["reason"] for r in rows] == [None] + ["malformed"] * 4


def test_fields_are_read_in_one_pass(spark):
    log = make_log(spark, [("k", '{"calories":210.0,"milk":4}')])
    frame = D.decode_strict(log)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    row = frame.first()
    assert (row["reason"], row["calories"], row["milk"]) == (None, 210.0, 4.0)


def test_generated_code_stays_short_enough_to_compile(spark):
    """The JVM runs longer methods without compiling them, which makes decoding much slower."""
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    D.decode_strict(make_log(spark, [("k", "{}")]))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_usual_records_are_read_in_one_pass(spark, monkeypatch):
    """Only texts with a fault and events without an after image are parsed as a whole."""
    never = lambda value: F.lit(None).cast("variant")
    monkeypatch.setattr(J, "parse", never)
    monkeypatch.setattr(J, "parse_whole", never)
    # Made up for the test.
    event = '{"schema": {"type": "struct"}, "payload": {"before": null, "after": {"calories": "7", "size": 1.50}}}'
    log = make_log(spark, [("k", value) for value in (event, event + " x", event.replace('"7"', "true"))])
    found = D.decode_cdc(log).orderBy("offset").select("reason", "calories", "size").collect()
    assert [tuple(r) for r in found] == [(None, 7.0, "1.5"), ("malformed", 0.0, None), ("malformed", 0.0, None)]
    drink = log.withColumn("value", F.lit('{"calories": "7", "size": 1.50}')).limit(1)
    assert [tuple(r) for r in D.decode_strict(drink).select("reason", "calories", "size").collect()] == [(None, 7.0, "1.5")]
