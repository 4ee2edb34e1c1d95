"""Reports, cleaned tables, recovery and replay against plain-Python versions."""

import json
import math
import os
import unicodedata
from collections import defaultdict

import pytest
from logs_for_tests import make_log

from cupline.plans import batch, menu, routed
from cupline.schemas import PRODUCT_COLUMNS
from cupline.streaming import replay


def _write(spark, folder, **tables):
    """Log tables of made-up rows; tables that are not named are empty."""
    for name in ("drink_feed", "menu_changes", "order_records", "volume_records", "routed_records"):
        log = make_log(spark, tables.get(name, []), topic=name)
        log.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def _event(after, before=None, ms=0, lsn=0, wrap=True):
    payload = {"before": before, "after": after, "source": {"lsn": lsn}, "ts_ms": ms}
    return json.dumps({"payload": payload} if wrap else payload)


def test_current_menu(spark, tmp_path):
    events = [
        _event({"id": 1, "product_name": "old"}, ms=5), _event({"id": 1, "product_name": "new"}, ms=9),
        _event({"id": 1, "product_name": "late"}, ms=7), _event({"id": 2, "product_name": "gone"}, ms=1),
        _event(None, before={"id": 2}, ms=2), _event({"id": 3, "product_name": "a"}, ms=4, lsn=10),
        _event({"id": 3, "product_name": "b"}, ms=4, lsn=9), _event({"id": 4.5, "product_name": "no id"}, ms=1),
        _event({"id": 5, "product_name": "bare"}, ms=3, wrap=False), _event(None, ms=8), None, "{",
    ]
    tables = _write(spark, tmp_path, menu_changes=[("k", e) for e in events + events[:2]])
    got = {r["id"]: (r["product_name"], r["changed_at"].microsecond) for r in menu.current_menu(spark, tables).collect()}
    assert got == {1: ("new", 9000), 3: ("a", 4000), 5: ("bare", 3000)}


def test_menu_history(spark, tmp_path, monkeypatch):
    """Made-up events: an unchanged update, a delete and return, a late event, a repeated one, and one without a time."""
    hour = menu.HOUR_MS
    name = lambda n, ms, i=1, **more: _event({"id": i, "product_name": n, **more}, ms=ms)
    events = [
        name("a", 0), name("a", 5, extra=1), name("b", 10 * hour), name("b", 12 * hour), name("late", 3 * hour), _event(None, before={"id": 1}, ms=20 * hour),
        name("b", 15 * hour), name("b", 30 * hour), name("x", None, i=2), name("x", 7, i=2, calories="NaN"), name("x", 8, i=2, calories="NaN"),
        _event(None, before={"id": 3}, ms=1), name("y", 2, i=4),
    ]
    tables = _write(spark, tmp_path, menu_changes=[("k", e) for e in events + events[3:6]])
    rows = menu.menu_history(spark, tables).orderBy("id", "version").collect()
    at = lambda t: None if t is None else round(t.timestamp() * 1000)
    got = [(r["id"], r["version"], r["product_name"], at(r["valid_from"]), at(r["valid_to"]), r["is_current"]) for r in rows]
    assert got == [
        (1, 1, "a", 0, 3 * hour, False), (1, 2, "late", 3 * hour, 10 * hour, False), (1, 3, "b", 10 * hour, 20 * hour, False),
        (1, 4, "b", 30 * hour, None, True), (2, 1, "x", None, 7, False), (2, 2, "x", 7, None, True), (4, 1, "y", 2, None, True),
    ]


def test_menu_history_decodes_events_once(spark, small_tables, monkeypatch):
    seen, with_carry = [], menu.with_carry
    monkeypatch.setattr(menu, "with_carry", lambda rows, *rest: seen.extend(rows.inputFiles()) or with_carry(rows, *rest))
    menu.menu_history(spark, small_tables)
    assert seen and not [f for f in seen if small_tables in f]


def test_menu_history_ends_in_the_menu(spark, small_tables):
    history, now = menu.menu_history(spark, small_tables), menu.current_menu(spark, small_tables)
    current = history.where("is_current").select("id", *PRODUCT_COLUMNS)
    now = now.select(current.columns)
    assert current.exceptAll(now).count() == now.exceptAll(current).count() == 0 and now.count() > 0


def batch_high(calories):
    return sum(c > 200 for c in calories)  # NaN is not above


def test_replay(spark, tmp_path):
    """Made-up drinks over three hours: one pair spans a step, one row comes two hours late."""
    minute = 60_000
    body = '{"calories":1}'
    drinks = [("b", body, 10 * minute), ("a", body, 59 * minute), ("a", body, 61 * minute), ("c", body, 130 * minute), ("b", body, 11 * minute)]
    tables = _write(spark, tmp_path, drink_feed=drinks)
    batch_rows = batch.joined_products(spark, tables)
    streamed = replay.replay_in_time_order(spark, tables, 60 * minute)
    assert streamed.columns == batch_rows.columns
    assert batch_rows.exceptAll(streamed).count() == streamed.exceptAll(batch_rows).count() == 0
    lost = replay.stream_late_join_drops(spark, tables, 60 * minute)
    # The late row loses its partner and, being older than the watermark, itself.
    assert [r["key"] for r in lost.collect()] == ["b"] * 3


def test_routed_topics_check(spark, small_tables):
    roles = {r["topic"]: r["role"] for r in spark.read.parquet(f"{small_tables}/topic_catalog.parquet").collect()}
    texts = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in spark.read.parquet(f"{small_tables}/routed_records.parquet").collect()}
    rows = [(roles[r["topic"]], r, texts[r["topic"], r["partition"], r["offset"]]) for r in batch.ingest_routed_records(spark, small_tables).collect()]
    copies = {(role == "high_calorie", r["key"], text) for role, r, text in rows}
    want = defaultdict(lambda: [0, 0, 0])
    for role, r, text in rows:
        right = r["calories"] > 200 if role == "high_calorie" else role == {0: "no_milk", 4: "coconut_milk"}.get(r["milk"], "other_milk")
        missing = r["calories"] > 200 and (role != "high_calorie", r["key"], text) not in copies
        for i, n in enumerate((1, not right, missing)):
            want[r["topic"], role][i] += n
    got = {(r["topic"], r["role"]): [r["records"], r["misplaced"], r["missing_copy"]] for r in routed.routed_topics_check(spark, small_tables).collect()}
    assert got == want


def test_off_menu_report(spark, small_tables):
    plain = lambda s: None if s is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).strip().lower())
    versions = defaultdict(list)
    for v in menu.menu_history(spark, small_tables).collect():
        versions[plain(v["product_name"]), plain(v["size"]), v["milk"], v["whip"]].append(v)
    want = defaultdict(lambda: [0, 0, 0])
    for r in batch.ingest_products(spark, small_tables).collect():
        name, size = plain(r["product_name"]), plain(r["size"])
        own = [] if name is None or size is None else [
            v for v in versions[name, size, r["milk"], r["whip"]]
            if (v["valid_from"] is None or v["valid_from"] <= r["ts"]) and (v["is_current"] or (v["valid_to"] and v["valid_to"] > r["ts"]))
        ]
        other = bool(own) and all(v["calories"] != r["calories"] for v in own)
        for i, n in enumerate((1, not own, other)):
            want[r["ts"].date(), name][i] += n
    rows = menu.off_menu_report(spark, small_tables).collect()
    assert {(r["day"], r["drink"]): [r["rows"], r["off_menu_rows"], r["other_calories_rows"]] for r in rows} == want
