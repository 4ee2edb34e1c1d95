"""Streams in many micro-batches: the kept menu, the join's state, the producer and bounded backlogs."""

import json
import os
import random

from logs_for_tests import make_log, ts

from cupline.operators import generate as G
from cupline.plans import batch, feeds, menu
from cupline.sources import logs
from cupline.streaming import jobs as stream
from cupline.streaming import menu as stream_menu
from cupline.streaming import producer, replay

MINUTE = 60_000
BODY = '{"calories":1}'


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def write_tables(spark, folder, **tables):
    for name in ("drink_feed", "menu_changes"):
        make_log(spark, tables.get(name, []), topic=name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_menu_after_each_batch(spark, tmp_path):
    """Made-up events in random order and batches, some sent again: the table always equals the batch menu."""
    draw = random.Random(1)
    events = []
    for ms in range(40):
        drink = {"id": draw.randint(1, 6), "product_name": f"v{ms}"}
        payload = {"before": drink, "after": None} if draw.random() < 0.3 else {"before": None, "after": drink}
        events.append(json.dumps({"payload": {**payload, "ts_ms": ms}}))
    draw.shuffle(events)
    log = make_log(spark, [("k", e) for e in events])
    path = str(tmp_path / "menu")
    for first, last in ((0, 3), (2, 11), (11, 12), (5, 30), (30, 40)):
        stream_menu.merge_events(menu.menu_events(log.where(f"offset < {last} and offset >= {first}")), path, buckets=3)
        so_far = menu.on_the_menu(menu.newest_events(menu.menu_events(log.where(f"offset < {last}"))))
        kept = stream_menu.kept_menu(spark, path).select(so_far.columns)
        assert same_rows(kept, so_far), last


def test_stream_menu_equals_batch(spark, small_tables):
    now = menu.current_menu(spark, small_tables)
    assert same_rows(stream_menu.stream_current_menu(spark, small_tables).select(now.columns), now)


def test_join_state(spark, tmp_path):
    """Rows of the last minutes are kept on both sides, older ones are gone after the replay."""
    drinks = [("a", BODY, 0), ("a", BODY, 84 * MINUTE), ("b", BODY, 95 * MINUTE), ("c", BODY, 100 * MINUTE), ("c", BODY, 100 * MINUTE), (None, BODY, 100 * MINUTE)]
    tables = write_tables(spark, tmp_path, drink_feed=drinks)
    rows = replay.join_state_report(spark, tables, 60 * MINUTE).collect()
    start = ts(0).timestamp()
    got = {(r["side"], (r["ts"].timestamp() - start) / 60, r["rows"]) for r in rows}
    assert got == {(side, at, n) for side in ("order", "volume") for at, n in ((95, 1), (100, 2))}
    assert replay.join_state_report(spark, write_tables(spark, tmp_path / "none")).count() == 0


def test_join_state_has_few_partitions(spark, tmp_path):
    """Each step opens the whole state, so it has no more partitions than there are task slots."""
    rows = batch.merge_feeds(spark, write_tables(spark, tmp_path, drink_feed=[("a", BODY, 0), ("a", BODY, 90 * MINUTE)]))
    run, steps = replay._replay(spark, rows, 60 * MINUTE, False)
    state = os.path.join(run.checkpoint("joined"), "state", "0")
    parts = [name for name in os.listdir(state) if name.isdigit()]
    assert steps == 2 and len(parts) <= spark.sparkContext.defaultParallelism


def test_replay_keeps_the_join_running(spark, tmp_path, monkeypatch):
    """All steps but the last go through one run of the join, in a micro-batch each."""
    started, append = [], stream._append
    monkeypatch.setattr(stream, "_append", lambda *args, **options: started.append(append(*args, **options)) or started[-1])
    drinks = [("a", BODY, i * 50 * MINUTE) for i in range(5)] + [("b", BODY, 59 * MINUTE), ("b", BODY, 61 * MINUTE)]
    tables = write_tables(spark, tmp_path, drink_feed=drinks)
    joined = replay.replay_in_time_order(spark, tables, 60 * MINUTE)
    assert same_rows(joined, batch.joined_products(spark, tables).select(joined.columns))
    assert [sum(p["numInputRows"] > 0 for p in query.recentProgress) for query in started] == [3, 1]


def test_large_logs_are_parsed_in_more_tasks(spark, tmp_path, monkeypatch):
    """The tasks grow with the size of the log, for tables and for streams of files, and no row is lost."""
    tables = write_tables(spark, tmp_path, drink_feed=[(f"k{i}", BODY, i) for i in range(50)])
    monkeypatch.setattr(logs, "TASK_BYTES", 100)
    log = logs.read_log(spark, tables, "drink_feed")
    assert log.rdd.getNumPartitions() == logs.parse_tasks(spark, logs.table_path(tables, "drink_feed")) > 10
    assert log.count() == 50
    query = logs.stream_log(spark, tables, "drink_feed").writeStream.format("parquet").trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "ckpt")).start(str(tmp_path / "out")).awaitTermination()
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == 50 and len(written.inputFiles()) > 10


def test_producer_restarts_without_repeats(spark, tmp_path):
    """A stream that is stopped and started again gives the drinks of one batch run, each once."""
    run = stream.StreamRun(str(tmp_path / "run-1"))
    producer.run_producer(spark, ["x", "y"], run, n=12, seed=4, per_second=3, stop_after=2)
    producer.run_producer(spark, ["x", "y"], run, n=12, seed=4, per_second=3)
    assert same_rows(spark.read.parquet(run.out("drinks")), G.generate_products(spark, 12, 4, ["x", "y"]))


def test_backlog_in_many_batches(spark, tmp_path):
    """A backlog of files in time order is joined in as many micro-batches, with the rows of the batch join."""
    run = stream.StreamRun(str(tmp_path / "run-2"))
    drinks = [(f"k{i % 5}", BODY, i * MINUTE) for i in range(60)]
    rows = batch.merge_feeds(spark, write_tables(spark, tmp_path, drink_feed=drinks))
    landed = rows.selectExpr("*", "cast(null as string) reason", "cast(null as string) raw", "'decoded' status")
    for i in range(6):
        part = landed.where(f"offset >= {i * 10} and offset < {i * 10 + 10}").coalesce(1)
        part.write.mode("append").partitionBy("status").parquet(run.out("landed"))
        folder = os.path.join(run.out("landed"), "status=decoded")
        for name in os.listdir(folder):  # rising modification times give the files their order
            if os.path.getmtime(os.path.join(folder, name)) > 1_700_001_000:
                os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))
    query = stream._joined_query(spark, run, files_per_batch=1)
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 6
    joined = stream._read_joined(spark, run.out("joined_products"))
    assert same_rows(joined, batch.joined_products(spark, str(tmp_path)).select(joined.columns))


def test_late_drops_decode_the_feeds_once(spark, tmp_path, monkeypatch):
    decoded, merged = [], feeds.merged
    monkeypatch.setattr(feeds, "merged", lambda *args: decoded.append(args) or merged(*args))
    assert replay.stream_late_join_drops(spark, write_tables(spark, tmp_path)).count() == 0
    assert len(decoded) == 1


def test_join_without_idle_batches(spark, tmp_path):
    """Made-up drinks: the join saves its state once for one batch of input."""
    tables = write_tables(spark, tmp_path, drink_feed=[("k", BODY, 0), ("k", BODY, 60 * MINUTE)])
    run = stream.StreamRun(str(tmp_path / "run-1"))
    stream.run_landing(spark, tables, run)
    stream._joined_query(spark, run)
    assert [f for f in os.listdir(f"{run.checkpoint('joined_products')}/commits") if f.isdigit()] == ["0"]
