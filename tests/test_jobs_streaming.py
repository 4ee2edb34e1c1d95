"""End-to-end jobs, streaming equals batch, restart, late rows, and plan shape."""

import math
import os
import tempfile

import pytest
from logs_for_tests import make_log
from cupline.plans import batch, jobs
from cupline.schemas import LOG_SCHEMA
from cupline.sources import logs
from cupline.streaming import jobs as stream


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_route_feeds_laws(spark, small_tables):
    out = jobs.route_feeds(spark, small_tables)
    merged = batch.merge_feeds(spark, small_tables)
    cols = [c for c in out.columns if c != "route"]
    assert out.count() == merged.count() + batch.high_calorie(spark, small_tables).count()
    for route, query in [
        ("no_milk", batch.no_milk),
        ("coconut_milk", batch.coconut_milk),
        ("other_milk", batch.other_milk),
        ("high_calorie", batch.high_calorie),
    ]:
        assert _same_rows(out.where(f"route = '{route}'").select(*cols), query(spark, small_tables).select(*cols))


def test_stateful_outputs_match_queries(spark, small_tables):
    got = {r["output"]: r["rows"] for r in jobs.stateful_outputs(spark, small_tables).collect()}
    assert got["high_calorie_count"] == 1 and got["no_milk_calories"] == 1
    assert got["order_type"] == batch.order_type(spark, small_tables).count()
    assert got["volume_info"] == batch.volume_info(spark, small_tables).count()
    assert got["joined_products"] == batch.joined_products(spark, small_tables).count()


def test_quarantine_and_audits(spark, small_tables):
    quarantine = jobs.rejected_records(spark, small_tables)
    assert _same_rows(quarantine, batch.rejected_rows(spark, small_tables))
    summary = batch.rejection_summary(spark, small_tables).collect()
    assert sum(r["rows"] for r in summary) == quarantine.count()
    audit = batch.source_audit(spark, small_tables)
    cdc_nonnull = logs.read_log(spark, small_tables, logs.CDC_TABLE).where("value is not null").count()
    direct = batch.ingest_products(spark, small_tables).count()
    assert audit.count() == cdc_nonnull + direct
    assert audit.where("raw is not null and topic = 'drinks.stream'").count() == 0
    routed = batch.route_audit(spark, small_tables)
    assert routed.count() == batch.ingest_routed_records(spark, small_tables).count()
    assert routed.where("label is null").count() == 0


def test_stream_jobs_equal_batch(spark, small_tables):
    assert _same_rows(stream.stream_route_feeds(spark, small_tables), jobs.route_feeds(spark, small_tables))
    assert _same_rows(stream.stream_ingest_feeds(spark, small_tables), batch.merge_feeds(spark, small_tables))
    count = stream.stream_high_calorie_count(spark, small_tables).collect()
    assert count == batch.high_calorie_count(spark, small_tables).collect()
    s = stream.stream_no_milk_calories(spark, small_tables).collect()[0]["value"]
    b = batch.no_milk_calories(spark, small_tables).collect()[0]["value"]
    assert (math.isnan(s) and math.isnan(b)) or math.isclose(s, b, rel_tol=1e-9)
    assert _same_rows(
        stream.stream_joined_products(spark, small_tables), batch.joined_products(spark, small_tables)
    )


def test_stream_resume_equals_one_run(spark, small_tables):
    resumed = stream.stream_resume(spark, small_tables)
    assert _same_rows(resumed, jobs.route_feeds(spark, small_tables))


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i}")
        make_log(spark, rows).coalesce(1).write.parquet(path)
        # Rising modification times give the file stream its order.
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"{i:03d}-{name}"))


def test_plans_have_no_python_or_cartesian(spark, small_tables):
    names = [
        "merge_feeds", "high_calorie_count", "no_milk_calories", "joined_products",
        "interval_join_pairs", "source_audit", "route_audit", "export_projections_json",
        "feed_reconciliation", "aggregate_changelog", "join_order_volume_logs",
    ]
    for name in names:
        plan = getattr(batch, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["scan_cdc", "scan_direct"])
def test_scans_keep_every_row(spark, small_tables, name):
    table = logs.CDC_TABLE if name == "scan_cdc" else logs.DIRECT_TABLE
    raw = spark.read.parquet(logs.table_path(small_tables, table))
    got = getattr(batch, name)(spark, small_tables)
    assert got.count() == raw.count()
    assert got.columns == ["key", "topic", "partition", "offset", "ts", "value"]
    assert [f.dataType for f in got.schema.fields] == [
        LOG_SCHEMA[c].dataType for c in got.columns
    ]


def _part_files(spark, small_tables, folder, names):
    """The tables as folders of several part files, a few as single files."""
    for name in os.listdir(small_tables):
        table = name.removesuffix(".parquet")
        if table in names:
            spark.read.parquet(os.path.join(small_tables, name)).repartition(3).write.parquet(os.path.join(folder, name))
        else:
            os.symlink(os.path.join(small_tables, name), os.path.join(folder, name))
    return folder


def test_streams_read_every_part_file(spark, small_tables, tmp_path):
    tables = _part_files(spark, small_tables, str(tmp_path), {"drink_feed", "order_records"})
    assert _same_rows(stream.stream_ingest_feeds(spark, tables), batch.merge_feeds(spark, small_tables))
    assert _same_rows(
        stream.stream_order_volume_join(spark, tables), batch.join_order_volume_logs(spark, small_tables)
    )
    assert _same_rows(stream.stream_aggregate_changelog(spark, tables), batch.aggregate_changelog(spark, tables))
    assert _same_rows(stream.stream_route_audit(spark, tables), batch.route_audit(spark, tables))


def _feeds(spark, folder, body):
    """Both feeds with two rows of one made-up body."""
    for name in ("drink_feed", "menu_changes"):
        make_log(spark, [("a", body), ("b", body)]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_only_rejected_rows_give_no_output(spark, tmp_path):
    tables = _feeds(spark, str(tmp_path), "not json")
    for result in (
        jobs.route_feeds(spark, tables), stream.stream_route_feeds(spark, tables),
        batch.aggregate_changelog(spark, tables), stream.stream_aggregate_changelog(spark, tables),
    ):
        assert result.count() == 0


def test_aggregate_without_qualifying_row(spark, tmp_path):
    tables = _feeds(spark, str(tmp_path), '{"calories": 300, "milk": 1}')
    # Change events need a payload; the direct rows alone count.
    assert [r["key"] for r in batch.aggregate_changelog(spark, tables).collect()] == ["high_calorie"]


def test_published_records_are_appended_once(spark, small_tables, tmp_path):
    log = str(tmp_path / "log")
    first = jobs.publish_generated_products(spark, small_tables, log_dir=log).collect()
    second = jobs.publish_generated_products(spark, small_tables, log_dir=log).collect()
    keys = [r["key"] for r in first + second]
    assert len(first) == len(second) == 3 and len(set(keys)) == 6
    feed = batch.scan_direct(spark, small_tables, appended=log)
    assert feed.where(feed["key"].isin(keys)).count() == 6


def test_quarantine_and_late_rows(spark, small_tables):
    bad = batch.quarantine_by_key(spark, small_tables)
    summary = {r["reason"]: r["n"] for r in bad.groupBy("reason").agg({"rows": "sum"}).toDF("reason", "n").collect()}
    total = batch.feed_reconciliation(spark, small_tables).agg({"rejected_rows": "sum"}).first()[0]
    assert sum(summary.values()) == total
    want = 0
    for name in ("menu_changes", "drink_feed", "order_records", "volume_records"):
        rows = spark.read.parquet(logs.table_path(small_tables, name)).toPandas().sort_values("offset")
        for _, part in rows.groupby(["topic", "partition"]):
            latest = part.groupby("offset")["ts"].max().cummax().shift()
            want += ((part["offset"].map(latest) - part["ts"]).dt.total_seconds() > 300).sum()
    assert batch.late_row_report(spark, small_tables).count() == want
