"""Structured Streaming versions of the jobs.

Layout of one streaming run (all under a fresh run folder):

* ``landed/`` - the **landing query** decodes both feeds once and appends typed
  rows and quarantined rows side by side (partitioned by ``status``) to a file
  sink. The sink's commit log makes the landing exactly-once across restarts.
* downstream queries read ``landed/`` as a file stream (through the same commit
  log, so they only see committed files) and write their own outputs: routes,
  projections, the watermarked interval join, and the aggregates.
* ``_checkpoints/<query>/`` - one stable checkpoint per query: offsets, commits
  and state. Restarting a query with its checkpoint resumes where it stopped.

Aggregates run in update mode with no watermark (all-time totals, late rows
count). Each micro-batch's changed keys are written by ``foreachBatch`` into a
keyed table as ``batch_id=<n>`` folders, overwritten if the batch is replayed,
so the latest batch per key is the current value.

Input sources are the log tables read as file streams; ``trigger`` defaults to
``availableNow`` so a run processes everything present and stops. With Kafka,
the same transformations apply to ``cupline.sources.logs.read_kafka_log``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.functions.encode import double_be8, long_be8, record_json
from cupline.operators import audit as A
from cupline.operators import decode as D
from cupline.operators import metrics as M
from cupline.operators import routing as R
from cupline.operators.joins import stream_interval_join
from cupline.plans import feeds, jobs
from cupline.schemas import (
    JOIN_BOUND_MS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_FIELDS,
    VOLUME_COLUMNS,
    VOLUME_FIELDS,
)
from cupline.session import new_run_dir, settings
from cupline.sources import logs
from cupline.sources.sinks import OPEN_FILES, log_records

# Join state is kept this long behind the latest record time: twice the bound,
# so rows up to one bound late still find partners kept for the full window. The
# extra millisecond keeps a row that is exactly that late.
JOIN_WATERMARK = f"{2 * JOIN_BOUND_MS + 1} milliseconds"

# The joins keep their state in RocksDB, on disk, and take a backlog in steps of so many files.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
JOIN_FILES_PER_BATCH = 1000
JOIN_SETTINGS = {
    STATE_STORE: ROCKSDB,
    # Both sides of the join share one store in each partition, instead of four to save.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # A micro-batch saves what it changed in the state, not all of it.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would look up each one before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# An inner join gives no row in a micro-batch without input. State that is too old goes with the next input.
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
REPLAY_FILES = 6


@dataclass
class StreamRun:
    """Folders of one streaming run."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def new_stream_run(spark: SparkSession, label: str) -> StreamRun:
    return StreamRun(new_run_dir(spark, label))


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def _start(writer, name: str, run: StreamRun, trigger: dict | None, path: str | None = None):
    writer = writer.queryName(f"{name}_{run.root.rsplit('-', 1)[-1]}").option(
        "checkpointLocation", run.checkpoint(name)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path) if path else writer.start()


# --- sources -----------------------------------------------------------------


def feed_streams(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None):
    """(change feed, direct feed) decoded streaming frames with reasons."""
    cdc = D.decode_cdc(logs.stream_log(spark, tables_dir, logs.CDC_TABLE, max_files_per_trigger))
    direct = D.decode_strict(
        logs.stream_log(spark, tables_dir, logs.DIRECT_TABLE, max_files_per_trigger), PRODUCT_FIELDS
    )
    return cdc, direct


def run_landing(
    spark: SparkSession,
    tables_dir: str,
    run: StreamRun,
    trigger: dict | None = None,
    wait: bool = True,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Decode both feeds once and append typed and rejected rows to ``landed/``."""
    if source_dir is None:
        cdc, direct = feed_streams(spark, tables_dir, max_files_per_trigger)
    else:
        cdc, direct = _replay_streams(spark, source_dir, max_files_per_trigger)
    frame = feeds.combine(cdc, direct).withColumn(
        "status",
        F.when(F.col("reason").isNull(), F.lit(jobs.DECODED)).otherwise(F.lit(jobs.REJECTED)),
    )
    writer = frame.writeStream.format("parquet").partitionBy("status").outputMode("append")
    with settings(spark, OPEN_FILES):  # read anew for each micro-batch
        q = _start(writer, "landing", run, trigger, run.out("landed"))
        if wait:
            _finish(q)
    return q


def landed_stream(spark: SparkSession, run: StreamRun, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded rows of the landing, as a stream of committed files."""
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return (
        spark.readStream.schema(feeds.landed_schema()).options(**limit)
        .parquet(run.out("landed"))
        .where(F.col("status") == jobs.DECODED)
        .select(*POSITION_COLUMNS, *PRODUCT_COLUMNS)
    )


def _append(df: DataFrame, name: str, run: StreamRun, trigger=None, partition_by=None, wait=True):
    writer = df.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(df.sparkSession, OPEN_FILES):
        q = _start(writer, name, run, trigger, run.out(name))
        if wait:
            _finish(q)
    return q


# --- keyed tables updated per micro-batch -------------------------------------


def _keyed_table_writer(path: str, encode):
    written: list[str] = []

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        current = updates.select("key", "value", encode(F.col("value")).alias("changelog"))
        # Overwriting this batch's own folder keeps a replayed batch idempotent.
        folder = f"{path}/batch_id={batch_id}"
        # A batch without qualifying rows has no update and must not replace the value.
        if current.isEmpty():
            return
        current.write.mode("overwrite").parquet(folder)
        # Each aggregate has one constant key, so the new folder replaces this query's last one.
        while written and written[-1] != folder:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop())
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        written[:] = [folder]

    return write_batch


def _update_aggregate(agg: DataFrame, name: str, run: StreamRun, encode, trigger=None, wait=True):
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _keyed_table_writer(run.out(name), encode)
    )
    q = _start(writer, name, run, trigger)
    if wait:
        _finish(q)
    return q


def keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Current value per key of a keyed table: the row of its latest batch."""
    if not logs.exists(spark, path):  # no row has qualified yet
        return spark.createDataFrame([], "key string, value double, changelog binary")
    updates = spark.read.parquet(path)
    return updates.groupBy("key").agg(
        F.max_by("value", "batch_id").alias("value"),
        F.max_by("changelog", "batch_id").alias("changelog"),
    )


# --- jobs --------------------------------------------------------------------


def stream_ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously decode both feeds into a typed table and a quarantine;
    returns the typed table after all available input is consumed."""
    run = new_stream_run(spark, "stream-ingest")
    run_landing(spark, tables_dir, run)
    return jobs.landed_rows(spark, run.out("landed"))


def _route_query(spark: SparkSession, tables_dir: str, run: StreamRun, trigger=None, wait=True):
    routed = R.route_records(landed_stream(spark, run))
    records = log_records(routed, PRODUCT_FIELDS, ["route"])
    return _append(records, "routes", run, trigger, partition_by=["route"], wait=wait)


def run_stream_routing(spark: SparkSession, tables_dir: str, run: StreamRun) -> jobs.RoutingRun:
    run_landing(spark, tables_dir, run)
    _route_query(spark, tables_dir, run)
    return jobs.RoutingRun(run.out("landed"), run.out("routes"))


def stream_route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming routing job; returns every record written to the routes."""
    run = new_stream_run(spark, "stream-route")
    return jobs.routed_output(spark, run_stream_routing(spark, tables_dir, run))


def _aggregate_queries(spark: SparkSession, run: StreamRun, trigger=None, wait=True):
    merged = landed_stream(spark, run)
    q1 = _update_aggregate(
        M.high_calorie_count(merged), "high_calorie_count", run, long_be8, trigger, wait
    )
    q2 = _update_aggregate(
        M.no_milk_calories(merged), "no_milk_calories", run, double_be8, trigger, wait
    )
    return q1, q2


def stream_high_calorie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream-count")
    run_landing(spark, tables_dir, run)
    merged = landed_stream(spark, run)
    _update_aggregate(M.high_calorie_count(merged), "high_calorie_count", run, long_be8)
    return keyed_table(spark, run.out("high_calorie_count")).select(
        "key", F.col("value").cast("long").alias("value")
    )


def stream_no_milk_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream-sum")
    run_landing(spark, tables_dir, run)
    merged = landed_stream(spark, run)
    _update_aggregate(M.no_milk_calories(merged), "no_milk_calories", run, double_be8)
    return keyed_table(spark, run.out("no_milk_calories")).select(
        "key", F.col("value").cast("double").alias("value")
    )


def stream_aggregate_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both aggregates kept current; returns the latest 8-byte record per key,
    which is what a compacted changelog topic holds."""
    run = new_stream_run(spark, "stream-changelog")
    run_landing(spark, tables_dir, run)
    for q in _aggregate_queries(spark, run, wait=False):
        _finish(q)
    count = keyed_table(spark, run.out("high_calorie_count"))
    total = keyed_table(spark, run.out("no_milk_calories"))
    return count.select("key", F.col("changelog").alias("value")).unionByName(
        total.select("key", F.col("changelog").alias("value"))
    )


def _watermarked_halves(merged: DataFrame):
    keyed = R.keyed_records(merged).withWatermark("ts", JOIN_WATERMARK)
    return (
        keyed.select(*POSITION_COLUMNS, *ORDER_COLUMNS),
        keyed.select(*POSITION_COLUMNS, *VOLUME_COLUMNS),
    )


def stream_join_halves(orders: DataFrame, volumes: DataFrame, keep_positions: bool = False):
    """Streaming interval join of an order stream and a volume stream (both
    watermarked), rebuilding whole drinks; ``ts`` is the later of the two."""
    left = orders.select(
        *[F.col(c).alias("o_" + c) for c in ("key", "ts", "partition", "offset", *ORDER_COLUMNS)]
    )
    right = volumes.select(
        *[F.col(c).alias("v_" + c) for c in ("key", "ts", "partition", "offset", *VOLUME_COLUMNS)]
    )
    pairs = stream_interval_join(left, right, "o_key", "o_ts", "v_key", "v_ts")
    positions = ["o_partition", "o_offset", "v_partition", "v_offset"] if keep_positions else []
    return pairs.select(
        F.col("o_key").alias("key"),
        F.greatest("o_ts", "v_ts").alias("ts"),
        *positions,
        *[F.col("o_" + c).alias(c) for c in ORDER_COLUMNS],
        *[F.col("v_" + c).alias(c) for c in VOLUME_COLUMNS],
    )


def _joined_query(spark: SparkSession, run: StreamRun, trigger=None, wait=True, files_per_batch: int = JOIN_FILES_PER_BATCH):
    """Joins the landed rows. A backlog of more files is read in several micro-batches,
    so state holds no more than these and the rows behind the watermark."""
    orders, volumes = _watermarked_halves(landed_stream(spark, run, files_per_batch))
    joined = stream_join_halves(orders, volumes)
    records = joined.select("key", record_json(PRODUCT_FIELDS).alias("value"), "ts")
    with settings(spark, {**JOIN_SETTINGS, IDLE_BATCHES: "false"}):
        return _append(records, "joined_products", run, trigger, wait=wait)


def _read_joined(spark: SparkSession, path: str) -> DataFrame:
    written = spark.read.parquet(path).select(
        "key",
        "value",
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "ts",
    )
    rows = D.decoded(D.decode_strict(written, PRODUCT_FIELDS), PRODUCT_FIELDS)
    return rows.select("key", "ts", *PRODUCT_COLUMNS)


def stream_joined_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming interval join of the order and volume projections; returns
    the joined drinks written as camelCase JSON."""
    run = new_stream_run(spark, "stream-join")
    run_landing(spark, tables_dir, run)
    _joined_query(spark, run)
    return _read_joined(spark, run.out("joined_products"))


def stream_order_volume_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming join of the order-type and volume-info topics."""
    run = new_stream_run(spark, "stream-order-volume")
    orders = D.decoded(
        D.decode_strict(logs.stream_log(spark, tables_dir, logs.ORDER_TABLE, JOIN_FILES_PER_BATCH), ORDER_FIELDS),
        ORDER_FIELDS,
    )
    volumes = D.decoded(
        D.decode_strict(logs.stream_log(spark, tables_dir, logs.VOLUME_TABLE, JOIN_FILES_PER_BATCH), VOLUME_FIELDS),
        VOLUME_FIELDS,
    )
    orders = orders.where(F.col("key").isNotNull()).withWatermark("ts", JOIN_WATERMARK)
    volumes = volumes.where(F.col("key").isNotNull()).withWatermark("ts", JOIN_WATERMARK)
    joined = stream_join_halves(orders, volumes, keep_positions=True)
    with settings(spark, {**JOIN_SETTINGS, IDLE_BATCHES: "false"}):
        _append(joined, "order_volume", run)
    return spark.read.parquet(run.out("order_volume"))


def run_stream_stateful(spark: SparkSession, tables_dir: str, run: StreamRun) -> dict[str, str]:
    """The five outputs of the aggregate job, kept current from one landing.

    The five downstream queries read the same landing and run side by side.
    """
    run_landing(spark, tables_dir, run)
    merged = landed_stream(spark, run)
    keyed = R.keyed_records(merged)
    queries = [
        *_aggregate_queries(spark, run, wait=False),
        _append(log_records(keyed, ORDER_FIELDS), "order_type", run, wait=False),
        _append(log_records(keyed, VOLUME_FIELDS), "volume_info", run, wait=False),
        _joined_query(spark, run, wait=False),
    ]
    for q in queries:
        _finish(q)
    return {name: run.out(name) for name in jobs.STATEFUL_OUTPUTS}


def stream_stateful_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream-stateful")
    paths = run_stream_stateful(spark, tables_dir, run)
    counts = []
    for name in jobs.STATEFUL_OUTPUTS:
        if name in ("high_calorie_count", "no_milk_calories"):
            table = keyed_table(spark, paths[name])
        else:
            table = spark.read.parquet(paths[name])
        counts.append(
            table.groupBy(F.lit(name).alias("output")).agg(F.count(F.lit(1)).alias("rows"))
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def stream_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous audit listing of both input feeds."""
    run = new_stream_run(spark, "stream-source-audit")
    cdc, direct = feed_streams(spark, tables_dir)
    _append(A.source_audit(direct, cdc), "source_audit", run)
    return spark.read.parquet(run.out("source_audit"))


def stream_route_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous audit listing of the routed topics with their labels
    (stream-static join with the catalog)."""
    run = new_stream_run(spark, "stream-route-audit")
    routed = D.decoded(
        D.decode_strict(logs.stream_log(spark, tables_dir, logs.ROUTED_TABLE), PRODUCT_FIELDS)
    )
    catalog = logs.read_table(spark, tables_dir, logs.CATALOG_TABLE)
    _append(A.route_audit(routed, catalog), "route_audit", run)
    return spark.read.parquet(run.out("route_audit"))


# --- restart ------------------------------------------------------------------


def _replay_streams(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None):
    cdc = D.decode_cdc(
        logs.stream_log_folder(spark, f"{source_dir}/{logs.CDC_TABLE}", max_files_per_trigger)
    )
    direct = D.decode_strict(
        logs.stream_log_folder(spark, f"{source_dir}/{logs.DIRECT_TABLE}", max_files_per_trigger),
        PRODUCT_FIELDS,
    )
    return cdc, direct


def stage_replay(
    spark: SparkSession, tables_dir: str, folder: str, files_per_feed: int | None = None,
    tables: tuple[str, ...] = (logs.CDC_TABLE, logs.DIRECT_TABLE),
) -> str:
    """Lay feeds out as several files each, one group of messages per file, so a
    file stream replays them over several micro-batches."""
    files_per_feed = files_per_feed or max(4, spark.sparkContext.defaultParallelism)
    for name in tables:
        log = logs.read_log(spark, tables_dir, name, spread=False)
        log.repartition(files_per_feed, "partition", "offset").write.mode("errorifexists").parquet(
            f"{folder}/{name}"
        )
    return folder


def stream_resume(spark: SparkSession, tables_dir: str, stops: int = 2) -> DataFrame:
    """Run the streaming routing job, stop it part-way ``stops`` times and
    restart it from the same checkpoints; returns every record written over
    all runs, which must equal one uninterrupted run."""
    run = new_stream_run(spark, "stream-resume")
    source = stage_replay(spark, tables_dir, run.out("replay"))
    for _ in range(stops):
        # One micro-batch (one file per feed), then stop: the next run resumes
        # from the committed offsets.
        q = run_landing(
            spark, tables_dir, run, trigger={"availableNow": True}, wait=False,
            source_dir=source, max_files_per_trigger=1,
        )
        _stop_after_first_batch(q)
        _route_query(spark, tables_dir, run)
    run_landing(spark, tables_dir, run, source_dir=source)
    _route_query(spark, tables_dir, run)
    return jobs.routed_output(spark, jobs.RoutingRun(run.out("landed"), run.out("routes")))


def _stop_after_first_batch(query) -> None:
    """Stop a running query once it has committed at least one new batch."""
    start = query.lastProgress["batchId"] if query.lastProgress else -1
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] > start:
            break
        time.sleep(0.2)
    query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
