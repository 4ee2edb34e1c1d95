"""Replays the feeds through the streaming join, one micro-batch per span of time.

The decoded feed is written once, split into steps. Each step then moves into the
folder that the stream watches, and the next one follows when the join has read it.
The join keeps running meanwhile, so its state stays open from step to step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cupline.operators.blocks import with_latest_time
from cupline.operators.joins import time_bucket
from cupline.operators.projections import joined_products
from cupline.plans import feeds
from cupline.schemas import PRODUCT_COLUMNS
from cupline.session import settings
from cupline.streaming import jobs

DAY_MS = 86_400_000
PARTITIONS = "spark.sql.shuffle.partitions"


def _stage(rows: DataFrame, step_ms: int, in_offset_order: bool, path: str) -> list[int]:
    """Writes the rows by step and returns the steps in order."""
    # In offset order a late row comes with the rows next to it in its partition.
    staged = with_latest_time(rows, "arrival", own=True) if in_offset_order else rows.withColumn("arrival", F.col("ts"))
    staged = staged.select(*rows.columns, F.floor(F.unix_millis("arrival") / F.lit(step_ms)).alias("step"))
    staged.hint("rebalance", "step").write.partitionBy("step").parquet(path)
    steps = rows.sparkSession.read.schema(staged.schema).parquet(path).select("step").distinct()
    return sorted(r["step"] for r in steps.collect())  # as many as the feeds' time span has steps


def _join_steps(spark: SparkSession, run: jobs.StreamRun, steps: list[int], schema: StructType) -> None:
    """Lets the steps arrive one by one, each when the join has read those before."""
    if not steps:
        return
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(run.root).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(run.out("arrived")))
    # Every step saves the state of all partitions, so there are no more than task slots.
    # The state of a step lies on disk, however many rows it has.
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    stored = StructType([*schema.fields, StructField("step", LongType())])
    arrived = spark.readStream.schema(stored).parquet(run.out("arrived")).select(schema.names)
    joined = jobs.stream_join_halves(*jobs._watermarked_halves(arrived))
    with settings(spark, {**jobs.JOIN_SETTINGS, PARTITIONS: str(partitions)}):
        query = jobs._append(joined, "joined", run, trigger={"processingTime": "0 seconds"}, wait=False)
    try:
        for step in steps:
            if not files.rename(path(run.out(f"staged/step={step}")), path(run.out(f"arrived/step={step}"))):
                raise OSError(f"step {step} of the replay could not be moved")
            query.processAllAvailable()
    finally:
        query.stop()


def _replay(spark: SparkSession, rows: DataFrame, step_ms: int, in_offset_order: bool) -> tuple[jobs.StreamRun, int]:
    """Replays merged rows; returns the run and its number of steps."""
    run = jobs.new_stream_run(spark, "replay")
    steps = _stage(rows, step_ms, in_offset_order, run.out("staged"))
    # Rows are judged late by the watermark of the batch before, so late rows need a batch
    # without rows after each step. In time order no row is late; only the last step has
    # such a batch, in which the state lets go of what is too old.
    with settings(spark, {jobs.IDLE_BATCHES: str(in_offset_order).lower()}):
        _join_steps(spark, run, steps[:-1], rows.schema)
    with settings(spark, {jobs.IDLE_BATCHES: "true"}):
        _join_steps(spark, run, steps[-1:], rows.schema)
    return run, len(steps)


def replay_joined_products(
    spark: SparkSession, tables_dir: str, step_ms: int = DAY_MS, in_offset_order: bool = False
) -> DataFrame:
    """The joined drinks after a replay in steps of ``step_ms``, counted from midnight UTC.

    In time order no row is late and the result equals the batch join. In offset
    order late rows arrive late, and those beyond the join's state find no partner.
    """
    # Putting rows in offset order reads them twice.
    rows = feeds.merged_once(spark, tables_dir) if in_offset_order else feeds.merged(spark, tables_dir)
    return _joined_drinks(rows, step_ms, in_offset_order)


def _joined_drinks(rows: DataFrame, step_ms: int, in_offset_order: bool) -> DataFrame:
    spark = rows.sparkSession
    run, steps = _replay(spark, rows, step_ms, in_offset_order)
    result = "key string, ts timestamp, " + ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in PRODUCT_COLUMNS)
    return spark.read.schema(result).parquet(run.out("joined")) if steps else spark.createDataFrame([], result)


def join_state_report(spark: SparkSession, tables_dir: str, step_ms: int = DAY_MS) -> DataFrame:
    """The rows that the streaming join still keeps after a replay, counted by side and record time.

    They are read from the join's state in its checkpoint. None is older than the time
    that state is kept, however long the replay was.
    """
    run, steps = _replay(spark, feeds.merged(spark, tables_dir), step_ms, False)
    if not steps:
        return spark.createDataFrame([], "side string, ts timestamp, rows long")

    def kept(side: str, join_side: str, ts: str, bucket: str) -> DataFrame:
        state = spark.read.format("statestore").option("joinSide", join_side).load(run.checkpoint("joined"))
        rows = state.select(F.lit(side).alias("side"), F.col(f"value.{ts}").alias("ts"), f"value.{bucket}")
        # The right side keeps each row in two time buckets; its own one counts.
        return rows.where(F.col(bucket) == time_bucket(F.col("ts"))).groupBy("side", "ts").agg(F.count("*").alias("rows"))

    return kept("order", "left", "o_ts", "_lb").unionByName(kept("volume", "right", "v_ts", "_rb"))


def replay_in_time_order(spark: SparkSession, tables_dir: str, step_ms: int = DAY_MS) -> DataFrame:
    """Joined drinks of a replay by record time; equal to the batch join."""
    return replay_joined_products(spark, tables_dir, step_ms)


def stream_late_join_drops(spark: SparkSession, tables_dir: str, step_ms: int = DAY_MS) -> DataFrame:
    """Joined drinks that the streaming join loses when rows arrive in offset order."""
    rows = feeds.merged_once(spark, tables_dir)
    return joined_products(rows).exceptAll(_joined_drinks(rows, step_ms, in_offset_order=True))
