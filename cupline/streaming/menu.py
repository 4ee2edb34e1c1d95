"""The menu table kept current as change events stream in.

The table is split into buckets of drinks. Each micro-batch merges its newest event of
every drink with what the table has, and rewrites only the buckets of these drinks.
Deleted drinks stay in the table, marked as not offered, so that an older event that
comes after the delete does not bring them back. The newest event wins whichever batch
has it, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.plans.menu import menu_events, newest_events, on_the_menu
from cupline.sources import logs
from cupline.sources.sinks import replace_partitions
from cupline.streaming import jobs

BUCKETS = 64


def merge_events(events: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Brings the table at ``path`` up to date with some change events."""
    spark = events.sparkSession
    newest = newest_events(events).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]  # at most ``buckets``
        if logs.exists(spark, path):
            known = spark.read.schema(newest.schema).parquet(path).where(F.col("bucket").isin(touched))
            merged = newest_events(newest.unionByName(known))
        else:
            merged = newest
        if touched:
            replace_partitions(merged, path, "bucket")
    finally:
        newest.unpersist()


def kept_menu(spark: SparkSession, path: str) -> DataFrame:
    """The drinks on the menu in a table that ``merge_events`` keeps."""
    return on_the_menu(spark.read.parquet(path))


def run_menu(spark: SparkSession, source_dir: str, run: jobs.StreamRun, files_per_batch: int = 1, trigger: dict | None = None):
    """Starts the streaming query that keeps ``run.out("menu")`` current from a folder of event files."""
    log = logs.stream_log_folder(spark, source_dir, files_per_batch)
    writer = menu_events(log).writeStream.foreachBatch(lambda events, _: merge_events(events, run.out("menu")))
    return jobs._start(writer, "menu", run, trigger)


def stream_current_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept menu after all change events have been read in several micro-batches.

    The log is laid out as several files first, and each micro-batch reads one.
    """
    run = jobs.new_stream_run(spark, "stream-menu")
    source = jobs.stage_replay(spark, tables_dir, run.out("replay"), jobs.REPLAY_FILES, (logs.CDC_TABLE,))
    jobs._finish(run_menu(spark, f"{source}/{logs.CDC_TABLE}", run))
    return kept_menu(spark, run.out("menu"))
