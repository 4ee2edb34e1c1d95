"""Readers for message logs and the topic catalog.

A log is any table with the columns ``key, value, topic, partition, offset, ts``.
Batch jobs read it whole, which is reading every partition from its earliest
offset. Streaming jobs read the same folder as a file stream, or a Kafka topic
when the Kafka connector is on the class path (untested here: the connector is
not installed in this environment).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.schemas import LOG_SCHEMA

# Default table names of the two input feeds, the two projection logs, the
# routed outputs and the topic catalog.
CDC_TABLE = "menu_changes"
DIRECT_TABLE = "drink_feed"
ORDER_TABLE = "order_records"
VOLUME_TABLE = "volume_records"
ROUTED_TABLE = "routed_records"
CATALOG_TABLE = "topic_catalog"

# Small scans are dealt out over the task slots before parsing, over this many at most.
SPREAD_BELOW = 32

# Larger logs are parsed in tasks of about this many bytes of files. JSON compresses well,
# so a task over a whole split would take long and hold many times the size of the split.
TASK_BYTES = 16 << 20

LOG_COLUMNS = ["key", "topic", "partition", "offset", "ts", "value"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """A whole log table, read from the earliest position of every partition.

    Decoding JSON is the costly step, so with ``spread`` the messages are dealt out
    first, unless the scan has enough splits as it is: see ``parse_tasks``.
    """
    df = read_table(spark, tables_dir, name)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])
    if spread:
        tasks = parse_tasks(spark, table_path(tables_dir, name))
        if df.rdd.getNumPartitions() < tasks:
            df = deal_out(df, tasks)
    return df


def parse_tasks(spark: SparkSession, path: str) -> int:
    """In how many tasks to parse a log: all task slots for a small one, and as many
    more as it has files of ``TASK_BYTES``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getLength()
    return max(min(spark.sparkContext.defaultParallelism, SPREAD_BELOW), -(-size // TASK_BYTES))


def deal_out(log: DataFrame, tasks: int) -> DataFrame:
    return log.repartition(tasks, "partition", "offset")


def scan_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw rows of a log, unchanged: nothing is decoded, filtered or deduplicated."""
    return read_log(spark, tables_dir, name, spread=False).select(*LOG_COLUMNS)


def next_offset(log: DataFrame) -> int:
    """One more than the largest offset of a log; 0 for an empty one."""
    last = log.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    streaming: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic in the log shape, from the earliest offsets.

    Requires the spark-sql-kafka connector; key and value are decoded as UTF-8.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
    )


def stream_log(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log table read as a file stream from its first file.

    A table is one Parquet file or a folder of part files. A file stream takes a
    single file only through a glob, so the last letter of the name is one.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(os.path.join(tables_dir, f"{name}.parque[t]"))
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])
    return deal_out(df, parse_tasks(spark, table_path(tables_dir, name)))


def stream_log_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of log files (parquet) read as a stream, one or more files per batch.

    Each batch is dealt out over as many tasks as the whole folder needs.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return deal_out(reader.parquet(folder), parse_tasks(spark, folder))
