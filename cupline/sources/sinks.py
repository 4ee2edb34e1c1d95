"""Writers for output logs, kept tables and messages.

File outputs are Parquet folders. A log output holds ``key, value, topic, ts``
plus the source position of the record it came from (``src_topic``,
``src_partition``, ``src_offset``), which a Kafka sink would carry as headers.

Messages are rows of topic, key and binary value. A destination is a function that
sends them: ``to_files`` or, with the Kafka connector on the class path,
``to_kafka``, which is untested here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.functions.encode import record_json
from cupline.schemas import Field
from cupline.session import settings

Destination = Callable[[DataFrame], None]

# Producer settings for sending to a broker: wait for every in-sync replica and
# retry transient failures.
DURABLE_PRODUCER = {"kafka.acks": "all", "kafka.retries": "3"}


# A task that writes a few folders keeps a file open for each of them. Otherwise Spark
# sorts all rows of the task by folder first, in memory that grows with the task.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def log_records(rows: DataFrame, fields: tuple[Field, ...], extra: list[str] = ()) -> DataFrame:
    """Output log records keyed by the input key: JSON value, record time and
    the source position of the record."""
    return rows.select(
        *extra,
        "key",
        record_json(fields).alias("value"),
        "ts",
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append"
) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(df.sparkSession, OPEN_FILES):
        writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> str:
    """Writes rows into a kept table, replacing the partitions they belong to.

    The new partitions take their place when all of them are written; other
    partitions stay. So writing the same rows again changes nothing. Rows of a partition
    are brought together first, so it has few files, however many tasks they come from.
    """
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return path


def to_files(path: str) -> Destination:
    """Sends messages to a folder with a sub-folder for each topic."""
    return lambda messages: messages.write.partitionBy("topic").mode("append").parquet(path)


def to_kafka(bootstrap_servers: str, options: dict[str, str] | None = None) -> Destination:
    """Sends messages to the topics of a Kafka cluster with durable producer settings."""
    settings = {"kafka.bootstrap.servers": bootstrap_servers, **DURABLE_PRODUCER, **(options or {})}
    return lambda messages: messages.write.format("kafka").options(**settings).save()
