"""Intermediate tables in the shared folder, size-checked broadcasts and Arrow tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.session import new_run_dir

BROADCAST_ROWS = 200_000
BATCH_ROWS = 2_000  # rows of text that travel to a Python worker at once, each way
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()  # applications that have this package on their executors


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def land(df: DataFrame, label: str) -> DataFrame:
    """Writes a table once to the shared folder and reads it from there.

    Lost executors then cost a read of the table, not the work that made it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def landed_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A table as from ``land`` that is removed again when the block ends."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for broadcast if it has at most ``rows`` narrow rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable in the executors' Python processes."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="cupline-code-"), "cupline.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def map_batches(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    spark = df.sparkSession
    ship_library(spark)
    # Texts may be long; a small batch keeps several copies of it small in every worker.
    spark.conf.set(_BATCH_CONF, str(min(int(spark.conf.get(_BATCH_CONF)), BATCH_ROWS)))
    return df.mapInArrow(run, schema)
