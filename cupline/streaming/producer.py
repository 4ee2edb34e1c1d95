"""A steady stream of random drinks, to feed and load-test the streaming jobs."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession

from cupline.operators import generate as G
from cupline.plans.jobs import drink_names
from cupline.streaming import jobs


def drink_stream(spark: SparkSession, names: list[str], n: int = 3, seed: int = 0, per_second: int = 1) -> DataFrame:
    """A streaming DataFrame of the first ``n`` drinks of a seed, ``per_second`` of them each second.

    Any streaming query can read it. Drinks are numbered by the clock that the query's
    checkpoint keeps, so a restart goes on where the query stopped and repeats no key.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return G.drinks(ticks.where(ticks["value"] < n).select(ticks["value"].alias("id")), seed, names)


def _all_due(query, n: int, per_second: int) -> bool:
    """Whether the query has read the second in which the last drink falls due."""
    progress = query.lastProgress
    if not progress:
        return n == 0
    seconds = json.loads(str(progress["sources"][0]["endOffset"] or 0))
    return seconds * per_second >= n


def run_producer(spark: SparkSession, names: list[str], run: jobs.StreamRun, n: int, seed: int, per_second: int, stop_after: float | None = None) -> None:
    """Writes the stream to ``run.out("drinks")`` until all drinks have come, or for ``stop_after`` seconds."""
    drinks = drink_stream(spark, names, n, seed, per_second)
    query = jobs._append(drinks, "drinks", run, {"processingTime": "1 second"}, wait=False)
    started = time.monotonic()
    while query.isActive and not _all_due(query, n, per_second):
        if stop_after is not None and time.monotonic() - started > stop_after:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def stream_generate_products(
    spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 0, per_second: int = 1
) -> DataFrame:
    """``n`` random drinks that came as a stream; the same rows as ``generate_products`` gives."""
    run = jobs.new_stream_run(spark, "stream-producer")
    names = drink_names(spark, tables_dir)
    run_producer(spark, names, run, n, seed, per_second)
    return spark.read.schema(G.drinks(spark.range(0), seed, names).schema).parquet(run.out("drinks"))
