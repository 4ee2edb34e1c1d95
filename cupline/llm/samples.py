"""Training rows for the classifiers, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MERGED = 8  # arrays that one task adds up


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fold number from the doc_id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: int | None, rows: int) -> DataFrame:
    """doc_id, text and label of at most ``rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hash of the doc_id, so the sample is
    even and repeatable. Their ids are few enough to be broadcast, which leaves
    the texts unshuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if held_out is not None:
        known = known.where(fold(F.col("doc_id")) != held_out)
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _dealt(tasks: int, task: int, arrays: Iterator[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    return ((task % tasks, array) for array in arrays)


def summed(rows: DataFrame, dtype: str) -> np.ndarray | None:
    """Sum of equally long arrays, one binary value in a row for each task.

    Tasks merge partial sums a few at a time until one is left, so the driver receives
    a single array for any number of tasks. None if there are no rows.
    """
    arrays = rows.rdd.map(lambda r: np.frombuffer(r[0], dtype))
    tasks = arrays.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        arrays = arrays.mapPartitionsWithIndex(partial(_dealt, tasks)).reduceByKey(np.add, tasks).values()
    return next(iter(arrays.collect()), None)
