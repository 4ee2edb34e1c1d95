"""Outputs that are kept over many runs, and the messages of all outputs."""

import json
import math
import struct

import pytest
from logs_for_tests import make_log
from pyspark.sql import functions as F
from cupline.plans import batch, jobs
from cupline.sources.sinks import replace_partitions, write_parquet

DAY = 86_400_000
HOUR = 3_600_000


def write_feeds(spark, folder, drinks):
    make_log(spark, drinks, topic="drinks").coalesce(1).write.parquet(str(folder / "drink_feed.parquet"))
    make_log(spark, []).coalesce(1).write.parquet(str(folder / "menu_changes.parquet"))
    return str(folder)


def drink(calories, milk=0):
    return json.dumps({"calories": calories, "milk": milk})


def feeds_of_day(spark, tables, day):
    return batch.merge_feeds(spark, tables).where(F.to_date("ts") == day)


def test_stateful_outputs_twice_in_one_place(spark, small_tables, tmp_path):
    out = str(tmp_path / "out")
    counts = [jobs.output_counts(spark, jobs.run_stateful(spark, small_tables, out)).collect() for _ in range(2)]
    assert counts[0] == counts[1] and len(counts[0]) == 5


def test_kept_partitions_have_few_files(spark, tmp_path):
    """A partition's rows come from many tasks and still go to one file."""
    rows = spark.range(200).selectExpr("id", "id % 3 AS part").repartition(20)
    table = spark.read.parquet(replace_partitions(rows, str(tmp_path / "kept"), "part"))
    assert table.count() == 200 and len(table.inputFiles()) == 3


def test_folders_are_written_without_a_sort(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "id % 4 as route")
    path = write_parquet(rows, str(tmp_path / "routes"), ["route"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.last().physicalPlanDescription()
    assert spark.read.parquet(path).exceptAll(rows.selectExpr("id", "cast(route as int)")).isEmpty()
