"""Checks what the router really wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.operators import decode as D
from cupline.operators.lookup import join_lookup
from cupline.operators.routing import is_high_calorie, milk_route
from cupline.plans.jobs import write_and_read
from cupline.schemas import (
    POSITION_COLUMNS,
    ROUTE_COCONUT_MILK,
    ROUTE_HIGH_CALORIE,
    ROUTE_NO_MILK,
    ROUTE_OTHER_MILK,
)
from cupline.sources import logs

ROLES = [ROUTE_NO_MILK, ROUTE_COCONUT_MILK, ROUTE_OTHER_MILK, ROUTE_HIGH_CALORIE]


def routed_topics_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed topic: its records, those that do not belong there and those without their second copy.

    A drink above 200 calories is written to its milk topic and to the high-calorie
    topic, with the same key and text. The records are written to a table with a
    column for each fault.
    """
    frame = D.decode_strict(logs.read_log(spark, tables_dir, logs.ROUTED_TABLE))
    records = D.decoded(frame, columns=[*POSITION_COLUMNS, "value", "milk", "calories"])
    roles = logs.read_table(spark, tables_dir, logs.CATALOG_TABLE).where(F.col("role").isin(ROLES)).select("topic", "role")
    records = join_lookup(records, roles, "topic", "inner")
    high, in_high = is_high_calorie(F.col("calories")), F.col("role") == ROUTE_HIGH_CALORIE
    records = write_and_read(records.select(
        *POSITION_COLUMNS, "value", "role", high.alias("high"), in_high.alias("in_high"), F.sha2("value", 256).alias("body"),
        F.when(in_high, ~high).otherwise(milk_route(F.col("milk")) != F.col("role")).alias("misplaced"),
    ), "routed-records")
    # One row per text and key, so copies that were sent many times do not multiply.
    sides = records.where("high").groupBy(F.col("key").alias("k"), F.col("body").alias("b")).agg(
        F.bool_or("in_high").alias("on_high"), F.bool_or(~F.col("in_high")).alias("on_milk")
    )
    found = records.join(sides, F.col("high") & F.col("key").eqNullSafe(F.col("k")) & (F.col("body") == F.col("b")), "left")
    copied = F.when(F.col("in_high"), F.col("on_milk")).otherwise(F.col("on_high"))
    judged = found.select(*POSITION_COLUMNS, "value", "role", "misplaced", (F.col("high") & ~copied).alias("missing_copy"))
    judged = write_and_read(judged.fillna(False, ["missing_copy"]), "judged-records")
    return judged.groupBy("topic", "role").agg(
        F.count("*").alias("records"), F.count_if("misplaced").alias("misplaced"), F.count_if("missing_copy").alias("missing_copy")
    )
