"""Audit listings and data-quality summaries of the feeds and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.operators.decode import select_where
from cupline.operators.lookup import join_lookup
from cupline.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS, spark_type

AUDIT_POSITION = ["topic", "key", "partition", "offset"]


def source_audit(direct_frame: DataFrame, cdc_frame: DataFrame) -> DataFrame:
    """Listing of both input feeds as their consumers print them.

    Direct-feed rows appear when they decode (undecodable ones are skipped);
    change-feed rows appear decoded, or with their raw text when they do not
    decode. Tombstones never appear. ``raw`` is NULL for decoded rows.
    """
    no_raw = F.lit(None).cast("string").alias("raw")
    decoded_cols = [*[F.col(c) for c in AUDIT_POSITION], no_raw, *[F.col(c) for c in PRODUCT_COLUMNS]]
    direct = select_where(direct_frame, F.col("reason").isNull(), decoded_cols)
    # Each change-feed row is listed once: decoded, or raw when it does not
    # decode; only tombstones are left out.
    cdc = select_where(
        cdc_frame,
        F.col("value").isNotNull(),
        [
            *[F.col(c) for c in AUDIT_POSITION],
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
            *[
                F.when(F.col("reason").isNull(), F.col(f.column)).cast(spark_type(f)).alias(f.column)
                for f in PRODUCT_FIELDS
            ],
        ],
    )
    return direct.unionByName(cdc)


def route_audit(routed_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decoded routed records with the display label of their topic.

    The catalog has one row per topic and is broadcast after a size check.
    """
    labels = catalog.select("topic", "label")
    return join_lookup(routed_rows, labels, "topic").select(
        "label", *AUDIT_POSITION, *PRODUCT_COLUMNS
    )


def rejection_summary(rejected_rows: DataFrame) -> DataFrame:
    """Count of quarantined rows per (topic, reason)."""
    return rejected_rows.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rows"))


def reconciliation(frame: DataFrame) -> DataFrame:
    """Per topic of one decoded frame: input, decoded and rejected row counts.
    Computed in one pass over the frame, with partial aggregation."""
    return frame.groupBy("topic").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("decoded_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
    )


def route_counts(route_rows: DataFrame) -> DataFrame:
    """Number of records written to each routed output."""
    return route_rows.groupBy(F.col("route").alias("topic")).agg(F.count(F.lit(1)).alias("rows"))
