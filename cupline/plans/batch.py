"""Batch queries over a folder of log tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.functions.encode import double_be8, long_be8, record_json
from cupline.functions.exact import exact_sum
from cupline.operators import audit as A
from cupline.operators import decode as D
from cupline.operators import metrics as M
from cupline.operators import projections as P
from cupline.operators import routing as R
from cupline.operators.blocks import with_latest_time
from cupline.plans import feeds
from cupline.schemas import (
    HIGH_CALORIE_KEY,
    JOIN_BOUND_MS,
    NO_MILK_CALORIE_KEY,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    PRODUCT_FIELDS,
    VOLUME_FIELDS,
)
from cupline.sources import logs

CALORIES = ["calories"]

# --- raw scans --------------------------------------------------------------


def scan_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed as raw text, every row from the earliest position."""
    return logs.scan_log(spark, tables_dir, logs.CDC_TABLE)


def scan_direct(spark: SparkSession, tables_dir: str, appended: str | None = None) -> DataFrame:
    """The direct drink feed as raw text, every row from the earliest position.

    ``appended`` is a log folder that ``publish_generated_products`` has written;
    its records follow those of the table.
    """
    feed = logs.scan_log(spark, tables_dir, logs.DIRECT_TABLE)
    return feed.unionByName(spark.read.parquet(appended)) if appended else feed


# --- decoding ---------------------------------------------------------------


def ingest_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drink rows of the change feed; deletes become empty drinks."""
    return feeds.cdc_rows(spark, tables_dir)


def ingest_cdc_without_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drink rows of the change feed without deletes (after not an object)."""
    return feeds.cdc_rows(spark, tables_dir, on_delete=D.ON_DELETE_DROP)


def ingest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drink rows of the direct feed (strict camelCase records)."""
    return feeds.direct_rows(spark, tables_dir)


def ingest_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ingest_records(logs.read_log(spark, tables_dir, logs.ORDER_TABLE), "order")


def ingest_volume_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ingest_records(logs.read_log(spark, tables_dir, logs.VOLUME_TABLE), "volume")


def ingest_routed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ingest_records(logs.read_log(spark, tables_dir, logs.ROUTED_TABLE), "product")


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row that does not decode, with reason and raw text (lazy)."""
    return feeds.rejected(spark, tables_dir)


# --- merged feed, filters and routes ---------------------------------------


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.merged(spark, tables_dir)


def high_calorie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_calorie(feeds.merged(spark, tables_dir))


def route_by_milk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_by_milk(feeds.merged(spark, tables_dir))


def no_milk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.no_milk(feeds.merged(spark, tables_dir))


def coconut_milk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coconut_milk(feeds.merged(spark, tables_dir))


def other_milk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.other_milk(feeds.merged(spark, tables_dir))


def keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.keyed_records(feeds.merged(spark, tables_dir))


def processing_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, calories and milk code of every merged drink."""
    return feeds.merged(spark, tables_dir).select("product_name", "calories", "milk")


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the routing job writes to each output."""
    return A.route_counts(R.route_records(feeds.merged(spark, tables_dir)))


# --- aggregates ---------------------------------------------------------------


def high_calorie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.high_calorie_count(feeds.merged(spark, tables_dir, CALORIES))


def no_milk_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.no_milk_calories(feeds.merged(spark, tables_dir, [*CALORIES, "milk"]))


def running_high_calorie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.running_high_calorie_count(feeds.merged(spark, tables_dir, [*POSITION_COLUMNS, *CALORIES]))


def running_no_milk_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.running_no_milk_calories(feeds.merged(spark, tables_dir, [*POSITION_COLUMNS, *CALORIES, "milk"]))


def aggregate_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two aggregates as 8-byte big-endian keyed records.

    Both aggregates come from one pass over the merged feed: conditional count
    and sum, then one output row per aggregate that saw a qualifying row.
    """
    merged = feeds.merged(spark, tables_dir, [*CALORIES, "milk"])
    high = R.is_high_calorie(F.col("calories"))
    none = F.col("milk") == F.lit(0.0)
    totals = merged.agg(
        F.count_if(high).alias("high_n"),
        F.count_if(none).alias("none_n"),
        exact_sum(F.when(none, F.col("calories"))).alias("none_sum"),
    )
    rows = F.array(
        F.struct(
            F.lit(HIGH_CALORIE_KEY).alias("key"),
            long_be8(F.col("high_n")).alias("value"),
            (F.col("high_n") > 0).alias("present"),
        ),
        F.struct(
            F.lit(NO_MILK_CALORIE_KEY).alias("key"),
            double_be8(F.col("none_sum")).alias("value"),
            (F.col("none_n") > 0).alias("present"),
        ),
    )
    out = totals.select(F.inline(rows))
    return out.where("present").select("key", "value")


# --- projections and joins ---------------------------------------------------


def order_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.order_type(feeds.merged(spark, tables_dir))


def volume_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.volume_info(feeds.merged(spark, tables_dir))


def interval_join_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of keyed rows with equal key within five minutes (a self-join, so
    the decoded feed is materialized once and read by both sides)."""
    return P.interval_join_pairs(feeds.merged_once(spark, tables_dir, POSITION_COLUMNS))


def joined_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order projection joined with the volume projection of the same feed."""
    return P.joined_products(feeds.merged_once(spark, tables_dir))


def join_order_volume_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole drinks rebuilt from the separate order and volume topics."""
    orders = ingest_order_records(spark, tables_dir)
    volumes = ingest_volume_records(spark, tables_dir)
    return P.join_halves(orders, volumes, keep_positions=True)


# --- exports -----------------------------------------------------------------


def export_products_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged drink as a camelCase JSON record, nulls kept."""
    merged = feeds.merged(spark, tables_dir)
    return merged.select(*POSITION_COLUMNS, record_json(PRODUCT_FIELDS).alias("value"))


def export_projections_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order, volume and joined rows as the JSON records of their output topics."""
    merged = feeds.merged_once(spark, tables_dir)
    orders = P.order_type(merged).select(
        F.lit("order_type").alias("output"), "key", record_json(ORDER_FIELDS).alias("value")
    )
    volumes = P.volume_info(merged).select(
        F.lit("volume_info").alias("output"), "key", record_json(VOLUME_FIELDS).alias("value")
    )
    joined = P.joined_products(merged).select(
        F.lit("joined_products").alias("output"), "key", record_json(PRODUCT_FIELDS).alias("value")
    )
    return orders.unionByName(volumes).unionByName(joined)


# --- audits and quality checks -----------------------------------------------


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_audit(feeds.direct_frame(spark, tables_dir), feeds.cdc_frame(spark, tables_dir))


def route_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = ingest_routed_records(spark, tables_dir)
    catalog = logs.read_table(spark, tables_dir, logs.CATALOG_TABLE)
    return A.route_audit(routed, catalog)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rejection_summary(feeds.rejected(spark, tables_dir))


def quarantine_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and distinct messages per key and reason, to find bad producers."""
    bad = feeds.rejected(spark, tables_dir)
    # Counting each message first keeps rows without a key from meeting in one group.
    each = bad.groupBy("key", "reason", "topic", "partition", "offset").agg(F.count("*").alias("n"))
    return each.groupBy("key", "reason").agg(F.sum("n").alias("rows"), F.count("*").alias("messages"))


def late_row_report(spark: SparkSession, tables_dir: str, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Rows more than the join bound behind the latest time at a lower offset of their partition."""
    names = (logs.CDC_TABLE, logs.DIRECT_TABLE, logs.ORDER_TABLE, logs.VOLUME_TABLE)
    report = None
    for name in names:
        rows = with_latest_time(logs.read_table(spark, tables_dir, name).select(*POSITION_COLUMNS), "latest_ts")
        behind = F.unix_micros("latest_ts") - F.unix_micros("ts")
        late = rows.where(behind > bound_ms * 1000).withColumn("behind_ms", F.floor(behind / 1000).cast("long"))
        late = late.select(*POSITION_COLUMNS, "latest_ts", "behind_ms")
        report = late if report is None else report.unionByName(late)
    return report


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input feed: rows read, decoded and quarantined (input = decoded + rejected)."""
    return A.reconciliation(feeds.direct_frame(spark, tables_dir)).unionByName(
        A.reconciliation(feeds.cdc_frame(spark, tables_dir))
    )


def entry_high_calorie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum end-to-end job: scan, decode, quarantine, merge, filter, count."""
    return high_calorie_count(spark, tables_dir)
