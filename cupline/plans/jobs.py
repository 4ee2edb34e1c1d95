"""End-to-end batch jobs that write outputs.

Each job writes under a fresh run folder inside the shared work folder (see
``cupline.session``) and returns a lazy DataFrame over what it wrote, so the
result can be checked against the inputs.

The routing job and the aggregate job first *land* both decoded feeds once:
a single pass writes typed rows and quarantined rows side by side, partitioned
by status. Every output then reads the landed Parquet instead of parsing the
JSON again, and the landed table is also a lineage cut a retried stage can
restart from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from cupline.functions.encode import record_json
from cupline.operators import decode as D
from cupline.operators import generate as G
from cupline.operators import routing as R
from cupline.plans import daily, feeds
from cupline.schemas import (
    LOG_SCHEMA,
    POSITION_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_FIELDS,
)
from cupline.session import new_run_dir
from cupline.sources import logs
from cupline.sources.sinks import log_records, write_parquet

DECODED = "decoded"
REJECTED = "rejected"


def write_and_read(rows: DataFrame, label: str) -> DataFrame:
    """Writes a table to a fresh folder and returns it from there."""
    path = new_run_dir(rows.sparkSession, label)
    write_parquet(rows, path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- landing ---------------------------------------------------------------


def land_feeds(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Decode both feeds once and write typed and rejected rows in one pass."""
    frame = feeds.combined_frame(spark, tables_dir).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(DECODED)).otherwise(F.lit(REJECTED))
    )
    return write_parquet(frame, path, partition_by=["status"], mode="errorifexists")


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The merged feed read back from a landing (partition-pruned to decoded rows)."""
    return (
        spark.read.schema(feeds.landed_schema()).parquet(path)
        .where(F.col("status") == DECODED)
        .select(*POSITION_COLUMNS, *PRODUCT_COLUMNS)
    )


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(feeds.landed_schema()).parquet(path)
        .where(F.col("status") == REJECTED)
        .select(*POSITION_COLUMNS, "reason", "raw")
    )


_LOG_RECORD = [
    ("key", StringType()), ("value", StringType()), ("ts", TimestampType()), ("src_topic", StringType()),
    ("src_partition", IntegerType()), ("src_offset", LongType()), ("route", StringType()),
]


def _read_log_records(spark: SparkSession, path: str, fields, keep: tuple[str, ...] = ()):
    """Decode written log records back into typed rows at their source position."""
    # The schema is given because a run in which every row was rejected writes no file.
    shape = StructType([StructField(n, t) for n, t in _LOG_RECORD if n != "route" or n in keep])
    written = spark.read.schema(shape).parquet(path).select(
        *keep,
        "key",
        "value",
        F.col("src_topic").alias("topic"),
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        "ts",
    )
    return D.decoded(D.decode_strict(written, fields, keep), fields, keep)


# --- quarantine ------------------------------------------------------------


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every undecodable feed row to a quarantine table (reason and raw
    text) and return the table."""
    path = new_run_dir(spark, "quarantine")
    write_parquet(feeds.rejected(spark, tables_dir), path, mode="errorifexists")
    return spark.read.parquet(path)


# --- routing job -------------------------------------------------------------


@dataclass(frozen=True)
class RoutingRun:
    landed: str
    routes: str


def run_routing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> RoutingRun:
    """Decode both feeds, quarantine bad rows, and write each drink to its milk
    route and, above 200 calories, also to the high-calorie route.

    Routes are folders ``route=<name>`` of camelCase JSON records keyed by the
    input key.
    """
    out = out_dir or new_run_dir(spark, "route-feeds")
    landed = land_feeds(spark, tables_dir, f"{out}/landed")
    routed = R.route_records(landed_rows(spark, landed))
    records = log_records(routed, PRODUCT_FIELDS, ["route"])
    routes = write_parquet(records, f"{out}/routes", partition_by=["route"], mode="errorifexists")
    return RoutingRun(landed, routes)


def routed_output(spark: SparkSession, run: RoutingRun) -> DataFrame:
    """The records a routing run wrote, decoded back to drink rows."""
    rows = _read_log_records(spark, run.routes, PRODUCT_FIELDS, keep=("route",))
    return rows.select("route", *POSITION_COLUMNS, *PRODUCT_COLUMNS)


def route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the routing job end to end and return every record it wrote, typed."""
    run = run_routing(spark, tables_dir)
    routed = R.route_records(landed_rows(spark, run.landed))
    return routed.select("route", *POSITION_COLUMNS, *PRODUCT_COLUMNS)


# --- aggregate job -----------------------------------------------------------

STATEFUL_OUTPUTS = daily.OUTPUTS


def run_stateful(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the five outputs of the aggregate job: the two all-time aggregates
    as keyed tables (typed value plus the 8-byte changelog encoding), and the
    order, volume and joined records as camelCase JSON logs.

    ``out_dir`` may hold the outputs of earlier runs. Days that both have are
    replaced and the aggregates are updated in place. Each run has a landing of its own.
    """
    out = out_dir or new_run_dir(spark, "stateful-outputs")
    landed = land_feeds(spark, tables_dir, new_run_dir(spark, "stateful-landing"))
    daily.load_days(landed_rows(spark, landed), out)
    return {"landed": landed, **{name: f"{out}/{name}" for name in STATEFUL_OUTPUTS}}


def output_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows held by each output that has rows."""
    counts = [
        spark.read.schema("key string").parquet(paths[name])
        .groupBy(F.lit(name).alias("output"))
        .agg(F.count(F.lit(1)).alias("rows"))
        for name in STATEFUL_OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def stateful_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the aggregate job end to end and report the rows of each output."""
    return output_counts(spark, run_stateful(spark, tables_dir))


# --- generator ---------------------------------------------------------------


def drink_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """The generator's drink names: the most frequent names of the direct feed."""
    return G.top_names(feeds.direct_rows(spark, tables_dir))


def generate_products(spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 0) -> DataFrame:
    """n random drinks with the exact, case-sensitive size lookup (size factor 0)."""
    names = drink_names(spark, tables_dir)
    return G.generate_products(spark, n, seed, names, size_match=G.SIZE_EXACT)


def generate_products_scaled(
    spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 0
) -> DataFrame:
    """n random drinks with size factors applied regardless of letter case."""
    names = drink_names(spark, tables_dir)
    return G.generate_products(spark, n, seed, names, size_match=G.SIZE_IGNORE_CASE)


def direct_topic(spark: SparkSession, tables_dir: str) -> str:
    """Topic of the direct feed, from the catalog (one topic per role)."""
    rows = (
        logs.read_table(spark, tables_dir, logs.CATALOG_TABLE)
        .where(F.col("role") == "direct")
        .select("topic")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError("the topic catalog must name exactly one direct feed")
    return rows[0]["topic"]


def publish_generated_products(
    spark: SparkSession, tables_dir: str, n: int = 3, seed: int = 0, log_dir: str | None = None
) -> DataFrame:
    """Generate n drinks, append them to the direct feed as keyed camelCase JSON
    and return the appended records.

    The feed's table is read-only, so records go to a log folder of the same shape
    that ``batch.scan_direct`` reads behind the table. Offsets go on where the feed
    ends, and records are numbered on from those already in the folder, so calls
    with the same seed never repeat a key.
    """
    topic = direct_topic(spark, tables_dir)
    path = log_dir or new_run_dir(spark, "direct-feed-log")
    feed = logs.read_table(spark, tables_dir, logs.DIRECT_TABLE).select("offset")
    start, earlier = logs.next_offset(feed), 0
    if logs.exists(spark, path):
        known = spark.read.schema(LOG_SCHEMA).parquet(path)
        earlier, start = known.count(), max(start, logs.next_offset(known))
    names = drink_names(spark, tables_dir)
    generated = G.generate_products(spark, n, seed, names, first_id=earlier, num_partitions=1 if n < 10_000 else None)
    ids = {"partition": F.lit(0), "offset": F.lit(start) + F.monotonically_increasing_id()}
    records = generated.select("key", record_json(PRODUCT_FIELDS).alias("value")).withColumns(
        {"topic": F.lit(topic), **ids, "ts": F.current_timestamp()}
    )
    write_parquet(records.select([f.name for f in LOG_SCHEMA.fields]), path)
    appended = spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col("offset") >= start)
    return appended.select("key", "topic", "value")
