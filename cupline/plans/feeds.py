"""The decoded input feeds, built from a folder of log tables.

Every query starts here: each feed is scanned once from its earliest position
and decoded with its own rules. The frames keep a ``reason`` column, so the
decoded rows and the quarantine come from the same parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.operators import decode as D
from cupline.operators.routing import merge_feeds
from pyspark.sql.types import StringType, StructField, StructType

from cupline.schemas import (
    POSITION_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_FIELDS,
    record_schema,
    spark_type,
)
from cupline.session import work_dir
from cupline.sources import logs


def direct_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_strict(logs.read_log(spark, tables_dir, logs.DIRECT_TABLE), PRODUCT_FIELDS)


def cdc_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_cdc(logs.read_log(spark, tables_dir, logs.CDC_TABLE))


def direct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decoded(direct_frame(spark, tables_dir))


def cdc_rows(spark: SparkSession, tables_dir: str, on_delete: str = D.ON_DELETE_EMPTY_ROW) -> DataFrame:
    return D.ingest_cdc(logs.read_log(spark, tables_dir, logs.CDC_TABLE), on_delete)


def merged(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Both feeds decoded and merged (UNION ALL); rejected rows are absent.

    With ``columns`` only these are decoded.
    """
    cdc = D.ingest_cdc(logs.read_log(spark, tables_dir, logs.CDC_TABLE), columns=columns)
    direct = D.decoded(direct_frame(spark, tables_dir), columns=columns)
    return merge_feeds(cdc, direct, columns or MERGED_COLUMNS)


def merged_once(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The merged feed decoded once and checkpointed to the shared folder, for
    queries that read it more than once (both sides of a self-join, or several
    exports): re-reading typed columns is much cheaper than parsing the JSON
    again, and the checkpoint is a lineage cut a retried stage restarts from."""
    work_dir(spark)
    return merged(spark, tables_dir, columns).checkpoint(eager=True)


def combine(cdc: DataFrame, direct: DataFrame) -> DataFrame:
    """Both decoded feed frames in one: positions, ``reason``, ``raw`` (the
    undecoded text of rejected rows) and the 15 drink columns (NULL on rejected
    rows). Writing it once lands the typed table and the quarantine together.
    Works on batch and streaming frames alike."""

    def shape(frame: DataFrame) -> DataFrame:
        bad = F.col("reason").isNotNull()
        return frame.select(
            *POSITION_COLUMNS,
            "reason",
            F.when(bad, F.col("value")).alias("raw"),
            *[
                F.when(~bad, F.col(f.column)).cast(spark_type(f)).alias(f.column)
                for f in PRODUCT_FIELDS
            ],
        )

    return shape(cdc).unionByName(shape(direct))


def combined_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine(cdc_frame(spark, tables_dir), direct_frame(spark, tables_dir))


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rejected(direct_frame(spark, tables_dir)).unionByName(
        D.rejected(cdc_frame(spark, tables_dir))
    )


MERGED_COLUMNS = POSITION_COLUMNS + PRODUCT_COLUMNS


def landed_schema() -> StructType:
    """Schema of a landing: positions, reason, raw text, drink columns, status."""
    base = record_schema(PRODUCT_FIELDS)
    head = base.fields[:5]
    return StructType(
        [*head, StructField("reason", StringType()), StructField("raw", StringType())]
        + base.fields[5:]
        + [StructField("status", StringType())]
    )
