"""The menu behind the change feed: its drinks now and their versions over time.

An event sets the drink ``after.id`` or deletes the drink ``before.id``. Events of one
drink are ordered by change time, log sequence number and position, with missing ones
first, so late, repeated and re-sent events change nothing. Events without an envelope
count like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupline.functions.names import plain_names
from cupline.functions.times import utc_day
from cupline.operators import decode as D
from cupline.operators.blocks import NEWEST, TOTAL, with_carry
from cupline.plans import feeds
from cupline.plans.jobs import write_and_read
from cupline.schemas import POSITION_COLUMNS, PRODUCT_COLUMNS
from cupline.sources import logs

ORDER = ["event_ms", "event_lsn", "partition", "offset"]
HOUR_MS = 3_600_000


def _whole_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("long"), F.when(number == F.floor(number), number.try_cast("long")))


def menu_events(log: DataFrame) -> DataFrame:
    """id, order columns, changed_at, ``offered`` (false for a delete) and the drink of each change event."""
    members = {"after_id": "after.id", "before_id": "before.id", "ts_ms": "ts_ms", "lsn": "source.lsn"}
    frame = D.decode_cdc(log, bare=True, members=members)
    columns = [*POSITION_COLUMNS, *members, "after_is_object", *PRODUCT_COLUMNS]
    events = D.select_where(frame, F.col("reason").isNull(), [F.col(c) for c in columns])
    named = _whole_number(F.when(F.col("after_is_object"), F.col("after_id")).otherwise(F.col("before_id")))
    return events.select(
        named.alias("id"), F.col("ts_ms").try_cast("double").alias("event_ms"), F.col("lsn").try_cast("double").alias("event_lsn"),
        "partition", "offset", F.timestamp_millis(_whole_number(F.col("ts_ms"))).alias("changed_at"),
        F.col("after_is_object").alias("offered"), *PRODUCT_COLUMNS,
    ).where("id is not null")


def newest_events(events: DataFrame) -> DataFrame:
    """The last event of each drink."""
    rest = [c for c in events.columns if c != "id"]
    newest = F.max_by(F.struct(*rest), F.struct(*ORDER))
    return events.groupBy("id").agg(newest.alias("newest")).select("id", "newest.*")


def on_the_menu(newest: DataFrame) -> DataFrame:
    return newest.where("offered").select("id", "changed_at", *PRODUCT_COLUMNS)


def current_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu after all change events, written as a table with one row per drink."""
    events = menu_events(logs.read_log(spark, tables_dir, logs.CDC_TABLE))
    return write_and_read(on_the_menu(newest_events(events)), "current-menu")


def menu_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each drink with the time it was valid, written as a table.

    A version begins when a drink appears or one of its 15 columns changes, and ends
    with the next one or a delete. Drinks that are updated all the time are compared
    hour by hour, so none of them is sorted in one task before its changes are known.
    The events are read twice for that, so they are written once decoded.
    """
    events = write_and_read(menu_events(logs.read_log(spark, tables_dir, logs.CDC_TABLE)), "menu-events")
    state = F.struct("offered", *PRODUCT_COLUMNS)
    hour = F.coalesce(F.floor(F.col("event_ms") / HOUR_MS), F.lit(-(1 << 62)))
    events = events.withColumn("state", F.when(F.col("offered"), state).otherwise(F.struct(F.lit(False).alias("offered"), *[
        F.lit(None).cast(events.schema[c].dataType).alias(c) for c in PRODUCT_COLUMNS
    ]))).withColumn("hour", hour)
    events = with_carry(events, ["id"], "hour", F.max_by("state", F.struct(*ORDER)), "carry", NEWEST)
    inside = Window.partitionBy("id", "hour").orderBy(*ORDER)
    before = F.coalesce(F.lag("state").over(inside), "carry")
    changes = events.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    by_time = Window.partitionBy("id").orderBy(*ORDER)
    begun = F.sum(F.col("offered").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    ends, ended = F.lead("changed_at").over(by_time), F.lead("offered").over(by_time)
    versions = changes.select(
        "id", begun.alias("version"), F.col("changed_at").alias("valid_from"), ends.alias("valid_to"),
        ended.isNull().alias("is_current"), *PRODUCT_COLUMNS, "offered",
    )
    return write_and_read(versions.where("offered").drop("offered"), "menu-history")


def _running_versions(records: DataFrame, versions: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds to each record how many versions with the same keys were valid at its time.

    Versions are counted up where they begin and down where they end, along one time
    line with the records. So a drink with many versions and many records takes one
    row for each of them, not one for each pair.
    """
    start, end = F.coalesce(F.unix_micros("valid_from"), F.lit(-(1 << 62))), F.unix_micros("valid_to")
    known = F.col("is_current") | F.col("valid_to").isNotNull()
    steps = F.array(F.struct(start.alias("us"), F.lit(1).alias("step")), F.struct(end.alias("us"), F.lit(-1).alias("step")))
    steps = versions.where(known).select(*keys, F.inline(steps)).where("us is not null")
    line = steps.unionByName(records.withColumns({"us": F.unix_micros("ts"), "step": F.lit(0)}), allowMissingColumns=True)
    line = with_carry(line.withColumn("hour", F.floor(F.col("us") / (1000 * HOUR_MS))), keys, "hour", F.sum("step"), "earlier", TOTAL)
    so_far = Window.partitionBy(*keys, "hour").orderBy("us").rangeBetween(Window.unboundedPreceding, 0)
    count = F.sum("step").over(so_far) + F.coalesce("earlier", F.lit(0))
    return line.withColumn(name, count).where("ts is not null").select(*records.columns, name)


def off_menu_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and drink: recorded drinks, those not on the menu then, and those with other calories.

    A record matches a version with the same name, size, milk and whip that was valid
    at its time. Names and sizes are compared without outer white space, letter case
    and differences in Unicode composition.
    """
    order = ["drink", "size", "milk", "whip"]
    plain = {"drink": plain_names(F.col("product_name")), "size": plain_names(F.col("size"))}
    versions = menu_history(spark, tables_dir).withColumns(plain)
    records = write_and_read(feeds.direct_rows(spark, tables_dir).withColumns(plain).select(*order, "calories", "ts"), "menu-records")
    can_match = F.col("drink").isNotNull() & F.col("size").isNotNull() & ~F.isnan("milk") & ~F.isnan("whip")
    # NaN calories equal nothing.
    counted = _running_versions(records.where(can_match), versions.where(can_match), order, "offered")
    exact = ~F.isnan("calories")
    priced = _running_versions(counted.where(exact), versions.where(can_match & exact), [*order, "calories"], "same_calories")
    rest = counted.where(~exact).withColumn("same_calories", F.lit(0)).unionByName(
        records.where(~can_match).withColumns({"offered": F.lit(0), "same_calories": F.lit(0)})
    )
    return priced.unionByName(rest).groupBy(utc_day(F.col("ts")).alias("day"), "drink").agg(
        F.count("*").alias("rows"), F.count_if(F.col("offered") <= 0).alias("off_menu_rows"),
        F.count_if((F.col("offered") > 0) & (F.col("same_calories") <= 0)).alias("other_calories_rows"),
    )
