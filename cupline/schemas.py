"""Record layouts shared by every job.

A drink record has 15 fields. Our column names are snake_case. The direct feed
and every output topic spell the same fields in camelCase. Four fields are text,
the other eleven are doubles that are never null (an unset number reads as 0.0).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = "text"
NUMBER = "number"


@dataclass(frozen=True)
class Field:
    column: str  # snake_case column name, also the change-feed name
    camel: str  # camelCase name used by the direct feed and the output topics
    kind: str  # TEXT or NUMBER


# The 15 drink fields in record order: the first 4 describe the order,
# the last 11 the volume and nutrition facts.
PRODUCT_FIELDS: tuple[Field, ...] = (
    Field("product_name", "productName", TEXT),
    Field("size", "size", TEXT),
    Field("milk", "milk", NUMBER),
    Field("whip", "whip", NUMBER),
    Field("serv_size_ml", "servSizeMl", NUMBER),
    Field("calories", "calories", NUMBER),
    Field("total_fat_g", "totalFatG", NUMBER),
    Field("saturated_fat_g", "saturatedFatG", NUMBER),
    Field("trans_fat_g", "transFatG", TEXT),
    Field("cholesterol_mg", "cholesterolMg", NUMBER),
    Field("sodium_mg", "sodiumMg", NUMBER),
    Field("total_carbs_g", "totalCarbsG", NUMBER),
    Field("fiber_g", "fiberG", TEXT),
    Field("sugar_g", "sugarG", NUMBER),
    Field("caffeine_mg", "caffeineMg", NUMBER),
)

ORDER_FIELDS: tuple[Field, ...] = PRODUCT_FIELDS[:4]
VOLUME_FIELDS: tuple[Field, ...] = PRODUCT_FIELDS[4:]

PRODUCT_COLUMNS = [f.column for f in PRODUCT_FIELDS]
ORDER_COLUMNS = [f.column for f in ORDER_FIELDS]
VOLUME_COLUMNS = [f.column for f in VOLUME_FIELDS]

# Where a record sits in its log; (topic, partition, offset) names one message.
POSITION_COLUMNS = ["key", "topic", "partition", "offset", "ts"]

# The six columns of a raw message log.
LOG_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ts", TimestampType()),
    ]
)


def spark_type(field: Field):
    return StringType() if field.kind == TEXT else DoubleType()


def record_schema(fields: tuple[Field, ...], with_position: bool = True) -> StructType:
    """Schema of decoded rows: position columns, then the record's fields."""
    cols = []
    if with_position:
        cols += [f for f in LOG_SCHEMA.fields if f.name != "value"]
    cols += [StructField(f.column, spark_type(f)) for f in fields]
    return StructType(cols)


COUNT_SCHEMA = StructType([StructField("key", StringType()), StructField("value", LongType())])
SUM_SCHEMA = StructType([StructField("key", StringType()), StructField("value", DoubleType())])
CHANGELOG_SCHEMA = StructType([StructField("key", StringType()), StructField("value", BinaryType())])

# Keys under which the two all-time aggregates are published.
HIGH_CALORIE_KEY = "high_calorie"
NO_MILK_CALORIE_KEY = "no_milk_calorie"

# Routing constants: calories strictly above this are high-calorie;
# milk code 0 means no milk and 4 means coconut milk.
HIGH_CALORIE_THRESHOLD = 200.0
NO_MILK_CODE = 0.0
COCONUT_MILK_CODE = 4.0

# Route labels, also the output names of the routing job.
ROUTE_NO_MILK = "no_milk"
ROUTE_COCONUT_MILK = "coconut_milk"
ROUTE_OTHER_MILK = "other_milk"
ROUTE_HIGH_CALORIE = "high_calorie"

# Rejection reasons, in the order they are tested.
REASONS = ("tombstone", "malformed", "missing_after", "unknown_field", "bad_type")

# The interval join matches rows whose record times are at most this far apart.
JOIN_BOUND_MS = 5 * 60 * 1000
