"""Random drink records, reproducible however the cluster splits the work.

Every draw is a function of (seed, field, row id) only: the first 8 hex digits of
the MD5 of ``seed:field:id`` as an unsigned 32-bit integer. ``rand(seed)`` would
depend on how rows fall into partitions; this does not.

The size lookup compares sizes with capitalised labels while the drawn sizes
are lower case, so with ``size_match="exact"`` the size factor is always 0:
every drink has 0 ml and the base nutrition values, as the feed's original
producer writes them. ``"ignore_case"`` applies the factors, for tests and load
runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.schemas import PRODUCT_COLUMNS

# Drink sizes the generator draws from, in its order.
SIZES = ["short", "tall", "grande", "venti"]
# Size factors of the generator's size lookup, keyed by its capitalised labels.
SIZE_FACTORS = {"Short": 0.7, "Tall": 1.0, "Grande": 1.3, "Venti": 1.6}
# Number of drink names the generator picks from.
NAME_COUNT = 13
# Base value and the exclusive upper bound of the uniform draw per number field;
# the drawn value is scaled by the size factor: base + U(bound) * factor.
NUMBER_DRAWS = {
    "calories": (120.0, 150),
    "total_fat_g": (3.0, 10),
    "saturated_fat_g": (1.0, 5),
    "cholesterol_mg": (10.0, 20),
    "sodium_mg": (100.0, 150),
    "total_carbs_g": (15.0, 25),
    "sugar_g": (10.0, 20),
    "caffeine_mg": (75.0, 100),
}
SERVING_ML = 240.0
TRANS_FAT_P = 0.2  # probability of trans_fat_g "0.5" (else "0")
FIBER_P = 0.3  # probability of fiber_g "1" (else "0")

SIZE_EXACT = "exact"
SIZE_IGNORE_CASE = "ignore_case"


def _hash32(seed: int, field: str, row_id: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_int(seed: int, field: str, row_id: Column, bound: int) -> Column:
    """U(bound): a uniform integer from 0 to bound - 1."""
    return F.pmod(_hash32(seed, field, row_id), F.lit(bound))


def coin(seed: int, field: str, row_id: Column, p: float) -> Column:
    """True with probability p."""
    return (_hash32(seed, field, row_id) / F.lit(float(2**32))) < F.lit(p)


def uuid_text(seed: int, row_id: Column) -> Column:
    """A version-4-shaped UUID in lower-case hex, unique per (seed, id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("key"), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def size_factor(size: Column, size_match: str = SIZE_EXACT) -> Column:
    expr = F.lit(0.0)
    target = size if size_match == SIZE_EXACT else F.lower(size)
    for label, factor in reversed(SIZE_FACTORS.items()):
        key = label if size_match == SIZE_EXACT else label.lower()
        expr = F.when(target == F.lit(key), F.lit(factor)).otherwise(expr)
    if size_match not in (SIZE_EXACT, SIZE_IGNORE_CASE):
        raise ValueError(f"size_match must be {SIZE_EXACT!r} or {SIZE_IGNORE_CASE!r}")
    return expr


def top_names(products: DataFrame, count: int = NAME_COUNT) -> list[str]:
    """The most frequent non-null product names, ties by code-point order.

    A top-k of fixed size: only ``count`` names reach the driver.
    """
    rows = (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("product_name"))
        .limit(count)
        .collect()
    )
    return [r["product_name"] for r in rows]


def generate_products(
    spark: SparkSession,
    n: int = 3,
    seed: int = 0,
    names: list[str] | None = None,
    size_match: str = SIZE_EXACT,
    num_partitions: int | None = None,
    first_id: int = 0,
) -> DataFrame:
    """n drink records with unique UUID keys. ``names`` is the list of drink
    names to draw from (it must not be empty). Records are numbered from
    ``first_id``; other numbers of the same seed give other records."""
    return drinks(spark.range(first_id, first_id + n, numPartitions=num_partitions), seed, names, size_match)


def drinks(ids: DataFrame, seed: int, names: list[str] | None, size_match: str = SIZE_EXACT) -> DataFrame:
    """The drink records with these numbers, ``id``, in a table or a stream."""
    if not names:
        raise ValueError("generated drinks need at least one drink name")
    rid = F.col("id")
    name_array = F.array(*[F.lit(x) for x in names])
    size_array = F.array(*[F.lit(x) for x in SIZES])
    base = ids.select(
        rid,
        uuid_text(seed, rid).alias("key"),
        F.element_at(name_array, (uniform_int(seed, "product_name", rid, len(names)) + 1).cast("int")).alias("product_name"),
        F.element_at(size_array, (uniform_int(seed, "size", rid, len(SIZES)) + 1).cast("int")).alias("size"),
        uniform_int(seed, "milk", rid, 6).cast("double").alias("milk"),
        uniform_int(seed, "whip", rid, 2).cast("double").alias("whip"),
        F.when(coin(seed, "trans_fat_g", rid, TRANS_FAT_P), F.lit("0.5")).otherwise(F.lit("0")).alias("trans_fat_g"),
        F.when(coin(seed, "fiber_g", rid, FIBER_P), F.lit("1")).otherwise(F.lit("0")).alias("fiber_g"),
    )
    f = size_factor(F.col("size"), size_match)
    numbers = {
        col: (F.lit(b) + uniform_int(seed, col, rid, bound).cast("double") * f).alias(col)
        for col, (b, bound) in NUMBER_DRAWS.items()
    }
    numbers["serv_size_ml"] = (F.lit(SERVING_ML) * f).alias("serv_size_ml")
    cols = {c: F.col(c) for c in ("product_name", "size", "milk", "whip", "trans_fat_g", "fiber_g")}
    cols.update(numbers)
    return base.select("key", *[cols[c] for c in PRODUCT_COLUMNS])
