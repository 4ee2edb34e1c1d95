"""Column expressions that encode rows for output topics.

Records are written as camelCase JSON objects holding exactly their type's
fields. Null text is written as JSON null rather than left out, and NaN or
infinite numbers as the strings "NaN" / "Infinity", which the strict decoder
reads back to the same doubles.

The two aggregate topics carry 8-byte big-endian values: a two's-complement
long for the count, and the IEEE 754 bit pattern of the double for the sum
(every NaN as the canonical 0x7FF8000000000000).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupline.schemas import Field

_KEEP_NULLS = {"ignoreNullFields": "false"}


def record_json(fields: tuple[Field, ...], prefix: str = "") -> Column:
    """camelCase JSON text of the given fields, nulls kept."""
    struct = F.struct(*[F.col(prefix + f.column).alias(f.camel) for f in fields])
    return F.to_json(struct, _KEEP_NULLS)


def long_be8(n: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a long."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def double_be8(x: Column) -> Column:
    """8-byte big-endian IEEE 754 encoding of a double (canonical NaN)."""
    # Java methods take no null; a null number has no encoding.
    number = F.coalesce(x.cast("double"), F.lit(0.0))
    bits = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), number)
    return F.when(x.isNotNull(), long_be8(bits))
