"""Decode message logs into typed drink rows, with a rejection reason per row.

Each decoder returns every input row once, with the position columns, the raw
``value``, a ``reason`` that is NULL for decoded rows, and the typed fields.
``decoded()`` and ``rejected()`` split that frame, so one parse feeds both the
typed table and the quarantine, and together they account for every input row.

Reasons, first match wins: ``tombstone`` (null value), ``malformed`` (not JSON,
or for strict logs JSON that is not an object), ``missing_after`` (change feed:
no object ``payload`` holding a field ``after``), ``unknown_field`` (strict: a
field name outside the record type) and ``bad_type`` (strict: a value of a JSON
type the field refuses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupline.functions import json_fields as J
from cupline.schemas import (
    ORDER_FIELDS,
    POSITION_COLUMNS,
    PRODUCT_FIELDS,
    TEXT,
    VOLUME_FIELDS,
    Field,
)

RECORD_TYPES: dict[str, tuple[Field, ...]] = {
    "product": PRODUCT_FIELDS,
    "joined": PRODUCT_FIELDS,
    "order": ORDER_FIELDS,
    "volume": VOLUME_FIELDS,
}

ON_DELETE_EMPTY_ROW = "empty_row"
ON_DELETE_DROP = "drop"


def _prepare_session(df: DataFrame) -> None:
    # A repeated field name is legal input here and the last one counts.
    df.sparkSession.conf.set(J.ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The JVM never compiles a method beyond this size. Spark then makes shorter ones.
    df.sparkSession.conf.set(J.METHOD_LIMIT_CONF, J.METHOD_LIMIT)


def decode_strict(
    log: DataFrame,
    fields: tuple[Field, ...] = PRODUCT_FIELDS,
    keep: tuple[str, ...] = (),
    ignore_unknown: bool = False,
) -> DataFrame:
    """Decode camelCase JSON records strictly.

    A record must begin with one JSON object whose field names all belong to ``fields``
    (exact case); text after it is ignored. Number fields take JSON numbers or strings spelling a number;
    text fields take strings, numbers (as text) and booleans (as words); null and
    absent give 0.0 or NULL. Any other value type rejects the whole record.
    Columns named in ``keep`` are carried through unchanged. With ``ignore_unknown``
    other field names are allowed and left out.
    """
    _prepare_session(log)
    pos = [*POSITION_COLUMNS, *keep]
    names = J.field_names(fields, camel=True)
    read = log.select(
        *pos,
        "value",
        J.object_keys(F.col("value")).alias("_keys"),
        J.members(F.col("value"), fields, camel=True).alias("_m"),
    )
    # Only texts with a fault are parsed once more.
    valid = F.when(J.well_formed(F.col("_m")), True).otherwise(J.parse(F.col("value")).isNotNull())
    read = read.withColumn("_json", valid)
    kinds = read.select("*", *[J.kind(F.col("_m")[f.camel]).alias(f"_k_{f.column}") for f in fields if f.kind == TEXT])
    # Values come before the reason that looks at them, so each step compiles to short code.
    values = [
        J.strict_text(F.col("_m")[f.camel], F.col(f"_k_{f.column}")) if f.kind == TEXT else J.strict_number(F.col("_m")[f.camel])
        for f in fields
    ]
    typed = kinds.select(
        *pos, "value", "_json", "_keys", *[f"_k_{f.column}" for f in fields if f.kind == TEXT],
        *[value.alias(f.column) for f, value in zip(fields, values)],
    )
    all_ok = F.lit(True)
    for f in fields:
        all_ok = all_ok & (J.is_text(F.col(f"_k_{f.column}")) if f.kind == TEXT else F.col(f.column).isNotNull())
    allowed = F.array(*[F.lit(n) for n in names])
    unknown = F.lit(False) if ignore_unknown else F.size(F.array_except(F.col("_keys"), allowed)) > 0
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("_json") | F.col("_keys").isNull(), F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(~all_ok, F.lit("bad_type"))
    )
    return typed.select(*pos, "value", reason.alias("reason"), *[f.column for f in fields])


def decode_cdc(log: DataFrame, bare: bool = False, members: dict[str, str] | None = None) -> DataFrame:
    """Decode change-data-capture envelopes leniently from ``payload.after``.

    Only the after image is read; ``op``, ``before`` and timestamps are ignored,
    so updates and deletes each add a row. When ``after`` is not an object (a
    delete's null, a scalar or an array) the row is an empty drink: NULL text and
    0.0 numbers. Field names are the snake_case column names, exact case.
    The extra column ``after_is_object`` tells deletes apart.

    Usual events are read in one pass that skips the envelope. Only the others are
    parsed as a whole.

    With ``bare`` an event without the envelope, whose whole value is the payload,
    decodes too. ``members`` adds text columns: name and path below the payload.
    """
    members = members or {}
    _prepare_session(log)
    fields = PRODUCT_FIELDS
    text = [f for f in fields if f.kind == TEXT]
    paths = members.values()
    usual = log.select(*POSITION_COLUMNS, "value", J.event(F.col("value"), fields, paths).alias("_event"))
    usual = usual.select(*POSITION_COLUMNS, "value", J.event_payload(F.col("_event"), fields, paths).alias("_payload"))
    read_members = [J.at(F.col("_payload"), path).alias(f"_u_{name}") for name, path in members.items()]
    usual = usual.select(*POSITION_COLUMNS, "value", F.col("_payload")["after"].alias("_usual"), *read_members)
    is_usual = F.col("_usual").isNotNull()
    parsed = usual.select("*", F.when(~is_usual, J.parse_whole(F.col("value"))).alias("_v"))
    wrapped = F.try_variant_get("_v", "$[0].payload.after", "variant")

    def member(path: str, kind: str) -> Column:
        inside = F.try_variant_get("_v", f"$[0].payload.{path}", kind)
        return F.when(wrapped.isNull(), F.try_variant_get("_v", f"$[0].{path}", kind)).otherwise(inside) if bare else inside

    after = parsed.select(
        *POSITION_COLUMNS,
        "value",
        "_usual",
        F.col("_v").isNotNull().alias("_json"),
        member("after", "variant").alias("_after"),
        *[F.when(is_usual, F.col(f"_u_{name}")).otherwise(member(path, "string")).alias(name) for name, path in members.items()],
    )
    a = F.col("_after")
    texts = after.select("*", F.to_json(a).alias("_text"))
    read = texts.select(
        *POSITION_COLUMNS,
        "value",
        "_usual",
        "_json",
        "_after",
        *members,
        (is_usual | J.object_keys(F.col("_text")).isNotNull()).alias("after_is_object"),
        J.members(F.col("_text"), tuple(f for f in fields if f.kind != TEXT), camel=False).alias("_m"),
        *[F.when(is_usual, F.col("_usual")[f.column]).otherwise(J.member(a, f.column)).alias(f"_t_{f.column}") for f in text],
    )
    kinds = read.select(
        "*", a.isNotNull().alias("_has_after"), *[J.kind(F.col(f"_t_{f.column}")).alias(f"_k_{f.column}") for f in text]
    )
    obj = F.col("after_is_object")
    values = []
    for f in fields:
        if f.kind == TEXT:
            v = F.when(obj, J.lenient_text(F.col(f"_t_{f.column}"), F.col(f"_k_{f.column}")))
        else:
            number = F.when(is_usual, F.col("_usual")[f.column]).otherwise(F.col("_m")[f.column])
            v = F.when(obj, J.lenient_number(number, a, f.column)).otherwise(F.lit(0.0))
        values.append(v.alias(f.column))
    reason = (
        F.when(is_usual, F.lit(None))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("_json"), F.lit("malformed"))
        .when(~F.col("_has_after"), F.lit("missing_after"))
    )
    return kinds.select(*POSITION_COLUMNS, "value", reason.alias("reason"), "after_is_object", *members, *values)


def select_where(frame: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``frame.where(condition).select(columns)``, evaluated as a generator.

    The condition of a decode split refers to the parsed JSON many times. A plain
    filter would be pushed below the decoding projections, with every reference
    inlined, so each row would be parsed again per reference. A generator that
    emits zero or one row keeps the split above the decoding, and later filters
    (calories, milk, key) stop there too: each body is parsed exactly once.
    """
    one_or_none = F.array_compact(F.array(F.when(condition, F.struct(*columns))))
    return frame.select(F.inline(one_or_none))


def decoded(
    frame: DataFrame,
    fields: tuple[Field, ...] = PRODUCT_FIELDS,
    keep: tuple[str, ...] = (),
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows that decoded, as position columns plus the typed fields.

    With ``columns`` only these are built; conversions of other fields are left out.
    """
    names = (*keep, *(columns or (*POSITION_COLUMNS, *[f.column for f in fields])))
    cols = [F.col(c) for c in names]
    return select_where(frame, F.col("reason").isNull(), cols)


def rejected(frame: DataFrame) -> DataFrame:
    """Rows that did not decode, with their reason and the raw text."""
    cols = [*[F.col(c) for c in POSITION_COLUMNS], F.col("reason"), F.col("value").alias("raw")]
    return select_where(frame, F.col("reason").isNotNull(), cols)


def ingest_products(log: DataFrame) -> DataFrame:
    """Typed drink rows of a direct feed (strict camelCase records)."""
    return decoded(decode_strict(log, PRODUCT_FIELDS), PRODUCT_FIELDS)


def ingest_records(log: DataFrame, record_type: str) -> DataFrame:
    """Typed rows of an order, volume, product or joined log (strict)."""
    fields = RECORD_TYPES[record_type]
    return decoded(decode_strict(log, fields), fields)


def ingest_cdc(
    log: DataFrame, on_delete: str = ON_DELETE_EMPTY_ROW, columns: list[str] | None = None
) -> DataFrame:
    """Typed drink rows of a change feed.

    ``on_delete="empty_row"`` (the default) keeps deletes as empty drink rows;
    ``"drop"`` removes every row whose after image is not a JSON object. With
    ``columns`` only these are built.
    """
    frame = decode_cdc(log)
    if on_delete == ON_DELETE_DROP:
        keep = F.col("reason").isNull() & F.col("after_is_object")
    elif on_delete == ON_DELETE_EMPTY_ROW:
        keep = F.col("reason").isNull()
    else:
        raise ValueError(f"on_delete must be {ON_DELETE_EMPTY_ROW!r} or {ON_DELETE_DROP!r}")
    names = columns or [*POSITION_COLUMNS, *[f.column for f in PRODUCT_FIELDS]]
    return select_where(frame, keep, [F.col(c) for c in names])
