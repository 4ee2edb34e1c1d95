"""Column expressions that read typed drink fields out of parsed JSON.

The members of a record are read from its text in one pass of ``from_json``: number
fields as text, text fields as VARIANT, which keeps their JSON type. Field rules are
small expressions over these, so the generated code per row stays compact; no Python
runs in the row path. Converting members of a VARIANT one by one takes several times
as long.

Two rule sets exist:

* **strict** (direct feed and the output topics): the record is refused when a
  field holds a value of the wrong JSON type.
* **lenient** (change-data-capture feed): a field never refuses; values that do
  not convert become 0.0 for numbers and follow fixed rules for text.

The number-to-text rule matches Jackson's ``asText()``: integers keep their
digits and other numbers print as Java's ``Double.toString`` (``1.50`` gives
``1.5``, ``1.0`` stays ``1.0``). Spark's double-to-string cast prints the same.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupline.schemas import TEXT, Field

_END_MARK = "end of text"
_BAD = "_bad"  # holds a text that could not be read without a fault
# Texts must be spelled as strictly as for a VARIANT. Options also keep the fields
# together: without any, Spark reads the text once more for each field that is used.
_READ_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": _BAD}
# Spark setting that lets JSON objects repeat a field name; the last one wins.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Spark setting for the largest generated method, in bytes, and the limit of the JVM's compiler.
METHOD_LIMIT_CONF, METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


def parse(value: Column) -> Column:
    """VARIANT of the JSON value that a text begins with, or NULL; text after it is ignored."""
    return F.try_parse_json(value)


def parse_whole(value: Column) -> Column:
    """VARIANT array whose first element is the JSON value of a text, or NULL when the
    text is not exactly one JSON value.

    As the first of two array elements the text is read to its end: whatever follows
    the value breaks the array or displaces the closing mark. The value stays inside
    the array, so a long body is not copied; read it from the path ``$[0]``.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"' + _END_MARK + '"]')))
    closed = F.try_variant_get(pair, "$[1]", "string") == _END_MARK
    return F.when(closed & F.try_variant_get(pair, "$[2]", "variant").isNull(), pair)


def object_keys(text: Column) -> Column:
    """Field names of the JSON object that a valid text begins with, or NULL if it is not an object."""
    return F.json_object_keys(text)


def member(v: Column, name: str) -> Column:
    """The named member of a VARIANT object: NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, "$['" + name + "']", "variant")


def _member_types(fields: tuple[Field, ...], camel: bool) -> str:
    kinds = [("variant" if f.kind == TEXT else "string") for f in fields]
    return ", ".join(f"`{n}` {kind}" for n, kind in zip(field_names(fields, camel), kinds))


def members(text: Column, fields: tuple[Field, ...], camel: bool) -> Column:
    """The members of a JSON object that belong to a record type, read in one pass.

    Number fields come as text, text fields as VARIANT. An absent member is NULL; a
    JSON null is NULL as text and a variant null as VARIANT. See also ``well_formed``.
    """
    return F.from_json(text, f"{_member_types(fields, camel)}, {_BAD} string", _READ_OPTIONS)


def well_formed(read: Column) -> Column:
    """Whether ``members`` or ``event`` read a text without any fault. Other texts may be valid JSON too."""
    return read.isNotNull() & read[_BAD].isNull()


def _payload_type(after: str, paths: Iterable[str]) -> str:
    """Type of the payload with its after image and further members, named by path, as text."""
    groups: dict[str, list[str]] = {"after": [after]}
    for path in paths:
        outer, _, inner = path.rpartition(".")
        groups.setdefault(outer, []).append(f"`{inner}`: string")
    own = groups.pop("", [])
    return ", ".join([*own, *[f"`{name}`: struct<{', '.join(inner)}>" for name, inner in groups.items()]])


def event(value: Column, fields: tuple[Field, ...], paths: Iterable[str] = ()) -> Column:
    """A change event read in one pass that skips all but the members of ``payload.after``
    and those at ``paths`` below the payload, at most two names deep.

    The closing mark in a second array element tells whether the text is exactly one
    JSON value, as in ``parse_whole``. Use ``event_payload`` on the stored result.
    """
    item = f"payload struct<{_payload_type(_member_types(fields, camel=False), paths)}>, `{_END_MARK}` boolean"
    text = F.concat(F.lit('{"items":['), value, F.lit(',{"' + _END_MARK + '":true}]}'))
    return F.from_json(text, f"items array<struct<{item}>>, {_BAD} string", _READ_OPTIONS)


def event_payload(read: Column, fields: tuple[Field, ...], paths: Iterable[str] = ()) -> Column:
    """The payload that ``event`` read, or NULL where the event needs a closer look.

    That is so for events without an after image, for texts that are not one JSON value,
    for words in number fields, as a boolean and a string look alike here, and for
    members at ``paths`` other than whole numbers, which may be spelled in several ways.
    """
    items = read["items"]
    payload = F.get(items, F.lit(0))["payload"]
    plain = well_formed(read) & (F.size(items) == 2) & F.get(items, F.lit(1))[_END_MARK] & payload["after"].isNotNull()
    for f in fields:
        if f.kind != TEXT:
            plain = plain & ~F.coalesce(payload["after"][f.column].isin("true", "false"), F.lit(False))
    for path in paths:
        plain = plain & F.coalesce(at(payload, path).rlike("^(0|[1-9][0-9]{0,17})$"), F.lit(True))
    return F.when(plain, payload)


def at(record: Column, path: str) -> Column:
    """The member of a struct at a path of names."""
    for name in path.split("."):
        record = record[name]
    return record


# First three letters of schema_of_variant(...) mapped to a JSON kind.
_KIND_BY_PREFIX = {
    "VOI": "null",
    "STR": "string",
    "BOO": "boolean",
    "BIG": "integer",
    "INT": "integer",
    "SMA": "integer",
    "TIN": "integer",
    "DEC": "decimal",
    "DOU": "float",
    "FLO": "float",
    "OBJ": "object",
    "ARR": "array",
}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KIND_BY_PREFIX.items() for x in kv])


def kind(member_value: Column) -> Column:
    """JSON kind of a member: absent, null, string, boolean, integer, decimal,
    float, object, array or other."""
    prefix = F.substring(F.schema_of_variant(member_value), 1, 3)
    return F.when(member_value.isNull(), F.lit("absent")).otherwise(
        F.coalesce(F.element_at(_kind_map(), prefix), F.lit("other"))
    )


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _number_text(v: Column, k: Column) -> Column:
    """Text of a JSON number as Jackson prints it. Integers (also those too
    large for a long, which parse as DECIMAL(p,0) with p >= 19) keep their
    digits; other numbers print as doubles."""
    big_integer = F.schema_of_variant(v).rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    return F.when((k == "integer") | big_integer, _as_text(v)).otherwise(
        F.try_variant_get(v, "$", "double").cast("string")
    )


def _number(text: Column) -> Column:
    """The number that a text spells once trimmed, or NULL; a negative zero counts as zero.

    JSON numbers beyond the range of a double come as a word in quotes.
    """
    plain = F.when(text.isin('"Infinity"', '"-Infinity"'), F.btrim(text, F.lit('"'))).otherwise(text)
    return plain.try_cast("double") + F.lit(0.0)


def strict_number(text: Column) -> Column:
    """Value of a number field under the strict rules; NULL refuses the record.

    ``text`` is NULL exactly when the member is absent or JSON null, which gives 0.0.
    Otherwise it must spell a number (a JSON number, or a string that spells one once
    trimmed, NaN and Infinity included); other strings, booleans, objects and arrays
    refuse the record.
    """
    return F.when(text.isNull(), F.lit(0.0)).otherwise(_number(text))


def is_text(k: Column) -> Column:
    """Whether a text field takes a member of this kind under the strict rules."""
    return ~k.isin("object", "array", "other")


def strict_text(v: Column, k: Column) -> Column:
    """Value of a text field under the strict rules.

    Strings are kept unchanged, numbers become their text, booleans the words
    true/false; null or absent give NULL; objects and arrays refuse the record.
    """
    return (
        F.when(k.isin("decimal", "float"), _number_text(v, k))
        .when(k.isin("string", "integer", "boolean"), _as_text(v))
        .otherwise(F.lit(None).cast("string"))
    )


def lenient_number(text: Column, record: Column, name: str) -> Column:
    """Number field under the lenient rules: numbers, numeric strings (trimmed,
    NaN included) and booleans (true 1.0, false 0.0) convert; anything else,
    null and absent give 0.0. Only the record tells a boolean from a string."""
    word = F.try_variant_get(record, f"$['{name}']", "double")
    return F.coalesce(F.when(text.isin("true", "false"), word).otherwise(_number(text)), F.lit(0.0))


def lenient_text(v: Column, k: Column) -> Column:
    """Text field under the lenient rules: strings unchanged, numbers as text,
    booleans as words, JSON null as the text 'null', absent as NULL, and objects
    or arrays as the empty string."""
    return (
        F.when(k == "null", F.lit("null"))
        .when(k.isin("decimal", "float"), _number_text(v, k))
        .when(k.isin("object", "array"), F.lit(""))
        .when(k != "absent", _as_text(v))
    )


def field_names(fields: tuple[Field, ...], camel: bool) -> list[str]:
    return [f.camel if camel else f.column for f in fields]
