"""A plain-Python model of the decoding and routing rules, for tests.

Slow and row-at-a-time on purpose: it is written directly from the rules, in a
different style from the Spark code, and serves as the brute-force version that
the Spark jobs are compared with.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

TEXT_CAMEL = ["productName", "size", "transFatG", "fiberG"]
CAMEL = [
    "productName", "size", "milk", "whip", "servSizeMl", "calories", "totalFatG",
    "saturatedFatG", "transFatG", "cholesterolMg", "sodiumMg", "totalCarbsG", "fiberG",
    "sugarG", "caffeineMg",
]
SNAKE = [
    "product_name", "size", "milk", "whip", "serv_size_ml", "calories", "total_fat_g",
    "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg", "total_carbs_g", "fiber_g",
    "sugar_g", "caffeine_mg",
]
TEXT_SNAKE = ["product_name", "size", "trans_fat_g", "fiber_g"]


class Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _load(text):
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def _num_text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    return _java_double(float(x))


def _java_double(d: float) -> str:
    """Java's Double.toString: plain digits from 1e-3 up to 1e7, otherwise
    d.dddE<exp>; always at least one digit after the point."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    a = abs(d)
    if 1e-3 <= a < 1e7:
        r = repr(a)
        return sign + (r if "." in r else r + ".0")
    t = Decimal(repr(a)).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp10 = len(digits) - 1 + t.exponent
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def _strict_number(x):
    if x is None:
        return 0.0
    if isinstance(x, bool) or isinstance(x, (dict, list)):
        raise Reject("bad_type")
    if isinstance(x, (int, float)):
        return float(x)
    s = x.strip()
    try:
        return float(s)  # accepts NaN and Infinity spellings
    except ValueError:
        raise Reject("bad_type") from None


def _strict_text(x):
    if x is None:
        return None
    if isinstance(x, (dict, list)):
        raise Reject("bad_type")
    if isinstance(x, str):
        return x
    return _num_text(x)


def decode_strict(value, allowed=CAMEL):
    """(reason, row) for a strict camelCase record; row maps snake names to values."""
    if value is None:
        return "tombstone", None
    ok, obj = _load(value)
    if not ok or not isinstance(obj, dict):
        return "malformed", None
    if any(k not in allowed for k in obj):
        return "unknown_field", None
    row = {}
    try:
        for camel, snake in zip(CAMEL, SNAKE):
            if camel not in allowed:
                continue
            x = obj.get(camel)
            row[snake] = _strict_text(x) if camel in TEXT_CAMEL else _strict_number(x)
    except Reject:
        return "bad_type", None
    return None, row


def _lenient_number(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return 0.0
    return 0.0


def _lenient_text(obj, name):
    if name not in obj:
        return None
    x = obj[name]
    if x is None:
        return "null"
    if isinstance(x, (dict, list)):
        return ""
    if isinstance(x, str):
        return x
    return _num_text(x)


def decode_cdc(value):
    """(reason, row, after_is_object) for a change-data-capture envelope."""
    if value is None:
        return "tombstone", None, False
    ok, obj = _load(value)
    if not ok:
        return "malformed", None, False
    payload = obj.get("payload") if isinstance(obj, dict) else None
    if not isinstance(payload, dict) or "after" not in payload:
        return "missing_after", None, False
    after = payload["after"]
    if not isinstance(after, dict):
        return None, {s: (None if s in TEXT_SNAKE else 0.0) for s in SNAKE}, False
    row = {}
    for s in SNAKE:
        row[s] = _lenient_text(after, s) if s in TEXT_SNAKE else _lenient_number(after.get(s))
    return None, row, True


def is_high_calorie(c):
    return c > 200 and not math.isnan(c)


def milk_route(m):
    if m == 0:
        return "no_milk"
    if m == 4:
        return "coconut_milk"
    return "other_milk"
