"""Column helpers over semi-structured JSON values held as Spark VARIANT.

Raw collector records have a dynamic schema: a field may be missing, JSON
null, a number on one record and numeric text on the next, or an object.
These helpers keep every value as VARIANT until the last projection, so the
type of each value is decided per row by built-in JVM expressions and never
by a Python UDF.
"""

from __future__ import annotations

import json as _json

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, key: str) -> Column:
    """Value of object key ``key`` as VARIANT; missing keys and JSON null give SQL NULL.

    Keys are case-sensitive. A non-object ``v`` gives NULL.
    """
    x = F.try_variant_get(v, _path(key), "variant")
    return F.when(~F.is_variant_null(x), x)


def nested(v: Column, *keys: str) -> Column:
    """Follow object keys; any intermediate value that is not an object counts as empty."""
    out = v
    for key in keys:
        out = field(F.when(is_object(out), out), key)
    return out


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean, null (SQL NULL stays NULL)."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(is_object(v), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(_is_numeric_type(t), F.lit("number"))
        .otherwise(F.lower(t))
    )


def _is_numeric_type(t: Column) -> Column:
    cond = F.lit(False)
    for name in _NUMERIC_TYPES:
        cond = cond | t.startswith(name)
    return cond


def is_object(v: Column) -> Column:
    """True when the VARIANT is a JSON object (cheap: casts to an empty struct)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def as_array(v: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def text(v: Column) -> Column:
    """VARIANT as text: strings unquoted, other values as compact JSON."""
    return F.try_variant_get(v, "$", "string")


# Compact JSON texts of the falsy values: null, false, zero (every numeric zero
# renders as one of these), the empty string, the empty list and the empty object.
FALSY_JSON = ["null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"]


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value, never NULL.

    False for null, false, 0, 0.0, "", [] and {}; true for everything else,
    including the text "false" and objects whose values are all null. The
    value is referenced once, which keeps fallback chains small.
    """
    return F.coalesce(~F.to_json(v).isin(FALSY_JSON), F.lit(False))


def first_truthy(*values: Column) -> Column:
    """``a or b or ...``: the first truthy operand, else the last operand."""
    *head, last = values
    expr = None
    for v in head:
        expr = F.when(truthy(v), v) if expr is None else expr.when(truthy(v), v)
    return last if expr is None else expr.otherwise(last)


def first_non_null(*values: Column) -> Column:
    """``a if a is not None else b``: JSON nulls are already SQL NULL here, so 0 and "" are kept."""
    return F.coalesce(*values)


def literal(value: str) -> Column:
    """A constant JSON string as VARIANT, for defaults inside fallback chains."""
    return F.parse_json(F.lit(_json.dumps(value)))
