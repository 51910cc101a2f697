"""Typed coercion of loosely typed JSON values into silver column types.

Every function maps a VARIANT column to a typed column and turns anything it
cannot read into NULL instead of failing the job (ANSI mode stays on, so only
``try_`` forms are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from social_lake.functions.json import _is_numeric_type
from social_lake.functions.text import strip

# Plain decimal or scientific notation, optionally signed, after stripping.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A value is read as a timestamp only when it starts with a full calendar date.
LEADING_DATE = r"^\d{4}-\d{2}-\d{2}"
# Text accepted as a flag after trimming and case-folding.
TRUE_WORDS = ["true", "1", "yes", "y"]
FALSE_WORDS = ["false", "0", "no", "n"]

# Whole numbers in plain notation, and numbers with an exponent or without digits before the point.
WHOLE_TEXT = r"(?U)^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
OTHER_TEXT = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*[eE][+-]?[0-9]+|\.[0-9]+(?:[eE][+-]?[0-9]+)?))\s*$"
# The first double above every BIGINT.
_PAST_LONG = float(1 << 63)


def _whole_double(d: Column) -> Column:
    """A double without a fraction as BIGINT. The lambda names the value once, which keeps generated code short."""
    fits = lambda x: F.when((x == F.floor(x)) & (x >= -_PAST_LONG) & (x < _PAST_LONG), x.try_cast("bigint"))
    return F.transform(F.array(d), fits)[0]


def to_count(v: Column) -> Column:
    """Counts as BIGINT: integral numbers and numeric text (``"263"``, ``" 7 "``,
    ``"12.0"``, ``"1e3"``); booleans as 1 and 0; fractions and junk such as ``1,200`` are NULL."""
    t = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint"))
        .when(t.isin("DOUBLE", "FLOAT"), _whole_double(F.try_variant_get(v, "$", "double")))
        .otherwise(F.coalesce(
            F.regexp_extract(as_text, WHOLE_TEXT, 1).try_cast("bigint"),
            _whole_double(F.regexp_extract(as_text, OTHER_TEXT, 1).try_cast("double")),
        ))
    )


def to_rate(v: Column) -> Column:
    """Fractional numbers as DOUBLE: numbers and numeric text; NaN and junk are NULL."""
    t = F.schema_of_variant(v)
    s = strip(F.try_variant_get(v, "$", "string"))
    out = (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(_is_numeric_type(t), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when((t == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast("double"))
    )
    return F.when(~F.isnan(out), out)


def to_utc_timestamp(v: Column) -> Column:
    """ISO 8601 text as a UTC TIMESTAMP, per value.

    Offsets are applied, naive values and bare dates are taken as UTC, and text
    that does not start with a calendar date (``3 days ago``, ``12:30``) or any
    non-text value is NULL. The session time zone must be UTC.
    """
    s = strip(F.try_variant_get(v, "$", "string"))
    return F.when(
        (F.schema_of_variant(v) == "STRING") & s.rlike(LEADING_DATE),
        s.try_cast("timestamp"),
    )


def to_flag(v: Column) -> Column:
    """Nullable BOOLEAN: JSON booleans pass, numbers 0 and 1 convert, and text from
    the true and false word lists converts after trimming and case-folding; all else is NULL."""
    t = F.schema_of_variant(v)
    word = F.lower(strip(F.try_variant_get(v, "$", "string")))
    num = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull(), F.lit(None).cast("boolean"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(_is_numeric_type(t) & (num == 1), F.lit(True))
        .when(_is_numeric_type(t) & (num == 0), F.lit(False))
        .when((t == "STRING") & word.isin(TRUE_WORDS), F.lit(True))
        .when((t == "STRING") & word.isin(FALSE_WORDS), F.lit(False))
    )
