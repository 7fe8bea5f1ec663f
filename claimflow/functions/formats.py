"""Field formats of delivered feeds and the typing of raw text fields.

A field is valid when its whole text matches its type's format and the value
converts: ints within 32 bits, dates naming a real calendar day. Empty fields
are valid; they become NULL, or '' for text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered formats, one per layout type, matched against the whole field (\A and
# \z, so a trailing newline does not pass).
INT_PATTERN = r"\A[-+]?[0-9]+\z"
FLOAT_PATTERN = r"\A[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?\z"


def _next(digits: str) -> str:
    """``digits`` after at most one character that is no digit."""
    return f"[^0-9]?(?:{digits})"


# A date, then optionally hour and minute, then optionally seconds and
# milliseconds. Which days exist is left to the conversion.
TIME_OF_DAY = (_next("[01][0-9]|2[0-3]") + _next("[0-5][0-9]")
               + f"(?:{_next('[0-5][0-9]')})?(?:{_next('[0-9]{3}')})?")
DATE_PATTERN = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{TIME_OF_DAY})?\z"

BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

# Lenient decimal text for typing without a format check: digits with an
# optional point before, among or after them and an optional exponent.
LENIENT_FLOAT_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

SPARK_TYPES = {
    "string": "string",
    "binary": "binary",
    "boolean": "boolean",
    "byte": "tinyint",
    "short": "smallint",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
}
WHOLE_NUMBERS = ("byte", "short", "int", "long")
# Money: an exact decimal of that many digits and places, e.g. decimal(18,2).
DECIMAL_TYPE = re.compile(r"decimal\(\d+,\d+\)")


def spark_type(ltype: str) -> str:
    """The Spark type of a layout type; unknown types are text."""
    return ltype if DECIMAL_TYPE.fullmatch(ltype) else SPARK_TYPES.get(ltype, "string")


def layout_type(spark_type_name: str) -> str:
    """Layout type name for a Spark simple type name; unknown types are text."""
    name = spark_type_name.lower()
    if name in SPARK_TYPES or DECIMAL_TYPE.fullmatch(name):
        return name
    return {spark: layout for layout, spark in SPARK_TYPES.items()}.get(
        name, "int" if name == "integer" else "string")


def _finite(number: Column) -> Column:
    """The number unless it overflowed."""
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def _converted(raw: Column, ltype: str) -> Column:
    """The raw text converted to ``ltype``; NULL when it does not convert.

    A decimal is rounded from its text, halves away from zero, so no binary
    rounding comes before.
    """
    if ltype in ("float", "double"):
        return _finite(raw.try_cast(ltype))
    if DECIMAL_TYPE.fullmatch(ltype):
        return F.when(_finite(raw.try_cast("float")).isNotNull(), raw.try_cast(ltype))
    if ltype == "date":
        return F.substring(raw, 1, 10).try_cast("date")
    if ltype in WHOLE_NUMBERS or ltype == "boolean":
        return raw.try_cast(SPARK_TYPES[ltype])
    return F.encode(raw, "UTF-8") if ltype == "binary" else raw


def _matches(raw: Column, ltype: str) -> Column:
    if ltype in WHOLE_NUMBERS:
        return raw.rlike(INT_PATTERN)
    if ltype in ("float", "double") or DECIMAL_TYPE.fullmatch(ltype):
        return raw.rlike(FLOAT_PATTERN)
    if ltype == "date":
        return raw.rlike(DATE_PATTERN)
    return raw.rlike(BOOLEAN_PATTERN) if ltype == "boolean" else F.lit(True)


def field_is_valid(raw: Column, ltype: str) -> Column:
    """True when a present field is empty, or matches its format and converts.

    A missing field (NULL) is not judged here: record width is checked apart.
    """
    if ltype == "string":
        return F.lit(True)
    return (raw == F.lit("")) | (_matches(raw, ltype) & _converted(raw, ltype).isNotNull())


def typed_field(raw: Column, ltype: str, strip_quotes: bool = True,
                lenient: bool = False) -> Column:
    """Typed value of a raw field.

    Empty text stays '' and loses every '"' (when ``strip_quotes``); other
    empty fields are NULL. With ``lenient`` an invalid field is NULL; otherwise
    the caller has already rejected the record and the value is simply cast.
    """
    if ltype == "string":
        return F.translate(raw, '"', "") if strip_quotes else raw
    converted = _converted(raw, ltype)
    if lenient:
        return F.when(field_is_valid(raw, ltype) & (raw != F.lit("")), converted)
    return F.when(raw != F.lit(""), converted)


def zero_default_field(raw: Column, ltype: str) -> Column:
    """Typing with no format check: dates stay text and most empty numbers are 0.

    Numbers convert from their trimmed text when it is a plain signed integer
    or decimal, booleans from exactly true or false in any case; any other text
    gives NULL. An empty byte or boolean is NULL too, empty binary has no bytes.
    """
    if ltype in ("string", "date"):
        return raw
    if ltype == "binary":
        return _converted(raw, ltype)
    if ltype == "boolean":
        return F.when(raw.rlike(BOOLEAN_PATTERN), _converted(raw, ltype))
    trimmed = F.regexp_replace(raw, r"\A\s+|\s+\z", "")
    pattern = INT_PATTERN if ltype in WHOLE_NUMBERS else LENIENT_FLOAT_PATTERN
    number = F.when(trimmed.rlike(pattern), trimmed.try_cast(spark_type(ltype)))
    if ltype == "byte":
        return number
    return F.when(raw == F.lit(""), F.lit(0).cast(spark_type(ltype))).otherwise(number)
