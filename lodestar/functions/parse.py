"""Strict text-to-value parsing as Column expressions.

Spark's casts are lenient (they trim white space, accept ``1d`` or
``Infinity``), so each parser first checks the text against the exact
grammar it accepts and only then casts.  All expressions stay inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else.
INT_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, or NaN, surrounded by any characters up to U+0020 (spaces, tabs, controls).
PADDED_DECIMAL_TEXT = (
    r"^[\x00-\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)[\x00-\x20]*\z"
)
# A timestamp written exactly as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Characters removed by a Java-style trim: everything up to U+0020.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def strict_int(text: Column) -> Column:
    """INT value of ``text`` if it is a sign and digits within INT range, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def is_strict_int(text: Column) -> Column:
    return strict_int(text).isNotNull()


def strict_decimal(text: Column) -> Column:
    """DOUBLE value of ``text`` if it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def padded_decimal(text: Column) -> Column:
    """DOUBLE of a decimal number or ``NaN`` with optional surrounding white space."""
    core = F.regexp_extract(text, PADDED_DECIMAL_TEXT, 1)
    return F.when(text.rlike(PADDED_DECIMAL_TEXT), core.try_cast("double"))


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's ``trim``."""
    return F.regexp_replace(text, EDGE_CONTROL, "")


def epoch_millis_utc(text: Column) -> Column:
    """Epoch milliseconds of an exact ``yyyy-MM-dd HH:mm:ss`` UTC time, else NULL.

    The date must exist in the calendar (no Feb 30) and the clock fields must
    be in range.  The result does not depend on the session time zone.
    """
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh = F.substring(text, 12, 2).try_cast("int")
    mi = F.substring(text, 15, 2).try_cast("int")
    ss = F.substring(text, 18, 2).try_cast("int")
    ok = text.rlike(TIMESTAMP_TEXT) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    seconds = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    return F.when(ok, seconds * 1000)


def trunc_div(num: Column, divisor: int) -> Column:
    """Integer division truncated toward zero (``-3599 / 3600`` is 0, ``-3600`` is -1)."""
    return ((num - num % F.lit(divisor)) / F.lit(divisor)).cast("bigint")
