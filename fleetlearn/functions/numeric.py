"""Parsing measurement text into doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal can hold, plus the white space that may pad it.
DECIMAL_CHARS = "0123456789+-.eE \t\n\x0b\f\r"


def parse_decimal(col: Column) -> Column:
    """Text to double: a plain decimal, optionally padded with white space,
    becomes its value; anything else is NULL.

    Spark's cast also accepts forms such as ``1d``, ``NaN``, ``Infinity`` or hex
    floats, and each of those needs a character outside ``DECIMAL_CHARS``, so a
    character check before the cast (a cheap ``translate``, no regular
    expression) leaves exactly the signed decimals with an optional exponent;
    misplaced signs, dots or inner spaces fail the cast itself. Values that
    overflow to infinity are NULL.
    """
    text = col.cast("string")
    value = F.when(F.translate(text, DECIMAL_CHARS, "") == "", text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_bad_text(col: Column) -> Column:
    """True where non-NULL text did not parse to a finite double."""
    return col.isNotNull() & parse_decimal(col).isNull()
