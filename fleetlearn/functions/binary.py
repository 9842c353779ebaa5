"""Byte-level access to radio frame payloads, as column expressions.

Payloads are read through their hex text: byte i (0-based) is the hex pair at
2i. Integers are big-endian; weight values are two's-complement bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_text(payload: Column) -> Column:
    return F.hex(payload)


def ubyte_at(hx: Column, i: int) -> Column:
    """Unsigned byte i (a Python int) of a hex string."""
    return F.conv(F.substr(hx, F.lit(2 * i + 1), F.lit(2)), 16, 10).cast("int")


def uint_be(hx: Column, first: int, width: int) -> Column:
    """Unsigned big-endian integer of ``width`` bytes starting at byte ``first``."""
    return F.conv(F.substr(hx, F.lit(2 * first + 1), F.lit(2 * width)), 16, 10).cast("bigint")


def signed_bytes(hx: Column, first: int, count: Column, scale: float) -> Column:
    """``count`` two's-complement bytes from byte ``first``, each divided by ``scale``."""
    idx = F.sequence(F.lit(0), count - 1)

    def value(i: Column) -> Column:
        b = F.conv(F.substr(hx, (i + first) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        return F.when(b >= 128, b - 256).otherwise(b) / F.lit(scale)

    return F.when(count > 0, F.transform(idx, value)).otherwise(F.array().cast("array<double>"))


def byte_hex(v: Column) -> Column:
    """One byte (0..255, or a signed byte) as two hex digits."""
    return F.lpad(F.hex(F.pmod(v.cast("int"), F.lit(256))), 2, "0")


def u16_hex(v: Column) -> Column:
    """An unsigned 16-bit big-endian integer as four hex digits."""
    return F.lpad(F.hex(v.cast("int")), 4, "0")
