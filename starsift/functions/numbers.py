"""Numeric parsing, and arithmetic that avoids floating-point rounding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.functions.text import strip

# Spark's cast also accepts NaN, Infinity, hexadecimal and suffixed forms such as "4d".
_DECIMAL_NUMBER = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double. Return null otherwise."""
    trimmed = strip(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` (both integers), rounded half up to one decimal place."""
    return floor_div(2000 * count + total, 2 * total) / 10


def hashed_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def content_fingerprint(*columns: str) -> Column:
    """Aggregate ``columns`` across all rows into a checksum that is independent of row order."""
    hash_sum = zeroifnull(F.sum(xxhash64(*columns).cast("decimal(28)")))
    return md5(concat_ws(" ", F.count("*"), hash_sum))
