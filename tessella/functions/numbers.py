"""Strict parsing of integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign and ASCII digits only (no blanks, decimals or hex).
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807


def plain_long(value: Column) -> Column:
    """The value as a long when it is a plain integer that fits in 64 bits, else null."""
    return F.when(value.rlike(PLAIN_INTEGER_PATTERN), value.try_cast("long"))


def is_plain_long(value: Column) -> Column:
    """True when the value is a plain integer within the signed 64-bit range."""
    return value.rlike(PLAIN_INTEGER_PATTERN) & value.try_cast("long").isNotNull()
