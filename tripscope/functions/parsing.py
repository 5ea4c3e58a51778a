"""Strict parsers for the text columns of the raw exports.

Each parser returns a pair ``(value, ok)`` of Columns. ``ok`` is false only
for a non-null text that breaks its rule; a null text takes the default and
is always ok. All of it is built from native expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text: exactly yyyy-MM-dd HH:mm:ss with two-digit fields.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Decimal text with optional sign, fraction and exponent, or NaN / Infinity,
# with surrounding white space allowed.
DOUBLE_PATTERN = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*\z"
# Integer text: optional sign and digits only.
INT_PATTERN = r"^[+-]?\d+\z"


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null gives the epoch.

    The calendar is checked (no 32 January, no 24:00), fields must be zero
    padded and nothing may trail. The session time zone plays no part.
    """
    value = F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    epoch = F.timestamp_seconds(F.lit(0))
    out = F.when(text.isNull(), epoch).otherwise(value)
    return out, text.isNull() | value.isNotNull()


def parse_double(text: Column, default: float = 0.0) -> tuple[Column, Column]:
    """Parse decimal text (NaN and Infinity allowed); null gives ``default``."""
    shaped = text.rlike(DOUBLE_PATTERN)
    value = F.when(shaped, F.trim(text).try_cast("double"))
    out = F.when(text.isNull(), F.lit(default)).otherwise(value)
    return out, text.isNull() | value.isNotNull()


def parse_int(text: Column, default: int) -> tuple[Column, Column]:
    """Parse signed integer text within int range; null gives ``default``."""
    shaped = text.rlike(INT_PATTERN)
    value = F.when(shaped, text.try_cast("int"))
    out = F.when(text.isNull(), F.lit(default)).otherwise(value)
    return out, text.isNull() | value.isNotNull()
