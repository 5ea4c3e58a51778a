"""Trip time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000
SECONDS_PER_DAY = 86_400

# English three-letter weekday names, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def whole_hours(pickup_ts: Column, dropoff_ts: Column) -> Column:
    """Elapsed whole hours from pickup to drop-off, truncated toward zero.

    The remainder keeps the dividend's sign, so subtracting it truncates
    toward zero: -59 minutes is 0 hours and 3 h 59 min is 3 hours.
    """
    diff = F.unix_millis(dropoff_ts) - F.unix_millis(pickup_ts)
    return ((diff - diff % MILLIS_PER_HOUR) / MILLIS_PER_HOUR).cast("long")


def register_hours_function(spark: SparkSession, name: str = "hours") -> None:
    """Register ``name(pickup_ms, dropoff_ms)`` as a session SQL function.

    It returns the whole hours between two epoch-millisecond instants,
    truncated toward zero, and null when either is null. It is a SQL
    function, so it is inlined into the plan instead of calling Python.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(pickup_ms BIGINT, dropoff_ms BIGINT) "
        f"RETURNS BIGINT RETURN (dropoff_ms - pickup_ms) div {MILLIS_PER_HOUR}"
    )


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour of day, "00" to "23"."""
    seconds = F.unix_seconds(ts)
    return F.lpad(F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("string"), 2, "0")


def utc_weekday(ts: Column) -> Column:
    """English three-letter UTC weekday name; 1970-01-01 was a Thursday."""
    day = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)
    index = F.pmod(day + 3, F.lit(7)).cast("int")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, index + 1)


def gap_seconds(earlier_dropoff: Column, later_pickup: Column) -> Column:
    """Whole seconds from one drop-off to the next pickup."""
    return F.unix_seconds(later_pickup) - F.unix_seconds(earlier_dropoff)
