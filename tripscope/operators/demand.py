"""Demand and working-day summaries built on zoned trips and idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.timefn import gap_seconds, utc_hour, utc_weekday
from tripscope.operators.profit import COST_PER_MILE

# Gaps of this many seconds or more end a working stretch and are not idle time.
MAX_IDLE_SECONDS = 14_400


def zone_hour_demand(zoned: DataFrame) -> DataFrame:
    """Pickups per pickup zone, UTC weekday and hour, with mean takings and distance.

    ``pickup_zone, weekday, hour, n, avg_amount, avg_distance``: the table
    behind a demand heat map.
    """
    keyed = zoned.withColumn("weekday", utc_weekday(F.col("pickup_ts"))).withColumn(
        "hour", utc_hour(F.col("pickup_ts")))
    return keyed.groupBy("pickup_zone", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total_amount").alias("avg_amount"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def _day(ts: str):
    """The UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86_400).cast("int"))


def driver_day_summary(trips: DataFrame, gaps: DataFrame, max_idle: int = MAX_IDLE_SECONDS) -> DataFrame:
    """Per driver and UTC pickup day: trips, first pickup, last drop-off, busy and idle seconds.

    Busy seconds sum drop-off minus pickup of the day's trips; idle seconds
    sum the positive gaps shorter than ``max_idle`` that start with a
    drop-off of that day (``gaps`` must carry ``dropoff_ts``). Both sides
    are aggregated before they are joined, so the join sees one row per
    driver and day.
    """
    busy = F.unix_seconds("dropoff_ts") - F.unix_seconds("pickup_ts")
    key = F.coalesce(F.col("license"), F.lit("")).alias("_lk")
    per_day = trips.groupBy(key, F.col("license").isNull().alias("_ln"), _day("pickup_ts").alias("day")).agg(
        F.first("license").alias("license"),
        F.count(F.lit(1)).alias("n_trips"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("dropoff_ts").alias("last_dropoff"),
        F.sum(busy).alias("busy_seconds"),
    )
    idle = gaps.where((F.col("seconds") > 0) & (F.col("seconds") < max_idle)).groupBy(
        key, F.col("license").isNull().alias("_ln"), _day("dropoff_ts").alias("day")
    ).agg(F.sum("seconds").alias("idle_seconds"))
    out = per_day.join(idle, on=["_lk", "_ln", "day"], how="left")
    return out.select(
        "license", "day", "n_trips", "first_pickup", "last_dropoff", "busy_seconds",
        F.coalesce(F.col("idle_seconds"), F.lit(0)).cast("long").alias("idle_seconds"),
    )


def earnings_with_wait(gaps: DataFrame, max_idle: int = MAX_IDLE_SECONDS) -> DataFrame:
    """What trips from one zone to another earn per hour, the wait for the next fare included.

    ``gaps`` must carry ``pickup_zone``, ``pickup_ts``, ``dropoff_ts``, ``total_amount`` and
    ``trip_distance`` of the earlier trip and ``next_dropoff_zone`` of the later one. Trips followed
    by a positive wait shorter than ``max_idle`` count. ``returned`` are those whose next fare ends where
    they began; ``gain_per_hour`` is null when trips and waits take no time in all.
    """
    counted = gaps.where((F.col("seconds") > 0) & (F.col("seconds") < max_idle))
    out = counted.groupBy("pickup_zone", F.col("zone").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("next_dropoff_zone") == F.col("pickup_zone")).alias("returned"),
        F.sum(gap_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("trip_seconds"),
        F.sum("seconds").alias("wait_seconds"),
        F.sum(F.col("total_amount") - COST_PER_MILE * F.col("trip_distance")).alias("gain"),
    )
    seconds = F.col("trip_seconds") + F.col("wait_seconds")
    return out.withColumn("gain_per_hour", F.when(seconds > 0, 3600 * F.col("gain") / seconds))
