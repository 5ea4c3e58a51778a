"""Demand by zone and time, and drivers' working days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import demand
from tripscope.operators.timeline import driver_shifts as shifts_of, idle_gaps
from tripscope.plans import reference_ctes as _R
from tripscope.plans.inputs import clean_trip_rows, zoned_clean_trips


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-trip pickups per pickup district, weekday and hour."""
    return demand.zone_hour_demand(zoned_clean_trips(spark, data_dir))


def driver_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's days: trips, first pickup, last drop-off, busy and idle seconds."""
    zoned = zoned_clean_trips(spark, data_dir)
    gaps = idle_gaps(zoned.drop("pickup_zone"), zone_col="dropoff_zone", carry=("dropoff_ts",))
    return demand.driver_day_summary(zoned, gaps)


def earnings_with_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly earnings of trips between districts, with the wait for the next fare."""
    gaps = idle_gaps(zoned_clean_trips(spark, data_dir), zone_col="dropoff_zone", following=("dropoff_zone",),
                     carry=("pickup_zone", "pickup_ts", "dropoff_ts", "total_amount", "trip_distance"))
    return demand.earnings_with_wait(gaps)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's shifts: timelines split at idle gaps of four hours or more.

    A clean trip ends less than an hour before it starts, so trips with the same times share a shift in any order.
    """
    return shifts_of(clean_trip_rows(spark, data_dir).select("license", "pickup_ts", "dropoff_ts", "trip_distance", "total_amount"))


DRIVER_SHIFTS_SQL = _R.CLEAN_WITH + f""",
nx AS (
  SELECT *, lead(pickup_ts) OVER (PARTITION BY license ORDER BY {_R.TIMELINE_ORDER}) AS next_pickup,
         row_number() OVER (PARTITION BY license ORDER BY {_R.TIMELINE_ORDER}) AS rn
  FROM clean
),
flagged AS (
  SELECT *, CASE WHEN next_pickup IS NOT NULL AND epoch(next_pickup) - epoch(dropoff_ts) >= 14400 THEN 1 ELSE 0 END AS ends
  FROM nx
),
numbered AS (
  SELECT *, 1 + coalesce(sum(ends) OVER (PARTITION BY license ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS shift
  FROM flagged
)
SELECT license, CAST(shift AS INTEGER) AS shift, min(pickup_ts) AS start_ts, max(dropoff_ts) AS end_ts,
       count(*) AS n_trips, (epoch(max(dropoff_ts)) - epoch(min(pickup_ts))) / 3600.0 AS hours,
       sum(total_amount) AS sum_amount, sum(trip_distance) AS sum_distance
FROM numbered GROUP BY license, shift"""

ZONE_HOUR_DEMAND_SQL = _R.ZONED_WITH + """
SELECT pickup_zone, strftime(pickup_ts, '%a') AS weekday, strftime(pickup_ts, '%H') AS hour,
       count(*) AS n, avg(total_amount) AS avg_amount, avg(trip_distance) AS avg_distance
FROM zoned GROUP BY 1, 2, 3"""

DRIVER_DAY_SUMMARY_SQL = _R.GAPS_WITH.replace(
    "SELECT license, dropoff_ts, dropoff_zone,", "SELECT license, dropoff_ts, dropoff_zone, dropoff_ts AS d_ts,"
).replace(
    "SELECT dropoff_zone AS zone, CAST(epoch(next_pickup) - epoch(dropoff_ts) AS BIGINT) AS seconds, license",
    "SELECT dropoff_zone AS zone, CAST(epoch(next_pickup) - epoch(dropoff_ts) AS BIGINT) AS seconds, license, d_ts",
) + """,
per_day AS (
  SELECT license, CAST(pickup_ts AS DATE) AS day, count(*) AS n_trips, min(pickup_ts) AS first_pickup,
         max(dropoff_ts) AS last_dropoff, sum(CAST(epoch(dropoff_ts) - epoch(pickup_ts) AS BIGINT)) AS busy_seconds
  FROM zoned GROUP BY 1, 2
),
idle_day AS (
  SELECT license, CAST(d_ts AS DATE) AS day, sum(seconds) AS idle_seconds
  FROM gaps WHERE seconds > 0 AND seconds < 14400 GROUP BY 1, 2
)
SELECT p.license, p.day, p.n_trips, p.first_pickup, p.last_dropoff, p.busy_seconds,
       CAST(coalesce(i.idle_seconds, 0) AS BIGINT) AS idle_seconds
FROM per_day p LEFT JOIN idle_day i ON p.license IS NOT DISTINCT FROM i.license AND p.day = i.day"""


EARNINGS_WITH_WAIT_SQL = _R.ZONED_WITH + f""",
later AS (
  SELECT *, lead(pickup_ts) OVER w AS next_pickup, lead(dropoff_zone) OVER w AS next_zone
  FROM zoned WINDOW w AS (PARTITION BY license ORDER BY {_R.TIMELINE_ORDER})
),
waits AS (SELECT *, CAST(epoch(next_pickup) - epoch(dropoff_ts) AS BIGINT) AS wait FROM later),
sums AS (
  SELECT pickup_zone, dropoff_zone, count(*) AS trips, count(*) FILTER (next_zone = pickup_zone) AS returned,
         CAST(sum(CAST(epoch(dropoff_ts) - epoch(pickup_ts) AS BIGINT)) AS BIGINT) AS trip_seconds,
         CAST(sum(wait) AS BIGINT) AS wait_seconds, sum(total_amount - 0.61 * trip_distance) AS gain
  FROM waits WHERE wait > 0 AND wait < 14400 GROUP BY 1, 2
)
SELECT *, CASE WHEN trip_seconds + wait_seconds > 0 THEN 3600 * gain / (trip_seconds + wait_seconds) END AS gain_per_hour
FROM sums"""
