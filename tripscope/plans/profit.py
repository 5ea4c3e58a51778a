"""Profit reports over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import profit as pf
from tripscope.operators.zones import filter_intra_zone
from tripscope.plans.inputs import clean_trip_rows, zoned_clean_trips
from tripscope.session import job_folder, write_table
from tripscope.plans import reference_ctes as _R


def profit_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profit_by_driver(clean_trip_rows(spark, data_dir))


def profit_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profit_by_hour(clean_trip_rows(spark, data_dir))


def profit_by_vendor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profit_by_vendor_hour(clean_trip_rows(spark, data_dir))


def _zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profit_by_zone_hour(filter_intra_zone(zoned_clean_trips(spark, data_dir)))


def profit_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_hour(spark, data_dir)


def top_drivers_by_gain(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return pf.top_drivers_by_gain(profit_by_driver(spark, data_dir), k)


def bottom_drivers_by_gain(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return pf.bottom_drivers_by_gain(profit_by_driver(spark, data_dir), k)


def ordered_report(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The district-hour report's first n rows by district and hour."""
    return pf.ordered_report(_zone_hour(spark, data_dir), ["zone", "hour"], n)


def profit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of mean gain across the hour, vendor-hour and district-hour reports."""
    zoned = zoned_clean_trips(spark, data_dir)
    return pf.profit_spread({
        "hour": pf.profit_by_hour(zoned),
        "vendor_hour": pf.profit_by_vendor_hour(zoned),
        "zone_hour": pf.profit_by_zone_hour(filter_intra_zone(zoned)),
    })


def profit_reports(spark: SparkSession, data_dir: str, rate: float = pf.COST_PER_MILE) -> DataFrame:
    """Full profit job: driver report, top and bottom 20, hour, district-hour and vendor-hour.

    Clean trips are labelled and materialized once and every report reads
    them. Returns the driver report read back from its written table.
    """
    out = job_folder(spark, "profit")
    zoned = zoned_clean_trips(spark, data_dir)
    write_table(pf.profit_by_driver(zoned, rate), f"{out}/by_driver")
    by_driver = spark.read.parquet(f"{out}/by_driver")
    write_table(pf.top_drivers_by_gain(by_driver), f"{out}/top_drivers")
    write_table(pf.bottom_drivers_by_gain(by_driver), f"{out}/bottom_drivers")
    write_table(pf.profit_by_hour(zoned, rate), f"{out}/by_hour")
    write_table(pf.profit_by_zone_hour(filter_intra_zone(zoned), rate), f"{out}/by_zone_hour")
    write_table(pf.profit_by_vendor_hour(zoned, rate), f"{out}/by_vendor_hour")
    return by_driver


_HOUR = "strftime(pickup_ts, '%H')"
_MEANS = ("avg(total_amount) AS avg_amount, avg(surcharge) AS avg_surcharge, "
          "avg(trip_distance) AS avg_distance")


def _with_cost(select: str) -> str:
    return f"SELECT *, avg_distance * 0.61 AS cost, avg_amount - avg_distance * 0.61 AS gain FROM ({select})"


PROFIT_BY_DRIVER_SQL = _R.CLEAN_WITH + """
SELECT license, sum(total_amount) AS sum_amount, sum(trip_distance) AS sum_distance,
       sum(trip_distance) * 0.61 AS cost, sum(total_amount) - sum(trip_distance) * 0.61 AS gain
FROM clean GROUP BY license"""
PROFIT_REPORTS_SQL = PROFIT_BY_DRIVER_SQL
PROFIT_BY_HOUR_SQL = _R.CLEAN_WITH + " " + _with_cost(
    f"SELECT {_HOUR} AS hour, {_MEANS} FROM clean GROUP BY 1")
PROFIT_BY_VENDOR_HOUR_SQL = _R.CLEAN_WITH + " " + _with_cost(
    f"SELECT vendor_id, {_HOUR} AS hour, {_MEANS} FROM clean GROUP BY 1, 2")
PROFIT_BY_ZONE_HOUR_SQL = _R.ZONED_WITH + " " + _with_cost(
    f"SELECT dropoff_zone AS zone, {_HOUR} AS hour, {_MEANS} FROM zoned "
    "WHERE pickup_zone = dropoff_zone GROUP BY 1, 2")


def _ranked(body: str, order: str, n: int) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, * "
            f"FROM ({body}) ORDER BY {order} LIMIT {n}")


_DRIVER_BODY = PROFIT_BY_DRIVER_SQL[len(_R.CLEAN_WITH):]
TOP_DRIVERS_BY_GAIN_SQL = _R.CLEAN_WITH + " " + _ranked(_DRIVER_BODY, "gain DESC, license ASC NULLS LAST", 20)
BOTTOM_DRIVERS_BY_GAIN_SQL = _R.CLEAN_WITH + " " + _ranked(_DRIVER_BODY, "gain ASC, license ASC NULLS LAST", 20)
ORDERED_REPORT_SQL = _R.ZONED_WITH + " " + _ranked(_with_cost(
    f"SELECT dropoff_zone AS zone, {_HOUR} AS hour, {_MEANS} FROM zoned "
    "WHERE pickup_zone = dropoff_zone GROUP BY 1, 2"), "zone, hour", 200)
PROFIT_SPREAD_SQL = _R.ZONED_WITH + f""",
r_hour AS ({_with_cost(f"SELECT {_HOUR} AS hour, {_MEANS} FROM zoned GROUP BY 1")}),
r_vendor AS ({_with_cost(f"SELECT vendor_id, {_HOUR} AS hour, {_MEANS} FROM zoned GROUP BY 1, 2")}),
r_zone AS ({_with_cost(f"SELECT dropoff_zone AS zone, {_HOUR} AS hour, {_MEANS} FROM zoned WHERE pickup_zone = dropoff_zone GROUP BY 1, 2")}),
allr AS (SELECT 'hour' AS report, gain FROM r_hour UNION ALL SELECT 'vendor_hour', gain FROM r_vendor
         UNION ALL SELECT 'zone_hour', gain FROM r_zone)
SELECT report, count(*) AS n, min(gain) AS min_gain, max(gain) AS max_gain,
       quantile_cont(gain, 0.75) - quantile_cont(gain, 0.25) AS iqr
FROM allr GROUP BY report"""
