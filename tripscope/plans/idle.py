"""Idle time and potential conflicts between consecutive trips of a driver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import conflicts as cf
from tripscope.operators import timeline
from tripscope.plans.inputs import clean_trip_rows, gap_rows
from tripscope.session import job_folder, write_table
from tripscope.plans import reference_ctes as _R


def driver_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips numbered 1, 2, ... per driver in pickup order."""
    return timeline.driver_timeline(clean_trip_rows(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_rows(spark, data_dir)


def idle_stats_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of positive idle gaps per drop-off district, written."""
    path = job_folder(spark, "idle-stats") + "/by_zone"
    write_table(cf.idle_stats_by_zone(gap_rows(spark, data_dir)), path)
    return spark.read.parquet(path)


def idle_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.idle_quantile(gap_rows(spark, data_dir))


def approx_idle_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.approx_idle_quantile(gap_rows(spark, data_dir))


def _conflicts(spark: SparkSession, data_dir: str):
    gaps = gap_rows(spark, data_dir)
    return gaps, cf.threshold_value(cf.idle_quantile(gaps))


def conflicts_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps, threshold = _conflicts(spark, data_dir)
    return cf.conflicts_by_driver(gaps, threshold)


def conflicts_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps, threshold = _conflicts(spark, data_dir)
    return cf.conflicts_by_zone(gaps, threshold)


def conflicts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps, threshold = _conflicts(spark, data_dir)
    return cf.conflicts_total(cf.conflicts_by_driver(gaps, threshold))


def top_conflict_drivers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    gaps, threshold = _conflicts(spark, data_dir)
    return cf.top_conflict_drivers(cf.conflicts_by_driver(gaps, threshold), k)


def conflict_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers' conflicts beside those that the districts they wait in explain."""
    gaps, threshold = _conflicts(spark, data_dir)
    return cf.conflict_excess(gaps, threshold)


def sql_over_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register per-driver conflict counts as a view and total them in SQL."""
    gaps, threshold = _conflicts(spark, data_dir)
    view = f"conflict_counts_{uuid.uuid4().hex[:8]}"
    cf.conflicts_by_driver(gaps, threshold).createOrReplaceTempView(view)
    return spark.sql(f"SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total FROM {view}")


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold once, conflicts per driver, per district and in total, written and checked.

    Returns per-driver counts with the threshold on each row.
    """
    out = job_folder(spark, "conflicts")
    gaps = gap_rows(spark, data_dir)
    write_table(cf.idle_quantile(gaps), f"{out}/threshold")
    threshold_df = spark.read.parquet(f"{out}/threshold")
    threshold = cf.threshold_value(threshold_df)
    write_table(cf.conflicts_by_driver(gaps, threshold), f"{out}/by_driver")
    write_table(cf.conflicts_by_zone(gaps, threshold), f"{out}/by_zone")
    by_driver = spark.read.parquet(f"{out}/by_driver")
    write_table(cf.conflicts_total(by_driver), f"{out}/total")
    total = spark.read.parquet(f"{out}/total").first()["total"]
    by_zone = spark.read.parquet(f"{out}/by_zone").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    by_driver_sum = by_driver.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if not total == by_zone == by_driver_sum:
        raise AssertionError(
            f"conflict totals disagree: total {total}, by zone {by_zone}, by driver {by_driver_sum}"
        )
    return by_driver.withColumn("threshold", threshold.cast("long"))


def short_trips_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.short_trips_by_driver(clean_trip_rows(spark, data_dir))


# DuckDB reference SQL of the deterministic jobs above (checked by the tests).

IDLE_GAPS_SQL = _R.GAPS_WITH + " SELECT zone, seconds, license FROM gaps"
IDLE_STATS_BY_ZONE_SQL = _R.GAPS_WITH + """
SELECT zone, avg(seconds) AS avg_seconds, stddev_samp(seconds) AS stddev_seconds
FROM gaps WHERE seconds > 0 GROUP BY zone"""
IDLE_QUANTILE_SQL = _R.GAPS_WITH + " SELECT threshold, n_gaps FROM thr"
CONFLICTS_BY_DRIVER_SQL = _R.GAPS_WITH + " SELECT license, count(*) AS n FROM conf GROUP BY license"
CONFLICTS_BY_ZONE_SQL = _R.GAPS_WITH + " SELECT zone, count(*) AS n FROM conf GROUP BY zone"
CONFLICT_EXCESS_SQL = _R.GAPS_WITH + """,
waits AS (SELECT license, zone, CAST(seconds < threshold AS INTEGER) AS hit FROM gaps, thr WHERE seconds > 0 AND seconds < 14400),
rates AS (SELECT zone, avg(hit) AS rate FROM waits GROUP BY zone)
SELECT license, count(*) AS gaps, CAST(sum(hit) AS BIGINT) AS conflicts, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN sum(hit) / sum(rate) END AS ratio
FROM waits JOIN rates USING (zone) GROUP BY license"""
CONFLICTS_TOTAL_SQL = _R.GAPS_WITH + " SELECT count(*) AS total FROM conf"
SQL_OVER_RESULTS_SQL = CONFLICTS_TOTAL_SQL
TOP_CONFLICT_DRIVERS_SQL = _R.GAPS_WITH + """,
byd AS (SELECT license, count(*) AS n FROM conf GROUP BY license)
SELECT CAST(row_number() OVER (ORDER BY n DESC, license ASC NULLS LAST) AS INTEGER) AS rank, license, n
FROM byd ORDER BY n DESC, license ASC NULLS LAST LIMIT 20"""
CONFLICT_REPORT_SQL = _R.GAPS_WITH + """
SELECT license, count(*) AS n, any_value(thr.threshold) AS threshold FROM conf, thr GROUP BY license"""
SHORT_TRIPS_BY_DRIVER_SQL = _R.CLEAN_WITH + """,
q AS (SELECT quantile_disc(trip_time_secs, 0.05) AS q FROM clean WHERE trip_time_secs > 0)
SELECT license, count(*) AS n FROM clean, q WHERE trip_time_secs > 0 AND trip_time_secs < q.q
GROUP BY license"""
DRIVER_TIMELINE_SQL = _R.CLEAN_WITH + f"""
SELECT * EXCLUDE (trip_id),
       CAST(row_number() OVER (PARTITION BY license ORDER BY {_R.TIMELINE_ORDER}) AS INTEGER) AS seq
FROM clean"""
