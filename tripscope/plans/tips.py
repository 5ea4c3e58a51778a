"""Tip description jobs over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import tips
from tripscope.plans.inputs import clean_trip_rows
from tripscope.session import job_folder, materialize, write_table
from tripscope.plans import reference_ctes as _R


def mean_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.mean_tip(clean_trip_rows(spark, data_dir))


def tip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tip_histogram(clean_trip_rows(spark, data_dir))


def tip_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tip_buckets(clean_trip_rows(spark, data_dir))


def tip_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tip_map_points(clean_trip_rows(spark, data_dir))


def baseline_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-tip predictor scored on the trips it was computed from."""
    return tips.mean_predictor_errors(clean_trip_rows(spark, data_dir)).select("mean_tip", "rmse", "mae") \
        .withColumnRenamed("mean_tip", "mean")


def tip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip and its errors; writes the tip histogram and the tip map points."""
    out = job_folder(spark, "tips")
    trips = materialize(clean_trip_rows(spark, data_dir).select(
        "tip_amount", "dropoff_x", "dropoff_y"))
    write_table(tips.tip_histogram(trips), f"{out}/histogram")
    write_table(tips.tip_map_points(trips), f"{out}/map_points")
    write_table(tips.mean_predictor_errors(trips), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


_HIST = """,
rng AS (SELECT min(tip_amount) AS m, max(tip_amount) AS mx, (max(tip_amount) - min(tip_amount)) / 15 AS w
        FROM clean WHERE tip_amount <= 20)"""
_BUCKET = ("CASE WHEN tip_amount >= rng.m AND tip_amount <= 1000 THEN CAST(("
           "SELECT count(*) FROM range(16) e(k) WHERE CASE WHEN k = 15 THEN rng.mx ELSE rng.m + k * rng.w END "
           "<= tip_amount) - 1 AS INTEGER) END")
MEAN_TIP_SQL = _R.CLEAN_WITH + " SELECT avg(tip_amount) AS mean_tip FROM clean"
BASELINE_TIP_MODEL_SQL = _R.CLEAN_WITH + """,
mt AS (SELECT avg(tip_amount) AS mean FROM clean)
SELECT any_value(mt.mean) AS mean, sqrt(avg((tip_amount - mt.mean) ^ 2)) AS rmse,
       avg(abs(tip_amount - mt.mean)) AS mae FROM clean, mt"""
TIP_REPORT_SQL = _R.CLEAN_WITH + """,
mt AS (SELECT avg(tip_amount) AS mean FROM clean)
SELECT count(*) AS n_trips, any_value(mt.mean) AS mean_tip, sqrt(avg((tip_amount - mt.mean) ^ 2)) AS rmse,
       avg(abs(tip_amount - mt.mean)) AS mae FROM clean, mt"""
TIP_HISTOGRAM_SQL = _R.CLEAN_WITH + _HIST + """,
binned AS (SELECT CASE WHEN rng.w = 0 THEN 0 ELSE least(CAST(floor((tip_amount - rng.m) / rng.w) AS INTEGER), 14) END AS bin
           FROM clean, rng WHERE tip_amount <= 20),
cnt AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.k AS INTEGER) AS bin, rng.m + b.k * rng.w AS lo,
       CASE WHEN b.k = 14 THEN rng.mx ELSE rng.m + (b.k + 1) * rng.w END AS hi, coalesce(cnt.n, 0) AS n
FROM range(15) b(k) CROSS JOIN rng LEFT JOIN cnt ON cnt.bin = b.k
WHERE rng.m IS NOT NULL AND (rng.w > 0 OR b.k = 0)"""
TIP_BUCKETS_SQL = _R.CLEAN_WITH + _HIST + f"""
SELECT tip_amount, {_BUCKET} AS tip_bucket FROM clean, rng"""
TIP_MAP_POINTS_SQL = _R.CLEAN_WITH + _HIST + f"""
SELECT dropoff_x, dropoff_y, tip_amount, {_BUCKET} AS tip_bucket FROM clean, rng
WHERE dropoff_x > -74.2 AND dropoff_x < -73.6 AND dropoff_y > 40.5 AND dropoff_y < 41"""
