"""Taxi profit: takings minus a per-mile distance cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.timefn import utc_hour
from tripscope.operators.conflicts import top_k

# Distance cost in dollars per mile.
COST_PER_MILE = 0.61


def profit_by_driver(trips: DataFrame, rate: float = COST_PER_MILE) -> DataFrame:
    """Per licence: summed takings and distance, distance cost and gain."""
    agg = trips.groupBy("license").agg(
        F.sum("total_amount").alias("sum_amount"), F.sum("trip_distance").alias("sum_distance")
    )
    return agg.withColumn("cost", F.col("sum_distance") * rate).withColumn(
        "gain", F.col("sum_amount") - F.col("cost")
    )


def _mean_profit(trips: DataFrame, keys: list[str], rate: float) -> DataFrame:
    agg = trips.groupBy(*keys).agg(
        F.avg("total_amount").alias("avg_amount"),
        F.avg("surcharge").alias("avg_surcharge"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return agg.withColumn("cost", F.col("avg_distance") * rate).withColumn(
        "gain", F.col("avg_amount") - F.col("cost")
    )


def with_hour(trips: DataFrame) -> DataFrame:
    """Add ``hour``, the two-digit UTC pickup hour."""
    return trips.withColumn("hour", utc_hour(F.col("pickup_ts")))


def profit_by_hour(trips: DataFrame, rate: float = COST_PER_MILE) -> DataFrame:
    """Mean takings, surcharge and distance per trip, cost and gain, per pickup hour."""
    return _mean_profit(with_hour(trips), ["hour"], rate)


def profit_by_zone_hour(intra_zone: DataFrame, rate: float = COST_PER_MILE) -> DataFrame:
    """As ``profit_by_hour`` per zone and hour, over same-zone trips (with ``zone``)."""
    return _mean_profit(with_hour(intra_zone), ["zone", "hour"], rate)


def profit_by_vendor_hour(trips: DataFrame, rate: float = COST_PER_MILE) -> DataFrame:
    """As ``profit_by_hour`` per vendor and hour, over all trips."""
    return _mean_profit(with_hour(trips), ["vendor_id", "hour"], rate)


def top_drivers_by_gain(by_driver: DataFrame, k: int = 20) -> DataFrame:
    return top_k(by_driver, [F.col("gain").desc(), F.col("license").asc_nulls_last()], k)


def bottom_drivers_by_gain(by_driver: DataFrame, k: int = 20) -> DataFrame:
    return top_k(by_driver, [F.col("gain").asc(), F.col("license").asc_nulls_last()], k)


def ordered_report(report: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first n rows of a report ordered by ``keys``, with ``rank``."""
    return top_k(report, [F.col(k).asc() for k in keys], n)


def profit_spread(reports: dict[str, DataFrame]) -> DataFrame:
    """Per report: row count, min and max gain, and the interquartile range of gain.

    Quartiles interpolate linearly between sorted values (``percentile``).
    Reports with no rows are absent.
    """
    out = None
    for name, df in reports.items():
        s = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.min("gain").alias("min_gain"),
            F.max("gain").alias("max_gain"),
            (F.percentile("gain", 0.75) - F.percentile("gain", 0.25)).alias("iqr"),
        ).where(F.col("n") > 0).select(F.lit(name).alias("report"), "n", "min_gain", "max_gain", "iqr")
        out = s if out is None else out.unionByName(s)
    return out
