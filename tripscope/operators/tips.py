"""Tip description: mean, mean-predictor error, equal-width histogram and tip classes.

The histogram's minimum and maximum are scalar subqueries: Spark runs each
once and inlines the value, so trips are never joined to a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.cleaning import CITY_BOX, filter_bbox

HIST_BINS = 15
HIST_CAP = 20.0
BUCKET_MAX = 1000.0


def mean_tip(trips: DataFrame) -> DataFrame:
    """Mean tip over all trips, zero tips included; null when there are none."""
    return trips.agg(F.avg("tip_amount").alias("mean_tip"))


def mean_predictor_errors(trips: DataFrame) -> DataFrame:
    """Error of predicting the mean tip for every trip, on the same trips.

    ``n_trips, mean_tip, rmse, mae`` in population form: rmse is the
    population standard deviation and mae the mean absolute deviation.
    """
    mean = trips.agg(F.avg("tip_amount")).scalar()
    staged = trips.select("tip_amount", F.abs(F.col("tip_amount") - mean).alias("_dev"))
    return staged.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("tip_amount").alias("mean_tip"),
        F.stddev_pop("tip_amount").alias("rmse"),
        F.avg("_dev").alias("mae"),
    )


def _range(trips: DataFrame, cap: float) -> tuple[Column, Column]:
    capped = trips.where(F.col("tip_amount") <= cap)
    lo = capped.agg(F.min("tip_amount")).scalar()
    hi = capped.agg(F.max("tip_amount")).scalar()
    return lo, hi


def tip_histogram(trips: DataFrame, bins: int = HIST_BINS, cap: float = HIST_CAP) -> DataFrame:
    """Equal-width bins of tips <= cap from the observed minimum to maximum.

    ``bin, lo, hi, n`` for every bin, empty ones with n 0; the maximum falls
    in the last bin. One bin when minimum equals maximum; no rows when no
    tip is <= cap.
    """
    spark = trips.sparkSession
    m, M = _range(trips, cap)
    w = (M - m) / bins
    t = F.col("tip_amount")
    b = F.when(w == 0, F.lit(0)).otherwise(F.least(F.floor((t - m) / w), F.lit(bins - 1))).cast("int")
    binned = trips.where(t <= cap).select(b.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(m) + F.col("bin") * w).alias("lo"),
        F.when(F.col("bin") == bins - 1, M).otherwise(m + (F.col("bin") + 1) * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out.where(m.isNotNull() & ((w > 0) | (F.col("bin") == 0)))


def with_tip_bucket(df: DataFrame, edges_from: DataFrame, bins: int = HIST_BINS,
                    cap: float = HIST_CAP, top: float = BUCKET_MAX) -> DataFrame:
    """Add ``tip_bucket``: tip class 0..bins from the histogram edges of ``edges_from``.

    Class b holds e_b <= t < e_(b+1); the last class holds e_bins <= t <= top,
    where e_bins is the histogram maximum. Tips outside get null.
    """
    m, M = _range(edges_from, cap)
    staged = df.withColumn("_lo", m).withColumn("_hi", M)
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / bins
    edges = F.transform(
        F.sequence(F.lit(0), F.lit(bins)),
        lambda k: F.when(k == bins, hi).otherwise(lo + k * w),
    )
    tip = F.col("tip_amount")
    below = F.size(F.filter(edges, lambda e: e <= tip)) - 1
    bucket = F.when((tip >= lo) & (tip <= top), below.cast("int"))
    return staged.withColumn("tip_bucket", bucket).drop("_lo", "_hi")


def tip_buckets(trips: DataFrame) -> DataFrame:
    """Every trip's tip with its class: ``tip_amount, tip_bucket``."""
    return with_tip_bucket(trips.select("tip_amount"), trips)


def tip_map_points(trips: DataFrame, box: tuple[float, float, float, float] = CITY_BOX) -> DataFrame:
    """Drop-offs inside ``box`` with tip and tip class (edges from all of ``trips``)."""
    return with_tip_bucket(filter_bbox(trips, box), trips)
