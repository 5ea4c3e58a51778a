"""Cleaning filters and samples over typed or merged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.timefn import whole_hours

# City box for the tip map: strict bounds on drop-off longitude and latitude.
CITY_BOX = (-74.2, -73.6, 40.5, 41.0)


def filter_duration(trips: DataFrame, lo: int = 0, hi: int = 3) -> DataFrame:
    """Keep trips whose whole hours (truncated toward zero) lie in [lo, hi]."""
    h = whole_hours(F.col("pickup_ts"), F.col("dropoff_ts"))
    return trips.where(h.between(lo, hi))


def filter_missing_coords(trips: DataFrame) -> DataFrame:
    """Drop trips with a zero in any of their four coordinates (NaN is kept)."""
    cond = None
    for c in ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y"):
        term = F.col(c) != F.lit(0.0)
        cond = term if cond is None else cond & term
    return trips.where(cond)


def clean_trips(typed: DataFrame, lo: int = 0, hi: int = 3) -> DataFrame:
    """The trips every analysis uses: duration in [lo, hi] whole hours, no zero coordinate."""
    return filter_missing_coords(filter_duration(typed, lo, hi))


def filter_bbox(trips: DataFrame, box: tuple[float, float, float, float] = CITY_BOX) -> DataFrame:
    """Drop-off point and tip of trips ending strictly inside ``box`` (x0, x1, y0, y1)."""
    x0, x1, y0, y1 = box
    x, y = F.col("dropoff_x"), F.col("dropoff_y")
    return trips.where((x > x0) & (x < x1) & (y > y0) & (y < y1)).select(
        "dropoff_x", "dropoff_y", "tip_amount"
    )


def sample_rows(df: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    A row is drawn by a hash of its values, the seed and its number among equal
    rows, so the same input gives the same sample however it is partitioned.
    Equal rows are counted before they are shuffled, and numbered in blocks.
    """
    block = 10_000
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(block).cast("long"))))
    last = F.least(F.col("_from") + block, F.col("_n")) - 1
    rows = blocks.withColumn("_i", F.explode(F.sequence(F.col("_from"), last)))
    u = F.xxhash64(*df.columns, "_i", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return rows.where(u < fraction).select(*df.columns)


def sample_drivers(trips: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """All trips of a seeded random ``fraction`` of drivers, and no others.

    A driver is chosen by a hash of its licence and the seed, so the choice
    needs no shuffle, is the same wherever the driver's trips sit, and a
    driver's idle gaps stay intact. Null licences form one driver.
    """
    key = F.coalesce(F.concat(F.lit("L"), F.col("license")), F.lit("N"))
    u = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return trips.where(u < fraction)
