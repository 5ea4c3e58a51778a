"""Idle-time thresholds and potential conflicts.

A potential conflict is an idle gap longer than zero and shorter than the
5% quantile of positive gaps under four hours. The exact quantile is read
from a histogram of gap seconds: gaps are whole seconds below a cap, so the
histogram has at most ``cap`` rows however many gaps there are, and it is
built with a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_Q = 0.05
DEFAULT_CAP = 14_400


def exact_quantile(values: DataFrame, col: str, q: float) -> DataFrame:
    """One row ``threshold, n``: the value at 1-based rank ceil(q n) of ``col``, ascending.

    ``col`` holds whole numbers of 32 bits. A histogram of their upper 16 bits finds
    the range that holds the value, then one of the lower 16 bits finds it there, so
    no step orders more than 65,536 rows however many values there are. Null
    threshold when n is 0.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("c"))
    upper = F.floor(F.col("value") / _RANGE)
    total = F.sum("c").over(Window.partitionBy())
    ranges = counts.groupBy(upper.alias("range")).agg(F.sum("c").alias("c"))
    chosen = _until(ranges, "range").withColumn("n", total).where(
        (F.col("before") < F.ceil(q * F.col("n"))) & (F.ceil(q * F.col("n")) <= F.col("before") + F.col("c")))
    found = chosen.select("range", (F.ceil(q * F.col("n")) - F.col("before")).alias("rank"), "n")
    near = counts.join(F.broadcast(found), upper == F.col("range"))
    return _until(near, "value").where(F.col("before") < F.col("rank")).agg(
        F.max("value").alias("threshold"), F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"))


# Values in one range of the first histogram.
_RANGE = 1 << 16


def _until(histogram: DataFrame, col: str) -> DataFrame:
    """``histogram`` plus ``before``, the sum of its counts ``c`` at smaller values of ``col``."""
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))


def positive_gaps(gaps: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    return gaps.where((F.col("seconds") > 0) & (F.col("seconds") < cap))


def idle_quantile(gaps: DataFrame, q: float = DEFAULT_Q, cap: int = DEFAULT_CAP) -> DataFrame:
    """Exact q-quantile of gaps with 0 < seconds < cap: ``threshold, n_gaps``."""
    out = exact_quantile(positive_gaps(gaps, cap).select("seconds"), "seconds", q)
    return out.select(F.col("threshold").cast("long"), F.col("n").alias("n_gaps"))


def approx_idle_quantile(gaps: DataFrame, q: float = DEFAULT_Q, cap: int = DEFAULT_CAP,
                         rank_error: float = 0.01) -> DataFrame:
    """Approximate q-quantile within relative rank error ``rank_error``, with the exact count.

    A mergeable quantile sketch per partition; the sketch size depends on
    the accuracy, not on the number of gaps.
    """
    accuracy = max(int(10.0 / rank_error), 100)
    pos = positive_gaps(gaps, cap)
    return pos.agg(
        F.percentile_approx("seconds", q, accuracy).cast("long").alias("threshold"),
        F.count(F.lit(1)).cast("long").alias("n_gaps"),
    )


def threshold_value(threshold: DataFrame) -> Column:
    """The one-row threshold as a scalar subquery column (evaluated once, no cross join)."""
    return threshold.select("threshold").scalar()


def conflict_gaps(gaps: DataFrame, threshold: Column) -> DataFrame:
    """Gaps with 0 < seconds < threshold (strict: ties with the threshold are not conflicts)."""
    return gaps.where((F.col("seconds") > 0) & (F.col("seconds") < threshold))


def conflicts_by_driver(gaps: DataFrame, threshold: Column) -> DataFrame:
    """Conflict count per licence; drivers without conflicts are absent."""
    return conflict_gaps(gaps, threshold).groupBy("license").agg(F.count(F.lit(1)).alias("n"))


def conflicts_by_zone(gaps: DataFrame, threshold: Column) -> DataFrame:
    """Conflict count per zone of the drop-off that starts the gap."""
    return conflict_gaps(gaps, threshold).groupBy("zone").agg(F.count(F.lit(1)).alias("n"))


def conflicts_total(by_driver: DataFrame) -> DataFrame:
    """Total conflicts: the sum of per-driver counts, 0 when there are none."""
    return by_driver.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))


def top_k(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """The first k rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", *[c for c in df.columns]
    )


def top_conflict_drivers(by_driver: DataFrame, k: int = 20) -> DataFrame:
    """The k drivers with most conflicts: ``rank, license, n``."""
    return top_k(by_driver, [F.col("n").desc(), F.col("license").asc_nulls_last()], k)


def short_trips_by_driver(trips: DataFrame, q: float = DEFAULT_Q) -> DataFrame:
    """Per driver, trips with 0 < trip_time_secs < the q-quantile of positive trip times."""
    positive = trips.where(F.col("trip_time_secs") > 0)
    qv = exact_quantile(positive.select("trip_time_secs"), "trip_time_secs", q)
    limit = qv.select("threshold").scalar()
    short = positive.where(F.col("trip_time_secs") < limit)
    return short.groupBy("license").agg(F.count(F.lit(1)).alias("n"))


def conflict_excess(gaps: DataFrame, threshold: Column, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per driver, conflicts beside those expected from where the driver waits.

    ``license, gaps, conflicts, expected, ratio``. ``expected`` sums, over the driver's
    gaps, the share of conflicts among all gaps of the gap's zone. A ratio above 1 means more
    conflicts than the zones explain; it is null when none are expected.
    """
    counts = F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("seconds") < threshold).alias("conflicts")
    # Drivers by zone are few beside their gaps, and both sums start from them.
    by_both = positive_gaps(gaps, cap).groupBy("license", "zone").agg(*counts)
    rates = by_both.groupBy("zone").agg((F.sum("conflicts") / F.sum("gaps")).alias("rate"))
    placed = by_both.alias("d").join(rates.alias("z"), F.col("d.zone").eqNullSafe(F.col("z.zone")))
    out = placed.groupBy("license").agg(
        F.sum("gaps").alias("gaps"), F.sum("conflicts").alias("conflicts"),
        F.sum(F.col("gaps") * F.col("rate")).alias("expected"))
    return out.withColumn("ratio", F.when(F.col("expected") > 0, F.col("conflicts") / F.col("expected")))


def idle_stats_by_zone(gaps: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of positive gaps per zone (no upper limit)."""
    return gaps.where(F.col("seconds") > 0).groupBy("zone").agg(
        F.avg("seconds").alias("avg_seconds"),
        F.stddev_samp("seconds").alias("stddev_seconds"),
    )
