"""Timelines of very large licences spread evenly over tasks and stay whole.

The trips are made up for the test.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripscope.operators import timeline

TRIPS, TARGET = 40_000, 2_000


@pytest.fixture(scope="module")
def one_licence(spark):
    """Half of the trips at the same missing-time default, a quarter equal in every field."""
    n = F.col("id")
    start = F.when(n % 2 == 0, F.lit(0)).otherwise(1_357_000_000 + n * 60)
    return spark.range(TRIPS).select(
        F.lit("H").alias("license"), F.timestamp_seconds(start).alias("pickup_ts"),
        F.timestamp_seconds(start + F.when(n % 4 == 0, 600).otherwise(n % 1000)).alias("dropoff_ts"),
        *[F.lit(1.0).alias(c) for c in timeline.TIE_COLUMNS], F.lit("Z").alias("zone"))


def test_trips_at_one_pickup_time_spread_evenly(one_licence):
    chunks = timeline.timeline_chunks(timeline._driver_key(one_licence), TRIPS // TARGET)
    sizes = chunks.groupBy("_chunk", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in sizes) == TRIPS
    assert len({r["task"] for r in sizes}) == len(sizes) == TRIPS // TARGET
    assert max(r["count"] for r in sizes) <= 2 * TARGET


def test_window_over_chunks_needs_no_other_shuffle(one_licence):
    chunks = timeline.timeline_chunks(timeline._driver_key(one_licence), TRIPS // TARGET)
    ranked = chunks.withColumn("n", F.row_number().over(Window.partitionBy("_lk", "_ln", "_chunk").orderBy("pickup_ts")))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_split_timeline_equals_whole_timeline(one_licence):
    columns = ["license", "pickup_ts", "dropoff_ts", "seq"]
    split = timeline.driver_timeline(one_licence, TARGET).select(*columns)
    whole = timeline.driver_timeline(one_licence, None).select(*columns)
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()
    split, whole = (timeline.idle_gaps(one_licence, target_rows=t, following=("dropoff_ts",)) for t in (TARGET, None))
    assert split.count() == TRIPS - 1
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_only_split_licences_are_written(spark, one_licence, monkeypatch):
    written = {}
    write = timeline.materialize

    def noted(df, name):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(timeline, "materialize", noted)
    others = one_licence.withColumn("license", F.concat(F.lit("L"), F.expr("unix_seconds(dropoff_ts) % 1000")))
    few = others.where("unix_seconds(pickup_ts) > 0")
    assert timeline.idle_gaps(one_licence.unionByName(few), target_rows=TARGET).count() > TRIPS
    assert written["ranked-trips"].select("license").distinct().count() == 1
