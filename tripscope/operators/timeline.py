"""Driver timelines and the idle gaps between consecutive trips.

A driver's timeline is its trips in pickup order (ties broken by drop-off
time, then by the other trip fields); all null licences form one driver.
The idle gap after a trip is the next pickup minus this drop-off.

Skew: a single licence can hold a large share of all trips (a placeholder
licence shared by many vehicles). A window partitioned by licence alone
would put all of it in one task. The trips of licences with more than
``target_rows`` are therefore range-partitioned in timeline order into chunks
of about that size, however many of them share a pickup time or are equal. The
window runs per (licence, chunk), and the rows at chunk edges are stitched together
through a broadcast table of at most ``2 * MAX_CHUNKS`` rows. Ordinary licences are
one chunk and pay nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.timefn import gap_seconds
from tripscope.session import materialize

# Timeline order after pickup and drop-off time: the other typed fields.
TIE_COLUMNS = [
    "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "vendor_id", "trip_time_secs",
    "trip_distance", "passenger_count", "payment_type", "surcharge", "tip_amount",
    "total_amount",
]
ORDER_COLUMNS = ["pickup_ts", "dropoff_ts"] + TIE_COLUMNS
# What decides the idle gaps and the drop-off zone of each: trips equal in these change places without effect.
GAP_COLUMNS = ["license", "pickup_ts", "dropoff_ts", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]

# Trips per window partition above which a licence is split into chunks.
DEFAULT_TARGET_ROWS = 250_000
# Chunks of all split licences together; beyond it chunks grow instead.
MAX_CHUNKS = 50_000

_KEYS = ["_lk", "_ln", "_chunk"]


def _timeline_order(trips: DataFrame) -> list[Column]:
    """Sort keys of a timeline: those of ``ORDER_COLUMNS`` that the trips have, then ``trip_id``.

    Trips may come without tie columns that make no difference to what is asked of them.
    """
    return [F.col(c).asc_nulls_first() for c in [*ORDER_COLUMNS, "trip_id"] if c in trips.columns]


def _driver_key(df: DataFrame) -> DataFrame:
    """Null-free driver key columns, so that null licences form one driver."""
    return df.withColumn("_lk", F.coalesce(F.col("license"), F.lit(""))).withColumn(
        "_ln", F.col("license").isNull()
    )


def hot_drivers(trips: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> tuple[DataFrame, int] | None:
    """Licences to split, as ``_lk, _ln``, and the number of chunks for all their trips.

    These are the licences with more than ``target_rows`` trips, or more than a
    ``MAX_CHUNKS``-th of the trips of all such licences, so there are fewer than
    ``MAX_CHUNKS`` of them. None when no licence is that large.
    """
    counts = materialize(_driver_key(trips.select("license")).groupBy("_lk", "_ln").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows), "large-licences")
    total = counts.agg(F.sum("_n")).first()[0]
    if total is None:
        return None
    target_rows = max(target_rows, -(-total // MAX_CHUNKS))
    return counts.where(F.col("_n") > target_rows).select("_lk", "_ln"), -(-total // target_rows)


def timeline_chunks(trips: DataFrame, chunks: int) -> DataFrame:
    """``trips`` (with driver keys) plus ``_chunk``: ranges of about equal size in timeline order.

    Chunk ``i`` is partition ``i`` of the result. The trips are written with a random
    last sort key first, so that equal trips can be divided too, and alike when a
    lost task runs again.
    """
    drawn = materialize(trips.withColumn("_tie", F.rand(7)), "large-timelines")
    ranges = drawn.repartitionByRange(chunks, "_lk", "_ln", *_timeline_order(trips), "_tie").drop("_tie")
    return ranges.withColumn("_chunk", F.spark_partition_id()).repartitionById(chunks, "_chunk")


def _ranked(trips: DataFrame, target_rows: int | None, following: tuple[str, ...] = ()) -> DataFrame:
    """Trips with their rank, next pickup and the next trip's ``following`` within each (licence, chunk).

    Split licences feed three branches (gaps, chunk edges, stitched gaps) that
    prune columns differently, so their trips are written once instead of being
    shuffled three times. For all others the edge branches are empty and fold away,
    so these are only shuffled, however many there are.
    """
    w = Window.partitionBy(*_KEYS).orderBy(*_timeline_order(trips))

    def rank(chunked: DataFrame, hot: bool) -> DataFrame:
        return chunked.withColumn("_hot", F.lit(hot)).withColumn("_seq", F.row_number().over(w)).withColumn(
            "_next_pickup", F.lead("pickup_ts").over(w)).withColumns(
            {f"next_{c}": F.lead(c).over(w) for c in following})

    keyed = _driver_key(trips)
    found = hot_drivers(trips, target_rows) if target_rows else None
    if found is None:
        return rank(keyed.withColumn("_chunk", F.lit(0)), False)
    hot, chunks = F.broadcast(found[0]), found[1]
    whole = keyed.join(hot, ["_lk", "_ln"], "left_anti").withColumn("_chunk", F.lit(0))
    split = timeline_chunks(keyed.join(hot, ["_lk", "_ln"], "left_semi"), chunks)
    return rank(whole, False).unionByName(materialize(rank(split, True), "ranked-trips"))


def _chunk_edges(ranked: DataFrame, following: tuple[str, ...] = ()) -> DataFrame:
    """Per chunk of a split licence: trips before it, and the first pickup and ``following`` of the next chunk."""
    edges = ranked.where(F.col("_hot") & ((F.col("_seq") == 1) | F.col("_next_pickup").isNull()))
    per_chunk = edges.groupBy(*_KEYS).agg(
        F.max("_seq").alias("_size"),
        *[F.min(F.when(F.col("_seq") == 1, F.col(c))).alias(f"_head_{c}") for c in ("pickup_ts", *following)],
    )
    w = Window.partitionBy("_lk", "_ln").orderBy("_chunk")
    return per_chunk.select(
        *_KEYS,
        F.lead("_head_pickup_ts").over(w).alias("_following_head"),
        *[F.lead(f"_head_{c}").over(w).alias(f"_following_{c}") for c in following],
        (F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )


def driver_timeline(trips: DataFrame, target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Trips plus ``seq``: 1 for each driver's first trip in pickup order, rising by 1."""
    ranked = _ranked(trips, target_rows)
    edges = F.broadcast(_chunk_edges(ranked).select(*_KEYS, "_offset"))
    out = ranked.join(edges, on=_KEYS, how="left")
    seq = (F.col("_seq") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    return out.withColumn("seq", seq).select(*trips.columns, "seq")


def idle_gaps(trips: DataFrame, zone_col: str = "zone",
              target_rows: int | None = DEFAULT_TARGET_ROWS, carry: tuple[str, ...] = (),
              following: tuple[str, ...] = ()) -> DataFrame:
    """One row per pair of consecutive trips of a driver: ``zone, seconds, license``.

    ``zone`` is the earlier trip's drop-off label (``zone_col``), ``seconds``
    the later pickup minus the earlier drop-off in whole seconds (zero and
    negative kept). A driver with n trips gives n - 1 rows. Columns named in
    ``carry`` are copied from the earlier trip, those in ``following`` from the
    later one, as ``next_<name>``.
    """
    ranked = _ranked(trips, target_rows, following)
    inner = ranked.where(F.col("_next_pickup").isNotNull()).select(
        F.col(zone_col).alias("zone"),
        gap_seconds(F.col("dropoff_ts"), F.col("_next_pickup")).alias("seconds"),
        "license", *carry, *[f"next_{c}" for c in following],
    )
    edges = F.broadcast(_chunk_edges(ranked, following).where(F.col("_following_head").isNotNull()))
    tails = ranked.where(F.col("_hot") & F.col("_next_pickup").isNull())
    stitched = tails.join(edges, on=_KEYS, how="inner").select(
        F.col(zone_col).alias("zone"),
        gap_seconds(F.col("dropoff_ts"), F.col("_following_head")).alias("seconds"),
        "license", *carry, *[F.col(f"_following_{c}").alias(f"next_{c}") for c in following],
    )
    return inner.unionByName(stitched)


def shift_numbers(trips: DataFrame, max_gap: int = 14_400,
                  target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Trips plus ``shift``: 1 for each driver's first shift, rising after every long gap.

    A new shift starts after an idle gap of ``max_gap`` seconds or more (the
    next pickup minus this drop-off). Split licences carry their shift count
    across chunk edges through the same bounded edge table as the gaps.
    """
    ranked = _ranked(trips, target_rows)
    edges = F.broadcast(_chunk_edges(ranked).select(*_KEYS, "_following_head"))
    staged = ranked.join(edges, on=_KEYS, how="left")
    nxt = F.coalesce(F.col("_next_pickup"), F.when(F.col("_hot"), F.col("_following_head")))
    ends = (nxt.isNotNull() & (gap_seconds(F.col("dropoff_ts"), nxt) >= max_gap)).cast("int")
    w = Window.partitionBy(*_KEYS).orderBy("_seq")
    staged = staged.withColumn("_ends", ends).withColumn(
        "_before", F.coalesce(F.sum("_ends").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_chunk = staged.where(F.col("_hot")).groupBy(*_KEYS).agg(F.sum("_ends").alias("_n_ends"))
    cw = Window.partitionBy("_lk", "_ln").orderBy("_chunk")
    offsets = F.broadcast(per_chunk.select(
        *_KEYS, F.sum("_n_ends").over(cw.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")))
    out = staged.join(offsets, on=_KEYS, how="left")
    shift = (F.lit(1) + F.col("_before") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    return out.withColumn("shift", shift).select(*trips.columns, "shift")


def driver_shifts(trips: DataFrame, max_gap: int = 14_400,
                  target_rows: int | None = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per driver shift: start, end, trips, takings and distance.

    ``license, shift, start_ts, end_ts, n_trips, hours, sum_amount,
    sum_distance``; ``end_ts`` is the latest drop-off of the shift.
    """
    numbered = shift_numbers(trips, max_gap, target_rows)
    key = [F.coalesce(F.col("license"), F.lit("")).alias("_lk"), F.col("license").isNull().alias("_ln"), "shift"]
    agg = numbered.groupBy(*key).agg(
        F.first("license").alias("license"),
        F.min("pickup_ts").alias("start_ts"),
        F.max("dropoff_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("sum_amount"),
        F.sum("trip_distance").alias("sum_distance"),
    )
    hours = (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")) / 3600.0
    return agg.select("license", "shift", "start_ts", "end_ts", "n_trips", hours.alias("hours"),
                      "sum_amount", "sum_distance")
