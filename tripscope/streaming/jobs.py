"""Streaming jobs over trip rows that arrive as files, in any batching and order.

Each job reads the raw trip files as a stream with the all-text schema,
joins every micro-batch to the static fare table (null-safe keys), which is
stored in buckets first so that no batch shuffles it again, types and cleans it exactly as the batch jobs do, and writes with
``foreachBatch``. Progress is saved in a checkpoint folder; every batch
writes only below a folder named by its batch id (or replaces whole
partitions it recomputes), so a batch replayed after a stop overwrites its
own output: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.cleaning import clean_trips
from tripscope.operators.ingest import typed_rows, with_parse_outcome
from tripscope.operators.timeline import GAP_COLUMNS, idle_gaps
from tripscope.operators.zones import CellIndex, label_points
from tripscope.schemas import FARE_COLUMNS, JOIN_KEYS, TRIP_COLUMNS, TRIP_SCHEMA
from tripscope.session import job_folder
from tripscope.sources.typed_store import read_typed

# Driver buckets of the incremental idle-gap table.
GAP_BUCKETS = 64
_FARE_VALUES = [c for c in FARE_COLUMNS if c not in JOIN_KEYS]


def trip_file_stream(spark: SparkSession, path: str, base: str | None = None,
                     max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files (Parquet) as a stream of 14 text columns.

    ``path`` may be a folder or a glob; ``base`` is the folder it lies in
    when ``path`` names files. A micro-batch ends at the given number of files or bytes.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def _fare_key() -> Column:
    """One text for the keys shared by a trip and its fare; a null key is left out, an empty one isn't."""
    return F.to_json(F.struct(*JOIN_KEYS)).alias("fare_key")


def store_fares(fares: DataFrame) -> DataFrame:
    """The fares as a table bucketed and sorted by the keys they share with trips.

    This shuffles them once; ``join_stored_fares`` then reads them where they are. There
    are as many buckets as ``spark.sql.shuffle.partitions``, since Spark would shuffle
    a table with fewer again. The keys themselves are left out, as the trips bring them.
    """
    spark = fares.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_fares_{uuid.uuid4().hex[:12]}"
    fares.select(_fare_key(), *_FARE_VALUES).repartition(buckets, "fare_key").write.bucketBy(
        buckets, "fare_key").sortBy("fare_key").option("path", job_folder(spark, "stored-fares")).saveAsTable(name)
    return spark.table(name)


def join_stored_fares(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw trips with their fares, as ``join_trips_fares`` gives them, from a ``store_fares`` table."""
    return trips.select(_fare_key(), *TRIP_COLUMNS).join(stored.hint("merge"), "fare_key").select(
        *TRIP_COLUMNS, *_FARE_VALUES)


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def with_batch_ids(df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Replace ``trip_id`` by ``batch_id * 2^32 + a dense row index of the batch``.

    Unique across batches and stable for a persisted batch. The per-partition
    row counts are one small aggregation (one row per partition). Returns the
    result and the persisted frame to release after writing.
    """
    staged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    staged = staged.persist()
    counts = sorted((r["_pid"], r["count"]) for r in staged.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    if total >= 1 << 32:
        raise ValueError("a micro-batch holds more than 2^32 rows")
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    trip_id = F.lit(batch_id << 32) + F.element_at(offset_map, F.col("_pid")) + local
    return staged.withColumn("trip_id", trip_id.cast("long")).drop("_pid", "_mono"), staged


def stream_ingest(trips: DataFrame, fares: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Type a stream of raw trips into ``out_dir/parsed`` (typed and rejected rows).

    Layout: ``parsed/batch=<id>/outcome=typed|rejected``; a replayed batch
    replaces its own folder.
    """
    from tripscope.sources.typed_store import write_outcome_rows

    merged = join_stored_fares(trips, store_fares(fares))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outcome, cached = with_batch_ids(with_parse_outcome(batch), batch_id)
        write_outcome_rows(outcome, f"{out_dir}/parsed/batch={batch_id}", mode="overwrite")
        cached.unpersist()

    return _run(merged.writeStream.foreachBatch(write_batch), checkpoint)


def read_stream_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed trips written by ``stream_ingest``."""
    return read_typed(spark, f"{out_dir}/parsed")


def stream_zone_counts(trips: DataFrame, fares: DataFrame, index: CellIndex, out_dir: str,
                       checkpoint: str) -> StreamingQuery:
    """Running clean-trip counts by drop-off zone, kept as a small table in ``out_dir/counts``.

    The counts are streaming state (one row per zone) saved with the
    checkpoint; each batch rewrites the whole small table.
    """
    typed = typed_rows(with_parse_outcome(join_stored_fares(trips, store_fares(fares)), with_id=False))
    labelled = label_points(clean_trips(typed).select("dropoff_x", "dropoff_y"), index,
                            "dropoff_x", "dropoff_y", "zone")
    counts = labelled.groupBy("zone").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def _bucket(license_col: Column, buckets: int) -> Column:
    key = F.coalesce(F.concat(F.lit("L"), license_col), F.lit("N"))
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def stream_idle_gaps(trips: DataFrame, fares: DataFrame, index: CellIndex, out_dir: str,
                     checkpoint: str, buckets: int = GAP_BUCKETS) -> StreamingQuery:
    """Idle gaps kept exact while trips arrive late and out of order.

    Clean, labelled trips are appended to ``out_dir/trips`` partitioned by
    driver bucket and batch. For the buckets a batch touches, the gaps are
    recomputed from all their trips and replace those buckets' partitions of
    ``out_dir/gaps`` (dynamic partition overwrite), so a late trip between
    two earlier ones replaces their gap by two and no gap appears twice.
    """
    typed = typed_rows(with_parse_outcome(join_stored_fares(trips, store_fares(fares)), with_id=False))
    zoned = label_points(clean_trips(typed).select(*GAP_COLUMNS), index, "dropoff_x", "dropoff_y", "dropoff_zone")
    staged = zoned.withColumn("bucket", _bucket(F.col("license"), buckets))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
        if touched:
            # Dealt out by bucket, since each task writes a file for every bucket it holds.
            batch.withColumn("batch", F.lit(batch_id)).repartition("bucket").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch") \
                .parquet(f"{out_dir}/trips")
            history = spark.read.parquet(f"{out_dir}/trips").where(F.col("bucket").isin(touched)) \
                .where(F.col("batch") <= batch_id)
            gaps = idle_gaps(history.drop("batch"), zone_col="dropoff_zone")
            bucketed = gaps.withColumn("bucket", _bucket(F.col("license"), buckets))
            bucketed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("bucket").parquet(f"{out_dir}/gaps")
        batch.unpersist()

    return _run(staged.writeStream.foreachBatch(write_batch), checkpoint)


def read_stream_gaps(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/gaps").select("zone", "seconds", "license")

