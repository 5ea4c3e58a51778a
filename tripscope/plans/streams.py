"""Streaming jobs over a table folder: trip_data arrives as files, trip_fare is static.

Each job keeps its tables and its progress in ``folder``: run again with the same
folder, it takes up where it stopped. Without one it starts anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans.inputs import district_index, raw_fares, table_path
from tripscope.session import job_folder, table_version
from tripscope.streaming import jobs


#: Least size of a micro-batch, as far as there are trips.
BATCH_BYTES = 1 << 30


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips in micro-batches at least as large as the fares.

    Every micro-batch reads all fares, so with small ones that would be most of the work.
    """
    base = data_dir.rstrip("/")
    fares = sum(size for _, size, _ in table_version(spark, table_path(data_dir, "trip_fare")))
    return jobs.trip_file_stream(spark, f"{base}/trip_data*.parquet", base=base, max_bytes_per_trigger=max(fares, BATCH_BYTES))


def stream_ingest_trips(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream raw trips into typed and quarantined tables; returns the typed trips."""
    out = folder or job_folder(spark, "stream-ingest")
    jobs.stream_ingest(_trip_stream(spark, data_dir), raw_fares(spark, data_dir), out, f"{out}/_checkpoint")
    return jobs.read_stream_typed(spark, out)


def stream_trips_by_zone(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running clean-trip counts by drop-off district; returns the final counts."""
    out = folder or job_folder(spark, "stream-zones")
    jobs.stream_zone_counts(_trip_stream(spark, data_dir), raw_fares(spark, data_dir),
                            district_index(spark, data_dir), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/counts")


def stream_idle_gaps(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Idle gaps maintained from streamed trips; returns the final gap table."""
    out = folder or job_folder(spark, "stream-gaps")
    jobs.stream_idle_gaps(_trip_stream(spark, data_dir), raw_fares(spark, data_dir),
                          district_index(spark, data_dir), out, f"{out}/_checkpoint")
    return jobs.read_stream_gaps(spark, out)
