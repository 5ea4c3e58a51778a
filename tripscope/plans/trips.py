"""Jobs from raw exports to typed and clean trips, and their profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.geometry import point_geometry as point_geometry_col
from tripscope.functions.timefn import register_hours_function
from tripscope.operators import cleaning, profiling
from tripscope.operators.ingest import join_trips_fares as join_rows, with_repeatable_ids
from tripscope.schemas import FARE_COLUMNS, TRIP_COLUMNS
from tripscope.sources.typed_store import read_rejected, read_typed, write_parse_outcome
from tripscope.plans.inputs import (
    clean_trip_rows, merged_rows, parsed_table, raw_trips, remember_parsed_table, table_path,
    typed_trips,
)
from tripscope.session import job_folder
from tripscope.sources.tables import read_merged_csv, rename_fare_columns as rename, scan_records, write_csv
from tripscope.plans import reference_ctes as _R


def ingest_typed_trips(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Raw trip and fare tables to a written typed-trip table plus a quarantine table."""
    path = job_folder(spark, "ingest") + "/parsed"
    write_parse_outcome(merged_rows(spark, data_dir), path, fail_fast)
    remember_parsed_table(spark, data_dir, path)
    return read_typed(spark, path)


def ingest_csv_exports(spark: SparkSession, trip_files: str | list[str], fare_files: str | list[str]) -> DataFrame:
    """Trip and fare CSV exports, one record per line, to a written typed-trip table.

    Rejected rows are written beside it with their failing columns. Loading the
    same records again gives every trip the ``trip_id`` it had.
    """
    merged = join_rows(scan_records(spark, trip_files, TRIP_COLUMNS), scan_records(spark, fare_files, FARE_COLUMNS))
    path = job_folder(spark, "csv-ingest") + "/parsed"
    write_parse_outcome(with_repeatable_ids(merged), path)
    return read_typed(spark, path)


def merge_trip_fare_files(spark: SparkSession, data_dir: str, fraction: float = 0.25,
                          seed: int = 42) -> DataFrame:
    """Join trips and fares, keep a seeded quarter and write it as one headed CSV folder."""
    path = job_folder(spark, "merged-sample") + "/csv"
    write_csv(cleaning.sample_rows(merged_rows(spark, data_dir), fraction, seed), path)
    return read_merged_csv(spark, path)


def csv_export_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merged rows as a headed CSV folder and read them back unchanged."""
    path = job_folder(spark, "merged-export") + "/csv"
    write_csv(merged_rows(spark, data_dir), path)
    return read_merged_csv(spark, path)


def rename_fare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare table with its eleven columns named by position."""
    return rename(spark.read.parquet(table_path(data_dir, "trip_fare")))


def join_trips_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_rows(spark, data_dir)


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_trips(spark, data_dir)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows that fail typing, with the names of the failing raw columns."""
    return read_rejected(spark, parsed_table(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    return cleaning.sample_rows(merged_rows(spark, data_dir), fraction, seed)


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_duration(typed_trips(spark, data_dir))


def filter_missing_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_missing_coords(typed_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trip_rows(spark, data_dir)


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_bbox(clean_trip_rows(spark, data_dir))


def sample_drivers(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    return cleaning.sample_drivers(clean_trip_rows(spark, data_dir), fraction, seed)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duration_histogram(typed_trips(spark, data_dir))


def sql_hours_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select trips of 0 to 3 whole hours through SQL text and the ``hours`` function."""
    register_hours_function(spark, "hours")
    view = f"typed_trips_{uuid.uuid4().hex[:8]}"
    typed_trips(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT * FROM {view} "
        "WHERE hours(unix_millis(pickup_ts), unix_millis(dropoff_ts)) BETWEEN 0 AND 3"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(raw_trips(spark, data_dir), ["vendor_id", "rate_code"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(merged_rows(spark, data_dir), "vendor_id")


def density_grid(spark: SparkSession, data_dir: str, cell: float = 0.01) -> DataFrame:
    return profiling.density_grid(clean_trip_rows(spark, data_dir), cell)


def point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = clean_trip_rows(spark, data_dir)
    return trips.select("pickup_x", "pickup_y", point_geometry_col(F.col("pickup_x"), F.col("pickup_y")).alias("geometry"))


# DuckDB reference SQL of the deterministic jobs above (checked by the tests).

JOIN_TRIPS_FARES_SQL = "WITH " + _R.MERGED_CTE + " SELECT * FROM merged"
CSV_EXPORT_MERGED_SQL = JOIN_TRIPS_FARES_SQL
RENAME_FARE_COLUMNS_SQL = "SELECT * FROM trip_fare"
CSV_SCAN_RAW_TRIPS_SQL = "SELECT * FROM trip_data"
DISTINCT_VALUES_SQL = "WITH " + _R.MERGED_CTE + " SELECT DISTINCT vendor_id FROM merged"
PROFILE_COLUMNS_SQL = """
SELECT 'vendor_id' AS "column", vendor_id AS value, count(*) AS n FROM trip_data GROUP BY vendor_id
UNION ALL
SELECT 'rate_code', rate_code, count(*) FROM trip_data GROUP BY rate_code"""
_FAILS = [
    ("pickup_datetime", "p_pickup_ts"), ("dropoff_datetime", "p_dropoff_ts"),
    ("passenger_count", "p_passenger_count"), ("trip_time_in_secs", "p_trip_time_secs"),
    ("trip_distance", "p_trip_distance"), ("pickup_longitude", "p_pickup_x"),
    ("pickup_latitude", "p_pickup_y"), ("dropoff_longitude", "p_dropoff_x"),
    ("dropoff_latitude", "p_dropoff_y"), ("surcharge", "p_surcharge"),
    ("tip_amount", "p_tip_amount"), ("total_amount", "p_total_amount"),
]
QUARANTINE_BAD_ROWS_SQL = (
    "WITH " + _R.MERGED_CTE + ",\n" + _R.PARSED_CTE + ",\nerr AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {p} IS NULL THEN '{c}' END" for c, p in _FAILS)
    + "], lambda x: x IS NOT NULL) AS parse_errors FROM parsed)\n"
    "SELECT medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime, "
    "dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, "
    "pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, surcharge, "
    "mta_tax, tip_amount, tolls_amount, total_amount, parse_errors FROM err WHERE len(parse_errors) > 0"
)
DURATION_HISTOGRAM_SQL = (_R.TYPED_WITH + f" SELECT {_R.HOURS_TRUNC_EXPR} AS h, count(*) AS n "
                          "FROM typed GROUP BY 1")
FILTER_BBOX_SQL = (_R.CLEAN_WITH + " SELECT dropoff_x, dropoff_y, tip_amount FROM clean "
                   "WHERE dropoff_x > -74.2 AND dropoff_x < -73.6 AND dropoff_y > 40.5 AND dropoff_y < 41")
def _cell_sql(coordinate: str) -> str:
    return (f"CASE {coordinate} WHEN 'inf'::DOUBLE THEN 9223372036854775807 WHEN '-inf'::DOUBLE THEN -9223372036854775808 "
            f"ELSE CAST(floor({coordinate} / 0.01) AS BIGINT) END")


DENSITY_GRID_SQL = _R.CLEAN_WITH + " UNION ALL ".join(f"""
SELECT '{end}' AS "end", {_cell_sql(end + "_x")} AS cell_x, {_cell_sql(end + "_y")} AS cell_y, count(*) AS n
FROM clean WHERE NOT isnan({end}_x) AND NOT isnan({end}_y) GROUP BY 1, 2, 3""" for end in ("pickup", "dropoff"))
# Typed-trip queries compared without trip_id, whose values are open.
TYPED_TRIPS_SQL = _R.TYPED_WITH + " SELECT * EXCLUDE (trip_id) FROM typed"
CLEAN_TRIPS_SQL = _R.CLEAN_WITH + " SELECT * EXCLUDE (trip_id) FROM clean"
FILTER_DURATION_SQL = (_R.TYPED_WITH + f" SELECT * EXCLUDE (trip_id) FROM typed "
                       f"WHERE {_R.HOURS_TRUNC_EXPR} BETWEEN 0 AND 3")
FILTER_MISSING_COORDS_SQL = (_R.TYPED_WITH + " SELECT * EXCLUDE (trip_id) FROM typed WHERE pickup_x <> 0 "
                             "AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0")
