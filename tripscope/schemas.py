"""Column layouts of the raw exports and of the typed trip table."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Raw trip export: 14 text columns, in file order.
TRIP_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude",
]

# Raw fare export: 11 text columns, named by position whatever the header says.
FARE_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "pickup_datetime", "payment_type",
    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
]

# The four columns a trip and its fare share.
JOIN_KEYS = ["medallion", "hack_license", "vendor_id", "pickup_datetime"]

# Merged row: the trip columns, then the fare columns that are not keys.
MERGED_COLUMNS = TRIP_COLUMNS + [c for c in FARE_COLUMNS if c not in JOIN_KEYS]

# Typed trip, in output order.
TYPED_COLUMNS = [
    "trip_id", "license", "pickup_ts", "dropoff_ts", "pickup_x", "pickup_y",
    "dropoff_x", "dropoff_y", "vendor_id", "trip_time_secs", "trip_distance",
    "passenger_count", "payment_type", "surcharge", "tip_amount", "total_amount",
]


def all_string_schema(columns: list[str]) -> StructType:
    """A schema of nullable strings, one per column name."""
    return StructType([StructField(c, StringType(), True) for c in columns])


TRIP_SCHEMA = all_string_schema(TRIP_COLUMNS)
FARE_SCHEMA = all_string_schema(FARE_COLUMNS)
MERGED_SCHEMA = all_string_schema(MERGED_COLUMNS)
