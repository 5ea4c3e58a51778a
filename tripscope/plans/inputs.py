"""Shared inputs of the jobs: raw tables, typed and clean trips, zone indexes, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_trips
from tripscope.operators.ingest import join_trips_fares
from tripscope.operators.timeline import GAP_COLUMNS, idle_gaps
from tripscope.operators.zones import CellIndex, build_cell_index, label_points, load_zone_layer
from tripscope.session import job_folder, materialize, table_version
from tripscope.sources.typed_store import read_typed, write_parse_outcome
from tripscope.sources.tables import read_fare_table, read_trip_table

DISTRICTS = "districts.geojson"
TRACTS = "tracts.geojson"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_table(spark, table_path(data_dir, "trip_data"))


def raw_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fare_table(spark, table_path(data_dir, "trip_fare"))


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips joined to raw fares on the four shared keys."""
    return join_trips_fares(raw_trips(spark, data_dir), raw_fares(spark, data_dir))


def input_version(spark: SparkSession, data_dir: str, *tables: str) -> tuple:
    """Tells whether any of the tables was replaced since a result was kept."""
    return tuple(table_version(spark, table_path(data_dir, name)) for name in tables)


_PARSED: dict[tuple, str] = {}


def _parsed_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, input_version(spark, data_dir, "trip_data", "trip_fare"))


def remember_parsed_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Use an already written typed-trip table for ``data_dir`` in this session."""
    _PARSED[_parsed_key(spark, data_dir)] = path


def parsed_table(spark: SparkSession, data_dir: str) -> str:
    """Folder of the typed-trip table of ``data_dir``, written once per session.

    Raw rows are joined and typed in one pass and written (typed and
    rejected rows together) below the checkpoint folder; every report in
    the session then scans that table instead of re-joining the raw
    exports, and a lost executor re-reads it instead of recomputing.
    """
    key = _parsed_key(spark, data_dir)
    if key not in _PARSED:
        path = job_folder(spark, "typed-trips") + "/parsed"
        write_parse_outcome(merged_rows(spark, data_dir), path)
        _PARSED[key] = path
    return _PARSED[key]


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of ``data_dir`` (merged rows that parse), from the session's typed table."""
    return read_typed(spark, parsed_table(spark, data_dir))


def clean_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(typed_trips(spark, data_dir))


def zone_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "zone_documents"))


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "geo_features"))


_INDEXES: dict[tuple, CellIndex] = {}


def _index(spark: SparkSession, data_dir: str, file_name: str, label: str) -> CellIndex:
    """Cell index of one layer, built once per session and layer source."""
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir, "zone_documents"), file_name, label)
    if key not in _INDEXES:
        layer = materialize(load_zone_layer(zone_docs(spark, data_dir), file_name, label), "zone-layer")
        _INDEXES[key] = build_cell_index(layer)
    return _INDEXES[key]


def district_index(spark: SparkSession, data_dir: str) -> CellIndex:
    """Cell index of the district layer, labelled by borough."""
    return _index(spark, data_dir, DISTRICTS, "borough")


def tract_index(spark: SparkSession, data_dir: str) -> CellIndex:
    """Cell index of the tract layer, labelled by tract name."""
    return _index(spark, data_dir, TRACTS, "name")


_SHARED: dict[tuple, DataFrame] = {}


def shared_table(spark: SparkSession, data_dir: str, name: str, build,
                 tables: tuple[str, ...] = ("trip_data", "trip_fare", "zone_documents")) -> DataFrame:
    """A table written once per session and state of its input ``tables``, then scanned by every job."""
    key = (spark.sparkContext.applicationId, name, input_version(spark, data_dir, *tables))
    if key not in _SHARED:
        _SHARED[key] = materialize(build(), name)
    return _SHARED[key]


def zoned_clean_trips(spark: SparkSession, data_dir: str, materialized: bool = True) -> DataFrame:
    """Clean trips with ``pickup_zone`` and ``dropoff_zone``.

    Materialized by default, once per session: the lookups then run once
    however many reports read the result. ``materialized=False`` returns the
    lazy plan for jobs that read it only once.
    """
    def build() -> DataFrame:
        index = district_index(spark, data_dir)
        trips = clean_trip_rows(spark, data_dir)
        zoned = label_points(trips, index, "pickup_x", "pickup_y", "pickup_zone")
        return label_points(zoned, index, "dropoff_x", "dropoff_y", "dropoff_zone")

    return shared_table(spark, data_dir, "zoned-trips", build) if materialized else build()


def gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle gaps of clean trips labelled by the earlier drop-off's district, written once per session."""
    def build() -> DataFrame:
        trips = clean_trip_rows(spark, data_dir).select(*GAP_COLUMNS)
        return idle_gaps(label_points(trips, district_index(spark, data_dir), "dropoff_x", "dropoff_y", "dropoff_zone"), zone_col="dropoff_zone")

    return shared_table(spark, data_dir, "idle-gaps", build)
