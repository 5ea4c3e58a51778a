"""Zone layer jobs: priorities, point labelling and zone-to-zone counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import zones
from tripscope.operators.cleaning import filter_duration
from tripscope.plans.inputs import (
    DISTRICTS, TRACTS, clean_trip_rows, district_index, tract_index, typed_trips,
    zone_docs, zoned_clean_trips,
)
from tripscope.schemas import TYPED_COLUMNS
from tripscope.session import materialize
from tripscope.plans import reference_ctes as _R


def load_zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district layer, written as a table: ordinal, id, borough, borough_code, area, priority."""
    layer = zones.load_zone_layer(zone_docs(spark, data_dir), DISTRICTS, "borough")
    return materialize(layer.select("ordinal", "id", "borough", "borough_code", "area", "priority"), "district-layer")


def zone_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_priority(zone_docs(spark, data_dir), TRACTS)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's drop-off point with its district label."""
    return zones.zone_lookup(clean_trip_rows(spark, data_dir), district_index(spark, data_dir))


def tract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's pickup point with its tract name."""
    trips = clean_trip_rows(spark, data_dir).select("pickup_x", "pickup_y")
    return zones.label_points(trips, tract_index(spark, data_dir), "pickup_x", "pickup_y", "tract")


def zone_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_both_ends(clean_trip_rows(spark, data_dir), district_index(spark, data_dir))


def filter_intra_zone(spark: SparkSession, data_dir: str, exclude_na: bool = False) -> DataFrame:
    zoned = zoned_clean_trips(spark, data_dir)
    return zones.filter_intra_zone(zoned, exclude_na).select(*TYPED_COLUMNS, "zone")


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_flow_matrix(zoned_clean_trips(spark, data_dir))


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off zone counts after the duration filter ("duration") and after cleaning ("coords")."""
    duration = filter_duration(typed_trips(spark, data_dir))
    coords = (F.col("pickup_x") != 0) & (F.col("pickup_y") != 0) & (F.col("dropoff_x") != 0) \
        & (F.col("dropoff_y") != 0)
    stages = {"duration": F.lit(True), "coords": coords}
    return zones.trips_by_zone(duration, stages, district_index(spark, data_dir))


def tract_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi use per tract: pickups, drop-offs and pickups per thousand residents."""
    tracts = materialize(zones.tract_residents(zone_docs(spark, data_dir), TRACTS), "tracts")
    return zones.tract_trip_rates(clean_trip_rows(spark, data_dir), tracts, zones.build_cell_index(tracts))


# DuckDB reference SQL of the deterministic jobs above (checked by the tests).

LOAD_ZONE_LAYER_SQL = "WITH " + _R.DISTRICT_CTES + """
SELECT z.ordinal::INTEGER AS ordinal, CAST(json_extract(f.f, '$.id') AS VARCHAR) AS id, z.label AS borough,
       z.code AS borough_code, z.area, z.priority
FROM d_zones z JOIN d_feats f USING (ordinal)"""
ZONE_PRIORITY_SQL = "WITH " + _R.zone_ctes("tracts.geojson", "name", "t") + """
SELECT ordinal::INTEGER AS ordinal, code AS borough_code, area, priority FROM t_zones"""
ZONE_LOOKUP_SQL = _R.ZONED_WITH + " SELECT dropoff_x, dropoff_y, dropoff_zone AS zone FROM zoned"
ZONE_FLOW_MATRIX_SQL = _R.ZONED_WITH + """
SELECT pickup_zone, dropoff_zone, count(*) AS n FROM zoned GROUP BY 1, 2"""
ZONE_BOTH_ENDS_SQL = _R.ZONED_WITH + " SELECT * EXCLUDE (trip_id, pid) FROM zoned"
FILTER_INTRA_ZONE_SQL = _R.ZONED_WITH + """
SELECT * EXCLUDE (trip_id, pid, pickup_zone, dropoff_zone), dropoff_zone AS zone
FROM zoned WHERE pickup_zone = dropoff_zone"""
TRACT_LOOKUP_SQL = _R.CLEAN_WITH + ",\n" + _R.zone_ctes("tracts.geojson", "name", "t") + """,
cz AS (SELECT row_number() OVER () AS pid, * FROM clean),
pts AS (SELECT pid, pickup_x AS x, pickup_y AS y FROM cz WHERE NOT isnan(pickup_x) AND NOT isnan(pickup_y)),
""" + _R.label_cte("lab", "pts", "t") + """
SELECT cz.pickup_x, cz.pickup_y, coalesce(lab.label, 'NA') AS tract FROM cz LEFT JOIN lab USING (pid)"""
TRIPS_BY_ZONE_SQL = _R.TYPED_WITH + ",\n" + _R.DISTRICT_CTES + f""",
dur AS (SELECT row_number() OVER () AS pid, * FROM typed WHERE {_R.HOURS_TRUNC_EXPR} BETWEEN 0 AND 3),
pts AS (SELECT pid, dropoff_x AS x, dropoff_y AS y FROM dur WHERE NOT isnan(dropoff_x) AND NOT isnan(dropoff_y)),
""" + _R.label_cte("lab", "pts", "d") + """,
staged AS (SELECT dur.*, coalesce(lab.label, 'NA') AS zone FROM dur LEFT JOIN lab USING (pid))
SELECT 'duration' AS stage, zone, count(*) AS n FROM staged GROUP BY zone
UNION ALL
SELECT 'coords', zone, count(*) FROM staged
WHERE pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0 GROUP BY zone"""
TRACT_TRIP_RATES_SQL = _R.CLEAN_WITH + ",\n" + _R.zone_ctes("tracts.geojson", "name", "t") + """,
cz AS (SELECT row_number() OVER () AS pid, * FROM clean),
ends AS (SELECT 2 * pid AS pid, pickup_x AS x, pickup_y AS y FROM cz
         UNION ALL SELECT 2 * pid + 1, dropoff_x, dropoff_y FROM cz),
pts AS (SELECT * FROM ends WHERE NOT isnan(x) AND NOT isnan(y)),
""" + _R.label_cte("lab", "pts", "t") + """,
counts AS (SELECT priority, count(*) FILTER (WHERE pid % 2 = 0) AS pickups,
                  count(*) FILTER (WHERE pid % 2 = 1) AS dropoffs FROM lab GROUP BY priority),
tracts AS (
  SELECT z.ordinal, z.label AS name, z.priority,
         CASE WHEN json_type(f.f, '$.properties.population') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(f.f, '$.properties.population') AS BIGINT) END AS population
  FROM t_zones z JOIN t_feats f USING (ordinal)
)
SELECT ordinal::INTEGER AS ordinal, name, population, coalesce(pickups, 0) AS pickups,
       coalesce(dropoffs, 0) AS dropoffs,
       CASE WHEN population > 0 THEN 1000.0 * coalesce(pickups, 0) / population END AS pickups_per_1000
FROM tracts LEFT JOIN counts USING (priority)"""
