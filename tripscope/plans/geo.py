"""GeoJSON jobs over the zone documents and the exported feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.geometry import geometry_area as area_col, mercator_to_degrees
from tripscope.plans.inputs import geo_features, zone_docs
from tripscope.session import job_folder, materialize, write_table
from tripscope.sources import geojson as gj


def geojson_read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every FeatureCollection document; rejected files are written with a reason."""
    features, rejected = gj.read_feature_collections(zone_docs(spark, data_dir))
    write_table(rejected, job_folder(spark, "geojson-rejected") + "/files")
    return features.select("file_name", "ordinal", "id", "properties", "geometry_type")


def geojson_read_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return gj.read_geometry_collections(zone_docs(spark, data_dir))


def decoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return gj.decode_feature_geometry(geo_features(spark, data_dir))


def geojson_decode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_features(spark, data_dir).select("feature_id", "geometry")


def geojson_encode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_features(spark, data_dir).select(
        "feature_id", gj.encode_geometry(F.col("geometry")).alias("geometry_json"))


def geometry_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_features(spark, data_dir).select("feature_id", area_col(F.col("geometry")).alias("area"))


def feature_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kind`` read strictly (missing or non-text fails the job), ``capacity`` as an optional int."""
    parsed = gj.parse_feature_lines(geo_features(spark, data_dir))
    f = F.col("feature")
    kind_raw = F.try_variant_get(f, "$.properties.kind", "variant")
    kind_ok = F.schema_of_variant(kind_raw) == "STRING"
    kind = F.when(kind_raw.isNotNull() & kind_ok, F.try_variant_get(f, "$.properties.kind", "string")) \
        .otherwise(F.raise_error(F.concat(F.lit("feature lacks a text kind: "), F.col("feature_id").cast("string"))))
    cap_raw = F.try_variant_get(f, "$.properties.capacity", "variant")
    cap_int = F.schema_of_variant(cap_raw).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    capacity = F.when(cap_int, F.try_variant_get(f, "$.properties.capacity", "int"))
    return parsed.select("feature_id", kind.alias("kind"), capacity.cast("int").alias("capacity"))


def unify_spatial_references(features: DataFrame) -> DataFrame:
    """Geometries in longitude and latitude, with the reference each feature declares.

    Takes ``feature_id`` and ``body``. Degrees (4326, or no ``crs``) and Web
    Mercator (3857) are read; features in any other reference are written to a
    reject table. A null geometry declares nothing.
    """
    g = F.try_variant_get(F.col("feature"), "$.geometry", "variant")
    parsed = gj.parse_feature_lines(features).where(F.schema_of_variant("feature").startswith("OBJECT")).select(
        "feature_id", "body", gj.declared_srid(g).alias("srid"), gj.decode_geometry(g).alias("geometry"))
    unknown = F.col("geometry").isNotNull() & ~F.coalesce(F.col("srid").isin(4326, 3857), F.lit(False))
    write_table(parsed.where(unknown).select("feature_id", "srid", "body"),
                job_folder(features.sparkSession, "reference-rejects") + "/rows")
    geometry = F.col("geometry")
    return parsed.where(~unknown).select(
        "feature_id", F.when(geometry.isNotNull(), F.col("srid")).alias("declared_srid"),
        F.when(F.col("srid") == 3857, mercator_to_degrees(geometry)).otherwise(geometry).alias("geometry"))


def geojson_read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of valid one-per-row features; the rest written to a reject table."""
    parsed = gj.parse_feature_lines(geo_features(spark, data_dir))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("feature_id", "layer", "body", "reject_reason")
    write_table(rejects, job_folder(spark, "feature-rejects") + "/rows")
    good = parsed.where(F.col("reject_reason").isNull())
    return good.select("feature_id", "layer", *gj.feature_columns(F.col("feature"), F.col("raw_id")))


def geojson_write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FeatureCollection per layer, features in feature_id order, one text file per layer."""
    parsed = gj.parse_feature_lines(geo_features(spark, data_dir))
    objects = parsed.where(F.schema_of_variant(F.col("feature")).startswith("OBJECT"))
    geom = gj.decode_geometry(F.try_variant_get(F.col("feature"), "$.geometry", "variant"))
    rows = objects.select("layer", "feature_id", gj.feature_json(F.col("feature"), F.col("raw_id"), gj.encode_geometry(geom)).alias("json"))
    out = materialize(
        gj.collect_collection(rows, "layer", "feature_id", "json", "FeatureCollection", "features", "n_features"))
    path = job_folder(spark, "feature-collections") + "/layers"
    gj.write_collections(out, "layer", path)
    return out.select("layer", "n_features", "collection")


def geojson_write_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeometryCollection per layer of the decoded non-null geometries, one text file per layer."""
    decoded = decoded_features(spark, data_dir).where(F.col("geometry").isNotNull())
    rows = decoded.select("layer", "feature_id", gj.encode_geometry(F.col("geometry")).alias("json"))
    out = materialize(
        gj.collect_collection(rows, "layer", "feature_id", "json", "GeometryCollection", "geometries", "n_geometries"))
    path = job_folder(spark, "geometry-collections") + "/layers"
    gj.write_collections(out, "layer", path)
    return out.select("layer", "n_geometries", "collection")


FEATURE_PROPERTIES_SQL = """
SELECT feature_id, json_extract_string(body, '$.properties.kind') AS kind,
       CASE WHEN json_type(body, '$.properties.capacity') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(body, '$.properties.capacity') AS INTEGER) IS NOT NULL
            THEN CAST(json_extract_string(body, '$.properties.capacity') AS INTEGER) END AS capacity
FROM geo_features"""


GEOMETRY_AREA_SQL = """
WITH f AS (
  SELECT feature_id, json_extract(CAST(body AS JSON), '$.geometry') AS g
  FROM geo_features WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
typed AS (
  SELECT feature_id, json_extract_string(g, '$.type') AS t,
         CASE json_extract_string(g, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM f
  WHERE g IS NOT NULL AND json_type(g) <> 'NULL'
),
rings AS (
  SELECT feature_id, p, r, parts[p][r] AS ring
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS p FROM typed WHERE parts IS NOT NULL) a,
       LATERAL (SELECT unnest(generate_series(1, len(a.parts[a.p]))) AS r) b
),
terms AS (
  SELECT feature_id, p, r, len(ring) AS n,
         (ring[i][1] - ring[1][1]) * (ring[(i % len(ring)) + 1][2] - ring[1][2])
         - (ring[(i % len(ring)) + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2]) AS t
  FROM rings, LATERAL (SELECT unnest(generate_series(1, len(ring))) AS i) v
),
ring_area AS (
  SELECT feature_id, p, r, CASE WHEN max(n) < 3 THEN 0.0 ELSE abs(sum(t)) / 2.0 END AS a
  FROM terms GROUP BY 1, 2, 3
),
areas AS (
  SELECT feature_id, sum(CASE WHEN r = 1 THEN a ELSE -a END) AS area FROM ring_area GROUP BY 1
)
SELECT f.feature_id,
       CASE WHEN f.g IS NULL OR json_type(f.g) = 'NULL' THEN NULL
            WHEN json_extract_string(f.g, '$.type') NOT IN
                 ('Point', 'MultiPoint', 'LineString', 'MultiLineString', 'Polygon', 'MultiPolygon') THEN NULL
            WHEN json_extract_string(f.g, '$.type') IN ('Polygon', 'MultiPolygon') THEN coalesce(a.area, 0.0)
            ELSE 0.0 END AS area
FROM f LEFT JOIN areas a USING (feature_id)"""
