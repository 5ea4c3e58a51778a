"""GeoJSON as Spark jobs: read features and geometries, write collections.

JSON text is parsed into Spark's variant type, so ids and property values
keep their JSON type (``4``, ``4.0`` and ``"4"`` stay distinct) and nesting
depth is decided per row from the geometry's ``type``, never by schema
inference. A collection file is one row; a table of one feature per row
splits across tasks like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.geometry import DEFAULT_SRID, GEOMETRY_TYPE, make_geometry

_EMPTY_PARTS = "array<array<array<struct<x:double,y:double>>>>"


def _member(v: Column, path: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(v, path, as_type)


def _xy(p: Column) -> Column:
    return F.struct(
        F.try_element_at(p, F.lit(1)).alias("x"), F.try_element_at(p, F.lit(2)).alias("y")
    )


def decode_geometry(g: Column, srid: int = DEFAULT_SRID) -> Column:
    """Typed geometry from a GeoJSON geometry variant; null when absent or JSON null.

    Point, MultiPoint, LineString, MultiLineString, Polygon and MultiPolygon
    are decoded; empty coordinates give empty parts and vertices, closing
    ones included, are kept as given.
    """
    gtype = _member(g, "$.type", "string")
    c1 = _member(g, "$.coordinates", "array<double>")
    c2 = _member(g, "$.coordinates", "array<array<double>>")
    c3 = _member(g, "$.coordinates", "array<array<array<double>>>")
    c4 = _member(g, "$.coordinates", "array<array<array<array<double>>>>")
    empty = F.array().cast(_EMPTY_PARTS)

    def ring(r: Column) -> Column:
        return F.transform(r, _xy)

    parts = (
        F.when(gtype == "Point",
               F.when(F.size(c1) == 0, empty).otherwise(F.array(F.array(F.array(_xy(c1))))))
        .when(gtype == "MultiPoint", F.transform(c2, lambda p: F.array(F.array(_xy(p)))))
        .when(gtype == "LineString",
              F.when(F.size(c2) == 0, empty).otherwise(F.array(F.array(ring(c2)))))
        .when(gtype == "MultiLineString", F.transform(c3, lambda line: F.array(ring(line))))
        .when(gtype == "Polygon",
              F.when(F.size(c3) == 0, empty).otherwise(F.array(F.transform(c3, ring))))
        .when(gtype == "MultiPolygon", F.transform(c4, lambda poly: F.transform(poly, ring)))
    )
    known = gtype.isin("Point", "MultiPoint", "LineString", "MultiLineString", "Polygon", "MultiPolygon")
    present = g.isNotNull() & ~F.is_variant_null(g) & known
    return F.when(present, make_geometry(gtype, parts, srid)).otherwise(F.lit(None).cast(GEOMETRY_TYPE))


def encode_geometry(geometry: Column) -> Column:
    """GeoJSON text of a typed geometry, nested as GeoJSON nests its type."""
    def xy(v: Column) -> Column:
        return F.array(v["x"], v["y"])

    def ring(r: Column) -> Column:
        return F.transform(r, xy)

    parts = geometry["parts"]
    gtype = geometry["type"]
    first = F.element_at(parts, 1)

    def doc(coords: Column) -> Column:
        return F.to_json(F.struct(gtype.alias("type"), coords.alias("coordinates")))

    empty = F.array().cast("array<double>")
    return (
        F.when(geometry.isNull(), F.lit(None).cast("string"))
        .when(gtype == "Point",
              doc(F.when(F.size(parts) == 0, empty).otherwise(xy(F.element_at(F.element_at(first, 1), 1)))))
        .when(gtype == "MultiPoint",
              doc(F.transform(parts, lambda p: xy(F.element_at(F.element_at(p, 1), 1)))))
        .when(gtype == "LineString",
              doc(F.when(F.size(parts) == 0, F.array().cast("array<array<double>>"))
                  .otherwise(ring(F.element_at(first, 1)))))
        .when(gtype == "MultiLineString",
              doc(F.transform(parts, lambda p: ring(F.element_at(p, 1)))))
        .when(gtype == "Polygon",
              doc(F.when(F.size(parts) == 0, F.array().cast("array<array<array<double>>>"))
                  .otherwise(F.transform(first, ring))))
        .when(gtype == "MultiPolygon",
              doc(F.transform(parts, lambda p: F.transform(p, ring))))
    )


def id_text(feature: Column, raw_id: Column) -> Column:
    """JSON text of a feature's ``id``; null when absent.

    Strings, null and structures come from the variant; numbers keep the
    text the JSON reader saw (``raw_id``), so 4.0 stays apart from 4.
    """
    v = _member(feature, "$.id")
    kind = F.schema_of_variant(v)
    number = ~(kind.isin("STRING", "VOID", "BOOLEAN") | kind.startswith("ARRAY") | kind.startswith("OBJECT"))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(number, raw_id).otherwise(F.to_json(v))


def _properties_text(f: Column) -> Column:
    """Feature properties as a map from key to the value's JSON text."""
    props = _member(f, "$.properties", "map<string,variant>")
    return F.transform_values(props, lambda k, v: F.to_json(v))


def _feature_ok(f: Column) -> Column:
    return _member(f, "$.properties", "map<string,variant>").isNotNull() & _member(f, "$.geometry").isNotNull()


def read_feature_collections(docs: DataFrame, name_col: str = "file_name", body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Features of FeatureCollection documents, one row per feature in file order.

    A document qualifies when it has a ``features`` array and every feature
    has a ``properties`` object and a ``geometry`` member (null allowed); the
    ``type`` tags are not checked. Returns ``(features, rejected)``:
    features has ``file_name, ordinal, id, properties, geometry_type,
    geometry, feature`` (``feature`` is the raw variant, for typed property
    access), and rejected has ``file_name, reason``.
    """
    v = F.try_parse_json(F.col(body_col))
    parsed = docs.select(F.col(name_col).alias("file_name"), F.col(body_col), v.alias("doc"))
    feats = _member(F.col("doc"), "$.features", "array<variant>")
    checks = F.transform(feats, _feature_ok)
    bad_at = F.array_position(checks, False)
    reason = (
        F.when(F.col("doc").isNull(), F.lit("not valid JSON"))
        .when(feats.isNull(), F.lit("no features array"))
        .when(bad_at > 0, F.concat(
            F.lit("feature "), (bad_at - 1).cast("string"),
            F.lit(" lacks a properties object or a geometry member")))
    )
    raw_ids = F.from_json(F.col(body_col), "features array<struct<id:string>>")["features"]
    parsed = parsed.withColumn("raw_ids", F.when(F.col("doc").isNotNull(), raw_ids))
    staged = parsed.select("file_name", "raw_ids", feats.alias("features"), reason.alias("reason"))
    rejected = staged.where(F.col("reason").isNotNull()).select("file_name", "reason")
    good = staged.where(F.col("reason").isNull())
    rows = good.select("file_name", "raw_ids", F.posexplode("features").alias("ordinal", "feature"))
    f = F.col("feature")
    raw_id = F.try_element_at(F.col("raw_ids"), F.col("ordinal") + 1)["id"]
    features = rows.select(
        "file_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        id_text(f, raw_id).alias("id"),
        _properties_text(f).alias("properties"),
        _member(f, "$.geometry.type", "string").alias("geometry_type"),
        decode_geometry(_member(f, "$.geometry")).alias("geometry"),
        f,
    )
    return features, rejected


def read_geometry_collections(docs: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Members of GeometryCollection documents: ``file_name, ordinal, geometry``.

    Documents without a ``geometries`` array give no rows.
    """
    v = F.try_parse_json(F.col(body_col))
    geoms = _member(v, "$.geometries", "array<variant>")
    rows = docs.select(F.col(name_col).alias("file_name"), geoms.alias("g")).where(F.col("g").isNotNull())
    rows = rows.select("file_name", F.posexplode("g").alias("ordinal", "member"))
    return rows.select(
        "file_name", F.col("ordinal").cast("int").alias("ordinal"),
        decode_geometry(F.col("member")).alias("geometry"),
    )


def parse_feature_lines(rows: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse one GeoJSON Feature per row; adds ``feature`` (variant) and ``reject_reason``.

    A row qualifies when its body is a JSON object with a ``properties``
    object and a ``geometry`` member (null allowed).
    """
    v = F.try_parse_json(F.col(body_col))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    reason = (
        F.when(v.isNull(), F.lit("not valid JSON"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(_member(v, "$.properties", "map<string,variant>").isNull(), F.lit("no properties object"))
        .when(_member(v, "$.geometry").isNull(), F.lit("no geometry member"))
    )
    raw_id = F.from_json(F.col(body_col), "id string")["id"]
    return rows.withColumn("feature", v).withColumn("reject_reason", reason).withColumn("raw_id", raw_id)


def feature_columns(f: Column, raw_id: Column) -> list[Column]:
    """id (JSON text), properties (key -> JSON text) and geometry type of a feature."""
    return [
        id_text(f, raw_id).alias("id"),
        _properties_text(f).alias("properties"),
        _member(f, "$.geometry.type", "string").alias("geometry_type"),
    ]


def decode_feature_geometry(rows: DataFrame, body_col: str = "body") -> DataFrame:
    """Rows whose body is a JSON object, with the decoded ``geometry`` column added."""
    v = F.try_parse_json(F.col(body_col))
    staged = rows.withColumn("_doc", v).where(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"))
    return staged.withColumn("geometry", decode_geometry(_member(F.col("_doc"), "$.geometry"))).drop("_doc")


def declared_srid(geometry: Column) -> Column:
    """EPSG number that a GeoJSON geometry's ``crs`` names; 4326 without one, null if it names no such number."""
    crs = _member(geometry, "$.crs")
    name = _member(geometry, "$.crs.properties.name", "string")
    number = F.regexp_extract(name, r"^(?:urn:ogc:def:crs:)?EPSG:(?:[^:]*:)?(\d{1,9})\z", 1).try_cast("int")
    return F.when(crs.isNull() | F.is_variant_null(crs), F.lit(DEFAULT_SRID)).otherwise(number)


def feature_json(feature: Column, raw_id: Column, geometry_json: Column) -> Column:
    """A Feature's JSON text: id only when present, properties as given, geometry re-encoded."""
    id_json = id_text(feature, raw_id)
    props = F.to_json(_member(feature, "$.properties"))
    geom = F.coalesce(geometry_json, F.lit("null"))
    return F.concat(
        F.lit('{"type":"Feature",'),
        F.when(id_json.isNotNull(), F.concat(F.lit('"id":'), id_json, F.lit(","))).otherwise(F.lit("")),
        F.lit('"properties":'), F.coalesce(props, F.lit("null")),
        F.lit(',"geometry":'), geom, F.lit("}"),
    )


def collect_collection(df: DataFrame, group_col: str, order_col: str, json_col: str,
                       kind: str, member_key: str, count_name: str) -> DataFrame:
    """One collection document per group, members in ``order_col`` order."""
    members = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(json_col).alias("j"))))
    joined = F.array_join(F.transform(members, lambda s: s["j"]), ",")
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias(count_name),
        F.concat(F.lit(f'{{"type":"{kind}","{member_key}":['), joined, F.lit("]}")).alias("collection"),
    )


def write_collections(collections: DataFrame, group_col: str, path: str) -> None:
    """Write one text file per group value (partition folder ``group_col=value``)."""
    collections.select(group_col, "collection").repartition(group_col).write.mode("errorifexists").partitionBy(
        group_col
    ).text(path)


def write_feature_lines(rows: DataFrame, group_col: str, order_col: str, json_col: str, path: str) -> None:
    """Export features one JSON text per line, in ``group_col=value`` folders.

    The scalable export for large layers: rows are range-partitioned by
    (group, order), so many tasks write ordered part files of one layer in
    parallel, and reading a layer's part files in name order gives its
    features in ``order_col`` order. Nothing is gathered into one value.
    """
    ordered = rows.repartitionByRange(group_col, order_col).sortWithinPartitions(group_col, order_col)
    ordered.select(group_col, json_col).write.mode("errorifexists").partitionBy(group_col).text(path)
