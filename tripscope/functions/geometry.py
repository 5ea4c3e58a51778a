"""Planar geometry as native column expressions.

A geometry is ``struct<type, srid, parts>`` where ``parts`` nests part ->
ring -> vertex ``struct<x, y>``. A polygon part holds its shell then its
holes; a line part holds one open ring; a point part one ring of one vertex.
Coordinates are degrees (x longitude, y latitude) and maths is planar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, StringType, StructField, StructType,
)

DEFAULT_SRID = 4326

VERTEX_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOMETRY_TYPE = StructType([
    StructField("type", StringType()),
    StructField("srid", IntegerType()),
    StructField("parts", ArrayType(ArrayType(ArrayType(VERTEX_TYPE)))),
])

AREA_TYPES = ("Polygon", "MultiPolygon")
LINE_TYPES = ("LineString", "MultiLineString")
POINT_TYPES = ("Point", "MultiPoint")


def make_geometry(gtype: Column, parts: Column, srid: int = DEFAULT_SRID) -> Column:
    return F.struct(gtype.alias("type"), F.lit(srid).alias("srid"), parts.alias("parts"))


def point_geometry(x: Column, y: Column, srid: int = DEFAULT_SRID) -> Column:
    """A Point: one part holding one ring holding the vertex (x, y)."""
    vertex = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    return make_geometry(F.lit("Point"), F.array(F.array(F.array(vertex))), srid)


# Radius in metres of the sphere that Web Mercator coordinates are drawn on.
MERCATOR_RADIUS = 6378137.0


def map_vertices(geometry: Column, x, y, srid: int) -> Column:
    """The geometry with ``x(x)`` and ``y(y)`` applied to every vertex, marked with ``srid``."""
    def vertex(v: Column) -> Column:
        return F.struct(x(v["x"]).alias("x"), y(v["y"]).alias("y"))

    parts = F.transform(geometry["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vertex)))
    return F.when(geometry.isNotNull(), make_geometry(geometry["type"], parts, srid))


def mercator_to_degrees(geometry: Column) -> Column:
    """Web Mercator metres (EPSG 3857) as longitude and latitude."""
    return map_vertices(
        geometry, lambda x: F.degrees(x / MERCATOR_RADIUS),
        lambda y: F.degrees(F.atan(F.sinh(y / MERCATOR_RADIUS))), DEFAULT_SRID)


def ring_area(ring: Column) -> Column:
    """Unsigned shoelace area of a ring, treated as closed.

    Vertices are taken relative to the first one, which keeps precision for
    small rings far from the origin. A closed ring's repeated last vertex
    adds a zero term, so closed and unclosed rings give the same area.
    """
    n = F.size(ring)
    first = F.element_at(ring, 1)

    def term(acc: Column, i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        ax, ay = a["x"] - first["x"], a["y"] - first["y"]
        bx, by = b["x"] - first["x"], b["y"] - first["y"]
        return acc + (ax * by - bx * ay)

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n < 3, F.lit(0.0)).otherwise(F.abs(twice) / 2.0)


def geometry_area(geometry: Column) -> Column:
    """Planar area in square degrees: shells minus holes, summed over parts.

    Points and lines have area 0; a null geometry gives null.
    """
    def part_area(part: Column) -> Column:
        holes = F.aggregate(
            F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
            F.lit(0.0),
            lambda acc, r: acc + ring_area(r),
        )
        return F.when(F.size(part) == 0, F.lit(0.0)).otherwise(
            ring_area(F.element_at(part, 1)) - holes
        )

    area = F.aggregate(geometry["parts"], F.lit(0.0), lambda acc, p: acc + part_area(p))
    return F.when(geometry.isNull(), F.lit(None).cast("double")).when(
        geometry["type"].isin(*AREA_TYPES), area
    ).otherwise(F.lit(0.0))


def all_vertices(geometry: Column) -> Column:
    """Every vertex of a geometry, flattened."""
    return F.flatten(F.flatten(geometry["parts"]))


def bounding_box(geometry: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` of a geometry's vertices."""
    vs = all_vertices(geometry)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )


def ring_edges(ring: Column) -> Column:
    """Edges of a ring treated as closed: ``array<struct<x1, y1, x2, y2>>``."""
    n = F.size(ring)

    def edge(i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))

    return F.when(n < 2, F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1), edge)
    )


def rings_closed(geometry: Column) -> Column:
    """True when every polygon ring ends on its first vertex (lines and points pass)."""
    def closed(ring: Column) -> Column:
        return (F.size(ring) == 0) | (F.get(ring, F.lit(0)) == F.get(ring, F.size(ring) - 1))

    polys = F.forall(geometry["parts"], lambda p: F.forall(p, closed))
    return F.when(geometry["type"].isin(*AREA_TYPES), polys).otherwise(F.lit(True))
