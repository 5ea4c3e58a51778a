"""Overlapping zones, holes and layers beyond the broadcast limit keep their labels.

The squares are made up for the test.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.geometry import GEOMETRY_TYPE
from tripscope.operators import zones

LAYER = T.StructType([T.StructField("priority", T.IntegerType()), T.StructField("label", T.StringType()),
                      T.StructField("geometry", GEOMETRY_TYPE)])


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def _layer(spark):
    return spark.createDataFrame([
        (0, "first", ("Polygon", 4326, [[_square(0.0, 0.0, 0.02), _square(0.005, 0.005, 0.01)]])),
        (1, "second", ("MultiPolygon", 4326, [[_square(-0.01, 0.0085, 0.05)], [_square(0.1, 0.1, 0.0001)]])),
        (2, "third", ("Polygon", 4326, [[_square(-0.03, -0.03, 0.1)]])),
        (3, "line", ("LineString", 4326, [[[(0.0, 0.0), (1.0, 1.0)]]])),
    ], LAYER)


def _label(x, y):
    within = lambda a, b, side: a < x < a + side and b < y < b + side
    if within(0.0, 0.0, 0.02) and not within(0.005, 0.005, 0.01):
        return "first"
    if within(-0.01, 0.0085, 0.05) or within(0.1, 0.1, 0.0001):
        return "second"
    return "third" if within(-0.03, -0.03, 0.1) else "NA"


def test_labels_match_squares(spark, monkeypatch):
    places = [(i * 0.00117 - 0.04, j * 0.00123 - 0.04) for i in range(100) for j in range(100)]
    places += [(0.10005, 0.10005), (float("nan"), 0.0), (0.0, float("inf")), (1e300, 0.01), (None, 0.01)]
    points = spark.createDataFrame(places, "x double, y double")
    index = zones.build_cell_index(_layer(spark))
    want = sorted(_label(x, y) if x is not None else "NA" for x, y in places)
    for limit in (zones.MAX_BROADCAST_ENTRIES, 0):
        monkeypatch.setattr(zones, "MAX_BROADCAST_ENTRIES", limit)
        rows = zones.label_points(points, index, "x", "y", "zone").collect()
        assert not [r for r in rows if r["zone"] != (_label(r["x"], r["y"]) if r["x"] is not None else "NA")]
        assert sorted(r["zone"] for r in rows) == want


def test_most_cells_hold_no_edge(spark):
    cells = zones.build_cell_index(_layer(spark)).table
    bare = cells.where(F.size("parts") == 0).count()
    assert bare > 0.8 * cells.count()


def test_layer_without_polygons_labels_nothing(spark):
    index = zones.build_cell_index(_layer(spark).where("label = 'line'"))
    points = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    assert [r["zone"] for r in zones.label_points(points, index, "x", "y", "zone").collect()] == ["NA"]
