"""GeoJSON reads and exports equal what Python's JSON reader finds in the same tables."""

import glob
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tripscope.plans import geo, trips
from tripscope.session import checkpoint_root

#: How deep the positions of each geometry type are nested.
DEPTH = {"Point": 0, "MultiPoint": 1, "LineString": 1, "MultiLineString": 2, "Polygon": 2, "MultiPolygon": 3}


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _json(text):
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return None


def _flat(coordinates, depth):
    """Coordinates with two numbers a position."""
    if depth == 0:
        return [float(c) for c in coordinates[:2]]
    return [_flat(c, depth - 1) for c in coordinates]


def _geometry(g):
    if not isinstance(g, dict) or g.get("type") not in DEPTH:
        return None
    return {"type": g["type"], "coordinates": _flat(g["coordinates"], DEPTH[g["type"]])}


def _parts(g):
    """Parts, rings and vertices of a geometry."""
    c = g["coordinates"]
    parts = {"Point": lambda: [[[c]]] if c else [], "MultiPoint": lambda: [[[p]] for p in c],
             "LineString": lambda: [[c]] if c else [], "MultiLineString": lambda: [[line] for line in c],
             "Polygon": lambda: [c] if c else [], "MultiPolygon": lambda: c}[g["type"]]()
    return [[[tuple(v) for v in ring] for ring in part] for part in parts]


def _layers(data_dir):
    layers = defaultdict(list)
    for row in _rows(data_dir, "geo_features"):
        body = _json(row["body"])
        if isinstance(body, dict):
            layers[row["layer"]].append((row["feature_id"], body))
    return {name: [b for _, b in sorted(rows, key=lambda r: r[0])] for name, rows in layers.items()}


def _exported(spark, job):
    """The one file of each layer in the newest export of ``job``."""
    root = checkpoint_root(spark).removeprefix("file:")
    newest = max(glob.glob(f"{root}/tripscope/{job}-*"), key=os.path.getmtime)
    out = {}
    for path in glob.glob(f"{newest}/layers/layer=*/*.txt"):
        name = os.path.basename(os.path.dirname(path)).removeprefix("layer=")
        assert name not in out
        with open(path) as lines:
            out[name] = json.loads(lines.read())
    return out


def test_members_of_geometry_collections(spark, data_dir):
    want = {}
    for row in _rows(data_dir, "zone_documents"):
        body = _json(row["body"])
        members = body.get("geometries") if isinstance(body, dict) else None
        for i, g in enumerate(members if isinstance(members, list) else []):
            g = _geometry(g)
            want[row["file_name"], i] = g and (g["type"], 4326, _parts(g))
    got = {(r["file_name"], r["ordinal"]): r["geometry"] and (
        r["geometry"]["type"], r["geometry"]["srid"],
        [[[tuple(v) for v in ring] for ring in part] for part in r["geometry"]["parts"]])
        for r in geo.geojson_read_geometries(spark, data_dir).collect()}
    assert want and got == want


def test_features_of_each_layer_are_exported_in_order(spark, data_dir):
    want = {}
    for layer, bodies in _layers(data_dir).items():
        features = [{"type": "Feature", "properties": b.get("properties"), "geometry": _geometry(b.get("geometry"))}
                    | ({"id": b["id"]} if "id" in b else {}) for b in bodies]
        want[layer] = {"type": "FeatureCollection", "features": features}
    rows = geo.geojson_write_features(spark, data_dir).collect()
    assert {r["layer"]: json.loads(r["collection"]) for r in rows} == want
    assert {r["layer"]: r["n_features"] for r in rows} == {k: len(v["features"]) for k, v in want.items()}
    assert len(_exported(spark, "feature-collections")) == len(want)


def test_geometries_of_each_layer_are_exported_in_order(spark, data_dir):
    want = {}
    for layer, bodies in _layers(data_dir).items():
        found = [g for g in (_geometry(b.get("geometry")) for b in bodies) if g]
        if found:
            want[layer] = {"type": "GeometryCollection", "geometries": found}
    rows = geo.geojson_write_geometries(spark, data_dir).collect()
    assert {r["layer"]: json.loads(r["collection"]) for r in rows} == want
    assert {r["layer"]: r["n_geometries"] for r in rows} == {k: len(v["geometries"]) for k, v in want.items()}
    exported = _exported(spark, "geometry-collections")
    assert sorted(exported.values(), key=str) == sorted(want.values(), key=str)


def test_pickups_become_points(spark, data_dir):
    rows = trips.point_geometry(spark, data_dir).collect()
    assert len(rows) == trips.clean_trips(spark, data_dir).count() > 0
    for r in rows:
        assert r["geometry"].asDict(True) == {
            "type": "Point", "srid": 4326, "parts": [[[{"x": r["pickup_x"], "y": r["pickup_y"]}]]]}
