"""Cell-index zone labels equal brute-force point location on random points."""

import numpy as np
from pyspark.sql import functions as F

from tests.planar import flat_geometry, INTERIOR, Polygon, Shape
from tripscope.operators.zones import build_cell_index, label_points, load_zone_layer
from tripscope.plans.inputs import zone_docs


def test_random_points_match_brute_force(spark, smoke):
    layer = load_zone_layer(zone_docs(spark, smoke), "districts.geojson", "borough")
    rows = layer.select("priority", "label", *flat_geometry(F.col("geometry"))).orderBy("priority").collect()
    polys = [(r["label"], Polygon(Shape(r["kind"], np.array(r["xs"]), np.array(r["ys"]),
                                        np.array(r["ring_sizes"]), np.array(r["ring_part"])))) for r in rows]
    xs = np.concatenate([np.array(r["xs"]) for r in rows])
    ys = np.concatenate([np.array(r["ys"]) for r in rows])
    rng = np.random.default_rng(7)
    # Made-up points over the layer's extent and a little beyond.
    px = rng.uniform(xs.min() - 0.01, xs.max() + 0.01, 3000)
    py = rng.uniform(ys.min() - 0.01, ys.max() + 0.01, 3000)
    want, near_ring = [], []
    for x, y in zip(px, py):
        label, close = "NA", False
        for name, poly in polys:
            d = poly.distance(np.array([x]), np.array([y]))[0]
            loc = poly.locate(np.array([x]), np.array([y]))[0]
            edge_d = np.min(np.hypot(poly.x1 - x, poly.y1 - y)) if len(poly.x1) else 1.0
            close = close or (loc != INTERIOR and d == 0.0) or edge_d < 1e-9
            if loc == INTERIOR and label == "NA":
                label = name
        want.append(label)
        near_ring.append(close)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(px, py))], "i int, x double, y double")
    got = {r["i"]: r["zone"] for r in label_points(df, build_cell_index(layer), "x", "y", "zone").collect()}
    mismatches = [i for i in range(len(px)) if not near_ring[i] and got[i] != want[i]]
    assert len(got) == len(px)
    assert not mismatches, [(px[i], py[i], got[i], want[i]) for i in mismatches[:5]]
    assert len(set(want)) > 2
