"""Exact planar relations on small hand-made shapes with known answers."""

import numpy as np
import pytest

from tests.planar import Shape, distance, relate


def poly(*rings, kind="Polygon"):
    xs = np.concatenate([np.array([p[0] for p in r], float) for r in rings])
    ys = np.concatenate([np.array([p[1] for p in r], float) for r in rings])
    return Shape(kind, xs, ys, np.array([len(r) for r in rings]), np.zeros(len(rings), dtype=np.int64))


def line(*pts, kind="LineString"):
    return Shape(kind, np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float),
                 np.array([len(pts)]), np.array([0]))


def point(x, y):
    return Shape("Point", np.array([x], float), np.array([y], float), np.array([1]), np.array([0]))


SQUARE = poly([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)])
WITH_HOLE = poly([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)])


@pytest.mark.parametrize("b,expect", [
    (point(0.5, 0.5), dict(intersects=True, interiors_meet=True, a_contains_b=True)),
    (point(0.5, 0.0), dict(intersects=True, interiors_meet=False, a_contains_b=False)),
    (point(2.0, 2.0), dict(intersects=False, interiors_meet=False, a_contains_b=False)),
    (line((-1, 0.5), (0.5, 0.5)), dict(intersects=True, interiors_meet=True, a_contains_b=False, b_outside_a=True)),
    (line((0.2, 0.5), (0.8, 0.5)), dict(intersects=True, interiors_meet=True, a_contains_b=True)),
    (line((0, 0), (1, 0)), dict(intersects=True, interiors_meet=False, a_contains_b=False)),
    (line((1, 0.5), (2, 0.5)), dict(intersects=True, interiors_meet=False)),
    (line((2, 0), (2, 1)), dict(intersects=False)),
    (poly([(1, 0), (2, 0), (2, 1), (1, 1), (1, 0)]), dict(intersects=True, interiors_meet=False)),
    (poly([(0.5, 0), (1.5, 0), (1.5, 1), (0.5, 1), (0.5, 0)]),
     dict(intersects=True, interiors_meet=True, a_contains_b=False, b_contains_a=False)),
    (poly([(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75), (0.25, 0.25)]),
     dict(interiors_meet=True, a_contains_b=True, b_contains_a=False)),
    (poly([(-1, -1), (2, -1), (2, 2), (-1, 2), (-1, -1)]),
     dict(interiors_meet=True, a_contains_b=False, b_contains_a=True)),
    (SQUARE, dict(interiors_meet=True, a_contains_b=True, b_contains_a=True)),
    (poly([(2, 2), (3, 2), (3, 3), (2, 3), (2, 2)]), dict(intersects=False)),
])
def test_square_relations(b, expect):
    rel = relate(SQUARE, b)
    for k, v in expect.items():
        assert getattr(rel, k) == v, (k, rel)


def test_hole_is_outside():
    inside_hole = point(2, 2)
    rel = relate(WITH_HOLE, inside_hole)
    assert not rel.intersects
    hole_poly = poly([(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)])
    rel = relate(WITH_HOLE, hole_poly)
    assert rel.intersects and not rel.interiors_meet and not rel.a_contains_b
    covering = poly([(0.5, 0.5), (3.5, 0.5), (3.5, 3.5), (0.5, 3.5), (0.5, 0.5)])
    rel = relate(WITH_HOLE, covering)
    assert rel.interiors_meet and not rel.a_contains_b and not rel.b_contains_a


def test_distance():
    assert distance(SQUARE, point(0.5, 0.5)) == 0.0
    assert distance(SQUARE, point(0.5, 0.0)) == 0.0
    assert distance(SQUARE, point(2.0, 0.5)) == pytest.approx(1.0)
    assert distance(SQUARE, point(2.0, 2.0)) == pytest.approx(np.sqrt(2))
