"""Exact planar relations between a polygon and another geometry, on numpy arrays.

A plain one-pair-at-a-time version that the spatial joins are tested against.
The method is classification: the other geometry's segments
are split wherever they meet the polygon's rings, and each piece (and each
point) is located in the polygon's interior, boundary or exterior; for two
polygons the polygon's rings are classified against the other one as well.
The relations follow from which classes occur (simple-feature semantics).
Points closer than ``EPS`` to a ring count as on it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

EPS = 1e-12
EXTERIOR, BOUNDARY, INTERIOR = 0, 1, 2
# Points located per block, bounding the size of point-by-edge matrices.
_BLOCK = 512


@dataclass
class Shape:
    """A geometry as flat arrays: vertices, ring sizes and the part of each ring."""

    kind: str
    xs: np.ndarray
    ys: np.ndarray
    ring_sizes: np.ndarray
    ring_part: np.ndarray

    def rings(self):
        start = 0
        for size, part in zip(self.ring_sizes, self.ring_part):
            yield int(part), self.xs[start:start + size], self.ys[start:start + size]
            start += size

    def edges(self, closed: bool):
        """Segments ``(x1, y1, x2, y2, part)``; polygon rings are closed, lines open."""
        cols = [[], [], [], [], []]
        for part, x, y in self.rings():
            if len(x) < 2:
                continue
            if closed:
                x2, y2 = np.roll(x, -1), np.roll(y, -1)
            else:
                x, y, x2, y2 = x[:-1], y[:-1], x[1:], y[1:]
            cols[0].append(x)
            cols[1].append(y)
            cols[2].append(x2)
            cols[3].append(y2)
            cols[4].append(np.full(len(x), part))
        if not cols[0]:
            return tuple(np.zeros(0) for _ in range(5))
        return tuple(np.concatenate(c) for c in cols)


def shape_from_arrays(kind, xs, ys, sizes, parts) -> Shape:
    return Shape(str(kind), np.asarray(xs, dtype=float), np.asarray(ys, dtype=float),
                 np.asarray(sizes, dtype=np.int64), np.asarray(parts, dtype=np.int64))


def flat_geometry(geometry):
    """Geometry columns as flat arrays: kind, xs, ys, ring sizes and the part of each ring."""
    parts, verts = geometry["parts"], F.flatten(F.flatten(geometry["parts"]))
    return [geometry["type"].alias("kind"), F.transform(verts, lambda v: v["x"]).alias("xs"), F.transform(verts, lambda v: v["y"]).alias("ys"),
            F.flatten(F.transform(parts, lambda p: F.transform(p, lambda r: F.size(r)))).alias("ring_sizes"),
            F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda r: i))).alias("ring_part")]


# Margin around a geometry's box when selecting the edges that can matter.
_MARGIN = 1e-8


class Polygon:
    """A polygon or multipolygon prepared for point location."""

    def __init__(self, shape: Shape | None = None, edges=None):
        if edges is None:
            x1, y1, x2, y2, part = shape.edges(closed=True)
            keep = (x1 != x2) | (y1 != y2)
            edges = (x1[keep], y1[keep], x2[keep], y2[keep], part[keep])
        self.x1, self.y1, self.x2, self.y2, self.part = edges
        self.parts = np.unique(self.part) if len(self.part) else np.zeros(0)
        self.shape = shape
        self.all_parts = self.parts

    def _subset(self, keep) -> "Polygon":
        sub = Polygon(edges=(self.x1[keep], self.y1[keep], self.x2[keep], self.y2[keep], self.part[keep]))
        sub.shape, sub.all_parts = self.shape, self.all_parts
        return sub

    def strip(self, xmin, ymin, ymax) -> "Polygon":
        """Edges that can decide points with y in [ymin, ymax] and x >= xmin.

        A rightward ray from such a point only crosses edges spanning its
        latitude and reaching its longitude, and only those can be near it.
        """
        m = _MARGIN
        keep = (np.maximum(self.y1, self.y2) >= ymin - m) & (np.minimum(self.y1, self.y2) <= ymax + m) \
            & (np.maximum(self.x1, self.x2) >= xmin - m)
        return self._subset(keep)

    def box(self, xmin, ymin, xmax, ymax) -> "Polygon":
        """Edges whose boxes meet the given box."""
        m = _MARGIN
        keep = (np.maximum(self.y1, self.y2) >= ymin - m) & (np.minimum(self.y1, self.y2) <= ymax + m) \
            & (np.maximum(self.x1, self.x2) >= xmin - m) & (np.minimum(self.x1, self.x2) <= xmax + m)
        return self._subset(keep)

    def covers_box(self, xmin, ymin, xmax, ymax) -> bool:
        """True when every edge lies inside the given box."""
        return bool(len(self.x1) == 0 or (
            np.min(np.minimum(self.x1, self.x2)) >= xmin and np.max(np.maximum(self.x1, self.x2)) <= xmax
            and np.min(np.minimum(self.y1, self.y2)) >= ymin and np.max(np.maximum(self.y1, self.y2)) <= ymax))

    def locate(self, px: np.ndarray, py: np.ndarray) -> np.ndarray:
        """Interior, boundary or exterior for every point."""
        out = np.empty(len(px), dtype=np.int8)
        for s in range(0, len(px), _BLOCK):
            out[s:s + _BLOCK] = self._locate_block(px[s:s + _BLOCK], py[s:s + _BLOCK])
        return out

    def _locate_block(self, px, py):
        x, y = px[:, None], py[:, None]
        on = _point_segment_distance(x, y, self.x1, self.y1, self.x2, self.y2) <= EPS
        boundary = on.any(axis=1)
        cross = ((self.y1 > y) != (self.y2 > y))
        with np.errstate(divide="ignore", invalid="ignore"):
            xint = self.x1 + (y - self.y1) * (self.x2 - self.x1) / (self.y2 - self.y1)
        cross &= x < xint
        inside = np.zeros(len(px), dtype=bool)
        for p in self.parts:
            inside |= (cross[:, self.part == p].sum(axis=1) % 2) == 1
        return np.where(boundary, BOUNDARY, np.where(inside, INTERIOR, EXTERIOR)).astype(np.int8)

    def distance(self, px: np.ndarray, py: np.ndarray) -> np.ndarray:
        """Distance to the polygon: 0 inside or on a ring, else to the nearest edge."""
        d = np.empty(len(px))
        for s in range(0, len(px), _BLOCK):
            x, y = px[s:s + _BLOCK, None], py[s:s + _BLOCK, None]
            d[s:s + _BLOCK] = _point_segment_distance(x, y, self.x1, self.y1, self.x2, self.y2).min(axis=1)
        d[self.locate(px, py) != EXTERIOR] = 0.0
        return d


def _point_segment_distance(x, y, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    ll = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(ll > 0, ((x - x1) * dx + (y - y1) * dy) / ll, 0.0)
    t = np.clip(t, 0.0, 1.0)
    return np.hypot(x - (x1 + t * dx), y - (y1 + t * dy))


def _split_pieces(sx1, sy1, sx2, sy2, poly: Polygon):
    """Split segments where they meet the polygon's rings.

    Returns the midpoints of the pieces and whether any segment touches a
    ring at all (a crossing, a shared point or an overlap).
    """
    mids_x, mids_y = [], []
    touched = False
    rx, ry = sx2 - sx1, sy2 - sy1
    for s in range(0, len(sx1), _BLOCK):
        px, py = sx1[s:s + _BLOCK, None], sy1[s:s + _BLOCK, None]
        dx, dy = rx[s:s + _BLOCK, None], ry[s:s + _BLOCK, None]
        qx, qy = poly.x1[None, :], poly.y1[None, :]
        wx, wy = (poly.x2 - poly.x1)[None, :], (poly.y2 - poly.y1)[None, :]
        denom = dx * wy - dy * wx
        ox, oy = qx - px, qy - py
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (ox * wy - oy * wx) / denom
            u = (ox * dy - oy * dx) / denom
        seg_len = np.hypot(dx, dy)
        scale = np.where(seg_len > 0, seg_len, 1.0)
        proper = (np.abs(denom) > EPS * scale * np.hypot(wx, wy)) & (t >= -EPS) & (t <= 1 + EPS) \
            & (u >= -EPS) & (u <= 1 + EPS)
        collinear = (np.abs(denom) <= EPS * scale * np.hypot(wx, wy)) & \
            (np.abs(ox * dy - oy * dx) <= EPS * scale)
        ll = np.where(seg_len > 0, seg_len * seg_len, 1.0)
        ta = (ox * dx + oy * dy) / ll
        tb = ((ox + wx) * dx + (oy + wy) * dy) / ll
        overlap = collinear & (np.maximum(ta, tb) >= -EPS) & (np.minimum(ta, tb) <= 1 + EPS)
        touched = touched or bool(proper.any() or overlap.any())
        hit = proper.any(axis=1) | overlap.any(axis=1)
        plain = ~hit
        mids_x.append(px[plain, 0] + 0.5 * dx[plain, 0])
        mids_y.append(py[plain, 0] + 0.5 * dy[plain, 0])
        for i in np.nonzero(hit)[0]:
            ts = [0.0, 1.0]
            ts.extend(t[i, proper[i]].tolist())
            ts.extend(ta[i, overlap[i]].tolist())
            ts.extend(tb[i, overlap[i]].tolist())
            cuts = np.unique(np.clip(np.array(ts), 0.0, 1.0))
            m = (cuts[:-1] + cuts[1:]) / 2.0
            m = m[(cuts[1:] - cuts[:-1]) > 0] if len(cuts) > 1 else np.array([0.0])
            if len(m) == 0:
                m = np.array([0.0])
            mids_x.append(px[i, 0] + m * dx[i, 0])
            mids_y.append(py[i, 0] + m * dy[i, 0])
    if not mids_x:
        return np.zeros(0), np.zeros(0), touched
    return np.concatenate(mids_x), np.concatenate(mids_y), touched


@dataclass
class Relation:
    """How a polygon A and a geometry B meet."""

    intersects: bool
    interiors_meet: bool
    a_contains_b: bool
    b_contains_a: bool
    b_outside_a: bool


def _offset_samples(sx1, sy1, sx2, sy2, delta=1e-9):
    """Points just left and right of each segment's midpoint."""
    mx, my = (sx1 + sx2) / 2, (sy1 + sy2) / 2
    dx, dy = sx2 - sx1, sy2 - sy1
    n = np.hypot(dx, dy)
    n = np.where(n > 0, n, 1.0)
    nx, ny = -dy / n * delta, dx / n * delta
    return np.concatenate([mx + nx, mx - nx]), np.concatenate([my + ny, my - ny])


def relate(a, b: Shape) -> Relation:
    """Relation of polygon ``a`` (a Shape or prepared Polygon) and geometry ``b``."""
    full = a if isinstance(a, Polygon) else Polygon(a)
    if len(b.xs) == 0:
        return Relation(False, False, False, False, False)
    bx0, by0, bx1, by1 = float(np.min(b.xs)), float(np.min(b.ys)), float(np.max(b.xs)), float(np.max(b.ys))
    pa = full.strip(bx0, by0, by1)
    near = pa.box(bx0, by0, bx1, by1)
    if b.kind in ("Point", "MultiPoint"):
        cls = pa.locate(b.xs, b.ys)
        inter = bool((cls == INTERIOR).any())
        return Relation(
            intersects=bool((cls != EXTERIOR).any()), interiors_meet=inter,
            a_contains_b=inter and not (cls == EXTERIOR).any(), b_contains_a=False,
            b_outside_a=bool((cls == EXTERIOR).any()),
        )
    if b.kind in ("LineString", "MultiLineString"):
        x1, y1, x2, y2, _ = b.edges(closed=False)
        mx, my, touched = _split_pieces(x1, y1, x2, y2, near)
        cls = pa.locate(mx, my) if len(mx) else pa.locate(b.xs, b.ys)
        inter = bool((cls == INTERIOR).any())
        outside = bool((cls == EXTERIOR).any())
        return Relation(
            intersects=touched or bool((cls != EXTERIOR).any()), interiors_meet=inter,
            a_contains_b=inter and not outside, b_contains_a=False, b_outside_a=outside,
        )
    pb = Polygon(b)
    ex1, ey1, ex2, ey2 = pb.x1, pb.y1, pb.x2, pb.y2
    mbx, mby, touched_b = _split_pieces(ex1, ey1, ex2, ey2, near)
    b_cls = pa.locate(mbx, mby)
    # Only A's edges inside B's box can reach B; the rest lie outside B.
    max_, may_, touched_a = _split_pieces(near.x1, near.y1, near.x2, near.y2, pb)
    a_cls = pb.locate(max_, may_)
    a_beyond = not full.covers_box(bx0, by0, bx1, by1)
    meet = bool((b_cls == INTERIOR).any() or (a_cls == INTERIOR).any())
    if not meet and (b_cls == BOUNDARY).any():
        # Shared boundary only: the interiors meet when a point just beside
        # B's rings lies inside both.
        sx, sy = _offset_samples(ex1, ey1, ex2, ey2)
        both = (pa.locate(sx, sy) == INTERIOR) & (pb.locate(sx, sy) == INTERIOR)
        meet = bool(both.any())
    b_out = bool((b_cls == EXTERIOR).any())
    a_out = a_beyond or bool((a_cls == EXTERIOR).any())
    intersects = touched_a or touched_b or meet or bool((b_cls != EXTERIOR).any()) \
        or bool((a_cls != EXTERIOR).any())
    a_in_b_interior = bool((a_cls == INTERIOR).any())
    b_in_a_interior = bool((b_cls == INTERIOR).any())
    return Relation(
        intersects=intersects, interiors_meet=meet,
        a_contains_b=meet and not b_out and not a_in_b_interior,
        b_contains_a=meet and not a_out and not b_in_a_interior,
        b_outside_a=b_out,
    )


def distance(a, b: Shape) -> float:
    """Planar distance from polygon ``a`` to the points of ``b``: 0 inside or on a ring."""
    pa = a if isinstance(a, Polygon) else Polygon(a)
    return float(pa.distance(b.xs, b.ys).min()) if len(b.xs) else float("inf")
