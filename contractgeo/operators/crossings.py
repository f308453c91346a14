"""Polygons whose rings cross, redrawn with rings that don't and that cover the same points."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points closer than this, in degrees, are one point.
SAME_POINT = 5e-10
Point = tuple[float, float]


class Points:
    """The first of all points that lie close together stands for them."""

    def __init__(self):
        self.known: dict[tuple[int, int], Point] = {}

    def __call__(self, x: float, y: float) -> Point:
        cx, cy = round(x / SAME_POINT), round(y / SAME_POINT)
        for cell in ((cx + i, cy + j) for i in (0, -1, 1) for j in (0, -1, 1)):
            if (point := self.known.get(cell)) is not None:
                return point
        self.known[cx, cy] = (x, y)
        return x, y


def border_pieces(rings: list) -> set[tuple[Point, Point]]:
    """Edges cut wherever another edge crosses or touches them, without those that lie on each other in pairs.

    A point is covered when a ray from it crosses an odd number of edges, so every piece that is left has
    a covered and an uncovered side.
    """
    points = Points()
    ends = [(points(*p), points(*q)) for ring in rings for p, q in zip(ring, ring[1:])]
    edges = np.array([(*p, *q) for p, q in ends if p != q]).reshape(-1, 4)
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    pieces: set[tuple[Point, Point]] = set()
    for ax, ay, bx, by in edges.tolist():
        ex, ey = bx - ax, by - ay
        near = np.flatnonzero((np.minimum(x1, x2) <= max(ax, bx) + SAME_POINT) & (np.maximum(x1, x2) >= min(ax, bx) - SAME_POINT)
                              & (np.minimum(y1, y2) <= max(ay, by) + SAME_POINT) & (np.maximum(y1, y2) >= min(ay, by) - SAME_POINT))
        square = ex * ex + ey * ey
        # Ends of other edges on this one.
        px, py = np.concatenate([x1[near], x2[near]]), np.concatenate([y1[near], y2[near]])
        along = ((px - ax) * ex + (py - ay) * ey) / square
        off = np.abs((px - ax) * ey - (py - ay) * ex) / math.sqrt(square)
        on = (off <= SAME_POINT) & (along > 0) & (along < 1)
        cuts = list(zip(along[on], px[on], py[on]))
        turn = ex * dy[near] - ey * dx[near]
        crossing = near[turn != 0]
        turn = turn[turn != 0]
        t = ((x1[crossing] - ax) * dy[crossing] - (y1[crossing] - ay) * dx[crossing]) / turn
        u = ((x1[crossing] - ax) * ey - (y1[crossing] - ay) * ex) / turn
        inside = (t > 0) & (t < 1) & (u > 0) & (u < 1)
        cuts += zip(t[inside], ax + t[inside] * ex, ay + t[inside] * ey)
        path = [(ax, ay), *(points(float(x), float(y)) for _, x, y in sorted(cuts)), (bx, by)]
        for p, q in zip(path, path[1:]):
            if p != q:
                pieces ^= {(min(p, q), max(p, q))}
    return pieces


def directed(pieces: set[tuple[Point, Point]]) -> list[tuple[Point, Point]]:
    """The pieces with the covered side to their right."""
    edges = np.array([(*p, *q) for p, q in sorted(pieces)]).reshape(-1, 4)
    turned = edges[:, [1, 0, 3, 2]]
    found = []
    for k, (x1, y1, x2, y2) in enumerate(edges.tolist()):
        steep = abs(y2 - y1) >= abs(x2 - x1)
        # A ray to the east, or to the north from flat pieces, which are looked at with x and y exchanged.
        a, b, c, d = (edges if steep else turned).T
        x, y = ((x1 + x2) / 2, (y1 + y2) / 2) if steep else ((y1 + y2) / 2, (x1 + x2) / 2)
        met = (b <= y) != (d <= y)
        met[k] = False
        covered = np.count_nonzero(a[met] + (y - b[met]) * (c[met] - a[met]) / (d[met] - b[met]) > x) % 2 == 1
        upward = y2 > y1 if steep else x2 < x1
        found.append(((x1, y1), (x2, y2)) if covered == upward else ((x2, y2), (x1, y1)))
    return found


def linked_rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Closed rings along the directed edges that pass no point twice."""
    following: dict[Point, list[Point]] = {}
    for p, q in edges:
        following.setdefault(p, []).append(q)
    rings = []
    for start in list(following):
        while following[start]:
            path, place = [start], {start: 0}
            while following[path[-1]]:
                point = following[path[-1]].pop()
                if point in place:
                    first = place[point]
                    rings.append([*path[first:], point])
                    for gone in path[first + 1:]:
                        del place[gone]
                    del path[first + 1:]
                else:
                    place[point] = len(path)
                    path.append(point)
    return rings


def redraw(rings: list | None) -> tuple[list[list[Point]], float]:
    """Rings that don't cross, and the area that they cover. Shells run clockwise, holes counter-clockwise."""
    pieces = border_pieces(rings or [])
    if not pieces:
        return [], 0.0
    found = linked_rings(directed(pieces))
    (x0, y0), area = found[0][0], 0.0
    for ring in found:
        area -= sum((p[0] - x0) * (q[1] - y0) - (q[0] - x0) * (p[1] - y0) for p, q in zip(ring, ring[1:])) / 2
    return found, area


def repair_crossing_polygons(features: DataFrame) -> DataFrame:
    """``OBJECTID, GEOID, rings, area`` with rings that neither cross nor overlap; closed ``rings`` are read.

    A feature that covers nothing has no rings and area 0. Longitude isn't wrapped.
    """
    kind = "struct<rings:array<array<array<double>>>,area:double>"

    @F.arrow_udf(kind)
    def redrawn(column: pa.Array) -> pa.Array:
        results = [redraw(x.as_py()) for x in column]
        shape = pa.list_(pa.list_(pa.list_(pa.float64())))
        return pa.StructArray.from_arrays(
            [pa.array([[[list(p) for p in ring] for ring in rings] for rings, _ in results], shape),
             pa.array([area for _, area in results], pa.float64())], ["rings", "area"])

    return features.select("OBJECTID", "GEOID", redrawn("rings").alias("new")).select("OBJECTID", "GEOID", "new.rings", "new.area")
