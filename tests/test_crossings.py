"""Redrawn polygons cover the same points with rings that don't cross, on made-up shapes and all districts."""

import random

import pytest

from contractgeo.operators.crossings import redraw
from contractgeo.operators.overlap import common_area
from contractgeo.plans import jobs

SQUARE = [[0.0, 0.0], [0.0, 2.0], [2.0, 2.0], [2.0, 0.0], [0.0, 0.0]]


def turn(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def check(rings, limit=1e-9):
    new, area = redraw(rings)
    assert common_area(new, new) == pytest.approx(area) == pytest.approx(common_area(rings, rings)) == pytest.approx(common_area(rings, new))
    edges = [(p, q) for r in new for p, q in zip(r, r[1:])]
    for ring in new:
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
    for k, (p, q) in enumerate(edges):
        for r, s in edges[:k]:
            assert not (turn(p, q, r) * turn(p, q, s) < -limit ** 2 and turn(r, s, p) * turn(r, s, q) < -limit ** 2)
            assert {p, q} != {r, s}
    again, same = redraw(new)
    assert same == pytest.approx(area) and len(again) == len(new)
    return new, area


def signed(ring):
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:])) / 2


def test_known_shapes():
    bow_tie = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
    new, area = check([bow_tie])
    assert area == 2 and [len(r) for r in new] == [4, 4] and all(signed(r) < 0 for r in new)
    inner = [[0.5 + x / 4, 0.5 + y / 4] for x, y in SQUARE]
    new, area = check([SQUARE[::-1], inner])
    assert area == 3.75 and sorted(signed(r) for r in new) == [-4, 0.25]
    assert redraw([SQUARE, SQUARE]) == ([], 0.0) == redraw([]) == redraw(None)
    neighbor = [[x + 2, y] for x, y in SQUARE]
    assert check([SQUARE, neighbor])[1] == 8 and len(check([SQUARE, neighbor])[0]) == 1
    touching = [[0.0, 0.0], [1.0, 0.5], [1.0, 1.5], [0.0, 0.0]]  # a hole that touches the border in a corner
    assert check([SQUARE, touching])[1] == 3.5


def test_random_shapes():
    rng = random.Random(3)
    for size in range(3, 15):
        rings = [[[rng.randint(0, 6) / 2, rng.random() * 3] for _ in range(size)] for _ in range(2)]
        check([r + r[:1] for r in rings])


def test_all_districts(spark, sf0001):
    before = {r.OBJECTID: r.rings for r in jobs.validate_polygons(spark, sf0001).collect()}
    after = jobs.repair_crossing_polygons(spark, sf0001).collect()
    assert len(after) == len(before)
    for r in after:
        assert r.area == pytest.approx(common_area(before[r.OBJECTID], before[r.OBJECTID]), rel=1e-9, abs=1e-12)
        assert all(p[0] == p[-1] for p in r.rings)
