"""Common areas and density tiles against plain versions, on made-up shapes and points."""

import math
import random

import pytest
from pyspark.sql import functions as F

from contractgeo.operators.overlap import common_area
from contractgeo.operators.tiles import density_tiles
from contractgeo.plans import jobs

SQUARE = [[0.0, 0.0], [0.0, 2.0], [2.0, 2.0], [2.0, 0.0], [0.0, 0.0]]


def moved(ring, x, y, scale=1.0):
    return [[x + scale * a, y + scale * b] for a, b in ring]


def test_common_areas():
    bow_tie = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
    hole = [SQUARE, moved(SQUARE, 0.5, 0.5, 0.5)]
    for a, b, area in [([SQUARE], [SQUARE], 4), ([SQUARE], [moved(SQUARE, 1, 1)], 1), ([SQUARE], [moved(SQUARE, 2, 0)], 0),
                       ([bow_tie], [bow_tie], 2), ([bow_tie], [SQUARE], 2), (hole, [SQUARE], 3), (hole, [moved(SQUARE, 1, 1)], 0.75),
                       ([SQUARE[::-1]], hole, 3), ([], [SQUARE], 0), (None, [SQUARE], 0)]:
        assert common_area(a, b) == pytest.approx(area) == common_area(b, a)


def test_random_areas_near_sampled_ones():
    rng = random.Random(8)

    def covers(rings, x, y):
        edges = [(p, q) for r in rings for p, q in zip(r, r[1:])]
        return sum((p[1] > y) != (q[1] > y) and x < p[0] + (y - p[1]) * (q[0] - p[0]) / (q[1] - p[1]) for p, q in edges) % 2

    for _ in range(5):
        a, b = ([(r := [[rng.random(), rng.random()] for _ in range(7)]) + r[:1]] for _ in range(2))
        n = 100
        grid = [((i + 0.5) / n, (j + 0.5) / n) for i in range(n) for j in range(n)]
        assert common_area(a, b) == pytest.approx(sum(covers(a, *p) and covers(b, *p) for p in grid) / n ** 2, abs=0.01)


def test_shares_of_installations(spark, sf0001):
    shares = jobs.installation_district_shares(spark, sf0001)
    pairs = {tuple(r) for r in shares.where("share > 1e-6").select("land_id", "GEOID").collect()}
    known = {tuple(r) for r in jobs.lands_in_districts(spark, sf0001).select("land_id", "GEOID").collect()}
    assert pairs and pairs <= known
    totals = [r[0] for r in shares.groupBy("land_id").agg(F.sum("share")).select("sum(share)").collect()]
    assert math.isclose(sorted(totals)[len(totals) // 2], 1, abs_tol=1e-9)


def split(points, level, x, y, most, deepest):
    if not points:
        return
    if len(points) <= most or level == deepest:
        yield level, x, y, len(points)
        return
    lon, lat = (2 * x + 1) * 360 / 2 ** (level + 1) - 180, (2 * y + 1) * 180 / 2 ** (level + 1) - 90
    for east in (False, True):
        for north in (False, True):
            inside = [p for p in points if (p[0] >= lon) == east and (p[1] >= lat) == north]
            yield from split(inside, level + 1, 2 * x + east, 2 * y + north, most, deepest)


def test_tiles_equal_repeated_splitting(spark):
    rng = random.Random(6)
    points = [(rng.choice([-180.0, 0.0, -1e-20, 180.0, 45.0, rng.gauss(10, 5)]), rng.choice([-90.0, 90.0, 0.0, rng.gauss(40, 3)])) for _ in range(400)]
    odd = [(None, 1.0), (1.0, None), (181.0, 0.0), (0.0, float("nan"))]
    table = spark.createDataFrame(points + odd, "lon double, lat double")
    for most, deepest in ((10, 6), (1000, 20), (3, 20), (5, 0)):
        got = density_tiles(table, most, deepest).collect()
        assert sorted((r.level, r.x, r.y, r.addresses) for r in got) == sorted(split(points, 0, 0, 0, most, deepest))
        assert all(r.east - r.west == 360 / 2 ** r.level and r.north - r.south == 180 / 2 ** r.level for r in got)
