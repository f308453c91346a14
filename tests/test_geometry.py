"""Point-in-polygon, ring repair, orientation and overlap on made-up shapes."""

from pyspark.sql import functions as F

from contractgeo.operators import districts as dis
from contractgeo.operators import geometry, spatial

# Made-up test shapes: unit squares wound clockwise (shells), a hole, a two-island district.
A = [[[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]]
B = [[[1.0, 0.0], [1.0, 1.0], [2.0, 1.0], [2.0, 0.0], [1.0, 0.0]]]
HOLED = [
    [[0.0, 2.0], [0.0, 5.0], [3.0, 5.0], [3.0, 2.0], [0.0, 2.0]],
    [[1.0, 3.0], [2.0, 3.0], [2.0, 4.0], [1.0, 4.0], [1.0, 3.0]],
]
ISLAND_IN_HOLE = [[[1.25, 3.25], [1.25, 3.75], [1.75, 3.75], [1.75, 3.25], [1.25, 3.25]]]
TWO_ISLANDS = [
    [[10.0, 0.0], [10.0, 1.0], [11.0, 1.0], [11.0, 0.0]],
    [[12.0, 0.0], [12.0, 1.0], [13.0, 1.0], [13.0, 0.0], [13.0, 0.0]],
]
CONCAVE = [[[20.0, 0.0], [20.0, 3.0], [23.0, 3.0], [23.0, 2.0], [21.0, 2.0], [21.0, 1.0], [23.0, 1.0], [23.0, 0.0], [20.0, 0.0]]]
DATELINE = [[[179.5, 0.0], [179.5, 1.0], [179.9, 1.0], [179.9, 0.0], [179.5, 0.0]], [[-179.9, 0.0], [-179.9, 1.0], [-179.5, 1.0], [-179.5, 0.0], [-179.9, 0.0]]]


def polys(spark):
    rows = [("A", A), ("B", B), ("H", HOLED), ("I", ISLAND_IN_HOLE), ("T", TWO_ISLANDS), ("C", CONCAVE), ("D", DATELINE)]
    df = spark.createDataFrame(rows, "GEOID string, rings array<array<array<double>>>")
    return df.select("GEOID", geometry.repair_rings("rings").alias("rings"))


def assign(spark, points):
    pts = spark.createDataFrame(points, "lon double, lat double")
    return {(r.lon, r.lat): r.GEOID for r in spatial.assign_district(pts, polys(spark)).collect()}


def test_assign_cases(spark):
    got = assign(spark, [
        (0.5, 0.5), (1.5, 0.5), (1.0, 0.5),  # inside A, inside B, on the shared border
        (0.5, 2.5), (1.5, 3.1), (1.5, 3.5),  # holed shell, inside the hole, island inside the hole
        (10.5, 0.5), (12.5, 0.5), (11.5, 0.5),  # both islands, the gap between them
        (22.0, 1.5), (20.5, 1.5),  # the notch of the concave shape, its solid part
        (179.7, 0.5), (-179.7, 0.5), (0.0, 179.0),  # both sides of longitude 180, nowhere
        (0.5, 1.0),  # level with a vertex on the top edge of A
    ])
    assert got[(0.5, 0.5)] == "A" and got[(1.5, 0.5)] == "B"
    assert got[(1.0, 0.5)] in ("A", "B")
    assert got[(0.5, 2.5)] == "H" and got[(1.5, 3.1)] is None and got[(1.5, 3.5)] == "I"
    assert got[(10.5, 0.5)] == "T" and got[(12.5, 0.5)] == "T" and got[(11.5, 0.5)] is None
    assert got[(22.0, 1.5)] is None and got[(20.5, 1.5)] == "C"
    assert got[(179.7, 0.5)] == "D" and got[(-179.7, 0.5)] == "D" and got[(0.0, 179.0)] is None
    assert got[(0.5, 1.0)] is None


def test_shared_border_points_belong_to_exactly_one_side(spark):
    pts = spark.createDataFrame([(1.0, y / 8) for y in range(1, 8)] + [(x / 8, 0.0) for x in range(1, 16)], "lon double, lat double")
    located = spatial.locate_points(
        pts.select("lon", "lat", F.col("lon").alias("x"), F.col("lat").alias("y")), ["lon", "lat"],
        polys(spark).where(F.col("GEOID").isin("A", "B")), ["GEOID"],
    ).where("inside")
    counts = {tuple(r[:2]): r[2] for r in located.groupBy("lon", "lat").count().collect()}
    assert all(v == 1 for v in counts.values())
    assert all(counts.get((1.0, y / 8)) == 1 for y in range(1, 8))


def test_repair_and_validate(spark):
    bow_tie = [[[0.0, 0.0], [1.0, 1.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    unclosed = [[[0.0, 0.0], [0.0, 1.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0]]]
    tiny = [[[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    df = spark.createDataFrame([(1, "X1", bow_tie), (2, "X2", unclosed), (3, "X3", tiny)], "OBJECTID long, GEOID string, rings array<array<array<double>>>")
    out = {r.OBJECTID: r for r in dis.validate_polygons(df).collect()}
    assert out[1].invalid is True and out[1].n_rings_dropped == 0
    assert out[2].invalid is False
    assert out[2].rings == [[[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]]
    assert out[3].invalid is True and out[3].n_rings_dropped == 1 and out[3].rings == []


def test_assemble_polygons_roles_and_parents(spark):
    rings = HOLED + [[[5.0, 5.0], [5.0, 6.0], [6.0, 6.0], [6.0, 5.0]], [[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    df = spark.createDataFrame([(7, rings)], "OBJECTID long, rings array<array<array<double>>>")
    out = {r.ring_index: r for r in dis.assemble_polygons(df).collect()}
    assert set(out) == {0, 1, 2}
    assert out[0].role == "shell" and out[0].area == 9.0 and out[0].shell_index is None
    assert out[1].role == "hole" and out[1].area == 1.0 and out[1].shell_index == 0
    assert out[2].role == "shell"


def test_reprojection(spark):
    df = spark.createDataFrame(
        [(1, 3857, [[[0.0, 0.0], [111319.49079327357, 0.0]]]), (2, 4326, [[[1.0, 2.0]]]), (3, 2000, [[[1.0, 2.0]]])],
        "land_id long, srid int, rings array<array<array<double>>>",
    )
    out = {r.land_id: r.rings for r in geometry.reproject_installations(df).collect()}
    assert abs(out[1][0][1][0] - 1.0) < 1e-9 and abs(out[1][0][1][1]) < 1e-9
    assert out[2] == [[[1.0, 2.0]]] and out[3] is None


def test_lands_overlap_not_touching(spark):
    lands = spark.createDataFrame([
        (1, [[[0.5, 0.25], [0.5, 0.75], [1.5, 0.75], [1.5, 0.25], [0.5, 0.25]]]),  # straddles A and B
        (2, [[[0.25, 0.25], [0.25, 0.75], [0.75, 0.75], [0.75, 0.25], [0.25, 0.25]]]),  # inside A only
        (3, [[[2.0, 0.25], [2.0, 0.75], [2.5, 0.75], [2.5, 0.25], [2.0, 0.25]]]),  # touches B's east border
        (4, [[[-1.0, -1.0], [-1.0, 3.0], [3.0, 3.0], [3.0, -1.0], [-1.0, -1.0]]]),  # covers A and B entirely
    ], "land_id long, rings array<array<array<double>>>")
    pairs = {(r.land_id, r.GEOID) for r in spatial.lands_in_districts(lands, polys(spark).where(F.col("GEOID").isin("A", "B"))).collect()}
    assert pairs == {(1, "A"), (1, "B"), (2, "A"), (4, "A"), (4, "B")}
