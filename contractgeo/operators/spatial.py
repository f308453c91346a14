"""Distributed point-in-polygon and polygon-overlap joins.

Rings are indexed twice: their bounding boxes by grid cell, and their edges by latitude
band. A point first meets only the rings whose box covers it (equi-join on cell), then only
those rings' edges in its band (equi-join on ring and band), and counts crossings of a ray
going east. An odd total over all rings of a polygon means inside, which handles holes and
islands. The lower endpoint of an edge is inclusive and the upper exclusive, so a point on a
shared border belongs to exactly one side. Adaptive execution broadcasts the
polygon side when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.operators.geometry import (
    cells_covering,
    explode_rings,
    ring_bbox,
    ring_edges,
    segments_touch_or_cross,
)

BAND_DEGREES = 0.25
CELL_DEGREES = 1.0
EDGE_CELL_DEGREES = 0.25
ON_EDGE_TOLERANCE = 1e-9
KM_PER_DEGREE = 111.32
# About a centimeter: how far a test point lies from the border piece it stands for.
NUDGE_DEGREES = 1e-7


def ring_index(polys: DataFrame, poly_cols: list[str], same: list[str], band: float, cell: float):
    """(ring boxes by cell, ring edges by band) for polygons with a ``rings`` column."""
    keep = list(same) + list(poly_cols)
    rings = explode_rings(polys, "rings", keep, "_ring")
    box = ring_bbox("ring")
    rings = rings.select(*keep, "_ring", "ring", *[v.alias(k) for k, v in box.items()])
    cells = rings.select(
        *keep, "_ring", "minx", "maxx", "miny", "maxy",
        F.inline(cells_covering("minx", "maxx", "miny", "maxy", cell)),
    )
    edges = ring_edges(rings, "ring", keep + ["_ring"])
    low_first = (F.col("y1") < F.col("y2")) | ((F.col("y1") == F.col("y2")) & (F.col("x1") <= F.col("x2")))
    edges = edges.select(
        *keep,
        "_ring",
        F.when(low_first, F.col("x1")).otherwise(F.col("x2")).alias("ax"),
        F.when(low_first, F.col("y1")).otherwise(F.col("y2")).alias("ay"),
        F.when(low_first, F.col("x2")).otherwise(F.col("x1")).alias("bx"),
        F.when(low_first, F.col("y2")).otherwise(F.col("y1")).alias("by"),
    )
    edges = edges.withColumn("_band", F.explode(F.sequence(F.floor(F.col("ay") / band), F.floor(F.col("by") / band))))
    return cells, edges


def locate_points(
    points: DataFrame,
    point_cols: list[str],
    polys: DataFrame,
    poly_cols: list[str],
    same: list[str] = (),
    band: float = BAND_DEGREES,
    cell: float = CELL_DEGREES,
) -> DataFrame:
    """Pairs (point, polygon) whose ring boxes cover the point, with ``inside`` and ``on_edge``.

    ``points`` has ``point_cols`` plus ``x`` and ``y``; ``polys`` has ``poly_cols`` plus
    ``rings``; ``same`` columns must match on both sides. Pairs absent from the result are
    outside.
    """
    same = list(same)
    cells, edges = ring_index(polys, poly_cols, same, band, cell)
    pts = points.select(
        *same,
        *point_cols,
        "x",
        "y",
        F.floor(F.col("x") / cell).alias("cx"),
        F.floor(F.col("y") / cell).alias("cy"),
        F.floor(F.col("y") / band).alias("_band"),
    )
    candidates = pts.join(cells, same + ["cx", "cy"]).where(
        F.col("x").between(F.col("minx"), F.col("maxx")) & F.col("y").between(F.col("miny"), F.col("maxy"))
    )
    candidates = candidates.select(*same, *point_cols, *poly_cols, "_ring", "x", "y", "_band")
    pairs = candidates.join(edges, same + poly_cols + ["_ring", "_band"])
    x, y = F.col("x"), F.col("y")
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    spans = (ay <= y) & (y < by)
    x_at = ax + F.try_divide((y - ay) * (bx - ax), by - ay)
    crosses = spans & (x < x_at)
    length = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
    distance = F.abs((bx - ax) * (y - ay) - (by - ay) * (x - ax)) / F.greatest(length, F.lit(1e-300))
    on_edge = (
        (distance <= ON_EDGE_TOLERANCE)
        & x.between(F.least(ax, bx) - ON_EDGE_TOLERANCE, F.greatest(ax, bx) + ON_EDGE_TOLERANCE)
        & y.between(ay - ON_EDGE_TOLERANCE, by + ON_EDGE_TOLERANCE)
    )
    return pairs.groupBy(*same, *point_cols, *poly_cols).agg(
        (F.sum(crosses.cast("int")) % 2 == 1).alias("inside"),
        F.max(on_edge).alias("on_edge"),
    )


def assign_district(points: DataFrame, districts: DataFrame, band: float = BAND_DEGREES, cell: float = CELL_DEGREES) -> DataFrame:
    """Each distinct (lon, lat) with the smallest GEOID whose polygon contains it, else NULL."""
    pts = points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    polys = districts.where(F.col("GEOID").isNotNull()).select("GEOID", "rings")
    located = locate_points(
        pts.select("lon", "lat", F.col("lon").alias("x"), F.col("lat").alias("y")), ["lon", "lat"], polys, ["GEOID"],
        band=band, cell=cell,
    ).where("inside")
    candidates = pts.select("lon", "lat", F.lit(None).cast("string").alias("GEOID")).unionByName(
        located.select("lon", "lat", "GEOID")
    )
    return candidates.groupBy("lon", "lat").agg(F.min("GEOID").alias("GEOID"))


def _edge_cells(df: DataFrame, keys: list[str], size: float) -> DataFrame:
    rings = explode_rings(df, "rings", keys, "_ring")
    edges = ring_edges(rings, "ring", keys)
    return edges.select(
        *keys, "x1", "y1", "x2", "y2",
        F.inline(cells_covering(F.least("x1", "x2"), F.greatest("x1", "x2"), F.least("y1", "y2"), F.greatest("y1", "y2"), size)),
    )


def _border_points(edges: DataFrame, others: DataFrame) -> DataFrame:
    """Points ``px, py`` close to each side of every piece of the edges.

    Edges are cut where they meet an edge of the other layer (a few extra cuts do no harm), so a
    piece lies wholly inside, outside or on the border of each shape of that layer.
    """
    ends = ["x1", "y1", "x2", "y2"]
    near = edges.join(others.select("cx", "cy", *[F.col(c).alias(f"o{c}") for c in ends]).distinct(), ["cx", "cy"], "left")
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    ox, oy = F.col("ox2") - F.col("ox1"), F.col("oy2") - F.col("oy1")
    square = dx * dx + dy * dy

    def along(x: str, y: str) -> Column:
        return F.try_divide((F.col(x) - F.col("x1")) * dx + (F.col(y) - F.col("y1")) * dy, square)

    crossing = F.try_divide((F.col("ox1") - F.col("x1")) * oy - (F.col("oy1") - F.col("y1")) * ox, dx * oy - dy * ox)
    cuts = F.filter(F.array(crossing, along("ox1", "oy1"), along("ox2", "oy2")), lambda t: (t > 0) & (t < 1))
    pieces = near.select(*ends, F.explode_outer(cuts).alias("cut")).groupBy(*ends).agg(
        F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.collect_set("cut"))).alias("cuts"))
    middles = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda k: (F.get("cuts", k - 1) + F.get("cuts", k)) / 2)
    at = pieces.where(square > 0).select(*ends, F.explode(middles).alias("t"))
    aside = at.withColumn("side", F.explode(F.array(F.lit(NUDGE_DEGREES), F.lit(-NUDGE_DEGREES))))
    return aside.select((F.col("x1") + F.col("t") * dx - F.col("side") * dy / F.sqrt(square)).alias("px"),
                        (F.col("y1") + F.col("t") * dy + F.col("side") * dx / F.sqrt(square)).alias("py")).distinct()


def lands_in_districts(lands: DataFrame, districts: DataFrame, edge_cell: float = EDGE_CELL_DEGREES) -> DataFrame:
    """(land_id, GEOID) pairs whose interiors overlap with positive area.

    Where two shapes overlap, some piece of a border has the overlap on one side. So the points
    beside all border pieces of both layers are located in both, and a pair overlaps if one point
    lies in both shapes. This holds for equal shapes and for shared borders too, while neighbors
    that only touch have no such point. ``lands`` has land_id and degree rings; ``districts`` has
    GEOID and rings.
    """
    lands = lands.where(F.col("rings").isNotNull()).select("land_id", "rings")
    polys = districts.where(F.col("GEOID").isNotNull()).select("GEOID", "rings")
    land_edges, district_edges = _edge_cells(lands, ["land_id"], edge_cell), _edge_cells(polys, ["GEOID"], edge_cell)
    # A district border away from all lands can't prove an overlap.
    box = ring_bbox(F.flatten("rings"))
    near = lands.select(F.inline(cells_covering(box["minx"], box["maxx"], box["miny"], box["maxy"], edge_cell))).distinct()
    district_edges = district_edges.join(near, ["cx", "cy"], "left_semi")
    points = _border_points(land_edges, district_edges).union(_border_points(district_edges, land_edges)).distinct()
    points = points.select("px", "py", F.col("px").alias("x"), F.col("py").alias("y"))
    in_land = locate_points(points, ["px", "py"], lands, ["land_id"]).where("inside and not on_edge")
    found = in_land.select("px", "py", "land_id")
    # Only points inside some land can prove an overlap.
    inside = found.select("px", "py").distinct().select("px", "py", F.col("px").alias("x"), F.col("py").alias("y"))
    in_district = locate_points(inside, ["px", "py"], polys, ["GEOID"]).where("inside and not on_edge")
    return found.join(in_district.select("px", "py", "GEOID"), ["px", "py"]).select("land_id", "GEOID").distinct()


def points_near(points: DataFrame, shapes: DataFrame, key: str, distance_km: float, cell: float = CELL_DEGREES) -> DataFrame:
    """Pairs ``(lon, lat, key)`` of distinct points that lie in a shape or at most ``distance_km`` from its border.

    Distances are straight lines on a plane whose east-west scale is that of the point's latitude.
    Each edge is filed under the grid cells within that distance, so a point only meets edges of its
    own cell. Longitude isn't wrapped.
    """
    pts = points.select("lon", "lat").where("lon is not null and lat is not null").distinct()
    shapes = shapes.where(F.col("rings").isNotNull()).select(key, "rings")
    edges = ring_edges(explode_rings(shapes, "rings", [key], "_ring"), "ring", [key])
    north = F.lit(distance_km / KM_PER_DEGREE)
    low, high = F.least("y1", "y2") - north, F.greatest("y1", "y2") + north
    # The farther from the equator, the more degrees of longitude a distance spans.
    east = north / F.greatest(F.cos(F.radians(F.greatest(F.abs(low), F.abs(high)))), F.lit(1e-3))
    filed = edges.select(key, "x1", "y1", "x2", "y2", F.inline(cells_covering(
        F.least("x1", "x2") - east, F.greatest("x1", "x2") + east, low, high, cell)))
    met = pts.withColumns({"cx": F.floor(F.col("lon") / cell), "cy": F.floor(F.col("lat") / cell)}).join(filed, ["cx", "cy"])
    scale = F.cos(F.radians("lat")) * KM_PER_DEGREE
    # Kilometers east and north of the point.
    met = met.select("lon", "lat", key, *(
        ((F.col(f"x{k}") - F.col("lon")) * scale).alias(f"e{k}") for k in (1, 2)), *(
        ((F.col(f"y{k}") - F.col("lat")) * KM_PER_DEGREE).alias(f"n{k}") for k in (1, 2)))
    de, dn = F.col("e2") - F.col("e1"), F.col("n2") - F.col("n1")
    along = F.coalesce(F.try_divide(-(F.col("e1") * de + F.col("n1") * dn), de * de + dn * dn), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    near = met.where(F.hypot(F.col("e1") + along * de, F.col("n1") + along * dn) <= distance_km)
    inside = locate_points(pts.select("lon", "lat", F.col("lon").alias("x"), F.col("lat").alias("y")), ["lon", "lat"],
                           shapes, [key]).where("inside")
    return near.select("lon", "lat", key).union(inside.select("lon", "lat", key)).distinct()


def self_crossing_rings(features: DataFrame, key: str, edge_cell: float = EDGE_CELL_DEGREES) -> DataFrame:
    """Keys of features with a ring where two non-adjacent edges share a point."""
    rings = explode_rings(features, "rings", [key], "_ring")
    edges = ring_edges(rings, "ring", [key, "_ring"])
    cells = edges.select(
        key, "_ring", "n_edges", "edge_index", "x1", "y1", "x2", "y2",
        F.inline(cells_covering(F.least("x1", "x2"), F.greatest("x1", "x2"), F.least("y1", "y2"), F.greatest("y1", "y2"), edge_cell)),
    )
    a = cells.alias("a")
    b = cells.alias("b")
    pairs = a.join(b, [key, "_ring", "cx", "cy"]).where(
        (F.col("a.edge_index") + 1 < F.col("b.edge_index"))
        & ~((F.col("a.edge_index") == 0) & (F.col("b.edge_index") == F.col("a.n_edges") - 1))
    )
    def seg(alias):
        return {k: F.col(f"{alias}.{k}") for k in ("x1", "y1", "x2", "y2")}
    return pairs.where(segments_touch_or_cross(seg("a"), seg("b"))).select(key).distinct()
