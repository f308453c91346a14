"""Polygon rings as arrays of ``[x, y]`` vertices: repair, orientation, edges and reprojection.

Spark has no spatial predicates, so polygons stay as nested arrays and every geometric test
is an expression over vertices or a join over exploded edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.functions.text import col_of

EARTH_RADIUS_M = 6378137.0
DEGREE_SRIDS = (4326, 4269)
WEB_MERCATOR = 3857


def close_ring(r) -> Column:
    """Append the first vertex when the last one differs."""
    r = col_of(r)
    return F.when((F.size(r) > 0) & ~(F.get(r, 0) == F.element_at(r, -1)), F.concat(r, F.array(F.get(r, 0)))).otherwise(r)


def drop_repeated_vertices(r) -> Column:
    """Remove vertices equal to the one before them."""
    r = col_of(r)
    return F.filter(r, lambda v, i: (i == 0) | (v != F.get(r, i - 1)))


def repair_rings(rings) -> Column:
    """Each ring closed, consecutive repeats removed, rings under 4 vertices dropped."""
    fixed = F.transform(col_of(rings), lambda r: drop_repeated_vertices(close_ring(r)))
    return F.filter(fixed, lambda r: F.size(r) >= 4)


def signed_area(r) -> Column:
    """Shoelace area of a closed ring: positive counter-clockwise, negative clockwise."""
    r = col_of(r)
    n = F.size(r)
    total = F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0.0),
        lambda acc, i: acc
        + F.get(F.get(r, i), 0) * F.get(F.get(r, i + 1), 1)
        - F.get(F.get(r, i + 1), 0) * F.get(F.get(r, i), 1),
    )
    return F.when(n >= 2, total / 2.0).otherwise(F.lit(0.0))


def ring_bbox(r) -> dict[str, Column]:
    r = col_of(r)
    xs = F.transform(r, lambda v: F.get(v, 0))
    ys = F.transform(r, lambda v: F.get(v, 1))
    return {"minx": F.array_min(xs), "maxx": F.array_max(xs), "miny": F.array_min(ys), "maxy": F.array_max(ys)}


def mercator_to_degrees(rings) -> Column:
    """Web Mercator meters to longitude/latitude degrees on the spherical model."""
    def vertex(v):
        lon = F.degrees(F.get(v, 0) / EARTH_RADIUS_M)
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(F.get(v, 1) / EARTH_RADIUS_M)) - F.lit(math.pi / 2))
        return F.array(lon, lat)

    return F.transform(col_of(rings), lambda r: F.transform(r, vertex))


def rings_in_degrees(rings, srid) -> Column:
    """Rings unchanged for degree systems (NAD83 and WGS84 treated alike), reprojected from
    Web Mercator, NULL for any other system."""
    srid = col_of(srid)
    return F.when(srid.isin(*DEGREE_SRIDS), col_of(rings)).when(srid == WEB_MERCATOR, mercator_to_degrees(rings))


def reproject_installations(installations: DataFrame) -> DataFrame:
    return installations.select(
        "land_id", F.lit(4326).alias("srid_out"), rings_in_degrees("rings", "srid").alias("rings")
    )


def ring_edges(df: DataFrame, ring: str, keep: list[str]) -> DataFrame:
    """One row per edge of a closed ring: ``edge_index``, ``n_edges`` and endpoints x1, y1, x2, y2."""
    r = F.col(ring)
    n = F.size(r) - 1
    pairs = F.arrays_zip(F.slice(r, 1, n).alias("p"), F.slice(r, 2, n).alias("q"))
    exploded = df.select(*keep, n.alias("n_edges"), F.posexplode(pairs).alias("edge_index", "e"))
    return exploded.select(
        *keep,
        "n_edges",
        "edge_index",
        F.get(F.col("e.p"), 0).alias("x1"),
        F.get(F.col("e.p"), 1).alias("y1"),
        F.get(F.col("e.q"), 0).alias("x2"),
        F.get(F.col("e.q"), 1).alias("y2"),
    )


def explode_rings(df: DataFrame, rings: str, keep: list[str], index_name: str = "ring_index") -> DataFrame:
    return df.select(*keep, F.posexplode(F.col(rings)).alias(index_name, "ring"))


def cells_covering(minx, maxx, miny, maxy, size: float) -> Column:
    """Array of (cx, cy) grid cells covering a bounding box."""
    xs = F.sequence(F.floor(col_of(minx) / size), F.floor(col_of(maxx) / size))
    ys = F.sequence(F.floor(col_of(miny) / size), F.floor(col_of(maxy) / size))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def orientation(ax, ay, bx, by, cx, cy) -> Column:
    """Sign (-1, 0, 1) of the turn a→b→c, with a small relative tolerance for collinearity."""
    dx1, dy1 = bx - ax, by - ay
    dx2, dy2 = cx - ax, cy - ay
    cross = dx1 * dy2 - dy1 * dx2
    tol = F.lit(1e-12) * (F.abs(dx1) + F.abs(dy1)) * (F.abs(dx2) + F.abs(dy2))
    return F.when(cross > tol, 1).when(cross < -tol, -1).otherwise(0)


def segments_touch_or_cross(a, b) -> Column:
    """Segments share at least one point, including touching and collinear overlap."""
    o1 = orientation(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    o2 = orientation(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    o3 = orientation(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    o4 = orientation(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    boxes_meet = (
        (F.greatest(a["x1"], a["x2"]) >= F.least(b["x1"], b["x2"]))
        & (F.greatest(b["x1"], b["x2"]) >= F.least(a["x1"], a["x2"]))
        & (F.greatest(a["y1"], a["y2"]) >= F.least(b["y1"], b["y2"]))
        & (F.greatest(b["y1"], b["y2"]) >= F.least(a["y1"], a["y2"]))
    )
    general = (o1 != o2) & (o3 != o4)
    return boxes_meet & (general | ((o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)))
