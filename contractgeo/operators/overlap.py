"""Common area of polygons, exact in plane degrees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.operators.geometry import cells_covering, ring_bbox

# Grid on which bounding boxes meet, in degrees.
CELL_DEGREES = 1.0


def _edges(rings: list[list[list[float]]]) -> np.ndarray:
    """Rows ``x1, y1, x2, y2`` of all edges that aren't level, the lower end first."""
    parts = [np.hstack([r[:-1], r[1:]]) for r in (np.array(ring, float) for ring in rings or []) if len(r) > 1]
    edges = np.vstack([np.empty((0, 4)), *parts])
    edges = edges[edges[:, 1] != edges[:, 3]]
    return np.where((edges[:, 1] > edges[:, 3])[:, None], edges[:, [2, 3, 0, 1]], edges)


def _crossing_heights(edges: np.ndarray) -> np.ndarray:
    """The y at which any two edges cross."""
    x, y, dx, dy = edges[:, 0], edges[:, 1], edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]
    slope = dx / dy
    one, other = np.triu_indices(len(edges), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        at = (x[other] - x[one] + slope[one] * y[one] - slope[other] * y[other]) / (slope[one] - slope[other])
    low, high = np.maximum(y[one], y[other]), np.minimum(edges[one, 3], edges[other, 3])
    return at[(at > low) & (at < high)]


def common_area(a: list, b: list) -> float:
    """Area that lies in both shapes; a shape covers a point when a ray from it crosses its edges an odd number of times.

    The shapes are cut into level strips at every vertex and crossing. Inside a strip no edges cross, so
    the common length changes evenly and its value in the middle gives the exact area of the strip.
    """
    one, other = _edges(a), _edges(b)
    if not len(one) or not len(other):
        return 0.0
    low, high = one[:, 1].min(), one[:, 3].max()
    other = other[(other[:, 1] < high) & (other[:, 3] > low)]
    both = np.vstack([one, other])
    first = np.arange(len(both)) < len(one)
    heights = np.unique(np.concatenate([both[:, 1], both[:, 3], _crossing_heights(both)]).clip(low, high))
    total = 0.0
    for bottom, top in zip(heights, heights[1:]):
        middle = (bottom + top) / 2
        met = (both[:, 1] < middle) & (both[:, 3] > middle)
        x1, y1, x2, y2 = both[met].T
        x = x1 + (middle - y1) * (x2 - x1) / (y2 - y1)
        order = np.argsort(x)
        in_one, in_other = (np.cumsum(kind[order]) % 2 == 1 for kind in (first[met], ~first[met]))
        total += (top - bottom) * np.diff(x[order])[(in_one & in_other)[:-1]].sum()
    return float(total)


def area_in_common(a: Column, b: Column) -> Column:
    """:func:`common_area` of two columns of rings."""

    @F.arrow_udf("double")
    def areas(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([common_area(x.as_py(), y.as_py()) for x, y in zip(left, right)], pa.float64())

    return areas(a, b)


def _boxes(shapes: DataFrame, key: str) -> DataFrame:
    """``key`` with the bounding box of all rings, under every grid cell that the box touches."""
    box = ring_bbox(F.flatten("rings"))
    boxes = shapes.select(key, *(v.alias(k) for k, v in box.items())).where("minx is not null")
    return boxes.select("*", F.inline(cells_covering("minx", "maxx", "miny", "maxy", CELL_DEGREES)))


def installation_district_shares(lands: DataFrame, layer: DataFrame) -> DataFrame:
    """``land_id, name, GEOID, overlap, share`` of every installation and district that have area in common.

    ``lands`` has ``land_id, name, rings`` in degrees; district rows with equal GEOID count as one shape.
    Only pairs whose bounding boxes meet are computed.
    """
    lands = lands.where("rings is not null")
    districts = layer.where("GEOID is not null").groupBy("GEOID").agg(F.flatten(F.collect_list("rings")).alias("rings"))
    a, b = _boxes(lands, "land_id").alias("a"), _boxes(districts, "GEOID").alias("b")
    meet = F.expr("a.minx < b.maxx and b.minx < a.maxx and a.miny < b.maxy and b.miny < a.maxy")
    pairs = a.join(b, ["cx", "cy"]).where(meet).select("land_id", "GEOID").distinct()
    shapes = lands.select("land_id", "name", F.col("rings").alias("land"), area_in_common(F.col("rings"), F.col("rings")).alias("area"))
    found = pairs.join(shapes.where("area > 0"), "land_id").join(districts, "GEOID")
    found = found.withColumn("overlap", area_in_common(F.col("land"), F.col("rings"))).withColumn("share", F.col("overlap") / F.col("area"))
    # Shared borders can leave specks by rounding.
    return found.where("share > 1e-12").select("land_id", "name", "GEOID", "overlap", "share")
