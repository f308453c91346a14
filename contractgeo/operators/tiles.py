"""Map tiles that are smaller where points are denser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_PER_TILE = 100
DEEPEST_LEVEL = 20


def _column(value: str, start: float, width: float, level: int) -> Column:
    """Which of ``2 ** level`` equal parts a value lies in; a value on a cut belongs to the higher part."""
    parts = 1 << level
    near = F.least(F.floor((F.col(value) - start) / width * parts), F.lit(parts - 1))
    # The difference is rounded, but the cuts are exact.
    return near - (F.col(value) < near * (width / parts) + start).cast("long")


def density_tiles(points: DataFrame, most: int = MOST_PER_TILE, deepest: int = DEEPEST_LEVEL) -> DataFrame:
    """Tiles with at most ``most`` points each, as large as that allows: ``level, x, y``, edges in degrees and ``addresses``.

    Level 0 is the whole earth, and each level halves width and height. ``points`` has ``lon, lat``; rows
    outside of the earth's range, or without a coordinate, are left out. Tiles of the deepest level can
    hold more. Points are counted per deepest tile before anything else.
    """
    inside = points.where("lon between -180 and 180 and lat between -90 and 90")
    cells = inside.groupBy(_column("lon", -180.0, 360.0, deepest).alias("x"), _column("lat", -90.0, 180.0, deepest).alias("y")).agg(
        F.count("*").alias("n"))
    up = f"cast({deepest} - level as int)"
    tiles = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).groupBy(
        "level", F.expr(f"shiftright(x, {up})").alias("x"), F.expr(f"shiftright(y, {up})").alias("y")).agg(F.sum("n").alias("n"))
    # At most four tiles have one parent, and their points are its points.
    families = tiles.groupBy("level", F.shiftright("x", 1).alias("px"), F.shiftright("y", 1).alias("py")).agg(
        F.sum("n").alias("parent"), F.collect_list(F.struct("x", "y", "n")).alias("tiles"))
    final = families.where((F.col("level") == 0) | (F.col("parent") > most)).select("level", F.inline("tiles")).where(
        (F.col("n") <= most) | (F.col("level") == deepest))
    size = F.pow(F.lit(2.0), -F.col("level"))
    return final.select("level", "x", "y", (F.col("x") * size * 360 - 180).alias("west"), (F.col("y") * size * 180 - 90).alias("south"),
                        ((F.col("x") + 1) * size * 360 - 180).alias("east"), ((F.col("y") + 1) * size * 180 - 90).alias("north"),
                        F.col("n").alias("addresses"))
