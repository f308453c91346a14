"""Addresses placed on the known point with the nearest spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.operators.geocode import NO_MATCH
from contractgeo.schemas import ADDRESS_KEYS, DIRECT_MATCH

DEFAULT_EDITS = 2
INEXACT = "Non_Exact"


def _segment(length: str, k: str, edits: int) -> tuple[str, str]:
    """SQL for the start and size of the ``k``-th of ``edits + 1`` segments of a text of a given length."""
    parts = edits + 1
    longer = f"({parts} - {length} % {parts})"  # segments from here on have one character more
    return f"({k} * ({length} div {parts}) + greatest(0, {k} - {longer}))", f"({length} div {parts} + int({k} >= {longer}))"


def own_segments(text: str, edits: int) -> Column:
    """Hashes of the segments that a text is cut into."""
    start, size = _segment("n", "k", edits)
    return F.expr(f"""transform(sequence(0, {edits}), k -> transform(array(length({text})), n ->
        xxhash64(n, k, substring({text}, {start} + 1, {size})))[0])""")


def likely_segments(text: str, edits: int) -> Column:
    """Hashes of all segments that a text shares with others if they are at most ``edits`` edits away.

    Edits can touch only ``edits`` of the ``edits + 1`` segments of another text, so one of them
    stands unchanged in this text. Up to its ``k``-th segment at most ``k`` edits need to be looked
    at, and after it the others, so it has moved by few characters: for two edits there are at most 19 hashes.
    """
    start, size = _segment("n", "k", edits)
    moved = f"(length({text}) - n)"
    first = f"greatest(0, {start} - k, {start} + {moved} - ({edits} - k))"
    last = f"least(length({text}) - {size}, {start} + k, {start} + {moved} + ({edits} - k))"
    return F.expr(f"""array_distinct(flatten(flatten(transform(
        sequence(greatest(0, length({text}) - {edits}), length({text}) + {edits}), n -> transform(sequence(0, {edits}), k ->
            if({first} > {last}, array(), transform(sequence({first}, {last}), at -> xxhash64(n, k, substring({text}, at + 1, {size}))))
    )))))""")


def _filed(rows: DataFrame, segments: Column) -> DataFrame:
    """``rows`` under one key per place and segment. A place is a ZIP or a city, with its state and the digits of the address."""
    digits = F.regexp_replace("address", "[^0-9]", "")
    places = F.array(*(F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), c, "state", digits)) for c in ("zip", "city")))
    known = rows.where("address is not null and state is not null").select("*", segments.alias("_segments"), places.alias("_places"))
    placed = known.select("*", F.explode(F.filter("_places", lambda p: p.isNotNull())).alias("_place"))
    return placed.select(*rows.columns, F.explode("_segments").alias("_segment"), "_place")


def geocode_inexact(addresses: DataFrame, address_points: DataFrame, edits: int = DEFAULT_EDITS) -> DataFrame:
    """Each address with the coordinate of the point spelled most like it.

    State and ZIP or city must be equal, the digits too, and the rest may differ by ``edits``
    inserted, deleted or replaced characters. Fewer edits win, then points equal in both ZIP and
    city, then the smallest point_id. NULL equals nothing.

    Spellings within that distance always share a segment, so addresses only meet points of their
    place that have one in common with them, never all points of a place.
    """
    points = address_points.groupBy(*ADDRESS_KEYS).agg(F.min(F.struct("point_id", "lat", "lon")).alias("point"))
    asked = _filed(addresses.select(*ADDRESS_KEYS), likely_segments("address", edits)).alias("a")
    met = asked.join(_filed(points, own_segments("address", edits)).alias("p"), ["_place", "_segment"])
    same = {c: F.coalesce(F.col(f"a.{c}") == F.col(f"p.{c}"), F.lit(False)) for c in ("state", "zip", "city")}
    digits = [F.regexp_replace(f"{side}.address", "[^0-9]", "") for side in "ap"]
    near = met.where(same["state"] & (same["zip"] | same["city"]) & (digits[0] == digits[1])).select(
        *(F.col(f"a.{c}") for c in ADDRESS_KEYS), "p.point", (~(same["zip"] & same["city"])).alias("elsewhere"),
        F.levenshtein("a.address", "p.address", edits).alias("edits")).where("edits >= 0")
    found = near.select(*ADDRESS_KEYS, F.struct("edits", "elsewhere", "point").alias("found"))
    every = addresses.select(*ADDRESS_KEYS, F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    best = every.union(found).groupBy(*ADDRESS_KEYS).agg(F.min("found").alias("best"))
    matched = F.col("best").isNotNull()
    return best.select(*ADDRESS_KEYS, F.when(matched, DIRECT_MATCH).otherwise(NO_MATCH).alias("match"),
                       F.when(matched, INEXACT).alias("match_type"), F.col("best.point.lat").alias("lat"),
                       F.col("best.point.lon").alias("lon"), F.col("best.edits").alias("edits"))
