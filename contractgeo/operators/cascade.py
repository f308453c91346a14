"""Ranked fallback tiers that place locations the geocoder could not match.

All tiers are evaluated in one pass. Each unresolved location emits one (rank, key) row per
tier whose key parts are all set; donors and gazetteer centroids emit the same rows, reduced
to one coordinate per key; a single join then matches them and the lowest rank wins. Donors
are frozen before any filling, so tiers are independent and the result equals filling tier
by tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.functions.county import county_key
from contractgeo.operators.geocode import null_safe_on, smallest_point
from contractgeo.schemas import (
    ADDRESS_KEYS,
    COUNTY_TIER,
    DIRECT_MATCH,
    DONOR_TIERS,
    LOCATION_KEYS,
    MASTER_ADDRESS_KEYS,
    MASTER_LOCATION_COLUMNS,
    MATCH_LABELS,
    ZCTA_TIER,
)

_TIER_RANK_OF_LABEL = {label: rank for rank, label, _ in DONOR_TIERS} | {
    DIRECT_MATCH: 0,
    ZCTA_TIER[1]: ZCTA_TIER[0],
    COUNTY_TIER[1]: COUNTY_TIER[0],
}


def match_rank(label) -> Column:
    """0 for a direct match, the tier number for a fallback label, NULL otherwise."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for text, rank in _TIER_RANK_OF_LABEL.items():
        expr = F.when(c == text, F.lit(rank)) if expr is None else expr.when(c == text, F.lit(rank))
    return expr.cast("int")


def _tier_key(keys: list[str]) -> Column:
    """Array key of one tier; NULL when any part is NULL, so such rows never match."""
    parts = [F.col(k) for k in keys]
    all_set = None
    for p in parts:
        all_set = p.isNotNull() if all_set is None else all_set & p.isNotNull()
    return F.when(all_set, F.array(*parts))


def _donor_rows(donors: DataFrame, tiers=DONOR_TIERS) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(rank).alias("tier"), _tier_key(keys).alias("key")) for rank, _, keys in tiers])
    return donors.select(F.inline(rows), "lat", "lon").where(F.col("key").isNotNull())


def donor_lookup(located: DataFrame, keys: list[str] = ("uei", "zip")) -> DataFrame:
    """One coordinate per tier key among located rows: the smallest (lat, lon); NULL keys left out."""
    keys = list(keys)
    donors = located.where(F.col("lat").isNotNull())
    for k in keys:
        donors = donors.where(F.col(k).isNotNull())
    best = donors.groupBy(*keys).agg(F.min(smallest_point()).alias("_p"))
    return best.select(*keys, F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def _fill_from(locations: DataFrame, lookup: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Fill rows lacking lat from a lookup unique on ``keys``; plain equality, NULL never matches."""
    lk = lookup.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col("lat").alias("_l_lat"), F.col("lon").alias("_l_lon"))
    cond = None
    for k in keys:
        term = locations[k] == lk[f"_l_{k}"]
        cond = term if cond is None else cond & term
    joined = locations.join(lk, cond & locations["lat"].isNull(), "left")
    fill = F.col("lat").isNull() & F.col("_l_lat").isNotNull()
    return joined.select(
        *[c for c in locations.columns if c not in ("lat", "lon", "match")],
        F.when(fill, F.col("_l_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(fill, F.col("_l_lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(fill, F.lit(label)).otherwise(F.col("match")).alias("match"),
    ).select(*locations.columns)


def donor_fill(located: DataFrame, keys: list[str] = ("uei", "zip"), label: str = "UEI + Zip") -> DataFrame:
    """Apply one donor tier to the rows lacking a coordinate."""
    return _fill_from(located, donor_lookup(located, keys), list(keys), label)


def zcta_fill(located: DataFrame, zcta: DataFrame) -> DataFrame:
    """Fill from the ZIP centroid where the gazetteer has a latitude."""
    return _fill_from(located, zcta.where(F.col("lat").isNotNull()), ["zip"], ZCTA_TIER[1])


def county_fill(located: DataFrame, counties: DataFrame) -> DataFrame:
    """Fill from the county centroid keyed by state and normalized county name."""
    keyed = located.withColumn("county_key", county_key("state", "county"))
    filled = _fill_from(keyed, counties.where(F.col("lat").isNotNull()), ["county_key"], COUNTY_TIER[1])
    return filled.drop("county_key")


def geocode_cascade(located: DataFrame, zcta: DataFrame, counties: DataFrame) -> DataFrame:
    """First tier yielding a coordinate wins; adds ``match_rank`` (0 direct, tier number, NULL).

    Shuffles: one aggregation builds the tier lookups, one join matches candidates and one
    aggregation per location keeps the best. Gazetteer lookups are fixed-size dimensions.
    """
    located = located.select(*LOCATION_KEYS, "lat", "lon", "match")
    donors = located.where(F.col("lat").isNotNull())
    lookups = (
        _donor_rows(donors)
        .groupBy("tier", "key")
        .agg(F.min(smallest_point()).alias("_p"))
        .select("tier", "key", F.col("_p.lat").alias("c_lat"), F.col("_p.lon").alias("c_lon"))
    )
    zcta_rows = zcta.where(F.col("lat").isNotNull() & F.col("zip").isNotNull()).select(
        F.lit(ZCTA_TIER[0]).alias("tier"), F.array("zip").alias("key"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")
    )
    county_rows = counties.where(F.col("lat").isNotNull() & F.col("county_key").isNotNull()).select(
        F.lit(COUNTY_TIER[0]).alias("tier"), F.array("county_key").alias("key"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")
    )
    lookups = lookups.unionByName(zcta_rows).unionByName(county_rows)

    pending = located.where(F.col("lat").isNull()).withColumn("county_key", county_key("state", "county"))
    tiers = list(DONOR_TIERS) + [(ZCTA_TIER[0], ZCTA_TIER[1], ["zip"]), (COUNTY_TIER[0], COUNTY_TIER[1], ["county_key"])]
    wanted = F.array(*[F.struct(F.lit(rank).alias("tier"), _tier_key(keys).alias("key")) for rank, _, keys in tiers])
    asks = pending.select(*LOCATION_KEYS, F.inline(wanted)).where(F.col("key").isNotNull())
    hits = asks.join(lookups, ["tier", "key"], "inner")
    best = hits.groupBy(*LOCATION_KEYS).agg(F.min(F.struct("tier", "c_lat", "c_lon")).alias("_b"))
    best = best.select(*[F.col(k).alias(f"_k_{k}") for k in LOCATION_KEYS], "_b")

    joined = located.join(best, null_safe_on(located, best, LOCATION_KEYS, [f"_k_{k}" for k in LOCATION_KEYS]), "left")
    labels = F.create_map(*[x for rank, label, _ in tiers for x in (F.lit(rank), F.lit(label))])
    fill = F.col("lat").isNull() & F.col("_b").isNotNull()
    out = joined.select(
        *LOCATION_KEYS,
        F.when(fill, F.col("_b.c_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(fill, F.col("_b.c_lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(fill, labels[F.col("_b.tier")]).otherwise(F.col("match")).alias("match"),
    )
    return out.withColumn("match", F.when(F.col("lat").isNotNull(), F.col("match"))).withColumn(
        "match_rank", F.when(F.col("lat").isNotNull(), match_rank("match"))
    )


def previous_imputed(history: DataFrame) -> DataFrame:
    """One earlier imputed coordinate per address: the smallest (tier, lat, lon)."""
    imputed = history.where(F.col("lat").isNotNull() & F.col("match").isNotNull() & (F.col("match") != DIRECT_MATCH))
    best = imputed.groupBy(*MASTER_ADDRESS_KEYS).agg(
        F.min(F.struct(match_rank("match").alias("r"), "lat", F.col("lon").isNull(), "lon", "match")).alias("_b")
    )
    return best.select(
        *[F.col(m).alias(k) for m, k in zip(MASTER_ADDRESS_KEYS, ADDRESS_KEYS)],
        F.col("_b.lat").alias("lat"),
        F.col("_b.lon").alias("lon"),
        F.col("_b.match").alias("match"),
    )


def placed_locations(locations: DataFrame, cascade: DataFrame, imputed: DataFrame, null_safe: bool = True) -> DataFrame:
    """``locations``, rows with the master's location columns, with lat, lon and match.

    This run's coordinate (joined on the eight location keys) beats an earlier imputed one
    (joined on the four address keys); the label follows the winner. ``null_safe=False``
    makes NULL keys never match.
    """
    new = cascade.select(*[F.col(k).alias(f"_n_{k}") for k in LOCATION_KEYS], F.col("lat").alias("_n_lat"), F.col("lon").alias("_n_lon"), F.col("match").alias("_n_match"))
    old = imputed.select(*[F.col(k).alias(f"_o_{k}") for k in ADDRESS_KEYS], F.col("lat").alias("_o_lat"), F.col("lon").alias("_o_lon"), F.col("match").alias("_o_match"))

    def cond(left, right, lk, rk):
        if null_safe:
            return null_safe_on(left, right, lk, rk)
        c = None
        for a, b in zip(lk, rk):
            t = left[a] == right[b]
            c = t if c is None else c & t
        return c

    new_keys = [f"_n_{k}" for k in LOCATION_KEYS]
    step = locations.join(new, cond(locations, new, MASTER_LOCATION_COLUMNS, new_keys), "left")
    old_keys = [f"_o_{k}" for k in ADDRESS_KEYS]
    step = step.join(old, cond(step, old, MASTER_ADDRESS_KEYS, old_keys), "left")
    has_new = F.col("_n_lat").isNotNull()
    has_old = F.col("_o_lat").isNotNull()
    return step.select(
        *[F.col(c) for c in locations.columns],
        F.coalesce(F.col("_n_lat"), F.col("_o_lat")).alias("lat"),
        F.when(has_new, F.col("_n_lon")).when(has_old, F.col("_o_lon")).alias("lon"),
        F.when(has_new, F.col("_n_match")).when(has_old, F.col("_o_match")).alias("match"),
    )


def enrich_transactions(
    master: DataFrame,
    cascade: DataFrame,
    imputed: DataFrame,
    null_safe: bool = True,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Every master row with lat, lon, match and match_rank, as ``placed_locations`` gives them.

    Coordinates are settled per distinct location, so the wide master rows are shuffled once, and
    never sorted. ``locations`` has the distinct location columns of ``master`` if they are known
    already; more locations than that do no harm. Adaptive execution splits the locations of a
    recipient that holds a large share of all rows.
    """
    if locations is None:
        locations = master.select(*MASTER_LOCATION_COLUMNS).distinct()
    keys = [f"_p_{k}" for k in LOCATION_KEYS]
    placed = placed_locations(locations, cascade, imputed, null_safe).toDF(*keys, "lat", "lon", "match").hint("shuffle_hash")
    rows = master.join(placed, null_safe_on(master, placed, MASTER_LOCATION_COLUMNS, keys), "left").drop(*keys)
    return rows.withColumn("match_rank", match_rank("match"))


def match_rate(cascade: DataFrame) -> DataFrame:
    """Processed, directly matched and located counts with their rates."""
    agg = cascade.agg(
        F.count("*").alias("processed"),
        F.count_if(F.col("match") == DIRECT_MATCH).alias("matched"),
        F.count_if(F.col("lat").isNotNull()).alias("located"),
    )
    return agg.select(
        "processed",
        "matched",
        "located",
        F.try_divide(F.col("matched").cast("double"), F.col("processed").cast("double")).alias("match_rate"),
        F.try_divide(F.col("located").cast("double"), F.col("processed").cast("double")).alias("located_rate"),
    )
