"""The congressional district layer: labels, committees, repaired rings and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractgeo.functions.labels import committee_list, committee_slug, district_pretty, rep_name
from contractgeo.operators.geometry import close_ring, explode_rings, repair_rings, signed_area
from contractgeo.operators.spatial import locate_points, self_crossing_rings

LAYER_COLUMNS = ["GEOID", "CDSESSN", "rep_name", "district_pretty", "PARTY", "BIOGUIDE_ID", "committees", "rings"]


def state_lookup(state_codes: DataFrame) -> DataFrame:
    """STATEFP → state name. The table lists the states and territories, a fixed handful of rows."""
    return F.broadcast(state_codes.select("STATEFP", F.col("STATE_NAME").alias("state_name")))


def state_names(districts: DataFrame, state_codes: DataFrame) -> DataFrame:
    return districts.join(state_lookup(state_codes), "STATEFP", "left").select("OBJECTID", "STATEFP", "state_name")


def drop_unassigned_districts(districts: DataFrame) -> DataFrame:
    """Drop areas whose GEOID ends in ``ZZ``; a NULL GEOID is kept."""
    return districts.where(~F.coalesce(F.col("GEOID").endswith("ZZ"), F.lit(False)))


def with_labels(districts: DataFrame, state_codes: DataFrame) -> DataFrame:
    named = districts.join(state_lookup(state_codes), "STATEFP", "left")
    return named.withColumns(
        {
            "rep_name": rep_name("FIRSTNAME", "MIDDLENAME", "LASTNAME"),
            "district_pretty": district_pretty("state_name", "OFFICE_ID"),
        }
    )


def district_labels(districts: DataFrame, state_codes: DataFrame) -> DataFrame:
    return with_labels(districts, state_codes).select("OBJECTID", "GEOID", "rep_name", "district_pretty")


def committee_vocabulary(districts: DataFrame) -> list[str]:
    """Sorted distinct committee slugs; a small vocabulary that is safe to bring to the driver."""
    tokens = districts.select(F.explode(F.split("COMMITTEE_ASSIGNMENTS", ";")).alias("t"))
    slugs = tokens.select(committee_slug("t").alias("s")).where(F.col("s") != "").distinct()
    return sorted(r["s"] for r in slugs.collect())


def committee_one_hot(districts: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Long form (OBJECTID, committee, flag) for every district and every committee slug.

    The vocabulary is a literal array, so each district row expands by a per-row expression
    rather than a join.
    """
    vocabulary = committee_vocabulary(districts) if vocabulary is None else vocabulary
    if not vocabulary:
        return districts.select("OBJECTID", F.lit(None).cast("string").alias("committee"), F.lit(0).alias("flag")).where(F.lit(False))
    listed = committee_list("COMMITTEE_ASSIGNMENTS")
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    flags = F.transform(vocab, lambda c: F.struct(c.alias("committee"), F.array_contains(listed, c).cast("int").alias("flag")))
    return districts.select("OBJECTID", F.inline(flags))


def district_layer_full(districts: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Layer rows with every attribute the reports need (OBJECTID and OFFICE_ID included)."""
    kept = drop_unassigned_districts(districts)
    labeled = with_labels(kept, state_codes)
    return labeled.select(
        "OBJECTID",
        "GEOID",
        "OFFICE_ID",
        "CDSESSN",
        "rep_name",
        "district_pretty",
        "PARTY",
        "BIOGUIDE_ID",
        committee_list("COMMITTEE_ASSIGNMENTS").alias("committees"),
        repair_rings("rings").alias("rings"),
    )


def build_district_layer(districts: DataFrame, state_codes: DataFrame) -> DataFrame:
    return district_layer_full(districts, state_codes).select(*LAYER_COLUMNS)


def validate_polygons(districts: DataFrame) -> DataFrame:
    """Repaired rings per feature with an ``invalid`` flag and the count of dropped rings."""
    repaired = districts.select(
        "OBJECTID",
        "GEOID",
        repair_rings("rings").alias("rings"),
        (F.size("rings") - F.size(repair_rings("rings"))).cast("int").alias("n_rings_dropped"),
    )
    crossing = self_crossing_rings(repaired.select("OBJECTID", "rings"), "OBJECTID").withColumn("_crosses", F.lit(True))
    flagged = repaired.join(crossing, "OBJECTID", "left")
    invalid = F.coalesce(F.col("_crosses"), F.lit(False)) | (F.size("rings") == 0)
    return flagged.select("OBJECTID", "GEOID", "rings", invalid.alias("invalid"), "n_rings_dropped")


def assemble_polygons(districts: DataFrame) -> DataFrame:
    """Rings classified as shells (clockwise) or holes, each hole tied to its smallest enclosing shell."""
    rings = explode_rings(districts, "rings", ["OBJECTID"], "ring_index").withColumn("ring", close_ring("ring"))
    rings = rings.where(F.size(F.array_distinct("ring")) >= 3)
    rings = rings.withColumn("_signed", signed_area("ring")).select(
        "OBJECTID",
        F.col("ring_index").cast("int").alias("ring_index"),
        F.when(F.col("_signed") < 0, "shell").otherwise("hole").alias("role"),
        F.abs("_signed").alias("area"),
        "ring",
    )
    shells = rings.where(F.col("role") == "shell").select(
        "OBJECTID", F.col("ring_index").alias("s_idx"), F.col("area").alias("s_area"), F.array("ring").alias("rings")
    )
    holes = rings.where(F.col("role") == "hole").select(
        "OBJECTID",
        F.col("ring_index").alias("h_idx"),
        F.get(F.get("ring", 0), 0).alias("x"),
        F.get(F.get("ring", 0), 1).alias("y"),
    )
    inside = locate_points(holes, ["h_idx"], shells.select("OBJECTID", "s_idx", "rings"), ["s_idx"], same=["OBJECTID"]).where("inside")
    sized = inside.join(shells.select("OBJECTID", "s_idx", "s_area"), ["OBJECTID", "s_idx"])
    parent = sized.groupBy("OBJECTID", "h_idx").agg(F.min(F.struct("s_area", "s_idx")).alias("_p")).select(
        "OBJECTID", F.col("h_idx").alias("ring_index"), F.col("_p.s_idx").alias("shell_index")
    )
    return rings.join(parent, ["OBJECTID", "ring_index"], "left").select(
        "OBJECTID", "ring_index", "role", "area", F.col("shell_index").cast("int").alias("shell_index")
    )


def district_checks(layer: DataFrame, validation: DataFrame) -> DataFrame:
    """Counts of districts, distinct GEOIDs, named representatives and invalid geometries."""
    flagged = layer.join(validation.select("OBJECTID", "invalid"), "OBJECTID", "left")
    return flagged.agg(
        F.count("*").alias("districts"),
        F.count_distinct("GEOID").alias("distinct_geoids"),
        F.count_distinct(F.when(F.col("rep_name") != "", F.col("rep_name"))).alias("representatives"),
        F.count_if(F.coalesce(F.col("invalid"), F.lit(False))).alias("invalid_geometries"),
    )


def geojson_features(layer: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(GEOID, feature) with one GeoJSON Feature text per layer row."""
    flags = [F.array_contains("committees", v).cast("int").alias(v) for v in vocabulary]
    properties = F.struct("GEOID", "CDSESSN", "rep_name", "district_pretty", "PARTY", "BIOGUIDE_ID", *flags)
    geometry = F.struct(F.lit("Polygon").alias("type"), F.col("rings").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), properties.alias("properties"), geometry.alias("geometry"))
    return layer.select("GEOID", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def attribute_table(layer: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Layer attributes and committee 0/1 columns, without geometry."""
    flags = [F.array_contains("committees", v).cast("int").alias(v) for v in vocabulary]
    return layer.select("GEOID", "CDSESSN", "rep_name", "district_pretty", "PARTY", "BIOGUIDE_ID", *flags)
