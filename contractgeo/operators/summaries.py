"""District-level reports over geocoded transactions.

Transactions are first reduced to a compact fact grain (district, agency, recipient, award)
with partial aggregation before any shuffle, so a recipient holding a large share of rows
collapses map-side. Every report reads that grain; branches that read it within one plan
share its shuffle through exchange reuse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractgeo.functions.dates import in_congress, parse_date
from contractgeo.functions.labels import obligation_label as label_of
from contractgeo.functions.numbers import amount, money_total
from contractgeo.operators.geocode import null_safe_on
from contractgeo.schemas import CLEAN_COLUMNS, MASTER_ADDRESS_KEYS, MASTER_LOCATION_COLUMNS

DEFAULT_CONGRESS = 118
# What the reports over one Congress read of a transaction.
REPORT_COLUMNS = list(dict.fromkeys([
    "contract_award_unique_key", "awarding_sub_agency_name", "federal_action_obligation", *CLEAN_COLUMNS,
    *MASTER_LOCATION_COLUMNS,
]))


def congress_window(master: DataFrame, congress: int = DEFAULT_CONGRESS) -> DataFrame:
    """Rows actioned during one Congress (Jan 3 to Jan 3 two years later); invalid dates dropped."""
    d = parse_date("action_date")
    return master.where(in_congress(d, congress)).withColumn("congress", F.lit(congress).cast("int"))


def with_district(enriched: DataFrame, assignments: DataFrame) -> DataFrame:
    """Transactions with the GEOID of their coordinate; rows in no district are dropped."""
    placed = assignments.where(F.col("GEOID").isNotNull())
    return enriched.join(placed, ["lon", "lat"], "inner")


def district_facts(window_rows: DataFrame, assignments: DataFrame, agency_col: str = "awarding_sub_agency_name") -> DataFrame:
    """Sum and row count per (GEOID, agency, uei, name, award).

    Rows are first reduced per coordinate at that grain with map-side partial aggregation,
    so a recipient holding a large share of rows at a few sites becomes a handful of rows
    before the join to districts; only then are coordinates replaced by their GEOID.
    """
    dims = [F.col(agency_col).alias("agency"), "clean_uei", "clean_name", "contract_award_unique_key"]
    per_point = window_rows.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).groupBy("lon", "lat", *dims).agg(
        F.sum(amount()).alias("amt"), F.count("*").alias("n")
    )
    placed = per_point.join(assignments.where(F.col("GEOID").isNotNull()), ["lon", "lat"], "inner")
    return placed.groupBy("GEOID", "agency", "clean_uei", "clean_name", "contract_award_unique_key").agg(
        F.sum("amt").alias("amt"), F.sum("n").alias("n")
    )


def _top(facts: DataFrame, group: list[str], name: str, out_name: str) -> DataFrame:
    """Per group, the name with the largest summed amount; ties by smallest name; NULLs never win."""
    sums = facts.where(F.col(name).isNotNull()).groupBy(*group, name).agg(F.sum("amt").alias("_t"))
    best = sums.where(F.col("_t").isNotNull()).groupBy(*group).agg(F.min(F.struct((-F.col("_t")).alias("neg"), F.col(name).alias("nm"))).alias("_b"))
    return best.select(*group, F.col("_b.nm").alias(out_name), money_total(-F.col("_b.neg")).alias(f"{out_name}_obligation"))


def district_summary(facts: DataFrame) -> DataFrame:
    totals = facts.groupBy("GEOID").agg(
        money_total(F.sum("amt")).alias("total_obligation"),
        F.sum("n").cast("long").alias("transactions"),
        F.count_distinct("contract_award_unique_key").alias("unique_awards"),
        F.count_distinct("clean_uei").alias("recipients"),
    )
    agency = _top(facts, ["GEOID"], "agency", "top_agency")
    vendor = _top(facts, ["GEOID"], "clean_name", "top_vendor")
    return totals.join(agency, "GEOID", "left").join(vendor, "GEOID", "left").select(
        "GEOID", "total_obligation", "transactions", "unique_awards", "recipients",
        "top_agency", "top_agency_obligation", "top_vendor", "top_vendor_obligation",
    )


def district_agency_summary(facts: DataFrame) -> DataFrame:
    totals = facts.groupBy("GEOID", "agency").agg(
        money_total(F.sum("amt")).alias("total_obligation"),
        F.sum("n").cast("long").alias("transactions"),
        F.count_distinct("contract_award_unique_key").alias("unique_awards"),
        F.count_distinct("clean_uei").alias("recipients"),
    )
    top = _top(facts, ["GEOID", "agency"], "clean_name", "top_recipient").select(
        F.col("GEOID").alias("_g"), F.col("agency").alias("_a"), "top_recipient", "top_recipient_obligation"
    )
    joined = totals.join(top, null_safe_on(totals, top, ["GEOID", "agency"], ["_g", "_a"]), "left")
    return joined.select(
        "GEOID", "agency", "total_obligation", "transactions", "unique_awards", "recipients",
        "top_recipient", "top_recipient_obligation",
    )


def top_vendor_per_district(facts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` recipients (by uei) per district; Spark pushes the rank limit below the shuffle."""
    vendors = facts.where(F.col("clean_uei").isNotNull()).groupBy("GEOID", "clean_uei").agg(
        F.sum("amt").alias("_t"), F.min("clean_name").alias("name")
    )
    order = Window.partitionBy("GEOID").orderBy(F.col("_t").desc_nulls_last(), F.col("clean_uei").asc())
    ranked = vendors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("GEOID", F.col("rank").cast("int"), F.col("clean_uei").alias("uei"), "name", money_total("_t").alias("obligation"))


def obligation_labels(summary: DataFrame) -> DataFrame:
    return summary.select("GEOID", "total_obligation", label_of("total_obligation").alias("label"))


def committee_agency_view(layer: DataFrame, agency_summary: DataFrame, agency: str, committee: str) -> DataFrame:
    """One agency's obligation per district beside representative, party and one committee flag."""
    one = agency_summary.where(F.col("agency") == agency).select("GEOID", F.col("total_obligation").alias("obligation"))
    rows = layer.where(F.col("GEOID").isNotNull()).join(one, "GEOID", "left")
    return rows.select(
        "GEOID", "rep_name", "PARTY", "district_pretty", "obligation",
        F.array_contains("committees", committee).cast("int").alias("on_committee"),
        label_of("obligation").alias("label"),
    )


def committee_district_obligations(layer: DataFrame, summary: DataFrame) -> DataFrame:
    """Per committee: member districts, their total obligation and its share of all districts."""
    grand = summary.select(F.sum("total_obligation")).scalar()
    members = layer.where(F.col("GEOID").isNotNull()).select("GEOID", F.explode("committees").alias("committee"))
    joined = members.join(summary.select("GEOID", "total_obligation"), "GEOID", "left")
    per = joined.groupBy("committee").agg(
        F.count("*").alias("districts"), money_total(F.sum("total_obligation")).alias("total_obligation")
    )
    return per.select(
        "committee", "districts", "total_obligation",
        F.try_divide(F.col("total_obligation").cast("double"), grand.cast("double")).alias("share"),
    )


def map_ready_addresses(window_rows: DataFrame) -> DataFrame:
    """One point per distinct cleaned address with its best-ranked coordinate."""
    located = window_rows.where(F.col("lat").isNotNull())
    best = located.groupBy(*MASTER_ADDRESS_KEYS).agg(
        F.min(F.struct(F.col("match_rank").isNull(), "match_rank", "lat", F.col("lon").isNull(), "lon", "match")).alias("_b")
    )
    return best.select(*MASTER_ADDRESS_KEYS, F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon"), F.col("_b.match").alias("match"))


def _slug(text: str) -> str:
    s = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")
    return s or "unnamed"


def district_agency_pivot(agency_summary: DataFrame, agencies: list[str] | None = None) -> DataFrame:
    """One row per district; per agency a total, transaction and recipient counts and the top recipient.

    The agency list is a small vocabulary taken from the data (or given) and sorted, so the
    pivot has a stable column set. Absent cells are 0 for counts and totals.
    """
    keyed = agency_summary.withColumn("_agency", F.coalesce(F.col("agency"), F.lit("(none)")))
    if agencies is None:
        agencies = sorted(r["_agency"] for r in keyed.select("_agency").distinct().collect())
    # Agencies whose names read alike get numbers, in the order of their names.
    names, taken = {}, set()
    for a in agencies:
        name, n = _slug(a), 1
        while name in taken:
            n += 1
            name = f"{_slug(a)}_{n}"
        taken.add(name)
        names[a] = name

    def cell(agency: str, column: str, part: str, empty: str | None) -> Column:
        value = F.first(F.when(F.col("_agency") == agency, F.col(column)), ignorenulls=True)
        return (value if empty is None else F.coalesce(value, F.lit(0).cast(empty))).alias(f"{names[agency]}__{part}")

    parts = [("total_obligation", "total", "decimal(38,2)"), ("transactions", "transactions", "long"),
             ("recipients", "recipients", "long"), ("top_recipient", "top_recipient", None)]
    cells = [cell(a, *part) for a in agencies for part in parts]
    return keyed.groupBy("GEOID").agg(*cells) if cells else keyed.select("GEOID").distinct()
