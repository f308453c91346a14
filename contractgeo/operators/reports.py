"""Reports over the master and geocoded transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractgeo.functions.dates import archive_fiscal_year, fiscal_year, parse_date
from contractgeo.functions.numbers import amount, money_total
from contractgeo.functions.text import strip_outer
from contractgeo.operators.geocode import null_safe_on
from contractgeo.operators.ingest import ranked_archives
from contractgeo.operators.spatial import points_near
from contractgeo.schemas import LOCATION_KEYS, MASTER_ADDRESS_KEYS, MASTER_LOCATION_COLUMNS, STANDARD_COLUMNS


def award_rollup(master: DataFrame) -> DataFrame:
    """One row per award: actions, modifications, total, first and last dates, latest recipient."""
    d = parse_date("action_date")
    rows = master.where(F.col("contract_award_unique_key").isNotNull()).withColumn("_d", d)
    return rows.groupBy("contract_award_unique_key").agg(
        F.count("*").alias("actions"),
        F.count_distinct("modification_number").alias("modifications"),
        money_total(F.sum(amount())).alias("total_obligation"),
        F.min("_d").alias("first_action_date"),
        F.max("_d").alias("last_action_date"),
        F.max(F.struct("_d", "modification_number", "clean_uei")).getField("clean_uei").alias("recipient_uei"),
    )


def obligation_by_year_agency(master: DataFrame) -> DataFrame:
    fy = fiscal_year(parse_date("action_date")).cast("int")
    amt = amount()
    return master.groupBy(fy.alias("fiscal_year"), F.col("awarding_sub_agency_name").alias("agency")).agg(
        money_total(F.sum(amt)).alias("total_obligation"),
        F.count("*").alias("actions"),
        F.count_if(amt < 0).alias("deobligations"),
    )


def parent_rollup(master: DataFrame) -> DataFrame:
    """Obligations per recipient parent (own UEI when no parent is reported) and fiscal year."""
    parent = F.coalesce(strip_outer("recipient_parent_uei"), F.col("clean_uei"))
    fy = fiscal_year(parse_date("action_date")).cast("int")
    return master.groupBy(parent.alias("parent_uei"), fy.alias("fiscal_year")).agg(
        money_total(F.sum(amount())).alias("total_obligation"),
        F.count_distinct("clean_uei").alias("recipients"),
        F.count_distinct("contract_award_unique_key").alias("awards"),
    )


def recipient_address_history(master: DataFrame) -> DataFrame:
    """Each recipient's addresses with first/last action dates and which one is current."""
    keys = ["clean_uei", *MASTER_ADDRESS_KEYS]
    d = parse_date("action_date")
    per = master.where(F.col("clean_uei").isNotNull()).groupBy(*keys).agg(
        F.min(d).alias("first_seen"), F.max(d).alias("last_seen"), F.count("*").alias("actions")
    )
    latest = F.max("last_seen").over(Window.partitionBy("clean_uei"))
    return per.withColumn("is_current", F.coalesce(F.col("last_seen") == latest, F.lit(False)))


def fiscal_year_check(actions: DataFrame) -> DataFrame:
    """(transaction, archive) pairs whose stated or archive fiscal year disagrees with the action date."""
    d = parse_date("action_date")
    rows = actions.select(
        "contract_transaction_unique_key",
        "archive_name",
        d.alias("action_date"),
        F.col("action_date_fiscal_year").alias("stated_fiscal_year"),
        fiscal_year(d).cast("int").alias("computed_fiscal_year"),
        archive_fiscal_year("archive_name").alias("archive_fiscal_year"),
    )
    computed = F.col("computed_fiscal_year")
    differs = (
        computed.isNull()
        | ~F.col("stated_fiscal_year").try_cast("int").eqNullSafe(computed)
        | ~F.col("archive_fiscal_year").eqNullSafe(computed)
    )
    fields = ["action_date", "stated_fiscal_year", "computed_fiscal_year", "archive_fiscal_year"]
    # Differing repeats of one (key, archive) report the row with the smallest date, then the
    # smallest stated year, missing values first.
    pick = F.struct(
        F.col("action_date").isNotNull().alias("_has_date"),
        F.col("action_date").alias("_date"),
        F.col("stated_fiscal_year").isNotNull().alias("_has_stated"),
        F.col("stated_fiscal_year").alias("_stated"),
        *fields,
    )
    one = rows.where(differs).groupBy("contract_transaction_unique_key", "archive_name").agg(F.min(pick).alias("_r"))
    return one.select("contract_transaction_unique_key", "archive_name", *[F.col(f"_r.{f}").alias(f) for f in fields])


def duplicate_transactions(actions: DataFrame) -> DataFrame:
    """Keys seen in more than one row, with archive, version and amount disagreement counts."""
    # Rows are told apart by a hash, so that 51 columns needn't be shuffled. NULL differs from empty text.
    missing = F.array(*(F.col(c).isNull() for c in STANDARD_COLUMNS))
    rows = actions.select("contract_transaction_unique_key", "archive_name", "federal_action_obligation",
                          F.xxhash64(*STANDARD_COLUMNS, missing).alias("version"))
    per = rows.groupBy("contract_transaction_unique_key").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("archive_name").alias("n_archives"),
        F.count_distinct("version").alias("n_versions"),
        (F.count_distinct(F.struct("federal_action_obligation")) > 1).alias("obligation_differs"),
    )
    return per.where(F.col("n_rows") > 1)


def archive_changes(actions: DataFrame, archive_files: DataFrame) -> DataFrame:
    """What each republished archive changed against the archive it replaced.

    One row per action that was added, removed or changed, with its obligation before and after
    and the columns that differ. Repeated lines count once, NULL equals NULL, and text is compared
    exactly. Lines are matched by grouping on all columns, so the two archives meet in one shuffle.
    """
    key = ["fiscal_year", "contract_transaction_unique_key"]
    editions = ranked_archives(archive_files).where("rank <= 2")
    republished = editions.where("rank = 2").select("fiscal_year")
    sides = editions.join(F.broadcast(republished), "fiscal_year").select(
        F.col("file_name").alias("archive_name"), "fiscal_year", (F.col("rank") == 1).alias("is_new"))
    lines = actions.join(F.broadcast(sides), "archive_name").groupBy("fiscal_year", *STANDARD_COLUMNS).agg(
        F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old"))
    actions_seen = lines.groupBy(*key).agg(
        F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"),
        F.max(F.col("in_new") != F.col("in_old")).alias("differs"),
        money_total(F.sum(F.when(F.col("in_old"), amount()))).alias("old_obligation"),
        money_total(F.sum(F.when(F.col("in_new"), amount()))).alias("new_obligation"),
    ).where("differs")
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    changes = actions_seen.select(*key, change.alias("change"), "old_obligation", "new_obligation")
    fields = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in STANDARD_COLUMNS))
    values = lines.join(changes.where("change = 'changed'").select(*key), key).select(*key, "in_new", "in_old", F.explode(fields).alias("field"))
    differing = values.groupBy(*key, "field").agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old")).where("in_new != in_old")
    columns = differing.groupBy(*key).agg(F.array_sort(F.collect_set("field.name")).alias("changed_columns"))
    return changes.join(columns, key, "left").withColumn(
        "changed_columns", F.coalesce("changed_columns", F.array().cast("array<string>")))


def obligation_near_installations(placed: DataFrame, lands: DataFrame, distance_km: float = 10.0) -> DataFrame:
    """Transactions, recipients and obligation on or near each installation.

    ``placed`` has rows with ``lon`` and ``lat``; ``lands`` has ``land_id``, ``name`` and rings in
    degrees. A row near several installations counts for each. Rows are added up per place and
    recipient first, so a busy site meets the map only once.
    """
    facts = placed.groupBy("lon", "lat", "clean_uei").agg(F.count("*").alias("n"), F.sum(amount()).alias("obligation"))
    per_land = facts.join(points_near(facts, lands, "land_id", distance_km), ["lon", "lat"]).groupBy("land_id").agg(
        F.sum("n").alias("transactions"), F.count_distinct("clean_uei").alias("recipients"),
        money_total(F.sum("obligation")).alias("total_obligation"))
    return lands.select("land_id", "name").join(per_land, "land_id", "left").select(
        "land_id", "name", F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("recipients", F.lit(0)).alias("recipients"), "total_obligation")


def unresolved_locations(cascade: DataFrame, master: DataFrame) -> DataFrame:
    """Locations no tier could place, with their transaction count and obligation."""
    pending = cascade.where(F.col("lat").isNull()).select(*LOCATION_KEYS)
    facts = master.groupBy(*MASTER_LOCATION_COLUMNS).agg(
        F.count("*").alias("transactions"), money_total(F.sum(amount())).alias("total_obligation")
    )
    joined = pending.join(facts, null_safe_on(pending, facts, LOCATION_KEYS, MASTER_LOCATION_COLUMNS), "inner")
    return joined.select(*[pending[k] for k in LOCATION_KEYS], "transactions", "total_obligation")


def match_label_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("match", "match_rank").agg(
        F.count("*").alias("transactions"), money_total(F.sum(amount())).alias("obligation")
    )


def reported_vs_located_district(enriched: DataFrame, assignments: DataFrame, layer: DataFrame) -> DataFrame:
    """Reported district code against the district each coordinate falls in."""
    offices = layer.where(F.col("GEOID").isNotNull()).groupBy("GEOID").agg(F.min("OFFICE_ID").alias("OFFICE_ID"))
    located = F.concat(F.substring("OFFICE_ID", 1, 2), F.lit("-"), F.substring("OFFICE_ID", -2, 2))
    points = assignments.join(F.broadcast(offices), "GEOID", "left").select("lon", "lat", located.alias("located"))
    # Counted per (reported, coordinate) before the join, so heavily repeated sites collapse map-side.
    rows = enriched.groupBy(F.col("prime_award_transaction_recipient_cd_current").alias("reported"), "lon", "lat").agg(
        F.count("*").alias("n")
    )
    rows = rows.join(points, ["lon", "lat"], "left")
    per = rows.groupBy("reported", "located").agg(F.sum("n").alias("transactions"))
    return per.withColumn("agree", F.coalesce(F.col("reported") == F.col("located"), F.lit(False)))


def coordinate_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Recipient locations that appeared, vanished or moved between two geocoded masters.

    All rows of a location share its coordinate and label in either master. NULL equals NULL in its
    eight keys. Both masters meet in one grouping, which reduces them to locations before the shuffle.
    """
    def side(rows: DataFrame, mine: str, other: str) -> DataFrame:
        place = F.struct("lat", "lon", "match")
        return rows.select(*(F.col(m).alias(k) for m, k in zip(MASTER_LOCATION_COLUMNS, LOCATION_KEYS)), place.alias(mine),
                           F.when(F.lit(False), place).alias(other))

    both = side(before, "old", "new").unionByName(side(after, "new", "old")).groupBy(*LOCATION_KEYS).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *LOCATION_KEYS, change.alias("change"), *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("old", "new") for c in ("lat", "lon", "match")))
