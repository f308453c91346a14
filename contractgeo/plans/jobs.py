"""One function per job, each ``(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``.

Jobs whose work includes writing files (snapshots, request batches, exports) write into a
fresh folder under the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractgeo.operators import cascade as cas
from contractgeo.operators import districts as dis
from contractgeo.operators import geocode as geo
from contractgeo.operators import crossings, geometry, identities, inexact, ingest, overlap, reports, sketches, spatial, summaries, tiles
from contractgeo.operators.prediction import address_match_prediction as predict_matches
from contractgeo.operators.store import GeocodeLedger, MasterStore
from contractgeo.plans.chain import ContractChain
from contractgeo.schemas import ADDRESS_KEYS, MASTER_COLUMNS
from contractgeo.session import materialize, new_work_dir
from contractgeo.sources.files import EXACT_CSV

DEFAULT_AGENCY = "DEPT OF THE ARMY"
DEFAULT_COMMITTEE = "armed_services"


def _chain(spark: SparkSession, data_dir: str) -> ContractChain:
    return ContractChain(spark, data_dir)


# ---- ingest ---------------------------------------------------------------------------

def select_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest full-contracts archive per fiscal year."""
    return _chain(spark, data_dir).chosen_archives


def build_master_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the chosen archives into a master snapshot and return it.

    With ``root``, the master stored there is continued: archives that it holds are not read again.
    """
    c = _chain(spark, data_dir)
    store = MasterStore(spark, root or new_work_dir(spark, "master"))
    store.ingest(c.master, c.chosen_archives)
    return store.read()


def replace_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the older archive of each year, then upsert the republished years."""
    c = _chain(spark, data_dir)
    store = MasterStore(spark, new_work_dir(spark, "master"))
    every = ingest.master_rows(c.table("contract_actions"), c.older_archives().unionByName(c.chosen_archives))
    store.ingest(every, c.older_archives())
    store.ingest(every, c.chosen_archives)
    return store.read()


def filter_us_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.filter_us_rows(_chain(spark, data_dir).table("contract_actions"))


def clean_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_address_lines(_chain(spark, data_dir).table("contract_actions"))


def clean_recipient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_recipient_keys(_chain(spark, data_dir).table("contract_actions"))


def congress_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.congress_window(_chain(spark, data_dir).master).select(*MASTER_COLUMNS, "congress")


def fiscal_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fiscal_year_check(_chain(spark, data_dir).table("contract_actions"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_transactions(_chain(spark, data_dir).table("contract_actions"))


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that a republished yearly archive added, removed or changed."""
    c = _chain(spark, data_dir)
    return reports.archive_changes(c.table("contract_actions"), c.table("archive_files"))


def award_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.award_rollup(_chain(spark, data_dir).master)


def obligation_by_year_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.obligation_by_year_agency(_chain(spark, data_dir).master)


def parent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parent_rollup(_chain(spark, data_dir).master)


def recipient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recipient_address_history(_chain(spark, data_dir).master)


def recipient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients under all their identifiers and spellings, with what they received."""
    return identities.recipient_identities(_chain(spark, data_dir).master)


# ---- addresses and geocoding ------------------------------------------------------------

def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distinct_addresses(_chain(spark, data_dir).master)


def new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).new_addresses


def address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.address_ids(_chain(spark, data_dir).new_addresses)


def address_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of at most 10,000 pending addresses, also written as headerless request files."""
    batches = geo.address_batches(geo.address_ids(_chain(spark, data_dir).new_addresses))
    folder = new_work_dir(spark, "requests")
    batches.write.parquet(f"{folder}/table")
    written = spark.read.parquet(f"{folder}/table")
    geo.write_request_files(written, f"{folder}/files")
    return written


def parse_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.parse_geocoder_replies(_chain(spark, data_dir).table("geocode_replies"))


def resume_geocode_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Save the replies that came in to a ledger, and list the requests that it doesn't answer.

    With ``root``, the ledger stored there is continued: only replies that it lacks are saved.
    """
    c = _chain(spark, data_dir)
    ledger = GeocodeLedger(spark, root or new_work_dir(spark, "reply-ledger"))
    replies = geo.parse_geocoder_replies(c.table("geocode_replies"))
    ledger.append(replies.join(ledger.read(replies.schema).select("result_file", "id"), ["result_file", "id"], "left_anti"))
    return geo.resume_geocode_batches(c.table("geocode_requests"), ledger.read(replies.schema))


def attach_geocoder_results(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return geo.attach_geocoder_results(c.table("geocode_requests"), c.table("geocode_replies"))


GEOCODE_SCHEMA = T.StructType(
    [T.StructField("address_id", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in ADDRESS_KEYS]
    + [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()), T.StructField("match", T.StringType())]
)


def geocode_addresses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Resolve pending addresses and append the results to a ledger keyed by address content.

    With ``root``, the ledger stored there is continued: only addresses without a result in it are resolved.
    """
    c = _chain(spark, data_dir)
    ledger = GeocodeLedger(spark, root or new_work_dir(spark, "geocode-ledger"))
    pending = geo.address_ids(c.new_addresses).join(ledger.read(GEOCODE_SCHEMA).select("address_id"), "address_id", "left_anti")
    resolved = geo.geocode_addresses(pending, c.table("address_points"))
    ledger.append(resolved.select(*[f.name for f in GEOCODE_SCHEMA.fields]))
    return ledger.read(GEOCODE_SCHEMA).select(*ADDRESS_KEYS, "lat", "lon", "match")


def geocode_inexact(spark: SparkSession, data_dir: str, edits: int = inexact.DEFAULT_EDITS) -> DataFrame:
    """Addresses without an exact point, placed on the point with the nearest spelling."""
    c = _chain(spark, data_dir)
    pending = materialize(c.geocoded.where(F.col("match") == geo.NO_MATCH).select(*ADDRESS_KEYS), "unmatched")
    return inexact.geocode_inexact(pending, c.table("address_points"), edits)


def locate_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).located


def donor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.donor_lookup(_chain(spark, data_dir).located, ["uei", "zip"])


def donor_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.donor_fill(_chain(spark, data_dir).located, ["uei", "zip"], "UEI + Zip")


def zcta_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).zcta


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).counties


def zcta_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return cas.zcta_fill(c.located, c.zcta)


def county_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return cas.county_fill(c.located, c.counties)


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).cascade


def previous_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).imputed


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).enriched


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.match_rate(_chain(spark, data_dir).cascade)


def match_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_label_counts(_chain(spark, data_dir).geocoded_rows("federal_action_obligation"))


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return reports.unresolved_locations(c.cascade, c.master)


def address_match_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the geocoder finds each address, learned from all runs but the latest."""
    c = _chain(spark, data_dir)
    return predict_matches(c.table("geocode_outcomes"))


# ---- districts and geometry ---------------------------------------------------------------

def build_district_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district layer; prints its sanity counts and the number still invalid after repair."""
    c = _chain(spark, data_dir)
    checks = dis.district_checks(c.layer, dis.validate_polygons(c.table("districts"))).first()
    print(
        f"districts={checks['districts']} distinct_geoids={checks['distinct_geoids']} "
        f"representatives={checks['representatives']} invalid_after_repair={checks['invalid_geometries']}"
    )
    return c.layer.select(*dis.LAYER_COLUMNS)


def district_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return dis.district_labels(c.table("districts"), c.table("state_codes"))


def committee_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis.committee_one_hot(_chain(spark, data_dir).table("districts"))


def state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return dis.state_names(c.table("districts"), c.table("state_codes"))


def drop_unassigned_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = dis.drop_unassigned_districts(_chain(spark, data_dir).table("districts"))
    return kept.select("OBJECTID", "GEOID", "STATEFP", "OFFICE_ID")


def assemble_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis.assemble_polygons(_chain(spark, data_dir).table("districts"))


def validate_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis.validate_polygons(_chain(spark, data_dir).table("districts"))


def repair_crossing_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """District features redrawn so that no rings cross, with the area they cover."""
    return crossings.repair_crossing_polygons(dis.validate_polygons(_chain(spark, data_dir).table("districts")))


def district_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return dis.district_checks(c.layer, dis.validate_polygons(c.table("districts")))


def reproject_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.reproject_installations(_chain(spark, data_dir).table("installations"))


def export_district_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON features, one per line, plus an attribute CSV with committee flags."""
    c = _chain(spark, data_dir)
    vocabulary = dis.committee_vocabulary(c.table("districts"))
    layer = c.layer
    folder = new_work_dir(spark, "district-layer")
    features = dis.geojson_features(layer, vocabulary)
    features.select("feature").write.text(f"{folder}/geojson")
    dis.attribute_table(layer, vocabulary).write.options(**EXACT_CSV).csv(f"{folder}/attributes")
    return features


def assign_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).assignments


def lands_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    installations = c.table("installations")
    lands = geometry.reproject_installations(installations).select("land_id", "rings")
    pairs = spatial.lands_in_districts(lands, c.layer)
    return pairs.join(installations.select("land_id", "name"), "land_id").select("land_id", "name", "GEOID")


def installation_district_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each installation's area is split among districts."""
    c = _chain(spark, data_dir)
    installations = c.table("installations")
    lands = installations.select("land_id", "name").join(geometry.reproject_installations(installations), "land_id")
    return overlap.installation_district_shares(lands, c.layer)


# ---- district reports -----------------------------------------------------------------------

def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district summary of the 118th Congress, also written as CSV with a header."""
    summary = _chain(spark, data_dir).summary
    folder = new_work_dir(spark, "district-summary")
    summary.write.options(**EXACT_CSV).csv(folder)
    return spark.read.schema(summary.schema).options(**EXACT_CSV).csv(folder)


def district_agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).agency_summary


def district_agency_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.district_agency_pivot(_chain(spark, data_dir).agency_summary)


def map_ready_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points for the 118th Congress, also written as CSV with a header."""
    points = summaries.map_ready_addresses(_chain(spark, data_dir).window)
    folder = new_work_dir(spark, "map-points")
    points.write.options(**EXACT_CSV).csv(folder)
    return spark.read.schema(points.schema).options(**EXACT_CSV).csv(folder)


def address_density_tiles(spark: SparkSession, data_dir: str, most: int = tiles.MOST_PER_TILE,
                          deepest: int = tiles.DEEPEST_LEVEL) -> DataFrame:
    """Map tiles with their number of recipient addresses, smaller where addresses are denser."""
    return tiles.density_tiles(summaries.map_ready_addresses(_chain(spark, data_dir).window), most, deepest)


def committee_agency_view(spark: SparkSession, data_dir: str, agency: str = DEFAULT_AGENCY, committee: str = DEFAULT_COMMITTEE) -> DataFrame:
    c = _chain(spark, data_dir)
    return summaries.committee_agency_view(c.layer, c.agency_summary, agency, committee)


def obligation_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.obligation_labels(_chain(spark, data_dir).summary)


def top_vendor_per_district(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return summaries.top_vendor_per_district(_chain(spark, data_dir).facts, k)


def committee_district_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    return summaries.committee_district_obligations(c.layer, c.summary)


def reported_vs_located_district(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir)
    rows = c.geocoded_rows("prime_award_transaction_recipient_cd_current")
    return reports.reported_vs_located_district(rows, c.assignments, c.layer)


def obligation_near_installations(spark: SparkSession, data_dir: str, distance_km: float = 10.0) -> DataFrame:
    """Obligations of the 118th Congress to recipients on or near each military installation."""
    c = _chain(spark, data_dir)
    installations = c.table("installations")
    lands = geometry.reproject_installations(installations).select("land_id", "rings")
    return reports.obligation_near_installations(
        c.window, installations.select("land_id", "name").join(lands, "land_id", "left"), distance_km)


def approx_recipients_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_recipients_per_district(_chain(spark, data_dir).facts)


def approx_obligation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_obligation_quantiles(_chain(spark, data_dir).master)


def approx_top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_recipients(_chain(spark, data_dir).master)


# ---- streaming ------------------------------------------------------------------------------
# With ``root``, a job continues from the state and progress stored there.

def streaming_master_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream contract rows into a master keyed by transaction, newest archive winning."""
    from contractgeo.streaming.ingest import StreamingMaster, contract_stream

    job = StreamingMaster(spark, root or new_work_dir(spark, "stream-master"))
    job.run(contract_stream(spark, data_dir)).awaitTermination()
    return job.master()


def streaming_district_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running obligation totals per reported district; newer rows replace older contributions."""
    from contractgeo.streaming.ingest import StreamingDistrictTotals, contract_stream

    job = StreamingDistrictTotals(spark, root or new_work_dir(spark, "stream-totals"))
    job.run(contract_stream(spark, data_dir)).awaitTermination()
    return job.totals()


def streaming_new_addresses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each never-geocoded cleaned address, emitted once as rows stream in."""
    from contractgeo.streaming.ingest import StreamingNewAddresses, contract_stream

    job = StreamingNewAddresses(spark, root or new_work_dir(spark, "stream-addresses"))
    job.run(contract_stream(spark, data_dir), _chain(spark, data_dir).history).awaitTermination()
    return job.addresses()


def refresh_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the incremental refresh on its own output until it stops changing."""
    from contractgeo.plans.refresh import refresh_until_stable as run

    return run(spark, data_dir)
