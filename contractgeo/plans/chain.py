"""The chain of intermediate tables shared by the jobs, built lazily per run.

Reading order follows the data: archives → master → addresses → geocoding → locations →
fallback cascade → enriched transactions → districts → reports. Each property is a lazy
DataFrame, so a job pulls in only what it needs and Catalyst optimizes the whole plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractgeo.operators import cascade as cas
from contractgeo.operators import districts as dis
from contractgeo.operators import geocode as geo
from contractgeo.operators import ingest, spatial, summaries
from contractgeo.schemas import LOCATION_KEYS, MASTER_LOCATION_COLUMNS
from contractgeo.sources import gazetteers
from contractgeo.session import materialize
from contractgeo.sources.tables import read_table


class ContractChain:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        congress: int = summaries.DEFAULT_CONGRESS,
        materialize_tables: bool = True,
        history: DataFrame | None = None,
        tables: dict[str, DataFrame] | None = None,
        master: DataFrame | None = None,
    ):
        """``tables`` replaces tables of the folder by name; ``master`` is used instead of one derived from raw rows."""
        self.tables = tables or {}
        self._master = master
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.congress = congress
        self.materialize_tables = materialize_tables
        self._history = history

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Written once per run when materialization is on: the location tables and the
        geocoded master are the artifacts later steps read repeatedly."""
        return materialize(df, name) if self.materialize_tables else df

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    # ---- ingest ----------------------------------------------------------------------
    @cached_property
    def chosen_archives(self) -> DataFrame:
        return ingest.select_archives(self.table("archive_files"))

    @cached_property
    def master(self) -> DataFrame:
        """Cleaned master rows, derived from the raw scan each time they are read.

        Every consumer reads a column subset, and the raw Parquet scan prunes columns as well
        as a written master would, so writing the full-width master here would only add I/O.
        """
        if self._master is not None:
            return self._master
        return ingest.master_rows(self.table("contract_actions"), self.chosen_archives)

    @cached_property
    def history(self) -> DataFrame:
        """The previous geocoded output (the given one, else the stored table)."""
        return self._history if self._history is not None else self.table("geocoded_history")

    # ---- geocoding -------------------------------------------------------------------
    @cached_property
    def recipients(self) -> DataFrame:
        """Distinct locations as they stand in the master, cleaned once for all steps that look addresses up."""
        return self._keep(self.master.select(*MASTER_LOCATION_COLUMNS).distinct(), "recipients")

    @cached_property
    def new_addresses(self) -> DataFrame:
        return geo.new_addresses(self.recipients, self.history)

    @cached_property
    def geocoded(self) -> DataFrame:
        return geo.geocode_addresses(self.new_addresses, self.table("address_points"))

    @cached_property
    def located(self) -> DataFrame:
        return self._keep(geo.locate_recipients(self.recipients, self.geocoded, self.history), "locations")

    @cached_property
    def zcta(self) -> DataFrame:
        return gazetteers.zcta_centroids(self.table("zcta_gazetteer"))

    @cached_property
    def counties(self) -> DataFrame:
        return gazetteers.county_centroids(self.table("county_gazetteer"))

    @cached_property
    def cascade(self) -> DataFrame:
        return self._keep(cas.geocode_cascade(self.located, self.zcta, self.counties), "cascade")

    @cached_property
    def imputed(self) -> DataFrame:
        return cas.previous_imputed(self.history)

    @cached_property
    def locations(self) -> DataFrame:
        """Distinct locations of the master, under its column names."""
        return self.cascade.select(*[F.col(k).alias(m) for m, k in zip(MASTER_LOCATION_COLUMNS, LOCATION_KEYS)])

    def with_coordinates(self, rows: DataFrame) -> DataFrame:
        return cas.enrich_transactions(rows, self.cascade, self.imputed, locations=self.locations)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._keep(self.with_coordinates(self.master), "geocoded-master")

    def geocoded_rows(self, *columns: str) -> DataFrame:
        """Master rows with only the given columns and their coordinate."""
        rows = self.master.select(*dict.fromkeys([*columns, *MASTER_LOCATION_COLUMNS]))
        placed = self.with_coordinates(rows)
        return self._keep(placed.select(*columns, "lat", "lon", "match", "match_rank"), "geocoded-rows")

    # ---- districts -------------------------------------------------------------------
    @cached_property
    def layer(self) -> DataFrame:
        return dis.district_layer_full(self.table("districts"), self.table("state_codes"))

    @cached_property
    def assignments(self) -> DataFrame:
        """District of every coordinate; the distinct locations have all of them."""
        placed = cas.placed_locations(self.locations, self.cascade, self.imputed)
        return spatial.assign_district(placed.select("lon", "lat"), self.layer)

    # ---- reports ---------------------------------------------------------------------
    @cached_property
    def window(self) -> DataFrame:
        """Geocoded rows of one Congress: dates and columns are cut before the coordinate joins."""
        rows = summaries.congress_window(self.master, self.congress).select(*summaries.REPORT_COLUMNS)
        return self._keep(self.with_coordinates(rows), "geocoded-window")

    @cached_property
    def window_assignments(self) -> DataFrame:
        """Districts of the coordinates actioned in the window (only those points are located)."""
        return spatial.assign_district(self.window.select("lon", "lat"), self.layer)

    @cached_property
    def window_placed(self) -> DataFrame:
        """Window rows with the district of their coordinate."""
        return summaries.with_district(self.window, self.window_assignments)

    @cached_property
    def facts(self) -> DataFrame:
        """Written once, since a report reads them several times."""
        return self._keep(summaries.district_facts(self.window, self.window_assignments), "district-facts")

    @cached_property
    def summary(self) -> DataFrame:
        return summaries.district_summary(self.facts)

    @cached_property
    def agency_summary(self) -> DataFrame:
        return summaries.district_agency_summary(self.facts)

    def older_archives(self) -> DataFrame:
        """Per fiscal year the oldest valid full-contracts archive (the state before republication)."""
        from contractgeo.functions.dates import archive_date
        from pyspark.sql import Window

        files = self.table("archive_files").where(F.col("file_name").contains(ingest.ARCHIVE_KIND))
        files = files.withColumn("archive_date", archive_date("file_name")).where(
            F.col("archive_date").isNotNull() & F.col("fiscal_year").between(ingest.FIRST_FISCAL_YEAR, 2027)
        )
        oldest = Window.partitionBy("fiscal_year").orderBy(F.col("archive_date").asc(), F.col("file_name").asc())
        return files.withColumn("_r", F.row_number().over(oldest)).where("_r = 1").select(
            F.col("fiscal_year").cast("int"), "file_name", "url", "archive_date"
        )
