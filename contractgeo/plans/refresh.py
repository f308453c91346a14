"""Incremental geocoding refresh, repeated on its own output until nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractgeo.plans.chain import ContractChain
from contractgeo.schemas import MASTER_ADDRESS_KEYS, MASTER_LOCATION_COLUMNS
from contractgeo.session import materialize

OUTPUT_COLUMNS = ["contract_transaction_unique_key", *MASTER_ADDRESS_KEYS, "lat", "lon", "match"]


def refresh(spark: SparkSession, data_dir: str, history: DataFrame | None = None, master: DataFrame | None = None) -> DataFrame:
    """One refresh: geocode unseen addresses, rerun the fallbacks for all locations and republish."""
    chain = ContractChain(spark, data_dir, history=history, master=master)
    return chain.geocoded_rows(*OUTPUT_COLUMNS[:-3]).select(*OUTPUT_COLUMNS)


def _same(a: DataFrame, b: DataFrame) -> bool:
    both = a.withColumn("more", F.lit(1)).unionByName(b.withColumn("more", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("more").alias("more")).where("more != 0").isEmpty()


def refresh_until_stable(spark: SparkSession, data_dir: str, max_rounds: int = 5) -> DataFrame:
    """Feed each refresh its previous output until coordinates and labels stop changing.

    The master is cleaned once for all rounds. Each output is written as a table, so every round
    starts from a short lineage. Returns the
    stable output with the number of refreshes it took; an output that still changes after
    ``max_rounds`` refreshes raises an error.
    """
    needed = dict.fromkeys([*OUTPUT_COLUMNS[:-3], *MASTER_LOCATION_COLUMNS])
    master = materialize(ContractChain(spark, data_dir).master.select(*needed), "master-rows")
    current = refresh(spark, data_dir, master=master)
    for rounds in range(2, max_rounds + 1):
        following = refresh(spark, data_dir, history=current, master=master)
        if _same(following, current):
            return following.withColumn("refreshes", F.lit(rounds).cast("int"))
        current = following
    raise RuntimeError(f"the geocoded output still changes after {max_rounds} refreshes")
