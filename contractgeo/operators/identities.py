"""Recipients that appear under several identifiers or spellings, recognized as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.functions.numbers import amount, money_total
from contractgeo.functions.text import strip_outer
from contractgeo.operators.components import connected_components
from contractgeo.schemas import MASTER_ADDRESS_KEYS


def _filled(c: Column) -> Column:
    """NULL for an empty text."""
    return F.when(c != "", c)


def vendor_name(c: Column) -> Column:
    """Letters and digits of a name in upper case, NULL when there are none."""
    return _filled(F.regexp_replace(F.upper(c), r"[^\p{L}\p{N}]", ""))


def recipient_identities(master: DataFrame) -> DataFrame:
    """One row per recipient with its identifiers, most frequent name, actions and obligation.

    Rows belong together when they share a UEI, a DUNS number, or both vendor name and complete
    cleaned address, directly or through other rows. All rows without any UEI or DUNS number in reach
    form one row.

    Transactions are added up per combination of identifiers first, so a recipient with a large share
    of them becomes a few rows. The links run between identifiers, not between transactions.
    """
    address = [_filled(F.col(c)) for c in MASTER_ADDRESS_KEYS]
    # A concatenation or array with NULL in it must not count, so all parts are tested.
    parts = [vendor_name(F.col("clean_name")), *address]
    complete = F.forall(F.array(*parts), lambda p: p.isNotNull())
    rows = master.select(_filled(F.col("clean_uei")).alias("uei"), _filled(strip_outer("recipient_duns")).alias("duns"),
                         F.when(complete, F.sha2(F.to_json(F.array(*parts)), 256)).alias("site"), F.col("clean_name").alias("name"),
                         amount().alias("amount"))
    facts = rows.groupBy("uei", "duns", "site", "name").agg(F.count("*").alias("actions"), F.sum("amount").alias("amount"))
    # The smallest node of a group names it: a DUNS number or UEI if there is one, since their marks come first.
    nodes = F.array_compact(F.array(*(F.concat(F.lit(mark), c) for mark, c in (("1", "duns"), ("2", "uei"), ("3", "site")))))
    facts = facts.withColumn("nodes", nodes)
    links = facts.where("size(nodes) > 1").select(F.col("nodes")[0].alias("one"), F.explode(F.slice("nodes", 2, 2)).alias("other"))
    roots = connected_components(links.distinct())
    first = F.get("nodes", F.lit(0))
    named = facts.withColumn("node", first).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.withColumn("recipient", F.when(~F.col("root").startswith("3"), F.col("root")))

    totals = named.groupBy("recipient").agg(
        F.min("uei").alias("uei"), F.min("duns").alias("duns"), F.count_distinct("uei").alias("ueis"),
        F.count_distinct("duns").alias("duns_numbers"), F.sum("actions").alias("actions"), money_total(F.sum("amount")).alias("total_obligation"))
    spellings = named.where("name is not null").groupBy("recipient", "name").agg((-F.sum("actions")).alias("fewest"))
    names = spellings.groupBy(F.col("recipient").alias("_recipient")).agg(F.min(F.struct("fewest", "name")).alias("best"))
    return totals.join(names, F.col("recipient").eqNullSafe(F.col("_recipient")), "left").select(
        "uei", "duns", F.col("best.name").alias("name"), "ueis", "duns_numbers", "actions", "total_obligation")
