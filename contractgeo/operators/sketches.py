"""Bounded-error estimates that avoid exact full aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractgeo.functions.numbers import amount, money_total

QUANTILES = [0.5, 0.9, 0.99]


def approx_recipients_per_district(located_window: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct recipients per district (mergeable partial sketches, no distinct shuffle)."""
    return located_window.groupBy("GEOID").agg(
        F.approx_count_distinct("clean_uei", rsd).cast("long").alias("est_recipients")
    )


def approx_obligation_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of valid amounts per sub-agency; rank error about 1/accuracy."""
    amt = amount().cast("double")
    valid = master.select(F.col("awarding_sub_agency_name").alias("agency"), amt.alias("a")).where(F.col("a").isNotNull())
    q = valid.groupBy("agency").agg(F.percentile_approx("a", QUANTILES, accuracy).alias("q"))
    return q.select("agency", *[F.get("q", i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def _misra_gries(capacity: int):
    """Per-partition weighted Misra-Gries summary of |amount| by uei.

    Exact per-partition sums are reduced to the ``capacity`` largest after subtracting the
    next-largest value, so every summary undercounts any uei by at most W_p/(capacity+1).
    Summing summaries over partitions keeps the bound at W/(capacity+1) overall.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, float] = {}
        for b in batches:
            grouped = b.groupby("uei", sort=False)["w"].sum()
            for k, v in grouped.items():
                totals[k] = totals.get(k, 0.0) + float(v)
        if not totals:
            return
        items = sorted(totals.items(), key=lambda kv: kv[1], reverse=True)
        cut = items[capacity][1] if len(items) > capacity else 0.0
        kept = [(k, v - cut) for k, v in items[:capacity] if v - cut > 0]
        if kept:
            yield pd.DataFrame(kept, columns=["uei", "est"])

    return run


def approx_top_recipients(master: DataFrame, k: int = 20, capacity: int = 1000) -> DataFrame:
    """Recipients whose share of the total absolute amount may exceed 1/k, with their sums.

    Pass one builds per-partition heavy-hitter summaries (no shuffle of raw rows) and keeps
    the 2k best-estimated candidates; pass two sums only those candidates, so the returned
    figures are exact for the listed recipients. Every uei above a 1/k share is a candidate
    because estimates undercount by at most 1/(capacity+1) of the total.
    """
    weighted = master.select(F.col("clean_uei").alias("uei"), F.abs(amount()).cast("double").alias("w")).where(
        F.col("uei").isNotNull() & F.col("w").isNotNull()
    )
    summaries = weighted.mapInPandas(_misra_gries(capacity), "uei string, est double")
    candidates = summaries.groupBy("uei").agg(F.sum("est").alias("est")).orderBy(F.col("est").desc(), "uei").limit(2 * k)
    # At most 2k rows by construction, so broadcasting them is safe.
    sums = master.join(F.broadcast(candidates.select(F.col("uei").alias("clean_uei"))), "clean_uei", "left_semi").groupBy(
        F.col("clean_uei").alias("uei")
    ).agg(F.sum(F.abs(amount())).alias("_abs"), F.sum(amount()).alias("_signed"))
    top = sums.orderBy(F.col("_abs").desc_nulls_last(), "uei").limit(k)
    return top.select("uei", money_total("_signed").cast("double").alias("est_obligation"))
