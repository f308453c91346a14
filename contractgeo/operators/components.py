"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractgeo.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; a row says that its two nodes belong
    together. Self-links, repeated links and links with a null end add nothing. Returns
    ``node, root`` for every node that has a link to another one; no links give no rows.

    Each round points the larger neighbors of every node, then the smaller ones, at the
    smallest node known there. The smallest neighbor is a partial aggregate, so a node with
    very many links is never gathered in one task. Joins are merges, so the driver collects no links.
    Every round is written to the shared folder, and the loop ends when a round changes nothing.
    """
    left, right = links.columns
    edges = links.dropna().select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    edges = materialize(edges.where("high != low").distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    smallest = both.groupBy("node").agg(F.min("near").alias("least"))
    larger = both.join(smallest.hint("merge"), "node").where("near > node")
    return larger.select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest.hint("merge"), "high").where("low != least")
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
        smallest.select("high", F.col("least").alias("low"))).distinct()
