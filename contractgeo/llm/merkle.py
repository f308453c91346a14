"""A Merkle manifest of a dataset: one root digest, and for every row a witness that leads to it."""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contractgeo.session import materialize

# Nodes that one task appends to a tree before their common root is appended to the next one.
BLOCK_LEVELS = 12
# Sides of a sibling in a witness.
BEFORE, AFTER = "<", ">"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the given values, each with its length in UTF-8 bytes so that no two rows read alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def siblings_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the row up to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), ""), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a row digest leads to: it equals the manifest's root if the row is unchanged."""
    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(BEFORE), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(witness, leaf, parent)


class WitnessTree:
    """A tree that grows by appended digests and keeps a witness for each of them.

    Open subtrees stand side by side, from large to small. Two of one height are siblings and close
    under a common parent; then the witness of every member of either grows by the other's digest.
    """

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, int, str]] = []  # height, first member, digest

    def append(self, digest: str) -> None:
        self.open.append((0, len(self.witnesses), digest))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._close()

    def _close(self) -> None:
        (height, start, left), (_, middle, right) = self.open[-2:]
        before, after = BEFORE + left, AFTER + right
        for witness in self.witnesses[start:middle]:
            witness.append(after)
        for witness in self.witnesses[middle:]:
            witness.append(before)
        self.open[-2:] = [(height + 1, start, sha256((left + right).encode()).hexdigest())]

    def _raise_last(self) -> None:
        """The last node of a level without a sibling is hashed alone."""
        height, start, digest = self.open[-1]
        for witness in self.witnesses[start:]:
            witness.append(AFTER)
        self.open[-1] = (height + 1, start, sha256(digest.encode()).hexdigest())

    def finish(self, height: int = 0) -> str:
        """Close all subtrees and return the root, raised to ``height`` at least."""
        while len(self.open) > 1:
            if self.open[-1][0] == self.open[-2][0]:
                self._close()
            else:
                self._raise_last()
        while self.open[0][0] < height:
            self._raise_last()
        return self.open[0][2]


def _numbered(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their group, from 0, and the ``size`` of the group.

    Rows are sorted over all tasks; only the row counts of each task and group are added up in one place.
    """
    ordered = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    written = materialize(ordered.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered")
    counts = written.groupBy(*groups, "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("_task").alias("_t"), "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("size"))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups), F.col("_task") == F.col("_t"))
    return written.join(starts, same).select(*rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("at"), "size")


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (``part, at, size, digest``, ...) with the witness inside their block and, on its first node, the block's root."""
    names = [*nodes.columns, "witness", "block_root"]

    def append_all(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("at")
        size = block.column("size")[0].as_py()
        tree = WitnessTree()
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        # A whole part in one block ends at its root; other blocks all reach the same height.
        root = tree.finish(levels if size > 1 << levels else 0)
        first = pc.equal(pc.bit_wise_and(block.column("at"), (1 << levels) - 1), 0)
        return pa.table([*block.columns, pa.array(tree.witnesses, pa.list_(pa.string())), pc.if_else(first, root, pa.scalar(None, pa.string()))], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", witness array<string>, block_root string"
    blocks = nodes.withColumn("block", F.shiftright("at", levels))
    return materialize(blocks.groupBy("part", "block").applyInArrow(append_all, schema), "witnesses")


def _with_paths(nodes: DataFrame, levels: int, last_tree: bool = False) -> DataFrame:
    """All columns of ``nodes``, the full ``witness`` of each, the root of its part as ``subroot``, and the ``root`` of all.

    Block roots are appended to the next tree like any other nodes until each part has one root, and
    these are appended to the last tree.
    """
    grown = _grow(nodes, levels)
    roots = grown.where("block_root is not null").select(
        "part", F.shiftright("at", levels).alias("at"),
        F.shiftright(F.col("size") + (1 << levels) - 1, levels).alias("size"), F.col("block_root").alias("digest"))
    if not roots.where("size > 1").isEmpty():
        above = _with_paths(roots, levels, last_tree).select("part", "at", "witness", "subroot", "root")
    elif last_tree:
        above = roots.select("part", "at", F.array().cast("array<string>"), "digest", "digest")
    else:
        tops = roots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
        above = _with_paths(_numbered(tops, ["part"], ["name"]), levels, last_tree=True).select(
            "name", F.lit(0), "witness", "digest", "root")
    above = above.toDF("_part", "_at", "_path", "subroot", "root")
    same = F.col("part").eqNullSafe(F.col("_part")) & (F.shiftright("at", levels) == F.col("_at"))
    return grown.join(above, same).select(*nodes.columns, F.concat("witness", "_path").alias("witness"), "subroot", "root")


def build_manifest(rows: DataFrame, leaf: Column, part_col: str, id_col: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with their ``leaf`` digest, the root of their part (``subroot``), the ``root`` of all, and a ``witness``.

    The rows of each part are leaves in ascending order of their id (null first, equal ids by digest).
    On each level, every two neighbors are hashed together, and a last one without a neighbor alone.
    The subroots, in the order of their parts (null first), are the leaves of the last tree.

    The witness lists a row's siblings from the leaf to the root, marked by side; :func:`fold` leads
    from a row to the root again. All columns of ``rows`` stay, so carry only what is needed; they
    may not be named like the four new ones. Repeated rows are leaves of their own, and an empty
    table has an empty manifest.

    Tasks append blocks of ``2 ** block_levels`` nodes to trees of their own. The roots of the blocks are the nodes of
    the next level of blocks, so no task or driver holds more than a block.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    leaves = materialize(rows.select(F.col(part_col).cast("string").alias("part"), F.col(id_col).alias("id"),
                                     leaf.alias("digest"), kept.alias("row")), "leaves")
    numbered = _numbered(leaves, ["part"], ["id", "digest"]).select("part", "at", "size", "digest", "row")
    return _with_paths(numbered, block_levels).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "witness")
