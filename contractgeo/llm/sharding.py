"""Balanced shards: cut an ordered row of atomic groups where the largest shard is smallest."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contractgeo.session import materialize

# Ranges of the group order that are summed apart, and parts of a shard that are numbered apart.
RANGES = 4096
CELLS = 1024
# Group ends fetched at once from one gap between known ones.
DETAIL = 1024


class GroupEnds:
    """The running total of sizes at the end of each group, fetched only where it is needed.

    ``ends`` is a table with one row per group; the driver holds a bounded sample of its
    ``end`` column. ``gaps`` are the known neighbors that have unknown ends between them.
    """

    def __init__(self, ends: DataFrame, total: int):
        self.ends, self.total = ends, total
        self.known, self.open = [0, total], {0}
        self.refine({0})

    def refine(self, gaps: set[int]) -> None:
        """Split gaps, each named by its lower neighbor, into up to ``DETAIL`` smaller ones."""
        gaps = sorted(gaps & self.open)
        parts = []
        for low in gaps:
            high = self.known[bisect_right(self.known, low)]
            step = max(1, -(-(high - low) // DETAIL))
            inside = self.ends.where((F.col("end") > low) & (F.col("end") < high))
            parts.append(inside.groupBy(F.expr(f"(end - {low}) div {step}").alias("part")).agg(
                F.min("end").alias("first"), F.max("end").alias("last"), F.count_distinct("end").alias("n")))
        self.open -= set(gaps)
        for part in parts:
            for row in part.collect():
                self.known += {row["first"], row["last"]}
                if row["n"] > 2:
                    self.open.add(row["first"])
        self.known.sort()

    def below(self, x: int) -> int:
        """The largest known group end that is at most ``x``."""
        return self.known[bisect_right(self.known, x) - 1]

    def above(self, x: int) -> int:
        """An upper bound of the largest group end that is at most ``x``."""
        low = self.below(x)
        return x if low in self.open else low


def fill(capacity: int, shards: int, total: int, cut, start: int = 0) -> list[int]:
    """Fill shards one after the other as far as ``capacity`` allows; ``cut`` finds the group end."""
    cuts = [start]
    while len(cuts) <= shards and cuts[-1] < total:
        cuts.append(cut(min(total, cuts[-1] + capacity)))
    return cuts[1:]


def spread(groups: GroupEnds, capacity: int, shards: int) -> list[int]:
    """Shard ends that share out what is left evenly at each cut, with no shard above ``capacity``.

    A cut is taken only if the later shards can hold the rest; otherwise the shard is filled. The
    known group ends must allow a greedy fill.
    """
    total, cuts = groups.total, [0]
    for left in range(shards, 0, -1):
        last = cuts[-1]
        if last == total:
            break
        target = last - (last - total) // left
        groups.refine({groups.below(target)})
        near = sorted({groups.below(target), groups.known[min(bisect_right(groups.known, target), len(groups.known) - 1)]},
                      key=lambda end: abs(end - target))
        fitting = (end for end in near if last < end <= last + capacity
                   and (end == total or fill(capacity, left - 1, total, groups.below, end)[-1] == total))
        cuts.append(next(fitting, groups.below(min(total, last + capacity))))
    return cuts[1:]


def smallest_capacity_cuts(ends: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Shard ends for the smallest capacity with which ``shards`` shards hold all groups.

    A capacity is feasible if the fill reaches the total with known group ends, and infeasible if
    it fails even with upper bounds; only when neither is certain are more ends fetched, around
    the cuts in question.
    """
    if total == 0:
        return []
    groups = GroupEnds(ends, total)
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while low < high:
        middle = (low + high) // 2
        sure = fill(middle, shards, total, groups.below)
        hoped = fill(middle, shards, total, groups.above)
        if sure[-1] == total:
            high = middle
        elif hoped[-1] < total:
            low = middle + 1
        else:
            groups.refine({groups.below(min(total, x + middle)) for x in [0, *sure, *hoped]})
    while True:
        cuts = fill(low, shards, total, groups.below)
        unsure = {groups.below(min(total, x + low)) for x in [0, *cuts[:-1]]} & groups.open
        if not unsure:
            return spread(groups, low, shards)
        groups.refine(unsure)


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every row: ``doc_id, size, text_crc32, group, shard, slot``.

    A row's size is its text in UTF-8 bytes plus 1 (null: 1). Rows with equal texts form a group
    that stays together; null counts as empty. Groups are ordered by a hash of their text, and the
    order is cut so that the largest shard is as small as a contiguous cut allows; the other groups
    spread over all other shards. ``slot`` numbers
    the rows of a shard from 0 without gaps, in an order that mixes groups. Repeated rows each get
    a slot; there may be fewer shards than asked for if there are few groups; an empty table gives
    no rows. Other columns of ``docs`` play no part.

    Rows of one group meet only as partial sums, and slots are numbered in ``CELLS`` parts per
    shard, so a text that a third of all rows share burdens no single task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "shard-rows")

    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    ranges = F.conv(F.substring("group", 1, 3), 16, 10).cast("int") % RANGES
    sizes = materialize(sizes.withColumn("range", ranges), "group-sizes")
    totals = sizes.groupBy("range").agg(F.sum("size").alias("total"), F.max("size").alias("largest"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    ends = materialize(sizes.join(F.broadcast(starts), "range").select(
        "group", (F.col("start") + F.sum("size").over(within)).alias("end")), "group-ends")

    whole = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.max("largest"), F.lit(0))).first()
    cuts = smallest_capacity_cuts(ends, whole[0], whole[1], shards)
    last = [row["group"] for row in ends.where(F.col("end").isin(cuts[:-1])).select("group").collect()] if cuts else []
    shard = sum((F.when(F.col("group") > name, 1).otherwise(0) for name in last), F.lit(0))
    return number_slots(rows.withColumn("shard", shard))


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``, in an order mixed by hash."""
    mixed: Column = F.pmod(F.xxhash64("doc_id", "group"), F.lit(CELLS)).cast("int")
    rows = rows.withColumn("cell", mixed)
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "cell").orderBy("doc_id", "group")
    numbered = rows.withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "group", "shard", (F.col("start") + F.col("place")).alias("slot"))
