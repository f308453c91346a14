"""Mine hard negatives: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contractgeo.session import materialize, new_work_dir

# Components are rounded down to this part of one, so that scores are whole numbers.
SCALE = 256
# Anchors broadcast at once (a few kilobytes each at most), and the scores held at once in a task.
ANCHOR_BLOCK = 10_000
SCORES_AT_ONCE = 1 << 22
LOWEST = -(1 << 62)
HITS = "anchor_id long, slot int, id long, score long"


def read_vectors(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled components of a batch ``id, label, vector``.

    Rows with a component that is null or not finite are left out. Vectors are cut or filled with zeros
    to ``width``, by default the longest length.
    """
    vectors = batch.column(2)
    sizes = np.asarray(pc.list_value_length(vectors), np.int64)
    values = np.asarray(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = int(sizes.max(initial=0)) if width is None else width
    matrix = np.zeros((len(sizes), width))
    inside = at < width
    matrix[row[inside], at[inside]] = np.floor(SCALE * values[inside])
    usable = np.ones(len(sizes), bool)
    usable[row[~np.isfinite(values)]] = False
    return (np.asarray(batch.column(0), np.int64)[usable], np.asarray(batch.column(1), np.int64)[usable], matrix[usable])


class Best:
    """The ``k`` best candidates of every group met so far: highest score first, then smallest id."""

    def __init__(self, groups: int, k: int):
        self.scores = np.full((groups, k), LOWEST)
        self.ids = np.zeros((groups, k), np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        good = score >= self.scores[group, -1]
        group, score, row_id = group[good], score[good], row_id[good]
        if not len(group):
            return
        k = self.scores.shape[1]
        touched = np.unique(group)
        group = np.concatenate([group, np.repeat(touched, k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        row_id = np.concatenate([row_id, self.ids[touched].ravel()])
        order = np.lexsort((row_id, -score, group))
        group, score, row_id = group[order], score[order], row_id[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        top = rank < k
        self.scores[group[top], rank[top]] = score[top]
        self.ids[group[top], rank[top]] = row_id[top]


def _search(rows: DataFrame, anchors, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and slot of every partition, as ``HITS``.

    ``anchors`` is a broadcast of ids, labels, components and slots. A slot is a range of scores down
    from its limit to the next lower one. Without slots, an anchor looks among the other rows of its
    label, with slots among the rows of other labels.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits, lowest = anchors.value
        slots = 1 if limits is None else limits.shape[1]
        best = Best(len(ids) * slots, k)
        at_once = 16  # few at first, since every score counts until the groups are full
        for batch in batches:
            row_ids, row_labels, matrix = read_vectors(batch, vectors.shape[1])
            start = 0
            while start < len(row_ids):
                stop = start + at_once
                scores = vectors @ matrix[start:stop].T
                same = labels[:, None] == row_labels[None, start:stop]
                if limits is None:
                    wanted = same & (ids[:, None] != row_ids[None, start:stop]) & (scores >= best.scores[:, -1:])
                else:
                    wanted = ~same & (scores <= limits[:, :1]) & (scores >= lowest[:, None])
                anchor, row = np.nonzero(wanted)
                score = scores[anchor, row].astype(np.int64)
                slot = 0 if limits is None else (score[:, None] <= limits[anchor]).sum(axis=1) - 1
                best.offer(anchor * slots + slot, score, row_ids[start:stop][row])
                start, at_once = stop, min(2 * at_once, max(16, SCORES_AT_ONCE // max(1, len(ids))))
        group, place = np.nonzero(best.scores > LOWEST)
        yield pa.record_batch([pa.array(ids[group // slots]), pa.array((group % slots).astype(np.int32)),
                               pa.array(best.ids[group, place]), pa.array(best.scores[group, place])],
                              ["anchor_id", "slot", "id", "score"])

    found = rows.mapInArrow(search, HITS)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _anchor_blocks(spark: SparkSession, anchors: DataFrame, size: int) -> Iterator[tuple]:
    """Ids, labels and components of the anchors, about ``size`` at a time."""
    blocks = 1 + anchors.count() // size
    for k in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow().combine_chunks().to_batches()
        for batch in rows:
            ids, labels, vectors = read_vectors(batch)
            ids, first = np.unique(ids, return_index=True)
            yield ids, labels[first], vectors[first]


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The score of a row is its inner product with the anchor, over components rounded down to parts of
    1/256. Higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. The negatives of a positive are the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of it.

    The windows of an anchor's positives overlap. Their upper limits cut the scores into disjoint
    slots, and every partition keeps the best rows per slot. A positive then takes the best of its own
    slot and all lower ones, so each row is scored once however many windows hold it.

    Rows without id, label or vector, or with a component that is null or not finite, take no part;
    missing components of shorter vectors count as zero. Of rows that repeat an anchor's id one is
    searched for, while repeated candidates each take a place. Scores are exact up to 2**53.
    An empty table, or an anchor without positives, gives no rows.

    Anchors are broadcast in blocks, and all rows are read twice for each block.
    """
    spark = rows.sparkSession
    columns = [F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    table, anchors = rows.select(*columns).dropna(), rows.where(is_anchor).select(*columns).dropna()
    path = new_work_dir(spark, "hard-negatives")
    result = None
    for ids, labels, vectors in _anchor_blocks(spark, anchors, anchor_block):
        shared = spark.sparkContext.broadcast((ids, labels, vectors, None, None))
        near = materialize(_search(table, shared, positives).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        shared.unpersist()
        limits, lowest = _limits(near, ids, positives, low, high)
        shared = spark.sparkContext.broadcast((ids, labels, vectors, limits, lowest))
        result = _windows(near, _search(table, shared, negatives), negatives, low, high)
        result.write.mode("append").parquet(path)
        shared.unpersist()
    if result is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(result.schema).parquet(path)


def _limits(near: DataFrame, ids: np.ndarray, positives: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct upper limits of each anchor's windows in descending order, and its lowest lower limit."""
    found = near.select("anchor_id", "positive_score").toArrow()
    anchor = np.searchsorted(ids, np.asarray(found.column(0), np.int64))
    score = np.asarray(found.column(1), np.int64)
    limits, lowest = np.full((len(ids), positives), LOWEST), np.full(len(ids), -LOWEST)
    upper = high * score // 100
    order = np.lexsort((-upper, anchor))
    anchor, upper, score = anchor[order], upper[order], score[order]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (upper[1:] != upper[:-1])
    np.minimum.at(lowest, anchor, -(-low * score // 100))
    anchor, upper = anchor[new], upper[new]
    limits[anchor, np.arange(len(anchor)) - np.searchsorted(anchor, anchor)] = upper
    return limits, lowest


def _windows(near: DataFrame, found: DataFrame, negatives: int, low: int, high: int) -> DataFrame:
    """Each positive with the first negatives in its window."""
    # Slots in descending order, so the rows from a positive's slot on are the best below its limit.
    slots = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("found"))
    below = F.filter("found", lambda x: 100 * x["score"] <= high * F.col("positive_score"))
    inside = F.filter(F.slice(below, 1, negatives), lambda x: 100 * x["score"] >= low * F.col("positive_score"))
    return near.join(slots, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"))
