"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.operators.components import connected_components
from contractgeo.session import materialize

BITS = 64
HASH_SEED = 42
# Shingle hashes unpacked to bits at once: bounds the memory of a very long text.
BLOCK = 1 << 16


def fingerprint_text(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of one text, as a signed 64-bit integer.

    Words are split at ASCII white space after lower-casing A-Z; a text with fewer words than
    a shingle is one shingle; a null text or one without words gives 0. A bit is set when more
    than half of the shingle hashes (repeats included) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, BLOCK):
        stop = min(count, start + BLOCK)
        runs = zip(*(words[start + k:stop + k] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, 0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(x.as_py(), shingle) for x in texts], pa.int64())

    return simhash(text)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """All pairs ``(one, other)`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    The bits are cut into ``max_distance + 1`` segments on a ring. When two fingerprints differ
    in at most ``max_distance`` bits, some segment starts a chain in which every run of ``k``
    segments holds at most ``k * max_distance / segments`` differences: none in the first
    segment, at most one in the first two. Only pairs that meet these two budgets become
    candidates: each fingerprint is filed under its two-segment chains and looked up under the
    same chains, once as they are and once for each zero bit of the second segment set to one.
    The full distance is then checked. A fingerprint has a fixed number of neighbors within the
    distance, so the pairs grow with the fingerprints, not with their square.
    """
    column = fingerprints.columns[0]
    values = fingerprints.select(F.col(column).alias("value")).dropna().distinct()
    if max_distance < 1:
        return values.select(F.col("value").alias("one"), F.col("value").alias("other")).where("false")
    cuts = [BITS * k // (max_distance + 1) for k in range(max_distance + 2)]
    segments = list(zip(cuts, cuts[1:]))

    def bits(k: int) -> Column:
        start, stop = segments[k % len(segments)]
        return F.shiftrightunsigned("value", start).bitwiseAND(F.lit((1 << (stop - start)) - 1))

    def chain(k: int, second: Column) -> Column:
        return F.xxhash64(F.lit(k), bits(k), second)

    def one_bit_more(k: int) -> Column:
        start, stop = segments[(k + 1) % len(segments)]
        second = bits(k + 1)
        single = F.array(*(F.lit(1 << b).cast("long") for b in range(stop - start)))
        zeros = F.filter(single, lambda bit: second.bitwiseAND(bit) == 0)
        return F.transform(zeros, lambda bit: chain(k, second.bitwiseOR(bit)))

    filed = F.array(*(chain(k, bits(k + 1)) for k in range(len(segments))))
    looked_up = F.concat(filed, *(one_bit_more(k) for k in range(len(segments))))
    index = values.select(F.col("value").alias("one"), F.explode(filed).alias("chain"))
    lookups = values.select(F.col("value").alias("other"), F.explode(looked_up).alias("chain"))
    near = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    # Both sides grow with the corpus. Their compact sources look small enough to be collected by the driver.
    found = index.hint("merge").join(lookups, "chain").where((F.col("one") != F.col("other")) & near)
    return found.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group of every document: ``doc_id, content, fingerprint, component_id, component``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and a group
    holds all documents reachable over links. ``component_id`` is the smallest id in the group
    (null if it has only null ids) and ``component`` its smallest fingerprint. ``content`` is a
    hash of the text that tells rows with one id apart. Null texts and texts without words share
    fingerprint 0; repeated rows stay repeated; an empty table gives no rows. Other columns of
    ``docs`` play no part.

    Equal fingerprints collapse before the search, so a text copied many times costs one lookup.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = materialize(docs.select("doc_id", F.xxhash64("text").alias("content"),
                                     fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.drop("first_id").join(first.hint("merge"), "component")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", "content", "fingerprint", "component_id", "component")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: the one with the smallest id.

    Rows with a null id come last, and rows that repeat one id are told apart by their text.
    Of fully repeated rows one stays. All columns are returned unchanged.
    """
    groups = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    best = groups.groupBy("component").agg(F.min(order).alias("best")).select("best.doc_id", "best.content")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("content"))
    same = rows["doc_id"].eqNullSafe(best["doc_id"]) & (rows["content"] == best["content"])
    return rows.join(best.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "content"]).select("row.*")
