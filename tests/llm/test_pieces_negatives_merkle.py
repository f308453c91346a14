"""Sentencepiece ids, hard negatives and the Merkle manifest against plain versions, on made-up rows."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from contractgeo.llm import merkle, piece_bpe, queries
from contractgeo.llm.hard_negatives import mine_hard_negatives
from contractgeo.llm.memory import WordMemory

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_full_memory_keeps_words_that_are_met_again():
    computed = []
    memory = WordMemory(lambda w: computed.append(w) or w.encode(), limit=3)
    for word in ["a", "b", "c", "d", "a", "e", "f", "a", "x" * 100, "x" * 100]:
        assert memory[word] == word.encode()
    assert computed.count("a") == 1 and computed.count("x" * 100) == 2 and len(memory) + len(memory.old) <= 6


def test_piece_ids_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(3)
    odd = "ab  ▁\n\t\0éß💚漢字é the and ing▁ 　<s></s><0x41>_²._,"
    texts = [None, "", " ", "<s>", "ab" * 20_000] + ["".join(rng.choices(odd, k=rng.randint(1, 60))) for _ in range(500)]
    bpe = piece_bpe.share(spark, MODEL)
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    got = rows.select("k", piece_bpe.encode(F.col("text"), bpe).alias("ids")).withColumn("back", piece_bpe.decode(F.col("ids"), bpe))
    for row in got.collect():
        ids = library.encode(texts[row.k] or "")
        assert row.ids == ids and row.back == library.decode(ids)


def test_a_wrong_merge_is_noticed():
    with open(MODEL, "rb") as model:
        bpe = piece_bpe.PieceBpe(model.read())
    bpe.order.clear()
    bpe.encode("the other")
    with pytest.raises(ValueError, match="other ids"):
        bpe.check()


def test_piece_query(spark, tmp_path):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = SentencePieceProcessor(model_file=MODEL).encode("one two")
    got = {r.doc_id: tuple(r)[1:] for r in queries.tokenize_pieces(spark, str(tmp_path)).collect()}
    digests = [sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), "one two", "")]
    assert got == {1: (len(ids), digests[0], digests[1]), 2: (0, digests[2], digests[2])}


def negatives(rows, k):
    """All pairs, sorted."""
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            ranked = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor)
            for score, positive, _ in [x for x in ranked if x[2] == label][:k]:
                found = [(i, -s) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score]
                yield from ((anchor, positive, n + 1, i, -score, s) for n, (i, s) in enumerate(found[:k]))


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    # Few distinct components give many ties.
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-1, 3, 4) / 4]) for i in range(300)]
    rows += [(None, 1, [1.0] * 4), (1000, None, [1.0] * 4), (1010, 1, None), (1020, 1, [1.0, None, 1.0, 1.0]),
             (1030, 1, [1.0, float("nan"), 1.0, 1.0]), (1040, 2, [float("inf")] * 4), (1050, 7, [0.25] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(5)
    for block in (7, 10_000):
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 3, anchor_block=block)
        assert sorted(map(tuple, got.collect())) == sorted(negatives(rows, 3))
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_roots_and_witnesses(spark, levels):
    sizes = {None: 1, "": 2, "a": 5, "b": 8, "é": 17}
    rows = [(i, part, f"text {i}") for part, n in sizes.items() for i in range(n)] + [(None, "a", None), (3, "a", "text 3")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, part string, text string, size int").repartition(4)
    manifest = merkle.build_manifest(table, merkle.row_digest(["id", "part", "text"]), "part", "id", levels)
    got = manifest.withColumns({"same": merkle.fold(F.col("leaf"), F.col("witness")),
                                "other": merkle.fold(F.sha2(F.lit("x"), 256), F.col("witness"))}).collect()

    def leaf(values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    parts = {part: plain_root([leaf(r) for r in sorted((r for r in rows if r[1] == part),
                                                       key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for part in sizes}
    root = plain_root([parts[p] for p in sorted(sizes, key=lambda p: (p is not None, p or ""))])
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf(r), parts[r[1]]) for r in rows)
    assert all(r.root == r.same == root != r.other and r.size == 1 for r in got)


def test_an_empty_table_has_an_empty_manifest(spark):
    table = spark.createDataFrame([], "id long, part string")
    assert merkle.build_manifest(table, merkle.row_digest(["id"]), "part", "id").count() == 0
