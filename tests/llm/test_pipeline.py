"""The corpus pipeline and the ready jobs on a small folder of tables, made up for the tests."""

import os
import random
import zlib
from hashlib import sha256

import pytest
import tiktoken

import corpus_pipeline
from contractgeo.llm import byte_bpe, queries

WORDS = ["".join(random.Random(k).choices("abcdefghijklmnoprstu", k=2 + k % 7)) for k in range(3000)]


def prose(words, seed):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words)).capitalize() + "."


SHARED = prose(30, 900)
PASSAGE = prose(20, 901)
TEXTS = {
    **{k: prose(120, k) for k in range(40)},
    40: prose(60, 40) + "\n" + SHARED, 41: prose(60, 41) + "\n" + SHARED,  # a line that repeats
    42: prose(120, 5),  # a copy
    43: prose(60, 43) + " " + PASSAGE + " " + prose(60, 44),  # a benchmark passage
    44: "### $$$ ###", 45: "", 46: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def encoding():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_pipeline_returns_the_ids_of_clean_texts(spark, folder):
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    expected = {k: t for k, t in TEXTS.items() if k < 42} | {41: TEXTS[41].split("\n")[0]}
    assert {k: encoding().decode(ids) for k, ids in got.items()} == expected
    assert got == {k: encoding().encode_ordinary(t) for k, t in expected.items()}


def test_ready_jobs_return_every_document(spark, folder):
    bytes_of = {k: (t or "").encode() for k, t in TEXTS.items()}
    tokens = {r.doc_id: r for r in queries.tokenize_bytes(spark, folder).collect()}
    assert {k: r.decoded_sha256 for k, r in tokens.items()} == {k: sha256(b).hexdigest() for k, b in bytes_of.items()}
    shards = {r.doc_id: (r["size"], r.text_crc32) for r in queries.shard_documents(spark, folder).collect()}
    assert shards == {k: (len(b) + 1, zlib.crc32(b)) for k, b in bytes_of.items()}
    hits = {r.doc_id: (r.n_hit, r.contaminated) for r in queries.find_benchmark_passages(spark, folder).collect()}
    assert hits == {k: (20, True) if k == 43 else (0, False) for k in TEXTS}
    for job in (queries.find_secrets, queries.judge_quality, queries.write_token_ids, queries.group_near_duplicates):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(TEXTS)
