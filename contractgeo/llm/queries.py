"""Corpus jobs over a folder of tables, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractgeo.llm import byte_bpe, decontaminate, piece_bpe, quality_model, quality_rules, secret_scan, sharding, simhash, token_files
from contractgeo.session import materialize, new_work_dir

SHARDS = 8
END_OF_DOCUMENT = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the credentials in every document."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: ~s.startswith("literal:"))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("spans"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with documents of equal text kept together."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out, a third calibrates."""
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    return quality_model.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                                       held_out=third == 1, calibrate=third == 2)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digests of the token ids and of the decoded bytes, and the ids of every document."""
    bpe = byte_bpe.share(docs.sparkSession, _tokenizer(BYTE_RANKS, tokenizer_dir))
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), bpe).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), bpe), 256).alias("decoded_sha256"), "ids")


def tokenize_bytes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count and digests of the byte-level token ids of every document, decoded again."""
    return encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the voting rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    measured = materialize(quality_rules.measure(docs).drop("text"), "measured")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def write_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in compressed token files, read back from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer(WORD_TOKENIZER, tokenizer_dir),
                                  END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items these are."""
    hits = decontaminate.benchmark_hits(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                        _table(spark, data_dir, "benchmark"))
    lengths = F.transform("found.spans", lambda s: (s["end"] - s["start"]).cast("long"))
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return hits.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                       (F.size("found.spans") > 0).alias("contaminated"))


def tokenize_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of the sentencepiece ids and of the decoded text, of every document."""
    bpe = piece_bpe.share(spark, _tokenizer(PIECE_MODEL, tokenizer_dir))
    encoded = _table(spark, data_dir, "documents").select("doc_id", piece_bpe.encode(F.col("text"), bpe).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(piece_bpe.decode(F.col("ids"), bpe), 256).alias("decoded_sha256"))
