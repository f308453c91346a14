"""Token ids of a corpus in compressed binary files, in document order."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from contractgeo.llm.files import read_files, write_files
from contractgeo.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from contractgeo.llm.memory import WordMemory

MAGIC = b"IDFILE1\0"
# Task, number within the task, documents, ids, blocks.
# Big-endian, so that Spark reads the numbers as they stand.
HEADER = struct.Struct(">8s5Q")
# A file is closed at the end of the document that reaches this many ids.
FILE_IDS = 4 * BLOCK_IDS

WORD = re.compile(r"[^ \t-\r]+")


class WordEncoder:
    """Ids of whole texts, asking the tokenizer once per distinct word.

    Holds for tokenizers that drop white space and never look across it.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.memory = WordMemory(self._encode_word)

    def __reduce__(self):
        return WordEncoder, (self.definition,)

    def _encode_word(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.memory.__getitem__, WORD.findall(text)))


def pack_file(task: int, number: int, doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """One file: header, document table (ids, null marks, id counts) and coded blocks."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [encode_block(ids[k:k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
    table = np.array([x or 0 for x in doc_ids], "<i8").tobytes() + bytes(x is None for x in doc_ids)
    sizes = np.array([len(x) // 4 for x in texts], "<u8").tobytes()
    return b"".join([HEADER.pack(MAGIC, task, number, len(texts), len(ids), len(blocks)), table, sizes, *blocks])


def unpack_file(data: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray]:
    """Task, number, document ids, id counts and all ids of one file."""
    magic, task, number, docs, _, blocks = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    at = HEADER.size
    doc_ids = np.frombuffer(data, "<i8", docs, at).tolist()
    missing = data[at + 8 * docs:at + 9 * docs]
    sizes = np.frombuffer(data, "<u8", docs, at + 9 * docs).astype(np.int64)
    at += 17 * docs
    parts = [np.empty(0, "<u4")]
    for _ in range(blocks):
        ids, at = decode_block(data, at)
        parts.append(ids)
    return task, number, [None if m else x for x, m in zip(doc_ids, missing)], sizes, np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending document order.

    Null texts count as empty and consist of the end id; null document ids come first; rows that
    repeat an id stay next to each other. An empty table writes no token file. Other columns of
    ``docs`` play no part. The vocabulary may have up to 2**19 ids.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(definition.read()))
    end = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(encoder.value.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= FILE_IDS:
                    yield pa.record_batch([pa.array([pack_file(task, number, ids, texts)], pa.binary())], ["content"])
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pa.record_batch([pa.array([pack_file(task, number, ids, texts)], pa.binary())], ["content"])

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id")
    write_files(ordered.sortWithinPartitions("doc_id").mapInArrow(files, "content binary"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its own as little-endian
    unsigned 32-bit integers. A damaged block raises an error.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                task, number, doc_ids, sizes, ids = unpack_file(content.as_py())
                ends = np.cumsum(sizes)
                raw = ids.tobytes()
                values = [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                same = np.ones(len(sizes), np.int64)
                yield pa.record_batch([
                    pa.array(task * same), pa.array(number * same), pa.array(doc_ids, pa.int64()),
                    pa.array(ends - sizes), pa.array(sizes), pa.array(values, pa.binary())],
                    ["task", "number", "doc_id", "offset", "n_tokens", "ids"])

    schema = "task long, number long, doc_id long, offset long, n_tokens long, ids binary"
    rows = read_files(spark, path).mapInArrow(documents, schema)
    headers = spark.read.format("binaryFile").load(path).where("length > 0").select(
        *(_header_number("content", k).alias(name) for k, name in ((0, "task"), (1, "number"), (3, "size"))))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = headers.select("task", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, ["task", "number"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _header_number(content: str, k: int) -> Column:
    """The ``k``-th number after the magic bytes of a file."""
    return F.conv(F.hex(F.substring(content, 9 + 8 * k, 8)), 16, 10).cast("long")
