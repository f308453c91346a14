"""New short words are merged together, with the ids that the libraries give, on made-up texts."""

import os
import random

import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from contractgeo.llm import byte_bpe, piece_bpe
from contractgeo.llm.memory import in_groups

FOLDER = os.environ["TOKENIZER_DIR"]
rng = random.Random(5)
TEXTS = ["", *(" ".join("".join(rng.choices("abcdeinorst'é漢.,", k=rng.randint(1, 25))) for _ in range(40)) for _ in range(50))]


def single(word):
    raise AssertionError(f"{word!r} was merged alone")


def test_byte_pieces_merge_together():
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = [library.encode_ordinary(text) for text in TEXTS]
    bpe = byte_bpe.ByteBpe(ranks)
    bpe.memory.compute = lambda piece: single(piece) if 1 < len(piece.encode()) <= 32 and piece.encode() not in ranks else merged(piece)
    merged = byte_bpe.ByteBpe(ranks).memory.compute
    assert [ids.tolist() for ids in bpe.encode_all(TEXTS)] == expected


def test_sentencepiece_runs_merge_together():
    library = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    bpe = piece_bpe.PieceBpe(library.serialized_model_proto())
    expected = library.encode(TEXTS)
    assert [ids.tolist() for ids in bpe.encode_all(TEXTS)] == expected
    bpe = piece_bpe.PieceBpe(bpe.model)
    bpe.runs.compute = single
    known = [text.replace("漢", "x") for text in TEXTS]  # a character without a piece
    assert [ids.tolist() for ids in bpe.encode_all(known)] == library.encode(known)
    bpe.check()


def test_a_batch_is_encoded_once():
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as model:
        encoders = [byte_bpe.ByteBpe(ranks), piece_bpe.PieceBpe(model.read())]
    for bpe in encoders:
        encode, calls = bpe.encode_all, []
        bpe.encode_all = lambda texts: calls.append(1) or encode(texts)
        for texts in (["one", None], ["one", None], ["one", ""], [], []):
            got = bpe.encode_batch(pa.array(texts, pa.string()))
            assert got.to_pylist() == [next(encode([text or ""])).tolist() for text in texts]
        assert len(calls) == 3


def test_texts_are_grouped_in_order(monkeypatch):
    monkeypatch.setattr("contractgeo.llm.memory.CHARS_AT_ONCE", 5)
    assert list(in_groups(["abc", "", "defg", "hijklmn", "o"])) == [["abc", "", "defg"], ["hijklmn"], ["o"]]
    assert list(in_groups([])) == []
