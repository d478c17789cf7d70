"""Encoding against all segmentations and the library's own encoder; exact round trips."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from made_texts import ODD_TEXTS
from sentencepiece import sentencepiece_model_pb2 as pb

from brokerledger.llm import piece_codec

# A vocabulary written for the test, in the order in which its pairs merge.
PIECES = ["▁t", "he", "▁a", "in", "▁the", "an", "▁▁", "ing", "er", "th", "▁an", "nn", "nnn", "the", "▁in", "aa", "aaa"]
LETTERS = sorted(set("".join(PIECES)) | set("rsx\n"))


def model(kind: int) -> bytes:
    proto = pb.ModelProto()
    named = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256)), *((p, 1) for p in PIECES + LETTERS)]
    for i, (piece, type_) in enumerate(named):
        proto.pieces.add(piece=piece, type=type_, score=-0.25 * (i - 258) if type_ == 1 else 0.0)
    proto.trainer_spec.model_type = kind
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


UNIGRAM, MERGES = model(1), model(2)


def random_texts(n: int, most: int) -> list[str]:
    r = random.Random(5)
    parts = ["the", "an", "in", " ", "  ", "a", "n", "t", "h", "e", "g", "é", "😀", "\n", "x", "ing"]
    return ["".join(r.choice(parts) for _ in range(r.randint(0, most))) for _ in range(n)]


def encode_all(spark, texts, model_bytes):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.ids for r in piece_codec.encode(df, model_bytes).orderBy("i").collect()]


def test_merged_ids_equal_those_of_the_library(spark):
    texts = random_texts(400, 30)
    expected = sentencepiece.SentencePieceProcessor(model_proto=MERGES).encode(texts)
    assert encode_all(spark, texts, MERGES) == expected


def test_unigram_ids_have_the_best_score_of_all_segmentations(spark):
    scores = {p: -0.25 * (i + 1) for i, p in enumerate(PIECES + LETTERS)}
    unknown = min(scores.values()) - 10

    def best(word: str) -> float:
        table = [0.0]
        for end in range(1, len(word) + 1):
            ends = [table[s] + scores[word[s:end]] for s in range(end) if word[s:end] in scores]
            table.append(max(ends, default=table[end - 1] + unknown))
        return table[-1]

    texts = [t for t in random_texts(300, 8) if t and "é" not in t and "😀" not in t]
    for text, ids in zip(texts, encode_all(spark, texts, UNIGRAM)):
        got = sum(-0.25 * (i - 258) for i in ids)
        assert got == pytest.approx(best("▁" + text.replace(" ", "▁"))), text


@pytest.mark.parametrize("model_bytes", [UNIGRAM, MERGES])
def test_round_trip_of_odd_texts(spark, model_bytes):
    rows = [(i, t, "own") for i, t in enumerate(ODD_TEXTS * 2)]
    df = spark.createDataFrame(rows, "i int, text string, ids string")
    back = piece_codec.decode(piece_codec.encode(df, model_bytes), model_bytes, text="back").orderBy("i").collect()
    assert [r.back for r in back] == [r.text for r in back] == [t for _, t, _ in rows]
    assert back[0].ids is None and back[1].ids == []
    checked = piece_codec.encode(df, model_bytes, restored="restored").collect()
    assert {r.restored for r in checked} == {True, None}


def test_empty_table(spark):
    df = spark.createDataFrame([], "i int, text string")
    assert piece_codec.decode(piece_codec.encode(df, MERGES), MERGES, text="back").collect() == []
