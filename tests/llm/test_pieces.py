"""Tests for encoding and decoding against the SentencePiece library."""

import os
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from flapboard.llm.piece_models import DEFAULT_MODEL
from flapboard.llm.pieces import (
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    round_trip_texts,
)
from flapboard.llm.queries import piece_round_trip
from tests.llm.plain import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encode(library):
    encoder = Encoder(library)
    return (
        lambda texts: encoder.encode(pa.array(texts, pa.string()))
        .to_lists()
        .to_pylist()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text() | strategies.text(" \u2581\n\r.-=aeé日")))
def test_encoding_matches_sentencepiece(library, encode, texts):
    assert encode(texts) == library.encode(texts)


def test_concatenated_pieces_merge_in_rank_order(library, encode):
    rng = Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(20_000)]
    assert encode(pieces + texts) == library.encode(pieces + texts)


def test_equal_rank_merges_apply_left_to_right(library, encode):
    runs = [unit * count for unit in (" ", "a", "=", "ab") for count in range(70)]
    texts = [run + suffix for run in runs for suffix in " x"]
    assert encode(texts) == library.encode(texts)


def test_decoding_matches_sentencepiece(library):
    rng = Random(0)
    id_lists = [
        list(map(rng.randrange, rng.choices([4, 300, 32_000], k=6)))
        for _ in range(20_000)
    ]
    assert Decoder(library).decode(pa.array(id_lists)) == library.decode(id_lists)


@pytest.mark.parametrize(
    "trip", [round_trip_texts, lambda docs: decode_ids(encode_texts(docs))]
)
def test_edge_case_rows_round_trip(library, odd_docs, no_docs, trip):
    result = trip(odd_docs).collect()
    assert [row[:2] for row in result] == EDGE_CASE_TEXTS
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert (row.decoded, row.size) == (library.decode(row.ids), "in the way")
    assert trip(no_docs).collect() == []


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(library, table):
    ids_df = table([(None,), ([],), ([None, -1, 32_000],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        "",
        "",
        library.decode([0] * 3),
    ]


# Synthetic protobuf fields that override the model type or add a piece when appended to a model.
@pytest.mark.parametrize(
    ("appended", "complaint"),
    [
        (b"\x12\x02\x18\x01", "not a BPE model"),
        (b"\x0a\x09\x0a\x05<sep>\x18\x04", "user-defined"),
    ],
    ids=["unigram", "user_defined"],
)
def test_rejects_unsupported_model(library, no_docs, tmp_path, appended, complaint):
    path = tmp_path / "other.model"
    text = "unbelievable <sep> timetables"
    path.write_bytes(library.serialized_model_proto() + appended)
    assert SentencePieceProcessor(model_file=str(path)).encode(text) != library.encode(
        text
    )
    with pytest.raises(ValueError, match=complaint):
        encode_texts(no_docs, str(path))


def test_sample_digests_match_sentencepiece(
    spark, library, larger_sample, sample_texts
):
    result = piece_round_trip(spark, larger_sample).collect()
    assert len(result) == len(sample_texts)
    for doc_id, *actual in result:
        ids = library.encode(sample_texts[doc_id])
        texts = ",".join(map(str, ids)), library.decode(ids)
        assert actual == [
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        ]
