"""Test the suffix-array encoder against the SentencePiece library and brute force."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from riskloom.llm.pieces import PieceCodec, codec, default_model_path, lattice
from riskloom.llm.pieces.lattice import Segmenter, find_piece_occurrences
from riskloom.llm.pieces.vocabulary import parse_model
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_texts,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

deterministic_settings = settings(
    deadline=None, max_examples=25, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(default_model_path().removeprefix("file:")).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(parse_model(model))


@pytest.fixture(scope="module")
def piece_codec(spark):
    return PieceCodec(spark)


def encode_texts(texts: list[str], segmenter: Segmenter) -> list[list[int]]:
    return [
        ids
        for chunk in codec.encode_in_chunks(pa.array(texts, pa.string()), segmenter)
        for ids in chunk.to_pylist()
    ]


@deterministic_settings
@given(
    st.lists(st.text() | st.text("   aaeint=-.\n▁é漢\x00", max_size=80), max_size=30)
)
def test_encode_matches_sentencepiece(segmenter, library, texts):
    assert encode_texts(texts, segmenter) == list(map(library.encode, texts))


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(259, 31_999) | st.integers(3, 258), max_size=9),
        max_size=30,
    )
)
def test_decode_matches_sentencepiece(segmenter, library, id_lists):
    decoded = codec.decode_texts(
        pa.array(id_lists, pa.list_(pa.int32())), segmenter.vocabulary.surfaces, True
    )
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


@pytest.mark.parametrize("window_bytes", [211, 10**6])
def test_unigram_best_path_matches_sentencepiece(model, monkeypatch, window_bytes):
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", window_bytes)
    # Reuse the vocabulary with synthetic scores. Multiples of 1/8 keep floating-point sums exact.
    unigram = sentencepiece_model_pb2.ModelProto.FromString(model)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(unigram.pieces):
        piece.score = -(8 + piece_id * 7 % 90) / 8
    model_bytes = unigram.SerializeToString()
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_low_quality_texts(1),
        *map(prose, range(20)),
        "a" * 99 + " " * 40,
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_bytes).encode(
        texts
    )
    assert encode_texts(texts, Segmenter(parse_model(model_bytes))) == expected


def test_suffix_array_finds_all_piece_occurrences(segmenter):
    text = "  the theatre's été, 漢 international".encode()
    vocabulary = segmenter.vocabulary
    pieces = dict(zip(vocabulary.spellings.tolist(), vocabulary.matchable))
    expected = [
        (offset, pieces[piece])
        for piece in pieces
        for offset in range(len(text))
        if text.startswith(piece, offset)
    ]
    assert sorted(
        zip(*find_piece_occurrences(np.frombuffer(text, np.uint8), vocabulary))
    ) == sorted(expected)


def test_token_ids_are_independent_of_batch_boundaries(segmenter, library, monkeypatch):
    monkeypatch.setattr(codec, "_TEXT_BYTES", 2000)
    monkeypatch.setattr(codec, "_INDEX_BYTES", 700)
    texts = [
        *generate_low_quality_texts(1),
        "",
        *map(prose, range(5)),
        *(" " * n for n in range(40)),
    ]
    assert encode_texts(texts, segmenter) == library.encode(texts)


@pytest.mark.parametrize("window_bytes", [5, 37])
def test_encode_matches_sentencepiece_for_words_spanning_windows(
    segmenter, library, monkeypatch, window_bytes
):
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", window_bytes)
    texts = [
        "a" * 301,
        " " * 203,
        "=" * 150,
        "漢字😀été" * 20,
        prose(1, 80).replace(" ", ""),
    ]
    assert encode_texts(texts, segmenter) == library.encode(texts)


def test_edge_case_and_long_documents_round_trip(spark, piece_codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s><unk>",
        "same",
        "same",
        "ab" * 3000,
        prose(1, 60_000),
    ]
    encoded_df = piece_codec.with_tokens(
        with_conflicting_columns(make_documents_df(spark, *texts), "token_ids")
    )
    rows = collect_rows(
        encoded_df.withColumn("decoded", piece_codec.decode("token_ids")), "doc_id"
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert [row["token_ids"] for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and keeps_clashing_columns(row)
        for row in rows
    )
    assert piece_codec.with_tokens(make_documents_df(spark)).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark, piece_codec, library):
    id_lists = [
        None,
        [1, None, *library.encode("hi"), -5, 32_000, 2],
        [library.piece_to_id("<0xC3>")],
    ]
    ids_df = create_small_dataframe(
        spark, [{"ids": ids} for ids in id_lists], {"ids": "array<int>"}
    )
    assert [row[0] for row in ids_df.select(piece_codec.decode("ids")).collect()] == [
        "",
        "hi",
        "�",
    ]


def test_parse_model_rejects_unsupported_model_type(model):
    word_model = sentencepiece_model_pb2.ModelProto.FromString(model)
    word_model.trainer_spec.model_type = word_model.trainer_spec.WORD
    with pytest.raises(ValueError, match="be of type BPE"):
        parse_model(word_model.SerializeToString())
