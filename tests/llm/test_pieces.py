"""Test the streaming tokenizer against the sentencepiece library, for BPE and unigram models."""

from __future__ import annotations

import itertools
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from citytide.llm.jobs import PIECE_MODEL
from citytide.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from citytide.llm.tasks import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    table,
    add_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "the",
        "ing",
        "a",
        "aa",
        "=",
        ".",
        ",",
        "1",
        "é",
        "🎭",
        "▁",
        "<s>",
        "th",
    ]
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def bpe(model_path) -> tuple[PieceCodec, SentencePieceProcessor]:
    return PieceCodec(model_path), SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory) -> tuple[PieceCodec, SentencePieceProcessor]:
    """A synthetic unigram model with no byte fallback and one piece that spans a word boundary."""

    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(5)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "abc",
        "bca",
        "cab",
        "▁abca",
        "a▁b",
    ]
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, piece_type=2)
        + b"".join(serialize_piece(p, -rng.randrange(64, 640) / 64) for p in pieces)
    )
    return PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.lists(FRAGMENTS, max_size=60).map("".join)))
def test_bpe_encode_and_decode_match_sentencepiece(bpe, text):
    codec, reference = bpe
    expected_ids = reference.encode(text)
    actual = codec.encode([text.encode()])
    assert actual.to_pylist() == [expected_ids] and codec.decode(actual) == [
        reference.decode(expected_ids)
    ]


@pytest.mark.parametrize("run", [" ", "a", "=", "ab", "\t"])
def test_bpe_merge_tie_breaking_matches_sentencepiece(bpe, run):
    codec, reference = bpe
    texts = [f"x{run * count}y" for count in range(70)]
    assert codec.encode(
        [text.encode() for text in texts]
    ).to_pylist() == reference.encode(texts)


@settings(max_examples=400, deadline=None)
@given(st.text("aabbcc z", max_size=60))
def test_unigram_ids_match_sentencepiece(unigram, text):
    codec, reference = unigram
    assert codec.encode([text.encode()] * 2).to_pylist() == [reference.encode(text)] * 2


def test_search_streams_infinite_input_with_bounded_lookahead(bpe):
    unspaced_text = generate_text("endless", 200).replace(" ", "")
    read_counter = itertools.count()
    characters = (
        character for character, _ in zip(itertools.cycle(unspaced_text), read_counter)
    )
    emitted_text = "".join(itertools.islice(bpe[0].search(characters), 5000))
    assert (
        emitted_text.startswith(unspaced_text)
        and next(read_counter) - len(emitted_text) <= 3 * 16
    )


def test_encodes_and_decodes_edge_case_rows(spark, bpe, model_path):
    rows = [*EDGE_CASE_ROWS, (99, "a literal ▁ mark")]
    encoded_df = encode_pieces(
        add_conflicting_columns(documents(spark, rows), "ids"), model_path
    )
    actual = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), model_path
    ).collect()
    assert_same_rows([(row.doc_id, row.original) for row in actual], rows)
    for row in actual:
        assert row.ids == bpe[1].encode(row.original or "") and row.n_tokens == len(
            row.ids
        )
        assert (
            row.round_trip == (row.text == (row.original or "")) == (row.doc_id != 99)
        )
    assert_conflicting_columns_preserved(actual)
    assert (
        "Exchange" not in get_executed_plan(encoded_df)
        and get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    )


def test_decodes_null_special_and_invalid_ids(spark, bpe, model_path):
    hello_ids = bpe[1].encode("hello")
    invalid_byte_id = bpe[1].piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([invalid_byte_id], "�"),
        ([*hello_ids, None, -1], "hello ⁇  ⁇ "),
    ]
    decoded = decode_pieces(
        table(spark, "ids array<int>, wanted string", cases).coalesce(1), model_path
    ).collect()
    assert [row.text for row in decoded] == [row.wanted for row in decoded]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
