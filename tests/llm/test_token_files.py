"""Test that token files round-trip the exact IDs the tokenizers library produces for each full text."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citytide.llm.jobs import WORD_TOKENIZER
from citytide.llm.tasks import resolve_tokenizer_path
from citytide.llm.token_files import (
    from_planes,
    read_token_files,
    to_planes,
    write_token_files,
)
from citytide.llm.word_encoder import TOKEN_ID_DTYPE, WordEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), min_size=1),
    st.sampled_from([1, 8]),
)
def test_plane_encoding_round_trips_token_ids(ids, plane_bits):
    planes = to_planes(np.array(ids, TOKEN_ID_DTYPE), plane_bits)
    assert from_planes(planes, len(ids), plane_bits).tolist() == ids
    assert len(planes) == -(-max(ids).bit_length() // plane_bits)


@pytest.fixture(scope="module")
def encoders() -> tuple[WordEncoder, Tokenizer]:
    return WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER), 2), Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x131))
        | st.text("aÉß's.,! \n\u0301"),
        min_size=2,
    )
)
def test_word_encoder_fast_paths_match_tokenizers_library(encoders, texts):
    encode, tokenizer = encoders
    actual = encode(pa.array([text.encode() for text in texts], pa.binary())[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts[1:]
    ]
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in actual] == expected


@pytest.mark.parametrize(
    ("name", "plane_bits"), [(WORD_TOKENIZER, 8), ("byte_bpe_50k.json", 1)]
)
def test_edge_cases_round_trip_in_doc_id_order_across_chunks_and_shards(
    spark, tmp_path, name, plane_bits
):
    rows = [
        *((100 - n, generate_text(n, 9 * n)) for n in range(40)),
        *EDGE_CASE_ROWS,
        (-5, "a<|endoftext|>b <|startoftext|>"),
    ]
    output_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    input_df = add_conflicting_columns(documents(spark, rows), "start", "tie")
    write_token_files(
        input_df,
        output_dir,
        resolve_tokenizer_path(name),
        2,
        chunk_ids=501,
        plane_bits=plane_bits,
        shard_ids=3000,
    )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for n, text in rows
    ]
    assert_same_rows(
        [
            (row.doc_id, *np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
            for row in actual
        ],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(list(Path(output_dir).glob("shards/*.planes"))) > 3


def test_range_read_prunes_chunks_and_orphaned_shards_are_ignored(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
    output_dir = str(tmp_path)
    write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), 2, chunk_ids=1000
    )
    (planes_path,) = tmp_path.glob("shards/*.planes")
    for path in list(tmp_path.glob("shards/*")):
        shutil.copy(path, path.with_name(f"lost-{path.name}"))
    all_rows = sorted(read_token_files(spark, output_dir).collect())
    assert len(all_rows) == 20 and planes_path.stat().st_size < 2 * sum(
        row.n_tokens for row in all_rows
    )

    # Corrupt the first chunk so that only reads that skip it can succeed.
    planes_path.write_bytes(b"\0" * 40 + planes_path.read_bytes()[40:])
    assert (
        sorted(read_token_files(spark, output_dir, doc_ids=(10, 12)).collect())
        == all_rows[10:13]
    )
    with pytest.raises(Exception, match="ZstdError"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), 2
        )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_skewed_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(400, numPartitions=4).selectExpr(
        "7L AS doc_id", "'the cat' AS text"
    )
    write_token_files(
        skewed_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    assert_same_rows(
        session.read.parquet(str(tmp_path / "manifest.parquet")).select("n_documents"),
        [(100,)] * 4,
    )
    assert_same_rows(
        read_token_files(session, str(tmp_path)).select("start"),
        [(3 * n,) for n in range(400)],
    )
