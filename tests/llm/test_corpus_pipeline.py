"""Test that each stage removes the intended data from the previous stage's output. The corpus is synthetic."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from citytide.llm.jobs import PIECE_MODEL
from citytide.llm.tasks import resolve_tokenizer_path
from citytide.session import run_concurrently
from citytide.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

LEAK = generate_text("leak", 20)
FOOTER = "Copyright by nobody in particular"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """A directory with a benchmark table and an empty documents table."""
    directory = tmp_path_factory.mktemp("corpus")
    table(spark, "item_id long, text string", [(0, LEAK)]).write.parquet(
        str(directory / "benchmark.parquet")
    )
    documents(spark, []).write.parquet(str(directory / "documents.parquet"))
    return str(directory)


def test_stages_apply_in_sequence(spark, data_dir):
    texts = {
        0: f"too short\n{FOOTER}",
        1: f"{generate_text(1, 80)}\n{FOOTER}",
        2: f"{generate_text(2, 80)}\n{FOOTER}.",
        3: generate_text(1, 80),
        4: generate_text(2, 80).replace(" ", "  "),
        5: f"{generate_text(5, 80)} {LEAK}",
        6: generate_text(6, 80),
    }
    input_df = docs = documents(spark, texts.items())
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 5, 6],
        [1, 2, 6],
        [1, 2, 6],
    ]

    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected_texts = {**texts, 2: generate_text(2, 80)}
    for row in docs.collect():
        text = expected_texts[row.doc_id]
        assert (row.ids, row.n_chars, row.round_trip) == (
            reference.encode(text),
            len(text),
            True,
        )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, data_dir):
    input_df = add_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, None, None, None),
                (20, generate_text(20, 60), None, None),
            ],
        )
    )
    stages = [
        lambda stage=stage: stage(spark, input_df, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, stages)
    assert [len(rows) for rows in results] == [2, 13, 9, 13, 13]
    for rows in results:
        assert_conflicting_columns_preserved(rows)


def test_empty_corpus_returns_no_rows(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.collect() == [] and {"doc_id", "ids", "n_tokens"} <= set(
        result.columns
    )
