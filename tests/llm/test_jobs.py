"""Test the jobs on the sample tables, comparing with reference SQL or tokenizer libraries where possible."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citytide.llm import jobs, jobs_sql
from citytide.llm.tasks import resolve_tokenizer_path
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            rows_of(
                pq.read_table(
                    f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
                )
            )
        )
    )


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (jobs.quality_verdicts, "documents", jobs_sql.QUALITY_COUNTS),
        (jobs.archived_pages, "pages", jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["quality counts", "archived pages"],
)
def test_job_matches_reference_sql(spark, small_dir, job, source, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/{source}.parquet").create_view(source)
        expected = connection.sql(sql).to_arrow_table()
    actual = job(spark, small_dir).toArrow().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    spark, small_dir, texts
):
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert_same_rows(jobs.stored_tokens(spark, small_dir), expected)


def test_piece_ids_match_sentencepiece(spark, small_dir, texts):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    actual = {
        row.doc_id: row.ids
        for row in jobs.piece_ids(spark, small_dir).filter("round_trip").collect()
    }
    assert actual == {
        doc_id: reference.encode(text or "") for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_counts,
        jobs.secret_spans,
        jobs.simhash_groups,
        jobs.deduplicated_lines,
        jobs.benchmark_overlaps,
    ],
)
def test_job_returns_one_row_per_document(spark, small_dir, texts, job):
    assert sorted(row.doc_id for row in job(spark, small_dir).collect()) == list(texts)
