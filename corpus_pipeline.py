"""Convert raw documents to token ids: filter, deduplicate lines and documents, decontaminate, tokenize.

Each stage reads the previous stage's output. All but the last preserve their input columns, including extra
ones. Each result is materialized to shared storage, so losing an executor reruns at most one stage's tasks.
Every stage accepts an empty table, and there is no limit on text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.llm.decontamination import drop_contaminated
from citytide.llm.jobs import PIECE_MODEL, read_corpus
from citytide.llm.line_dedup import drop_repeated_lines
from citytide.llm.pieces import encode_pieces
from citytide.llm.quality import drop_low_quality
from citytide.llm.simhash import drop_near_duplicates
from citytide.llm.tasks import resolve_tokenizer_path
from citytide.session import releasing_shuffles
from citytide.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers for their language and source.

    A null language or source forms its own group. Duplicate rows are all kept or all dropped, regardless of id.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null ids sort last. Null and empty texts are kept, as are
    rows that duplicate both the id and the text of another row.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group; null ids sort last.

    Duplicate rows belong to the same group, and all null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the benchmark in ``sf_dir``, regardless of id; keep null and empty texts."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip``. Null and empty texts produce no token ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
