"""Jobs that apply each operator, with its production settings, to a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.llm import warc
from citytide.llm.decontamination import find_contamination
from citytide.llm.line_dedup import dedup_lines
from citytide.llm.pieces import encode_pieces
from citytide.llm.quality import evaluate_quality
from citytide.llm.secret_scans import SIGNATURES, find_secrets
from citytide.llm.simhash import near_duplicate_groups
from citytide.llm.tasks import resolve_tokenizer_path
from citytide.llm.token_counts import count_tokens, read_vocabulary
from citytide.llm.token_files import read_token_files, write_token_files
from citytide.sources.tables import table_path
from citytide.storage import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and list their records, verifying each stored payload against its digest."""
    folder = folder or create_scratch_folder(spark, "warc")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), folder)
    columns = (
        "record_type",
        "payload_digest",
        "page_id",
        "refers_to_page_id",
        "payload_length",
        "payload",
    )
    records = warc.read_warc(
        spark,
        folder,
        "record_type IN ('response', 'revisit')",
        columns,
        verifyDigests=True,
    )
    stored_length = F.when(F.col("record_type") == "response", F.length("payload"))
    return records.select(
        F.col("page_id").cast("long"),
        stored_length.otherwise(F.col("payload_length").cast("long")).alias(
            "payload_bytes"
        ),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").cast("long").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those that match a known signature."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [signature.kind for signature in SIGNATURES]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_exact_removed", "n_near_removed"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    folder = folder or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, overlap size and matching item ids."""
    flagged = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_overlap_words", "min_substitutions", "item_ids"
    )
