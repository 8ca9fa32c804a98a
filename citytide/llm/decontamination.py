"""Detect benchmark contamination in training text, including passages with substituted words.

Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002) hash a window of words through fixed masks that ignore
some positions. The masks here are lossless: wherever the allowed substitutions fall, one mask ignores them all.
Documents and benchmark items are joined on their seeds, and each candidate window is then verified word by word.

A corpus has several seeds per word and nearly all of them match nothing. A Bloom filter of the benchmark's
seeds drops those in the task that generates them. The filter's size is capped; a benchmark that saturates it
only passes more false positives on to the join.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from citytide.llm.documents import (
    document_key,
    exclude_keys,
    text_or_empty,
    attach_results,
)
from citytide.llm.tasks import WordCache, configure_executors
from citytide.operators.joins import lookup
from citytide.storage import materialize

# In scripts written without spaces between words, each character is one token.
_TOKEN = regex.compile(
    r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}]|[\w--[\p{Han}\p{Hiragana}\p{Katakana}]]+"
)

# Bloom filter bit positions are derived by shifting the seed by these amounts. The filter is capped at 64 MB.
_PROBE_SHIFTS = (35, 22, 9)
_BITS_PER_SEED = 128
_MOST_BITS = 2**29
_WINDOWS_AT_ONCE = 32_768


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: a match is ``window`` consecutive words, of which at most ``substitutions`` differ.

    A shorter item must match in full, with proportionally fewer substitutions. An item with fewer than
    ``min_words`` words is too short to indicate leakage and never matches.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 2 <= self.min_words <= self.window
            or not 0 <= 2 * self.substitutions < self.window
        ):
            raise ValueError(
                f"min_words must lie between 2 and the window, and most words must match: {self}"
            )

    def masks(self, length: int) -> list[list[int]]:
        """Return the word positions that each mask hashes.

        Positions are assigned round-robin to groups, at least two of which contain no substitution.
        Each mask covers one pair of groups.
        """
        num_groups = length * self.substitutions // self.window + 2
        return [
            [i for i in range(length) if i % num_groups in pair]
            for pair in combinations(range(num_groups), 2)
        ]


def _hash_tokens(word: bytes) -> bytes:
    normalised = unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold()
    return b"".join(
        xxh64_digest(token.encode()) for token in _TOKEN.findall(normalised)
    )


def _iter_masked_hashes(
    tokens: np.ndarray, length: int, masks: Sequence[Sequence[int]]
) -> Iterator[np.ndarray]:
    """For each mask, yield the seed of every window of ``tokens``: a position-weighted sum of its token hashes."""
    num_windows = len(tokens) - length + 1
    weights = [
        np.uint64(xxh64_intdigest(f"{length}:{i}".encode()) | 1) for i in range(length)
    ]
    terms = [tokens[i : i + num_windows] * weight for i, weight in enumerate(weights)]
    return (sum(terms[i] for i in mask) for mask in masks)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indexes of the seeds that the filter might contain, or all indexes if ``bloom`` is None."""
    indexes = np.arange(len(seeds))
    for shift in () if bloom is None else _PROBE_SHIFTS:
        bit_positions = (seeds.view(np.int64) >> shift) & (len(bloom) * 64 - 1)
        hits = np.flatnonzero((bloom[bit_positions >> 6] >> (bit_positions & 63)) & 1)
        seeds, indexes = seeds[hits], indexes[hits]
    return indexes


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build the Bloom filter with a Spark aggregation, so that only its 64-bit words are collected to the driver."""
    num_bits = min(
        _MOST_BITS, 1 << (max(seeds.count(), 1) * _BITS_PER_SEED).bit_length()
    )
    probes = F.array(
        *(
            F.shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int")
    )
    bits = seeds.select(F.explode(probes).alias("bit"))
    bloom_words = (
        bits.groupBy(F.shiftright("bit", 6).cast("int").alias("at"))
        .agg(F.bit_or(bit_mask).alias("word"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[bloom_words["at"].to_numpy()] = bloom_words["word"].to_numpy()
    return bloom


def _generate_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    lengths: Sequence[int],
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Return the ``key``, ``start``, ``seed`` and hashed ``words`` for the windows of each row's ``text``.

    With a Bloom filter, the texts are treated as documents and produce windows of all ``lengths``. Without one,
    they are treated as benchmark items and produce only the longest windows that fit each item.
    """
    spark = texts.sparkSession
    configure_executors(spark)
    broadcast_state = spark.sparkContext.broadcast((WordCache(_hash_tokens), bloom))

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        word_cache, bloom_filter = broadcast_state.value
        hashed_texts = [
            b"".join(map(word_cache.__getitem__, text.split()))
            for text in batch["text"].to_pylist()
        ]
        tokens = np.frombuffer(b"".join(hashed_texts), "<u8")
        token_counts = np.array([len(text) // 8 for text in hashed_texts])
        end_offsets = np.cumsum(token_counts)
        for length in lengths:
            for starts, seeds in _iter_bloom_hits(
                tokens, length, config.masks(length), bloom_filter
            ):
                row_indexes = np.searchsorted(end_offsets, starts, side="right")
                is_valid = starts + length <= end_offsets[row_indexes]
                if bloom_filter is None:
                    is_valid &= (
                        np.minimum(token_counts[row_indexes], config.window) == length
                    )
                row_indexes = row_indexes[is_valid]
                starts = starts[is_valid]
                seeds = seeds[is_valid]
                if len(row_indexes):
                    words = (
                        tokens[starts[:, None] + np.arange(length)]
                        .view(np.int64)
                        .ravel()
                    )
                    windows = pa.FixedSizeListArray.from_arrays(words, length).cast(
                        pa.list_(pa.int64())
                    )
                    columns = [
                        batch["key"].take(row_indexes),
                        starts - (end_offsets - token_counts)[row_indexes],
                        seeds.view(np.int64),
                        windows,
                    ]
                    yield pa.record_batch(
                        columns, names=["key", "start", "seed", "words"]
                    )

    output_types = {"start": "long", "seed": "long", "words": "array<long>"}
    schema = texts.select(
        "key",
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in output_types.items()
        ),
    ).schema
    return texts.mapInArrow(
        lambda batches: (
            output for batch in batches for output in process_batch(batch)
        ),
        schema,
    )


def _iter_bloom_hits(
    tokens: np.ndarray,
    length: int,
    masks: Sequence[Sequence[int]],
    bloom: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and seeds that pass the Bloom filter, processing windows in bounded chunks."""
    for offset in range(0, len(tokens) - length + 1, _WINDOWS_AT_ONCE):
        chunk = tokens[offset : offset + _WINDOWS_AT_ONCE + length - 1]
        hits = [
            (_probe_bloom_filter(seeds, bloom), seeds)
            for seeds in _iter_masked_hashes(chunk, length, masks)
        ]
        yield np.concatenate([offset + indexes for indexes, _ in hits]), np.concatenate(
            [seeds[indexes] for indexes, seeds in hits]
        )


def _find_best_matches(
    training: DataFrame, benchmark_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``best`` benchmark item for each distinct matching window of ``words``, with one of its seeds.

    Windows are deduplicated first, so a passage shared by many documents is compared with the items only once.
    """
    candidates = lookup(
        materialize(training.select("seed", "words").distinct(), "passages"),
        benchmark_seeds,
        ["seed"],
        "inner",
    )
    hamming_distance = F.size(
        F.array_remove(
            F.zip_with("words", "item_words", lambda left, right: left != right), False
        )
    )
    verified = candidates.withColumn("differing", hamming_distance).filter(
        F.col("differing") * config.window <= F.size("words") * config.substitutions
    )
    best_match = F.min(F.struct("differing", "item_id")).alias("best")
    return materialize(
        verified.groupBy("words").agg(F.min("seed").alias("seed"), best_match),
        "closest",
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row of overlap statistics per contaminated document."""
    text = text_or_empty().cast("binary").alias("text")
    items = benchmark.select(F.col("item_id").alias("key"), text)
    # Items generated from one template share windows. Deduplicate them before the join, keeping the lowest item id.
    benchmark_seeds = _generate_seeds(
        items, config, range(config.min_words, config.window + 1)
    )
    benchmark_seeds = benchmark_seeds.groupBy(
        "seed", F.col("words").alias("item_words")
    ).agg(F.min("key").alias("item_id"))
    benchmark_seeds = materialize(benchmark_seeds, "test-seeds")
    lengths = [
        row[0]
        for row in benchmark_seeds.select(F.size("item_words")).distinct().collect()
    ]

    training = _generate_seeds(
        docs.select(document_key().alias("key"), text),
        config,
        lengths,
        _build_bloom_filter(benchmark_seeds),
    )
    training = materialize(training, "training-seeds")
    matched = lookup(
        training,
        _find_best_matches(training, benchmark_seeds, config),
        ["seed", "words"],
        "inner",
    )
    # Deduplicate to one row per window, so the arrays collected below are bounded by the document's length.
    windows = matched.select(
        "key", "start", (F.col("start") + F.size("words") - 1).alias("last"), "best"
    ).distinct()
    covered_positions = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("start", "last")))
    )
    overlaps = windows.groupBy("key").agg(
        F.size(covered_positions).cast("long").alias("n_overlap_words"),
        F.min("best.differing").alias("min_substitutions"),
        F.sort_array(F.collect_set("best.item_id")).alias("item_ids"),
    )
    return materialize(overlaps, "overlaps")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag the ``docs`` whose ``text`` overlaps that of a ``benchmark`` item, ignoring case and punctuation.

    Adds ``contaminated``; ``n_overlap_words``, the number of words in matching windows; ``min_substitutions``,
    the substitution count of the closest window, or null; and ``item_ids``, the closest ``item_id`` for each
    window, with ties broken by the lowest id.

    Texts are searched in full; null and empty texts never match. Null ids and duplicate rows in either input are
    evaluated normally, but a null item id is omitted from ``item_ids``. An empty benchmark flags no documents, and
    empty ``docs`` give an empty result. Other columns pass through, unless an output column overwrites them.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "n_overlap_words": F.coalesce(result["n_overlap_words"], F.lit(0)),
            "min_substitutions": result["min_substitutions"],
            "item_ids": F.coalesce(result["item_ids"], F.array()),
        }

    return attach_results(
        docs, document_key(), _find_overlaps(docs, benchmark, config), build_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving all columns unchanged."""
    return exclude_keys(docs, document_key(), _find_overlaps(docs, benchmark, config))
