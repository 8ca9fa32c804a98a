"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Based on Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries" (2007). A *variant* of a line is
the sequence of segments left by ``max_edits`` splits, each of which deletes zero or one character. Two lines share
a variant if and only if they are within that edit distance. All lines sharing a variant therefore match each
other, so each is compared only with the earliest one, which avoids an all-pairs comparison within the group.

A line has two variants per character, far too many to shuffle for a whole corpus. For a single edit, candidates
are therefore prefiltered by running the same join with whole blocks deleted: first halves, then blocks of about
the square root of the line length. Lines can share a variant only inside a block whose deletion also matches, so
the prefilter has no false negatives.

No Python UDFs are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.llm.arrays import bind_once
from citytide.llm.documents import (
    WORD_PATTERN,
    document_key,
    unique_column_name,
    text_or_empty,
    attach_results,
)
from citytide.operators.joins import lookup
from citytide.operators.sizing import default_task_count
from citytide.session import releasing_shuffles
from citytide.storage import materialize, materialize_with_cleanup


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_length: int = 20) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. An earlier line counts as a match even
    if it is itself removed. Lines with no words are always kept. Lines shorter than ``min_length`` are matched
    only exactly, because a single character can change their meaning. There is no line length limit, but for more
    than one edit the cost grows as the line length to the power ``max_edits``.

    Adds ``n_lines``, ``n_exact_removed`` (exact duplicates) and ``n_near_removed`` (near duplicates). All rows
    are preserved, and a null text stays null with a line count of zero. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one document and get the
    same result. Other columns pass through, unless an output column of the same name overwrites them. Empty input
    produces empty output.
    """

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        arrays = {
            "n_lines": F.split("text", "\n"),
            "n_exact_removed": duplicates["exact"],
            "n_near_removed": duplicates["near"],
        }
        counts = {
            name: F.coalesce(F.array_size(items), F.lit(0)).cast("long")
            for name, items in arrays.items()
        }
        return {"text": _remove_duplicate_lines(duplicates), **counts}

    return attach_results(
        docs,
        document_key(),
        find_duplicate_lines(docs, max_edits, min_length),
        build_output_columns,
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Like :func:`dedup_lines`, but add no columns and drop documents whose words are all removed."""
    all_removed_col = unique_column_name()

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        n_lines_with_words = F.size(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        all_removed = F.when(
            duplicates.isNotNull(),
            F.size(F.concat(duplicates["exact"], duplicates["near"]))
            == n_lines_with_words,
        )
        return {
            "text": _remove_duplicate_lines(duplicates),
            all_removed_col: all_removed.otherwise(False),
        }

    cleaned = attach_results(
        docs,
        document_key(),
        find_duplicate_lines(docs, max_edits, min_length),
        build_output_columns,
    )
    return cleaned.filter(~F.col(all_removed_col)).drop(all_removed_col)


def find_duplicate_lines(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the ``key`` and zero-based ``exact`` and ``near`` duplicate line numbers of each affected document."""
    if max_edits < 0:
        raise ValueError(f"max_edits cannot be negative: {max_edits}")
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with releasing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(
            lambda: _find_lines_to_remove(texts, max_edits, min_length), "removals"
        )


def _remove_duplicate_lines(duplicates: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            F.concat(duplicates["exact"], duplicates["near"]),
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: F.get(lines, line_number)),
            "\n",
        )

    return F.when(duplicates.isNull(), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), join_remaining_lines)
    )


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Find exact duplicates by digest first, so a frequent line enters the near-duplicate search only once."""
    flagged = materialize_with_cleanup(
        lambda: _flag_exact_duplicates(texts, min_length), "marked"
    )
    duplicates = flagged.filter("exact").select("place", "exact")
    if max_edits:
        first_occurrences = flagged.filter(
            ~F.col("exact") & F.col("halves").isNotNull()
        )
        duplicates = duplicates.union(
            _find_near_duplicate_lines(texts, first_occurrences, max_edits).withColumn(
                "exact", F.lit(False)
            )
        )
    line_number = F.col("place.number")
    is_exact = F.col("exact")
    return duplicates.groupBy("place.key").agg(
        F.collect_set(F.when(is_exact, line_number)).alias("exact"),
        F.collect_set(F.when(~is_exact, line_number)).alias("near"),
    )


def _flag_exact_duplicates(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each line's ``place``, its hashes with either half deleted (``halves``) and an ``exact`` duplicate flag."""
    line = F.col("line")
    half_hashes = [
        _block_span(F.lit(n_deleted), F.lit(block_index), _half_block_width)["outside"]
        for n_deleted in (0, 1)
        for block_index in (0, 1)
    ]
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).filter(line.rlike(WORD_PATTERN))
    occurrences = materialize(
        lines.withColumn("length", F.length(line)).select(
            F.struct("key", "number").alias("place"),
            F.unhex(F.md5(line)).alias("digest"),
            F.when(F.col("length") >= min_length, F.array(*half_hashes)).alias(
                "halves"
            ),
        ),
        "lines",
    )
    digest_groups = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(
        digest_groups.filter(F.col("copies") > 1).drop("copies"), "repeated"
    )
    joined = lookup(occurrences, duplicate_digests, ["digest"])
    is_duplicate = F.coalesce(F.col("place") != F.col("first"), F.lit(False))
    return joined.select("place", "halves", is_duplicate.alias("exact"))


def _find_near_duplicate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each first occurrence that is within ``max_edits`` of a different, earlier line."""
    if max_edits == 1:
        lines = _fetch_lines_at(
            texts,
            _filter_shared_variants(
                first_occurrences.select("place", F.explode("halves").alias("variant"))
            ),
        )
        spans = _find_shared_blocks(lines)
    else:
        lines = _fetch_lines_at(texts, first_occurrences)
        spans = lines.withColumn("stretch", _build_span(F.lit(0), F.lit(0), F.lit(0)))
    # Lines are distinct here, so the alphabet size bounds the number of lines in each window partition.
    earliest_position = F.min("place").over(Window.partitionBy("variant"))
    variants = _generate_deletion_variants(spans, max_edits).select(
        "place", "stretch", earliest_position.alias("earlier")
    )
    collisions = variants.filter(F.col("earlier") < F.col("place"))
    candidate_pairs = collisions.groupBy("place", "earlier").agg(
        F.min("stretch").alias("stretch")
    )
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("line").alias("other")
    )
    line_pairs = lookup(
        materialize(candidate_pairs, "pairs"), earlier_lines, ["earlier"], "inner"
    ).join(lines, "place")
    # Spark's levenshtein is quadratic even with a threshold, so run it only on the span that can differ.
    (prefix, middle, suffix), (other_prefix, other_middle, other_suffix) = _cut(
        "line"
    ), _cut("other")
    is_near_duplicate = (
        (prefix == other_prefix)
        & (suffix == other_suffix)
        & (F.levenshtein(middle, other_middle, max_edits) >= 0)
    )
    return line_pairs.filter(is_near_duplicate).select("place")


def _fetch_lines_at(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``line`` at each distinct ``place``, repartitioned evenly across tasks."""
    line_numbers = materialize(
        positions.groupBy("place.key").agg(
            F.collect_set("place.number").alias("numbers")
        ),
        "wanted",
    )

    def select_lines(doc_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda n: F.struct(n.alias("number"), F.get(doc_lines, n).alias("line")),
        )

    selected = texts.join(line_numbers, "key").select(
        "key", F.inline(bind_once(F.split("text", "\n"), select_lines))
    )
    lines = materialize(
        selected.select(F.struct("key", "number").alias("place"), "line"), "suspects"
    )
    return lines.repartition(default_task_count(lines), "place").distinct()


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep the rows whose ``variant`` occurs more than once. Block-level variants can be heavily skewed."""
    counts = variants.groupBy("variant").count()
    shared_variants = materialize(
        counts.filter(F.col("count") > 1).select("variant"), "shared"
    )
    return lookup(variants, shared_variants, ["variant"], "left_semi")


def _half_block_width(length: Column) -> Column:
    return (length / 2).cast("int") + 1


def _sqrt_block_width(length: Column) -> Column:
    return F.sqrt(length).cast("int") + 1


def _build_span(
    prefix_length: Column, suffix_length: Column, context_hash: Column
) -> Column:
    """Build a span struct from the lengths of the text before and after the span, and a hash of that text."""
    return F.struct(
        prefix_length.alias("head"),
        suffix_length.alias("tail"),
        context_hash.alias("outside"),
    )


def _cut(line_col: str) -> tuple[Column, Column, Column]:
    """Split a line into the text before, inside and after the span in the row's ``stretch`` column."""
    prefix_length = F.col("stretch.head")
    suffix_length = F.col("stretch.tail")
    return (
        F.left(line_col, prefix_length),
        F.substr(
            line_col,
            prefix_length + 1,
            F.length(line_col) - prefix_length - suffix_length,
        ),
        F.right(line_col, suffix_length),
    )


def _block_span(
    n_deleted: Column, block_index: Column, width_fn: Callable[[Column], Column]
) -> Column:
    """Return the span of ``line`` covering one block of split positions, for splits deleting ``n_deleted`` characters.

    Block boundaries are based on the variant length, which is the same for both lines of a matching pair.
    """
    line = F.col("line")
    length = F.col("length") - n_deleted
    prefix_length = block_index * width_fn(length)
    suffix_length = F.greatest(length - prefix_length - width_fn(length) + 1, F.lit(0))
    # Seeking to a character offset takes linear time, so slice the suffix by bytes, and only if it is non-empty.
    suffix = F.when(
        suffix_length > 0,
        F.substr(
            line.cast("binary"),
            F.octet_length(F.left(line, F.col("length") - suffix_length)) + 1,
        ),
    )
    return _build_span(
        prefix_length,
        suffix_length,
        F.xxhash64(length, block_index, F.left(line, prefix_length), suffix),
    )


def _find_shared_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per line and short span (``stretch``) outside of which the line equals another line."""
    length = F.col("length") - F.col("deleted")
    blocks = lines.withColumn("length", F.length("line")).withColumn(
        "deleted", _explode_zero_or_one()
    )
    blocks = blocks.withColumn(
        "number",
        F.explode(
            F.sequence(F.lit(0), (length / _sqrt_block_width(length)).cast("int"))
        ),
    )
    span = _block_span(F.col("deleted"), F.col("number"), _sqrt_block_width)
    spans = materialize(blocks.select("place", span.alias("stretch")), "blocks")
    shared_spans = _filter_shared_variants(
        spans.withColumn("variant", F.col("stretch.outside"))
    )
    lines_with_spans = lines.join(
        shared_spans.groupBy("place").agg(F.collect_set("stretch").alias("stretches")),
        "place",
    )
    return lines_with_spans.select(
        "place", "line", F.explode("stretches").alias("stretch")
    )


def _generate_deletion_variants(spans: DataFrame, max_edits: int) -> DataFrame:
    """Generate the hash of every ``variant`` whose split positions lie within the row's span."""
    remainder = F.col("rest")
    position = F.col("at")
    passthrough_cols = ("place", "stretch")
    variants = spans.select(
        *passthrough_cols,
        F.col("stretch.outside").alias("variant"),
        _cut("line")[1].alias("rest"),
    )
    split_positions = F.explode(F.sequence(F.lit(0), F.length(remainder)))
    for _ in range(max_edits):
        splits = variants.withColumn("deleted", _explode_zero_or_one()).withColumn(
            "at", split_positions
        )
        suffix = F.substr(remainder, position + F.col("deleted") + 1)
        variants = splits.select(
            *passthrough_cols,
            F.xxhash64("variant", F.left(remainder, position)).alias("variant"),
            suffix.alias("rest"),
        )
    return variants.select(
        *passthrough_cols, F.xxhash64("variant", remainder).alias("variant")
    )


def _explode_zero_or_one() -> Column:
    return F.explode(F.array(F.lit(0), F.lit(1)))
