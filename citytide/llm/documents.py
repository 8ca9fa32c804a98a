"""Document keys, and helpers for joining per-document results back to the input rows.

Operators work on their own narrow DataFrames, which avoids name collisions with the caller's columns and keeps
the text out of most shuffles. Ids may be null or duplicated, so a document is keyed by its id *and* its text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a join key from the id and a hash of the text and ``extra_columns``. Sorts by id, nulls last."""
    content_hash = (
        F.xxhash64("text", F.to_json(F.struct(*extra_columns)))
        if extra_columns
        else F.xxhash64("text")
    )
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        content_hash.alias("content"),
    )


def unique_column_name() -> str:
    """Generate a random column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def attach_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null if there is no match.
    ``results`` must have a unique ``key`` column. Only duplicate rows of ``df`` share a key.
    """
    key_col = unique_column_name()
    result_col = unique_column_name()
    packed_results = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = df.withColumn(key_col, key).join(packed_results, key_col, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def listed(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` appears in the ``key`` column of ``keys`` (left semi join)."""
    return _filter_by_keys(df, key, keys, "left_semi")


def exclude_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` appears in the ``key`` column of ``keys`` (left anti join)."""
    return _filter_by_keys(df, key, keys, "left_anti")


def _filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name()
    return (
        df.withColumn(key_col, key)
        .join(keys.select(F.col("key").alias(key_col)), key_col, how)
        .drop(key_col)
    )
