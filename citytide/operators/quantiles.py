"""Exact medians and percentiles for counts and other low-cardinality values.

Spark's ``percentile`` holds a whole group in memory. Here equal values are counted before the
shuffle, so each group shrinks to one row per distinct value, and sorting those can spill to disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null ``value_col``, with ``occurrences`` and any ``extra_aggs``.

    Group the result by ``keys`` again to apply :func:`exact_median` and :func:`exact_percentile`.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"), *extra_aggs)
        .withColumns(
            {
                "_reached": F.sum("occurrences").over(cumulative_window),
                "_total": F.sum("occurrences").over(full_window),
            }
        )
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent``% of rows at or below it."""
    return F.min(
        F.when(F.col("_reached") * 100 >= F.col("_total") * percent, F.col(value_col))
    )


def exact_median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("_reached") * 2 > F.col("_total"), F.col(value_col))
    )
    return (exact_percentile(value_col, 50).cast("double") + upper_median) / 2
