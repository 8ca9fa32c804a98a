"""Time-series operators over each key's rows in time order.

A window partitioned only by key would sort the key's entire history in one task. These operators partition
by key and day (or hour), then merge across partitions using at most two boundary rows from each.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.functions.times import DAY, HOUR, extract_date, time_slot_index
from citytide.operators.shaping import filter_not_null


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    ties: Sequence[str] = (),
    name: str = "previous",
) -> DataFrame:
    """Add a struct column ``name`` with the previous row's ``time_col`` and ``carry`` columns, per key.

    The struct is null for a key's first row. ``time_col`` and ``ties`` must uniquely identify a row within its key.
    """
    return _with_adjacent_row(
        df,
        keys,
        time_col,
        carry,
        [F.asc(col_name) for col_name in (time_col, *ties)],
        name,
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    ties: Sequence[str] = (),
    name: str = "next",
) -> DataFrame:
    """Like :func:`with_previous`, but for the next row."""
    return _with_adjacent_row(
        df,
        keys,
        time_col,
        carry,
        [F.desc(col_name) for col_name in (time_col, *ties)],
        name,
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    order: list[Column],
    name: str,
) -> DataFrame:
    day_window = Window.partitionBy(*keys, extract_date(time_col)).orderBy(*order)
    adjacent_row = F.lag(F.struct(time_col, *carry))
    lagged_df = df.withColumns(
        {
            name: adjacent_row.over(day_window),
            "_closes_day": F.lead(time_col).over(day_window).isNull(),
        }
    )
    is_first_of_day = F.col(name).isNull()
    first_rows_df = (
        lagged_df.filter(is_first_of_day | F.col("_closes_day"))
        .withColumn(
            "_across_days", adjacent_row.over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(is_first_of_day)
        .select(*df.columns, F.col("_across_days").alias(name))
    )
    return (
        lagged_df.filter(~is_first_of_day)
        .select(*df.columns, name)
        .unionByName(first_rows_df)
    )


def with_rolling_24h_totals(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<value>_count`` and ``<value>_sum`` over the 24 hours ending at each row's ``time_col``.

    The window covers the current day up to that time plus the previous day after it. Each row is duplicated
    into the next day's partition, so both parts become running totals regardless of sampling frequency.
    """
    duplicated_df = df.withColumn("_today", F.explode(F.lit([True, False])))
    is_today = F.col("_today")
    shifted_df = duplicated_df.withColumn(
        time_col,
        F.when(is_today, F.col(time_col)).otherwise(F.col(time_col) + F.lit(DAY)),
    )
    day_window = Window.partitionBy(*keys, "_day")
    # On equal timestamps the previous day's copy sorts first, which excludes it from both totals.
    forward_window = day_window.orderBy(time_col, "_today").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = day_window.orderBy(F.desc(time_col), F.desc("_today")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def rolling_total(agg_func, value_col: str) -> Column:
        today_total = agg_func(F.when(is_today, F.col(value_col))).over(forward_window)
        yesterday_total = agg_func(F.when(~is_today, F.col(value_col))).over(
            reverse_window
        )
        return F.coalesce(today_total, F.lit(0)) + F.coalesce(yesterday_total, F.lit(0))

    totals = {
        f"{value_col}_count": rolling_total(F.count, value_col)
        for value_col in value_cols
    }
    totals |= {
        f"{value_col}_sum": rolling_total(F.sum, value_col) for value_col in value_cols
    }
    return (
        shifted_df.withColumn("_day", extract_date(time_col))
        .withColumns(totals)
        .filter(is_today)
        .drop("_today", "_day")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Return ``last_seen`` and ``next_seen`` for each gap longer than ``threshold``, plus each key's last timestamp.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's min and max
    timestamps are needed. ``next_seen`` is null for a key's last timestamp.
    """
    if threshold <= timedelta(0):
        raise ValueError("the limit must be positive")
    buckets_df = df.groupBy(
        *keys, time_slot_index(time_col, threshold).alias("_slot")
    ).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("last_seen"))
    next_seen = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slot"))
    return buckets_df.select(*keys, "last_seen", next_seen.alias("next_seen")).filter(
        F.col("next_seen").isNull()
        | (F.col("next_seen") - F.col("last_seen") > F.lit(threshold))
    )


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    max_pause: timedelta,
    peak_of: str,
) -> DataFrame:
    """Find maximal runs of consecutive rows that satisfy ``condition`` and are at most ``max_pause`` apart.

    Expects one row per key and timestamp. Returns the keys, ``started``, ``ended``, ``row_count`` and
    ``peak``, the maximum of ``peak_of``.
    """
    flagged_df = df.withColumn("_in", condition.eqNullSafe(True))
    episodes_df = find_streaks(
        flagged_df, keys, time_col, "_in", max_pause=max_pause, peak_of=peak_of
    ).filter("_in")
    return episodes_df.select(
        *keys, F.col("first")[time_col].alias("started"), "ended", "row_count", "peak"
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    flag_col: str,
    ties: Sequence[str] = (),
    max_pause: timedelta | None = None,
    peak_of: str | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal ``flag_col``, at most ``max_pause`` apart (gaps and islands).

    ``time_col`` and ``ties`` must uniquely identify a row within its key. Returns the keys, the flag, a ``first``
    struct with the first row's timestamp and tie-breakers, ``ended``, ``row_count``, ``peak`` (the maximum of
    ``peak_of``), and the timestamps of the rows just ``before`` and ``after`` the run (null if there is none).
    """
    start_time = F.col("first")[time_col]

    def merge_segments(
        segments_df: DataFrame, partition_col: str, can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("first")
        prev_end = F.lag("ended").over(window)
        next_start = F.lead(start_time).over(window)
        continues_streak = can_merge & F.col(flag_col).eqNullSafe(
            F.lag(flag_col).over(window)
        )
        if max_pause is not None:
            continues_streak &= start_time - prev_end <= F.lit(max_pause)
        adjacent_times = {
            "before": F.coalesce("before", prev_end),
            "after": F.coalesce("after", next_start),
        }
        flagged_df = segments_df.withColumns(
            {"_starts": ~continues_streak.eqNullSafe(True), **adjacent_times}
        )
        numbered_df = flagged_df.withColumn(
            "_streak", F.count_if("_starts").over(window)
        )
        return numbered_df.groupBy(*keys, partition_col, "_streak", flag_col).agg(
            F.min("first").alias("first"),
            F.max("ended").alias("ended"),
            F.sum("row_count").alias("row_count"),
            F.max("peak").alias("peak"),
            F.min_by("before", "first").alias("before"),
            F.max_by("after", "first").alias("after"),
        )

    null_time = F.lit(None).cast(df.schema[time_col].dataType)
    row_segments_df = df.select(
        *keys,
        flag_col,
        time_slot_index(time_col, HOUR).alias("_hour"),
        F.struct(time_col, *ties).alias("first"),
        F.col(time_col).alias("ended"),
        F.lit(1).alias("row_count"),
        F.col(peak_of or time_col).alias("peak"),
        null_time.alias("before"),
        null_time.alias("after"),
    )
    # Only an hour's first and last segments can merge across hours; the rest each get their own window partition.
    is_first_of_hour = F.col("before").isNull()
    is_last_of_hour = F.col("after").isNull()
    hourly_segments_df = merge_segments(row_segments_df, "_hour", F.lit(True))
    keyed_df = hourly_segments_df.withColumn(
        "_lane", F.when(~is_first_of_hour & ~is_last_of_hour, F.col("first"))
    )
    return merge_segments(keyed_df, "_lane", is_first_of_hour).drop("_lane", "_streak")


def versions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_col`` for each key, using null-safe equality.

    Expects one row per key and timestamp, both non-null. Returns the keys, a 1-based ``version_no``, the value,
    ``valid_from`` and ``valid_to`` (null for the current version). When keys have few rows per day, every stage
    sorts nearly all rows; ``num_partitions`` sets the parallelism of those sorts and defaults to the session's.
    """

    def maybe_repartition(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *partition_cols)
            if num_partitions
            else input_df
        )

    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    is_change = (F.row_number().over(day_window) == 1) | ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(day_window)
    )
    daily_changes_df = (
        maybe_repartition(
            filter_not_null(
                df.select(
                    *keys, time_col, value_col, extract_date(time_col).alias("_day")
                ),
                *keys,
                "_day",
            ),
            *keys,
            "_day",
        )
        .withColumn("_differs", is_change)
        .filter("_differs")
        .withColumns(
            {
                "_number": F.row_number().over(day_window),
                "_until": F.lead(time_col).over(day_window),
            }
        )
    )
    is_first_of_day = F.col("_number") == 1
    daily_summary_df = daily_changes_df.groupBy(*keys, "_day").agg(
        F.max("_number").alias("_count"),
        F.min_by(value_col, time_col).alias("_first_value"),
        F.max_by(value_col, time_col).alias("_last_value"),
        F.min(time_col).alias("_first_time"),
        F.min("_until").alias("_second_time"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_day")
    earlier_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_previous_day = F.col("_first_value").eqNullSafe(
        F.lag("_last_value").over(key_window)
    )
    is_carried_over = F.col("_carried")
    first_change_time = F.when(is_carried_over, F.col("_second_time")).otherwise(
        F.col("_first_time")
    )
    day_offsets_df = (
        maybe_repartition(daily_summary_df, *keys)
        .withColumn(
            "_carried", (F.row_number().over(key_window) > 1) & matches_previous_day
        )
        .select(
            *keys,
            "_day",
            "_carried",
            (
                F.sum(F.col("_count") - is_carried_over.cast("int")).over(
                    earlier_days_window
                )
                - is_carried_over.cast("int")
            ).alias("_offset"),
            F.min(first_change_time).over(later_days_window).alias("_next_change"),
        )
        .filter(F.col("_offset").isNotNull() | F.col("_next_change").isNotNull())
    )
    return (
        daily_changes_df.join(day_offsets_df, [*keys, "_day"], "left")
        .filter(~(is_first_of_day & is_carried_over.eqNullSafe(True)))
        .select(
            *keys,
            (F.col("_number") + F.coalesce("_offset", F.lit(0)))
            .cast("int")
            .alias("version_no"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_until", "_next_change").alias("valid_to"),
        )
    )
