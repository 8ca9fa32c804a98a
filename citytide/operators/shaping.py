"""Filters, projections, pivots and unions shared by the loads and the reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytide.functions.text import ColumnOrName, column
from citytide.functions.times import extract_date, parse_event_time


def project_fields(
    rows: DataFrame, struct_col: str, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Add fields of ``struct_col`` as top-level columns; ``field_mapping`` maps field names to column names."""
    return rows.withColumns(
        {
            name: F.col(f"{struct_col}.`{field}`")
            for field, name in field_mapping.items()
        }
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed body, through a single-row generator to avoid re-evaluation.

    Predicate pushdown through a plain projection inlines the expression into the filter once per
    reference. Spark cannot push such a filter through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def parse_columns(
    rows: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each named string column with the output of its parser, such as ``parse_int``."""
    return rows.withColumns({name: parser(name) for name, parser in parsers.items()})


def empty_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings and ``"0"`` are unchanged."""
    return rows.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in columns}
    )


def with_load_time(
    rows: DataFrame, loaded_at: ColumnOrName = "fetched_at"
) -> DataFrame:
    """Set ``created_date``. Defaults to the fetch time so that replaying a load produces identical rows."""
    return rows.withColumn("created_date", column(loaded_at))


def project_joined(
    joined_df: DataFrame,
    source_df: DataFrame,
    before: Sequence[str],
    after: Sequence[str],
) -> DataFrame:
    """Select ``before``, all columns of the join input ``source_df``, and then ``after`` from a join result."""
    return joined_df.select(*before, *source_df.columns, *after)


def value_if(condition: Column, value: ColumnOrName) -> Column:
    """Return ``value`` where ``condition`` is true, otherwise null, which aggregates ignore."""
    return F.when(condition, column(value))


def is_event_active(
    start: ColumnOrName, end: ColumnOrName, as_of: Column, whole_days: bool = False
) -> Column:
    """Return whether ``as_of`` is in an event's ``(start, end]`` interval, with the bounds given as strings.

    Bounds are usually at midnight, so an event is inactive during its last day and a one-day event is
    never active. ``whole_days`` compares dates instead, with both bounds inclusive.
    """
    start_ts = parse_event_time(start)
    end_ts = parse_event_time(end)
    if whole_days:
        return extract_date(as_of).between(extract_date(start_ts), extract_date(end_ts))
    return (start_ts < as_of) & (as_of <= end_ts)


def filter_active_events(
    events_df: DataFrame, as_of: Column, whole_days: bool = False
) -> DataFrame:
    """Keep events that are active at ``as_of``; see :func:`is_event_active`."""
    return events_df.filter(is_event_active("strtdate", "end_date", as_of, whole_days))


def filter_district(
    rows: DataFrame, district: str, district_col: str = "guname"
) -> DataFrame:
    """Keep rows that match ``district`` exactly. The value is passed as a literal, never interpolated into SQL."""
    return rows.filter(F.col(district_col) == F.lit(district))


def filter_categories(weather_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Keep observations whose category exactly matches one of ``categories``."""
    return weather_df.filter(F.col("category").isin(*categories))


def drop_sentinel(rows: DataFrame, col_name: str, sentinel: str) -> DataFrame:
    """Drop rows where ``col_name`` equals ``sentinel`` or is null."""
    return rows.filter(F.col(col_name) != sentinel)


def filter_not_null(rows: DataFrame, *col_names: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the scan.

    Spark infers these filters on inner join keys. Applying them explicitly to a DataFrame that is read
    twice keeps both subplans identical, so they reuse one scan and shuffle.
    """
    return rows.filter(reduce(and_, [F.col(name).isNotNull() for name in col_names]))


def distinct_rows(rows: DataFrame, stamp: str = "created_date") -> DataFrame:
    """Deduplicate on all columns except ``stamp``, keeping the earliest timestamp."""
    dedup_cols = [name for name in rows.columns if name != stamp]
    return (
        rows.groupBy(*dedup_cols).agg(F.min(stamp).alias(stamp)).select(*rows.columns)
    )


def conditional_max(categories: Sequence[str]) -> list[Column]:
    """Return one max aggregate per weather category, aliased to the lowercase category code."""
    return [
        F.max(value_if(F.col("category") == code, "obsr_value")).alias(code.lower())
        for code in categories
    ]


def max_date_and_time() -> list[Column]:
    """Return aggregates for the max observation date and max time of day, which may come from different rows."""
    return [
        F.max("base_date").alias("latest_date"),
        F.max("base_time").alias("latest_time"),
    ]


def pivot_measures(
    weather_df: DataFrame, keys: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Pivot long-format observations to one column per category, keeping each group's most recently loaded value.

    Deduplication and pivoting share one shuffle. Groups with none of the requested categories get nulls.
    """
    load_times = {
        code.lower(): value_if(F.col("category") == code, "created_date")
        for code in categories
    }
    return weather_df.groupBy(*keys).agg(
        *[
            F.max_by("obsr_value", load_time).alias(name)
            for name, load_time in load_times.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_all`, with a leading ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
