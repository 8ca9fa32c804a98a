"""Skew-tolerant joins for data in which a single key can hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.functions.times import HOUR, time_slot_index
from citytide.operators.sequences import with_next
from citytide.operators.shaping import filter_not_null
from citytide.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    default_task_count,
)
from citytide.storage import materialize

ROWS_PER_SLICE_SETTING = "spark.citytide.join.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 10_000

# At most this many keys are salted, which bounds the size of the broadcast hot-key list. Any other key
# holds less than one ten-thousandth of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_TYPICAL_ROW_BYTES = 32
_MAX_COPIES_PER_ROW = 4096
_SLICES_PER_TASK = 4


def lookup(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    identity: Sequence[str] = (),
    settle: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Join ``facts``, which may be skewed on any key, to the lookup table ``other``, which has few rows per key.

    ``other`` is broadcast if it is small enough. Lookup tables grow with the number of cities, so larger ones
    use a shuffle join, with hot keys salted across several tasks. If ``identity`` names columns that
    distinguish the facts, only those are hashed to compute the salt.

    ``settle`` reduces the facts (e.g. deduplicates them) just before the join. It also receives partitioning
    columns that are equal for facts with the same keys and ``identity``; if it shuffles by those, the join
    reuses that shuffle. Hot keys are then needed before any shuffle, so they are counted eagerly from the key
    columns alone.
    """

    def reduce_facts(rows: DataFrame, *extra_keys: str) -> DataFrame:
        return settle(rows, [*keys, *extra_keys]) if settle else rows

    if settle and not identity:
        raise ValueError(
            "facts that are to be settled need an identity, which keeps rivals together"
        )
    if fits_broadcast(other):
        return _join(
            reduce_facts(facts, *identity), F.broadcast(other), keys, how, where
        )
    if estimate_size_bytes(facts) <= _get_rows_per_slice(facts) * _TYPICAL_ROW_BYTES:
        # The facts are small enough for a single task, so salting is unnecessary.
        return _join(reduce_facts(facts), other, keys, how, where)
    if settle:
        hot_keys = materialize(
            _find_hot_keys(facts.select(*keys), keys, _get_rows_per_slice(facts)),
            "hot_keys",
        )
    else:
        hot_keys = _find_hot_keys(
            facts.select(*keys, *identity) if identity else facts,
            keys,
            _get_rows_per_slice(facts),
        )
    facts, other = _salt_hot_keys(facts, other, keys, hot_keys, "_slice", identity)
    return _join(
        reduce_facts(facts, "_slice"), other, [*keys, "_slice"], how, where
    ).drop("_slice")


def view_lookup(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` on distinct ``facts`` without blocking predicate pushdown to their scan.

    Hot keys are counted eagerly and materialized, since counting them in every query would rescan all the facts.
    """
    if fits_broadcast(other):
        return lookup(facts, other, keys, how)
    hot_keys = materialize(
        _find_hot_keys(facts.select(*keys), keys, _get_rows_per_slice(facts)),
        "hot_keys",
    )
    return _join(
        *_salt_hot_keys(facts, other, keys, hot_keys, "_slice", facts.columns),
        [*keys, "_slice"],
        how,
        None,
    ).drop("_slice")


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a :func:`lookup` that always shuffles. Use it for exploded rows, whose size Spark underestimates."""
    facts, other = _salt_hot_keys(
        facts,
        other,
        keys,
        _find_hot_keys(facts, keys, _get_rows_per_slice(facts)),
        "_slice",
    )
    return _join(facts, other.hint("merge"), [*keys, "_slice"], how, where).drop(
        "_slice"
    )


def many_to_many_lookup(
    facts: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup` in which ``other`` may also be skewed.

    A hot key in ``other`` multiplies its matching facts, so that side is salted at a much lower threshold.
    """
    if fits_broadcast(other):
        return lookup(facts, other, keys, "inner")
    rows_per_slice = _get_rows_per_slice(facts)
    hot_fact_keys = _find_hot_keys(facts, keys, rows_per_slice)
    hot_other_keys = _find_hot_keys(other, keys, math.isqrt(rows_per_slice))
    facts, other = _salt_hot_keys(facts, other, keys, hot_fact_keys, "_slice")
    other, facts = _salt_hot_keys(other, facts, keys, hot_other_keys, "_share")
    return _join(facts, other, [*keys, "_slice", "_share"], "inner", None).drop(
        "_slice", "_share"
    )


def key_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each key's row count, and its count weighted by the ``copies`` from :func:`collapse_duplicates`."""
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
    sizes = (
        filter_not_null(rows, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.sum(copies).alias("_copies"))
    )
    return materialize(sizes, "key_sizes")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join whose output is much larger than either input.

    Spark sizes tasks by their input, so one task would compute a key's entire cross product. Here each key gets
    tasks in proportion to its output: both sides are salted into slices, and each pair of slices is joined
    separately. Small keys are not replicated. Salts are hashed from row values, so collapse heavily duplicated
    rows first. The :func:`key_sizes` of ``left`` are computed eagerly, which allows predicate pushdown to its scan.
    """
    num_tasks = default_task_count(left)
    num_slices = _SLICES_PER_TASK * num_tasks
    left_sizes = key_sizes(left, keys) if left_sizes is None else left_sizes
    right = filter_not_null(right, *keys)
    right_sizes = _count_rows_per_key(right, keys).withColumnRenamed(
        "_rows", "_partners"
    )
    output_rows = F.col("_copies").cast("double") * F.col("_partners")
    # Any key beyond this limit produces less than one slice's share of the output.
    largest_keys = (
        left_sizes.join(right_sizes, list(keys))
        .orderBy(output_rows.desc(), *keys, "_hash")
        .limit(num_slices)
    )
    slice_pairs = F.ceil(
        num_slices * output_rows / F.sum(output_rows).over(Window.partitionBy())
    )
    # Replication is lowest when the slices on both sides have the same number of rows.
    right_slices = F.least(
        F.greatest(
            F.round(F.sqrt(slice_pairs * F.col("_partners") / F.col("_rows"))), F.lit(1)
        ),
        slice_pairs,
    )
    slice_counts = F.ceil(slice_pairs / right_slices).alias(
        "_left_slice"
    ), right_slices.cast("long").alias("_right_slice")
    hot_keys = F.broadcast(
        largest_keys.select(F.struct(*keys).alias("_hot"), *slice_counts)
    )
    salted_keys = [*keys, "_left_slice", "_right_slice"]

    def salt_and_repartition(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_counts = rows.join(hot_keys, F.struct(*keys) == F.col("_hot"), "left")
        num_salts, num_other_salts = (
            F.coalesce(name, F.lit(1)) for name in (salt_col, other_salt_col)
        )
        salted = with_counts.withColumns(
            {
                salt_col: _assign_salt(rows, num_salts, rows.columns),
                other_salt_col: _explode_salts(num_other_salts),
            }
        )
        return salted.drop("_hot").repartition(num_tasks, *salted_keys)

    salted_sides = salt_and_repartition(
        left, "_left_slice", "_right_slice"
    ), salt_and_repartition(right, "_right_slice", "_left_slice")
    return _join(*salted_sides, salted_keys, "inner", None).drop(
        "_left_slice", "_right_slice"
    )


def broadcast_fan_out(
    left: DataFrame, right: DataFrame, keys: Sequence[str], dealt: bool = False
) -> DataFrame:
    """Run a :func:`fan_out_join` without key counts. The caller must check that ``right`` fits in a broadcast.

    ``left`` is repartitioned by all its columns, which spreads every key across tasks. Set ``dealt`` if an
    earlier shuffle has already done so.
    """
    repartitioned = (
        left if dealt else left.repartition(default_task_count(left), *left.columns)
    )
    return _join(repartitioned, F.broadcast(right), keys, "inner", None)


def _count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The hash makes the count depend on the same columns as the join, so both reuse the same upstream
    # shuffles. With column pruning, Spark would recompute the rows from their source.
    return rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.max(F.hash(*rows.columns)).alias("_hash")
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_slice`` rows and their slice counts, capped to fit in a broadcast."""
    num_slices = F.least(
        F.ceil(F.col("_rows") / rows_per_slice), F.lit(default_task_count(rows))
    )
    return (
        _count_rows_per_key(rows, keys)
        .filter(F.col("_rows") > rows_per_slice)
        .orderBy(F.desc("_rows"), *keys, "_hash")
        .limit(_MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_hot"), num_slices.alias("_slices"))
    )


def _salt_hot_keys(
    dealt: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
    identity: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col``. For a hot key, ``dealt`` rows get one salt each and ``replicated`` rows get every salt."""

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        # Struct equality is null-safe for fields, so skewed null keys in an outer join are salted too.
        with_counts = rows.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot"), "left"
        )
        return with_counts.withColumn(salt_col, salt).drop("_hot", "_slices")

    row_salt = F.coalesce(_assign_salt(dealt, F.col("_slices"), identity), F.lit(0))
    return with_salt(dealt, row_salt), with_salt(
        replicated, _explode_salts(F.coalesce("_slices", F.lit(1)))
    )


def _assign_salt(rows: DataFrame, num_salts: Column, identity: Sequence[str]) -> Column:
    """Return each row's salt. Without ``identity``, the input partition ID is mixed in to spread identical rows.

    Using the partition ID blocks predicate pushdown. Salts do not depend on row order, so task retries reproduce them.
    """
    row_hash = (
        F.hash(*identity)
        if identity
        else F.hash(*rows.columns).cast("long") + F.spark_partition_id()
    )
    return F.pmod(row_hash, num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts.cast("int") - 1))


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )


def _join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched rows of its second table: {how!r}"
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def in_interval(point: str, start: str, end: str, closed: str = "both") -> Column:
    """Return whether ``point`` lies between ``start`` and ``end``; ``closed`` selects the inclusive bounds."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    value = F.col(point)
    lower = F.col(start)
    upper = F.col(end)
    within_lower = value >= lower if closed in ("both", "left") else value > lower
    within_upper = value <= upper if closed in ("both", "right") else value < upper
    return within_lower & within_upper


def interval_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    day: str,
    start: str,
    end: str,
    closed: str = "both",
) -> DataFrame:
    """Join each row of ``points`` to the ``ranges`` that have the same ``keys`` and contain its ``day``.

    The range condition is evaluated against each key's distinct days rather than every point, and the
    rest is an equi-join. A range spanning decades expands only to the days that have data.
    """
    day_counts = key_sizes(points, [*keys, day])
    range_days = lookup(
        ranges,
        day_counts.select(*keys, day),
        keys,
        "inner",
        in_interval(day, start, end, closed),
    )
    return fan_out_join(points, range_days, [*keys, day], day_counts)


def as_of_join(
    facts: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    series_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each fact to the latest row of ``series`` at or before its ``time``, within ``tolerance``.

    ``series`` must have one row per key and time. Each row is exploded into the hourly buckets in which
    it is valid, so the join key includes the hour and every fact matches at most once.
    """
    valid_from = F.col(series_time)
    next_time = F.col("_next")[series_time]
    valid_to = F.least(
        valid_from + F.lit(tolerance), next_time - F.lit(timedelta(microseconds=1))
    )
    hours = F.sequence(
        time_slot_index(valid_from, HOUR), time_slot_index(valid_to, HOUR)
    )
    hourly_series = with_next(series, keys, series_time, name="_next").withColumns(
        {"_last_moment": valid_to, "_hour": F.explode(hours)}
    )
    hourly_facts = facts.withColumn("_hour", time_slot_index(time, HOUR))
    joined = lookup(
        hourly_facts,
        hourly_series.drop("_next"),
        [*keys, "_hour"],
        "left",
        in_interval(time, series_time, "_last_moment"),
    )
    return joined.drop("_hour", "_last_moment")


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into one row with a ``copies`` count, for joins that must preserve duplicates.

    A very large group is split into several rows, distinguished by ``piece``, so no single task has to expand it.
    """
    return split_large_counts(
        rows.groupBy(*rows.columns).count(), rows.columns, F.col("count")
    )


def split_large_counts(
    rows: DataFrame, columns: Sequence[str], count: Column
) -> DataFrame:
    """Split each row's positive ``count`` into bounded ``copies``, in the format of :func:`collapse_duplicates`."""
    chunks = rows.select(
        *columns,
        F.explode(F.sequence(count, F.lit(1), F.lit(-_MAX_COPIES_PER_ROW))).alias(
            "piece"
        ),
    )
    return chunks.withColumn(
        "copies", F.least("piece", F.lit(_MAX_COPIES_PER_ROW)).cast("int")
    )


def expand_duplicates(collapsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse :func:`collapse_duplicates` by repeating the ``columns`` of each row ``copies`` times."""
    return collapsed.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select(*columns)
