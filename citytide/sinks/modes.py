"""Write modes for loading a batch into a table.

All modes except a plain append are idempotent and independent of batch order. The merge key must
determine the partition, so that rows with the same key are always in the same partition.

A merge resolves the batch only against existing rows with matching keys. It rewrites partitions with
deletes, appends to partitions with only inserts, and leaves all other files untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.operators.joins import split_large_counts, lookup, expand_duplicates
from citytide.operators.latest import ascending, descending, latest_per_key
from citytide.operators.shaping import distinct_rows, union_all
from citytide.operators.sizing import fits_broadcast
from citytide.schemas import LONG, TIME, Columns
from citytide.sinks.table import Partitioning, Table, TableSpec, open_table
from citytide.storage import materialized, create_scratch_folder

# Identifies the poll that produced a snapshot's rows. The greater (polled_at, poll_id) pair is the newer poll.
POLL_COLUMNS: Columns = {"polled_at": TIME, "poll_id": LONG}


class EmptyRefreshError(ValueError):
    """Raised when a refresh has no rows, which more likely indicates an outage than an empty source."""


def append_load(table: Table, rows: DataFrame, once_by: Sequence[str] = ()) -> None:
    """Append all rows, including duplicates.

    Rows whose ``once_by`` values already exist in the table are skipped, which makes reloading
    the same batch idempotent.
    """
    affected_partitions = table.touched_by(rows) if once_by else []
    if affected_partitions:
        rows = rows.join(
            table.stored(affected_partitions).select(*once_by),
            list(once_by),
            "left_anti",
        )
    table.append(rows)


def append_missing(table: Table, rows: DataFrame) -> None:
    """Append ``rows`` EXCEPT ALL the existing rows, so duplicates are preserved and a retry adds nothing."""
    rows, affected_partitions = table.conform(rows), table.touched_by(rows)
    table.append(
        rows.exceptAll(table.stored(affected_partitions))
        if affected_partitions
        else rows
    )


def full_refresh(
    table: Table, rows: DataFrame, on_empty: str = "error", arranged: bool = False
) -> None:
    """Overwrite the whole table. If an empty batch would replace existing data, ``error`` raises and ``clear`` proceeds."""
    if on_empty not in ("error", "clear"):
        raise ValueError(f"on_empty must be error or clear, not {on_empty!r}")
    existing_partitions = table.partitions()
    if on_empty == "error" and existing_partitions and rows.isEmpty():
        raise EmptyRefreshError(f"no rows to refresh {table.spec.name} with")
    table.replace(rows, existing_partitions, arranged)


def read_matching_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the existing rows that match ``rows`` on ``keys``, using null-safe equality."""
    join_key = F.struct(*keys).alias("_key")
    existing_df = table.stored(table.touched_by(rows)).select("*", join_key)
    return lookup(
        existing_df, rows.select(join_key).distinct(), ["_key"], "left_semi"
    ).drop("_key")


def replace_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
    """Replace the existing rows ``old_df`` with ``new_df``, writing only to partitions where they differ.

    The delta is materialized first, so a task failure while computing it leaves the table unchanged.
    """
    _apply_delta(table, _build_signed_delta(table, old_df, new_df))


def _build_signed_delta(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    return union_all(
        table.conform(rows).withColumn("_gain", F.lit(sign))
        for rows, sign in ((old_df, -1), (new_df, 1))
    )


def _apply_delta(table: Table, delta_df: DataFrame) -> None:
    columns = list(table.spec.stored_columns)
    delta = F.col("_gain")
    partition = table.partitioning.value()
    with materialized(
        delta_df.groupBy(*columns).agg(F.sum(delta).alias("_gain")).filter(delta != 0),
        "changes",
    ) as changes_df:
        delete_partitions, insert_partitions = changes_df.agg(
            *(
                F.collect_set(F.when(condition, partition))
                for condition in (delta < 0, delta > 0)
            )
        ).first()
        deletes_df, inserts_df = (
            expand_duplicates(
                split_large_counts(changes_df.filter(n > 0), columns, n), columns
            )
            for n in (-delta, delta)
        )
        if delete_partitions:
            table.replace(
                table.stored(delete_partitions)
                .exceptAll(deletes_df)
                .union(inserts_df.filter(partition.isin(delete_partitions))),
                delete_partitions,
            )
        if set(insert_partitions) - set(delete_partitions):
            table.append(inserts_df.filter(~partition.isin(delete_partitions)))


def merge(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    resolve_conflicts: Callable[[DataFrame], DataFrame],
    few_rivals: bool = False,
    best_first: Sequence[Column] = (),
) -> None:
    """Replace existing rows that match the batch on ``keys`` with ``resolve_conflicts`` applied to them plus the batch.

    Set ``few_rivals`` when each key has few rows. Most rows are then retained, so one shuffle serves both conflict
    resolution and the write. If ``resolve_conflicts`` also keeps the first row per key in ``best_first`` order,
    a batch too large to broadcast is merged with the existing rows in one additional shuffle.
    """
    rows = table.conform(rows)
    resolved_df = resolve_conflicts(table.arranged(rows, keys) if few_rivals else rows)
    if not table.partitions():
        table.append(resolved_df, arranged=few_rivals)
        return
    with materialized(resolved_df, "batch") as batch_df:
        if few_rivals and best_first and not fits_broadcast(batch_df):
            _apply_delta(
                table, _compute_upsert_changes(table, batch_df, keys, best_first)
            )
        else:
            matched_df = read_matching_rows(table, batch_df, keys)
            replace_rows(
                table, matched_df, resolve_conflicts(union_all([matched_df, batch_df]))
            )


def _compute_upsert_changes(
    table: Table, batch_df: DataFrame, keys: Sequence[str], best_first: Sequence[Column]
) -> DataFrame:
    """For keys in the batch, return new rows that rank first and existing rows that do not. Existing rows win ties."""
    combined_df = table.arranged(
        _build_signed_delta(table, table.stored(table.touched_by(batch_df)), batch_df),
        keys,
    )
    key_window = Window.partitionBy(*keys).orderBy(*best_first, "_gain")
    is_new = F.col("_gain") > 0
    key_in_batch = F.max(is_new).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return combined_df.withColumn(
        "_changes", key_in_batch & (is_new == (F.row_number().over(key_window) == 1))
    ).filter("_changes")


def delete_by_keys(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Delete the existing rows that match ``rows`` on ``keys``."""
    replace_rows(table, read_matching_rows(table, rows, keys), table.stored([]))


def merge_distinct(table: Table, rows: DataFrame) -> None:
    """Insert rows that are not already in the table. Duplicates keep the earliest ``created_date``."""
    dedup_columns = [name for name in table.spec.columns if name != "created_date"]
    merge(
        table,
        rows,
        dedup_columns,
        distinct_rows,
        few_rivals=True,
        best_first=ascending("created_date"),
    )


def upsert_by_load_time(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``rows``, keeping the most recently loaded row for each key."""
    upsert_by_event_time(table, rows, keys, measured=())


def upsert_by_event_time(
    table: Table, rows: DataFrame, keys: Sequence[str], measured: Sequence[str]
) -> None:
    """Upsert ``rows``, keeping the latest row per key by the ``measured`` columns, regardless of arrival order.

    Ties are broken by the latest ``created_date``, then by the greatest lineage values. Rows migrated from a
    legacy store have no lineage, so they rank below rows parsed from a response.
    """
    order_columns = [*measured, "created_date", *table.spec.lineage]
    keep_latest = partial(latest_per_key, keys=keys, order=order_columns)
    merge(
        table,
        rows,
        keys,
        keep_latest,
        few_rivals=not measured,
        best_first=descending(*order_columns),
    )


def refresh_groups(table: Table, rows: DataFrame, key: str) -> None:
    """Keep only the rows of the latest poll, existing or new, for each ``key``. Duplicates within a poll are preserved.

    A reloaded poll replaces its stored copy. Rows without poll metadata rank lowest.
    """

    def with_rank(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn(
            "_rank", F.struct(*POLL_COLUMNS, F.lit(is_new).alias("is_new"))
        )

    latest_df = filter_max_rank(with_rank(table.conform(rows), True), key, "_rank")
    if not table.partitions():
        table.append(latest_df)
        return
    with materialized(latest_df, "batch") as batch_df:
        matched_df = read_matching_rows(table, batch_df, [key])
        replace_rows(
            table,
            matched_df,
            filter_max_rank(
                with_rank(matched_df, False).unionByName(batch_df), key, "_rank"
            ),
        )


def filter_max_rank(rows: DataFrame, key: str, rank_column: str) -> DataFrame:
    """Return the rows with the maximum ``rank_column`` for each ``key``, including ties."""
    return lookup(
        rows,
        rows.groupBy(key).agg(F.max(rank_column).alias(rank_column)),
        [key, rank_column],
        "left_semi",
    )


def publish_table(
    rows: DataFrame,
    name: str,
    partitioning: Partitioning,
    warehouse: str | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Overwrite the table ``name`` with ``rows`` and read it back.

    Without a ``warehouse``, the table is written to shared scratch space. See ``Table.append`` for ``arranged``.
    """
    spark = rows.sparkSession
    spec = TableSpec(
        name, {column.name: column.dataType for column in rows.schema}, partitioning
    )
    with open_table(
        spark, warehouse or create_scratch_folder(spark, name), spec
    ) as table:
        full_refresh(table, rows, on_empty="clear", arranged=arranged)
    return table.read()
