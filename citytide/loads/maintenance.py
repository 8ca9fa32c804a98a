"""Backfill missed forecast loads and deduplicate stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytide.functions.times import (
    HOUR,
    TimestampLike,
    hour_start,
    timestamp_ntz_literal,
)
from citytide.loads.jobs import (
    FORECAST,
    import_history,
    has_imported_history,
    read_history,
    load_admitted,
)
from citytide.operators.latest import latest_per_key
from citytide.operators.shaping import (
    distinct_rows,
    union_all,
    union_labelled,
    value_if,
)
from citytide.operators.sizing import estimate_task_count
from citytide.schemas import LONG, TIME
from citytide.session import with_settings
from citytide.sinks.table import ByDay, Table, TableSpec
from citytide.sources.feeds import scan_forecast
from citytide.sources.tables import read_table
from citytide.sources.validation import check_responses
from citytide.storage import cached, materialize

# A slot's counts stay valid until a response lands in that slot or an earlier one, which changes ``responses_so_far``.
_SLOT = {"slot_start": TIME, "responses": LONG, "skipped": LONG, "rows_added": LONG}
FINISHED_SLOTS = TableSpec(
    "forecast_slots", _SLOT, ByDay("slot_start"), {"responses_so_far": LONG}
)

# Exceeds the partition count of a typical compaction step. A task that hits this limit sorts its remaining rows.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    until: TimestampLike | None = None,
    slots_per_step: int = 24,
) -> DataFrame:
    """Replay the hourly slots of crowd responses missing from the ledger, oldest first, and return the ledger.

    ``until`` limits the backfill to hours that have ended by that time. Each step merges several slots at once.
    Counts are derived from the merged table, so the ledger does not depend on ``slots_per_step`` or on where a
    run was interrupted. If late data has landed in a finished slot, the replay restarts from that slot.
    """
    slot = hour_start("fetched_at")
    fetched_at = F.col("fetched_at")
    responses = read_table(spark, data_dir, FORECAST.layout.table)
    if until is not None:
        responses = responses.filter(
            fetched_at < hour_start(timestamp_ntz_literal(until))
        )
    # The window is unpartitioned, but holds only one row per hour.
    running_total = (
        F.sum("count").over(Window.orderBy("slot_start")).alias("responses_so_far")
    )
    landed_slots = materialize(
        responses.groupBy(slot.alias("slot_start"))
        .count()
        .select("slot_start", running_total),
        "slots",
    )
    with FORECAST.open(spark, data_dir, warehouse) as table:
        ledger = table.beside(FINISHED_SLOTS)
        pending_slots = landed_slots.join(
            ledger.stored(), landed_slots.columns, "left_anti"
        )
        slot_starts = sorted(row.slot_start for row in pending_slots.collect())
        history = (
            _read_overlapping_history(table, data_dir, slot_starts[0])
            if slot_starts
            else None
        )
        for batch_starts in _iter_batches(slot_starts, slots_per_step):
            slots = [timestamp_ntz_literal(start) for start in batch_starts]
            batch = responses.filter(
                (fetched_at >= slots[0])
                & (fetched_at < slots[-1] + F.lit(HOUR))
                & slot.isin(slots)
            )
            with cached(check_responses(batch, FORECAST.layout)) as checked:
                load_admitted(FORECAST, table, FORECAST.admit(checked), data_dir)
                ledger.append(
                    _count_rows_per_slot(checked, table, history).join(
                        landed_slots, "slot_start"
                    )
                )
        import_history(FORECAST, table, data_dir)
    return latest_per_key(ledger.stored(), ["slot_start"], ["responses_so_far"]).select(
        *_SLOT
    )


def _read_overlapping_history(
    table: Table, data_dir: str, first_slot: TimestampLike
) -> DataFrame | None:
    """Read the history rows that could be miscounted as new in slots from ``first_slot`` onwards.

    A row created earlier keeps its ``created_date`` in the merged table, which marks it as pre-existing. That is
    not reliable if a previous run imported the history, since the history may have gained rows since then.
    """
    history = read_history(FORECAST, table, data_dir)
    created_date = F.col("created_date")
    if history is None or has_imported_history(table):
        return history
    return materialize(
        history.filter(
            created_date.isNull() | (created_date >= timestamp_ntz_literal(first_slot))
        ),
        "late_history",
    )


def _count_rows_per_slot(
    checked: DataFrame, table: Table, history: DataFrame | None
) -> DataFrame:
    """Count the responses, skipped responses and added rows in each slot.

    A merged row keeps its earliest ``created_date`` and counts as added in that slot unless it is in the history.
    """
    rows = table.conform(scan_forecast(checked))
    content_columns = rows.drop("created_date").columns
    created_date = F.col("created_date")
    sources = {"landed": rows}
    min_issued, max_issued, min_created, max_created = rows.agg(
        F.min("conn_time"), F.max("conn_time"), F.min(created_date), F.max(created_date)
    ).first()
    num_tasks = 1
    if min_issued is not None:
        in_issued_range = F.col("conn_time").between(
            timestamp_ntz_literal(min_issued), timestamp_ntz_literal(max_issued)
        )
        if history is not None:
            sources["known"] = history.filter(in_issued_range)
        # Every merged row in this range comes from the batch or the history, so the table need not be counted.
        num_tasks = estimate_task_count(union_all(sources.values()), fan_out=2)
        in_created_range = created_date.between(
            timestamp_ntz_literal(min_created), timestamp_ntz_literal(max_created)
        )
        sources["merged"] = table.stored(table.touched_by(rows)).filter(
            in_issued_range & in_created_range
        )
    # Only counts are written, so hash partitioning is enough. Range partitioning would add a sampling pass.
    combined = union_labelled(sources, "source").repartition(
        num_tasks, *content_columns
    )
    source = F.col("source")
    min_created_aggs = [
        F.min(value_if(source == name, created_date)).alias(name)
        for name in ("landed", "merged")
    ]
    first_seen = combined.groupBy(*content_columns).agg(
        *min_created_aggs, F.max(source == "known").alias("known")
    )
    new_rows = first_seen.filter((F.col("landed") == F.col("merged")) & ~F.col("known"))
    added_counts = new_rows.groupBy(hour_start("landed").alias("slot_start")).agg(
        F.count("*").alias("rows_added")
    )
    response_counts = checked.groupBy(hour_start("fetched_at").alias("slot_start")).agg(
        F.count("*").alias("responses"), F.count("reason").alias("skipped")
    )
    return response_counts.join(added_counts, "slot_start", "left").fillna(
        {"rows_added": 0}
    )


def with_concurrent_writers(table: Table) -> Table:
    """Return the table configured so that each write task keeps one file open per partition.

    Otherwise Spark buffers all of a task's rows, uncompressed, just to sort them by partition.
    """
    return Table(with_settings(table.spark, _OPEN_FILES), table.warehouse, table.spec)


def compact(table: Table, partitions_per_step: int = 31) -> None:
    """Deduplicate the table, rewriting a few partitions at a time to limit temporary storage."""
    table = with_concurrent_writers(table)
    content_columns = [
        name for name in table.spec.stored_columns if name != "created_date"
    ]
    for partitions in _iter_batches(table.partitions(), partitions_per_step):
        table.replace(
            distinct_rows(table.arranged(table.stored(partitions), content_columns)),
            partitions,
            arranged=True,
        )


def _iter_batches(items: Sequence, batch_size: int) -> Iterator[Sequence]:
    if batch_size < 1:
        raise ValueError("a step must hold at least one item")
    return (
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    )
