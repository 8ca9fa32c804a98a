"""Streaming versions of the loads. Their output is independent of arrival order, batch boundaries and restarts.

Responses arrive individually here, so only the invalid response is skipped where a batch load would abort
its run. Warnings are the exception, because only a complete run shows which are active. Each job returns
its table; without a ``warehouse`` it creates a temporary one in shared scratch storage.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide import schemas
from citytide.functions.times import to_utc_instant, extract_date
from citytide.loads import jobs
from citytide.loads.jobs import (
    LoadSpec,
    import_history,
    scan_district_bulletins,
    load_responses,
    record_rejected,
)
from citytide.operators.joins import lookup
from citytide.operators.latest import latest_per_key
from citytide.schemas import FLAG, LONG, LINEAGE_COLUMNS, TEXT, TIME
from citytide.sinks.modes import (
    append_load,
    append_missing,
    replace_rows,
    merge,
    read_matching_rows,
)
from citytide.sinks.table import ByDay, ByHour, Table, TableSpec
from citytide.sources import layouts
from citytide.sources.feeds import scan_population
from citytide.sources.tables import read_stream, read_table
from citytide.sources.validation import (
    RUN_KEY,
    check_responses,
    skip_bad_responses,
    summarise_runs,
)
from citytide.storage import cached, materialized, create_scratch_folder
from citytide.streaming.follow import (
    Pace,
    run_foreach_batch,
    with_state_partition_per_core,
)

_LANES = 64

_WARNING = jobs.WARNINGS.target
WARNING_RUNS = TableSpec(
    "warning_runs",
    {
        "city": TEXT,
        "run_id": LONG,
        "started_at": TIME,
        "polled_at": TIME,
        "reason": TEXT,
    },
    _WARNING.partitioning,
    lineage={"failed": FLAG, "has_records": FLAG},
)
WARNING_BULLETINS = TableSpec(
    "warning_bulletins",
    {"run_id": LONG, **_WARNING.columns},
    ByDay("created_date"),
    LINEAGE_COLUMNS,
)

_READING = {
    name: data_type
    for name, data_type in schemas.POPULATION.items()
    if name != "created_date"
}
TIMELY = replace(
    jobs.POPULATION,
    target=TableSpec("timely_population", _READING, ByHour("conn_time")),
    history=None,
)
GIVEN_UP = TableSpec(
    "timely_population_given_up",
    {**schemas.POPULATION, "reason": TEXT},
    ByDay("created_date"),
    LINEAGE_COLUMNS,
)


def stream_air_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append air readings to the history table as responses land, loading each response exactly once."""
    return _stream(
        spark, data_dir, warehouse, pace, replace(jobs.AIR_HISTORY, history=None)
    )


def stream_air_daily_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest air reading per district and day. Late data can update any past day."""
    return _stream(
        spark, data_dir, warehouse, pace, replace(jobs.AIR_DAILY, history=None)
    )


def stream_population_distinct(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep the population table deduplicated, however late a duplicate arrives."""
    return _stream(
        spark,
        data_dir,
        warehouse,
        pace,
        replace(jobs.POPULATION, history=None, admit=skip_bad_responses),
    )


def stream_forecast_distinct(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Flatten forecast steps as crowd responses land, and keep the forecast table deduplicated."""
    return _stream(
        spark, data_dir, warehouse, pace, replace(jobs.FORECAST, history=None)
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert observations and corrections into the weather table. An older fetch never overwrites a newer one."""
    return _stream(
        spark,
        data_dir,
        warehouse,
        pace,
        replace(jobs.WEATHER, admit=skip_bad_responses),
    )


def stream_event_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replace each city's event snapshot with its latest valid poll."""
    return _stream(spark, data_dir, warehouse, pace, jobs.EVENTS)


def stream_warning_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each city's warning snapshot from its latest valid run, even when a run spans micro-batches.

    A late invalid response can invalidate the current run, so earlier runs are retained as a fallback:
    ``warning_runs`` holds the status of every run so far and ``warning_bulletins`` holds their records.
    """
    with jobs.WARNINGS.open(
        spark, data_dir, warehouse or create_scratch_folder(spark, "warehouse")
    ) as table:
        runs_table = table.beside(WARNING_RUNS)
        bulletins_table = table.beside(WARNING_BULLETINS)

        def process_batch(batch_df: DataFrame) -> None:
            with cached(check_responses(batch_df, layouts.WARNING)) as checked_df:
                record_rejected(jobs.WARNINGS, table, checked_df)
                bulletins_df = scan_district_bulletins(
                    checked_df, read_table(spark, data_dir, "district_grid")
                )
                append_load(
                    bulletins_table, bulletins_df, once_by=tuple(LINEAGE_COLUMNS)
                )
                merge(
                    runs_table,
                    _merge_run_summaries(summarise_runs(checked_df)),
                    RUN_KEY,
                    _merge_run_summaries,
                )
                _refresh_from_latest_runs(
                    table, runs_table, bulletins_table, checked_df.select("city")
                )

        run_foreach_batch(
            read_stream(spark, data_dir, layouts.WARNING.table, pace.files_per_batch),
            table,
            process_batch,
            pace,
        )
    return table.read()


def stream_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
    limit_minutes: int = 360,
) -> DataFrame:
    """Deduplicate crowd readings from an unbounded stream, using a watermark to keep state bounded.

    The trade-off is that some records are dropped. Each is written to ``timely_population_given_up`` with a reason:
    it was fetched more than ``limit_minutes`` after its event time (``too_late``) or before it (``dated_ahead``,
    since its duplicates could arrive after its state is evicted), or it arrived twice that limit behind the latest
    response (``behind_watermark``). Invalid responses go to ``timely_population_rejected``. Use ``load_lateness``
    to estimate how many records a limit would drop.
    """
    reading_columns = list(_READING)
    max_lateness = F.lit(timedelta(minutes=limit_minutes))
    responses_df = read_stream(
        with_state_partition_per_core(spark),
        data_dir,
        layouts.CROWD.table,
        pace.files_per_batch,
    )
    lateness = F.col("fetched_at") - F.col("conn_time")
    lateness_reason = F.when(lateness > max_lateness, "too_late").when(
        -lateness > max_lateness, "dated_ahead"
    )
    # Streaming deduplication has no partial step before its shuffle, so salt the first pass to spread hot keys.
    salt = F.pmod(F.hash("response_id"), _LANES)
    # Watermark on fetch time, so one reading with a bad event time cannot push the watermark into the future.
    # On-time duplicates of a reading are fetched at most twice the limit apart.
    deduplicated_df = (
        scan_population(check_responses(responses_df, layouts.CROWD))
        .filter(lateness_reason.isNull())
        .select(
            *reading_columns,
            to_utc_instant("fetched_at").alias("fetched"),
            salt.alias("lane"),
        )
        .withWatermark("fetched", f"{2 * limit_minutes} minutes")
        .dropDuplicatesWithinWatermark([*reading_columns, "lane"])
        .dropDuplicatesWithinWatermark(reading_columns)
        .select(F.struct(*reading_columns).alias("reading"))
    )
    with TIMELY.open(
        spark, data_dir, warehouse or create_scratch_folder(spark, "warehouse")
    ) as table:
        dropped_table = table.beside(GIVEN_UP)

        def record_rejected_and_dropped(checked_df: DataFrame) -> None:
            record_rejected(TIMELY, table, checked_df)
            reading = F.struct(*reading_columns).alias("reading")
            records_df = scan_population(checked_df)
            on_time_df = records_df.filter(lateness_reason.isNull()).select(
                "*", reading
            )
            behind_watermark_df = lookup(
                on_time_df,
                table.stored(table.touched_by(on_time_df)).select(reading),
                ["reading"],
                "left_anti",
            )
            dropped_df = records_df.filter(lateness_reason.isNotNull()).unionByName(
                behind_watermark_df.drop("reading")
            )
            reason = F.coalesce(lateness_reason, F.lit("behind_watermark"))
            append_load(
                dropped_table,
                dropped_df.withColumn("reason", reason),
                once_by=tuple(LINEAGE_COLUMNS),
            )

        def process_batch(batch_df: DataFrame) -> None:
            with materialized(batch_df, "batch") as combined_df:
                append_missing(
                    table,
                    combined_df.filter(F.col("reading").isNotNull()).select(
                        "reading.*"
                    ),
                )
                raw_responses_df = combined_df.filter(F.col("reading").isNull()).drop(
                    "reading"
                )
                with cached(
                    check_responses(raw_responses_df, layouts.CROWD)
                ) as checked_df:
                    record_rejected_and_dropped(checked_df)

        # Spark does not expose the rows its watermark drops, so union in the raw responses to identify them.
        run_foreach_batch(
            deduplicated_df.unionByName(responses_df, allowMissingColumns=True),
            table,
            process_batch,
            pace,
        )
    return table.read()


def _stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    pace: Pace,
    load: LoadSpec,
) -> DataFrame:
    with load.open(
        spark, data_dir, warehouse or create_scratch_folder(spark, "warehouse")
    ) as table:
        import_history(load, table, data_dir)
        responses_df = read_stream(
            spark, data_dir, load.layout.table, pace.files_per_batch
        )
        run_foreach_batch(
            responses_df,
            table,
            lambda batch_df: load_responses(load, table, batch_df, data_dir),
            pace,
        )
    return table.read()


def _merge_run_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial run summaries into one status row per run. Duplicate summaries do not change the result."""
    max_aggs = [
        F.max(name).alias(name) for name in ("polled_at", "failed", "has_records")
    ]
    runs_df = parts.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"), *max_aggs
    )
    return runs_df.withColumn(
        "reason",
        F.when(F.col("failed"), "run_failed").when(~F.col("has_records"), "empty"),
    )


def _refresh_from_latest_runs(
    table: Table, runs_table: Table, bulletins_table: Table, cities_df: DataFrame
) -> None:
    """Refresh the given cities' warnings, reading only the day partitions that their latest valid runs span."""
    valid_runs_df = read_matching_rows(runs_table, cities_df, ["city"]).filter(
        F.col("reason").isNull()
    )
    with materialized(
        latest_per_key(valid_runs_df, ["city"], ["polled_at", "run_id"]), "runs"
    ) as latest_runs_df:
        days_df = latest_runs_df.select(
            F.explode(
                F.sequence(extract_date("started_at"), extract_date("polled_at"))
            ).alias("created_date")
        )
        polls_df = latest_runs_df.select(
            *RUN_KEY, "polled_at", F.col("run_id").alias("poll_id")
        )
        snapshot_df = lookup(
            bulletins_table.stored(bulletins_table.touched_by(days_df)),
            polls_df,
            RUN_KEY,
            "inner",
        )
        replace_rows(table, read_matching_rows(table, cities_df, ["city"]), snapshot_df)
