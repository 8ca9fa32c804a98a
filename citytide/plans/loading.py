"""Job entry points that load a data directory into the warehouse.

Each load writes to ``warehouse`` and returns the contents of the target table. If no warehouse is given,
a new one is created in shared scratch space, which makes the job a dry run. Rejected responses are
written to the table's ``<name>_rejected`` companion with a rejection reason. Loads are incremental:
only runs not yet recorded in the ledger are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import TimestampLike, extract_date
from citytide.loads import jobs
from citytide.loads.jobs import LOADS, LoadSpec, import_history
from citytide.loads.maintenance import backfill, compact, with_concurrent_writers
from citytide.loads.runner import run_load, run_loads
from citytide.operators.shaping import union_labelled
from citytide.plans import guide
from citytide.plans.guide import build_area_snapshot, weather_by_district
from citytide.plans.transfers import import_lookup
from citytide.session import run_concurrently
from citytide.sinks.modes import append_missing, publish_table
from citytide.sinks.table import ByBucket, ByDay
from citytide.sources.tables import read_table
from citytide.storage import materialize, create_scratch_folder

# Maps each guide report to its district column.
REPORT_DISTRICTS = {
    "district_weather": "region",
    "event_crowding": "guname",
    "forecast_air": "msrstename",
    "event_outlook": "guname",
    "events_with_air": "guname",
    "events_with_conditions": "guname",
    "area_snapshot": "guname",
}


def load_population(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge crowd readings into the population table, dropping exact duplicates.

    A run stops at its first invalid response. A revised reading is stored as an additional row.
    """
    return _run_load_and_read(spark, data_dir, warehouse, jobs.POPULATION)


def load_forecast(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the forecast steps from crowd responses into the forecast table, dropping exact duplicates.

    Invalid responses are skipped and the rest of the run is loaded.
    """
    return _run_load_and_read(spark, data_dir, warehouse, jobs.FORECAST)


def load_air_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append air readings to the history table. Duplicate readings are kept, but no response is loaded twice."""
    return _run_load_and_read(spark, data_dir, warehouse, jobs.AIR_HISTORY)


def load_air_daily(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the last air reading per district and day, regardless of arrival order."""
    return _run_load_and_read(spark, data_dir, warehouse, jobs.AIR_DAILY)


def load_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite each city's events with those active at its latest valid poll.

    A poll that is invalid or has no active events leaves the existing rows unchanged.
    """
    return _run_load_and_read(spark, data_dir, warehouse, jobs.EVENTS)


def load_weather(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert weather observations, keeping the most recently loaded value. Each run is all-or-nothing."""
    return _run_load_and_read(spark, data_dir, warehouse, jobs.WEATHER)


def load_warnings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite each city's warnings with its latest fully valid run that contains a bulletin."""
    return _run_load_and_read(spark, data_dir, warehouse, jobs.WARNINGS)


def run_all_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    names: Sequence[str] = tuple(LOADS),
) -> DataFrame:
    """Run the named loads (all seven by default) and return the response and table row counts for each.

    Restarting after an interruption skips completed loads; see ``loads.runner.run_loads``.
    """
    warehouse = warehouse or create_scratch_folder(spark, "warehouse")
    return run_loads(spark, data_dir, warehouse, [LOADS[name] for name in names])


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    district: str = guide.DEFAULT_DISTRICT,
    names: Sequence[str] = tuple(REPORT_DISTRICTS),
) -> DataFrame:
    """Refresh the warehouse, publish the named guide reports from it, and return their row counts by district.

    Each report is written to a warehouse table of the same name. A failed report keeps its previous table and does
    not stop the others. ``event_outlook`` gets a single total, since a title may be listed in several districts.
    """
    if not names or not set(names) <= set(REPORT_DISTRICTS):
        raise ValueError(f"name some of the reports {', '.join(REPORT_DISTRICTS)}")
    warehouse = warehouse or create_scratch_folder(spark, "warehouse")
    lookup_tasks = [
        partial(import_lookup, spark, data_dir, warehouse, name)
        for name in ("area_district", "district_grid")
    ]
    run_concurrently(
        spark, [partial(run_loads, spark, data_dir, warehouse), *lookup_tasks]
    )
    daily_air_kwargs = {"air_table": "air_daily"}
    report_kwargs = {
        "forecast_air": daily_air_kwargs,
        "event_outlook": daily_air_kwargs,
        "events_with_air": {**daily_air_kwargs, "district": district},
        "events_with_conditions": {**daily_air_kwargs, "district": district},
    }

    def publish_and_count(name: str) -> DataFrame:
        report = getattr(guide, name)(spark, warehouse, **report_kwargs.get(name, {}))
        district_col = REPORT_DISTRICTS[name]
        group_key = (
            F.lit(None).cast("string")
            if name == "event_outlook"
            else F.col(district_col)
        )
        # Skip repartitioning: a report is always fully overwritten and can be much larger than its inputs.
        published = publish_table(
            report, name, ByBucket(district_col, 1), warehouse, arranged=True
        )
        return published.groupBy(group_key.alias("district")).agg(
            F.count("*").alias("row_count")
        )

    names = list(dict.fromkeys(names))
    return union_labelled(
        dict(
            zip(
                names,
                run_concurrently(
                    spark, [partial(publish_and_count, name) for name in names]
                ),
            )
        ),
        "report",
    )


def catch_up_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    until: TimestampLike | None = None,
    slots_per_step: int = 24,
) -> DataFrame:
    """Backfill missed hourly forecast loads in order, and return the ledger of rows added per hour."""
    return backfill(
        spark,
        data_dir,
        warehouse or create_scratch_folder(spark, "warehouse"),
        until,
        slots_per_step,
    )


def compact_forecast(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate the warehouse's forecast table, and return the row counts before and after for each issue day.

    If the forecast history in ``data_dir`` has not been imported yet, it is first imported unchanged.
    """

    def count_rows_per_day(count_col: str) -> DataFrame:
        return (
            table.read()
            .groupBy(extract_date("conn_time").alias("issue_day"))
            .agg(F.count("*").alias(count_col))
        )

    append_spec = replace(jobs.FORECAST, adopt=append_missing)
    with append_spec.open(
        spark, data_dir, warehouse or create_scratch_folder(spark, "warehouse")
    ) as table:
        import_history(append_spec, with_concurrent_writers(table), data_dir)
        counts_before = materialize(count_rows_per_day("rows_before"), "rows_before")
        compact(table)
    return counts_before.join(count_rows_per_day("rows_after"), "issue_day")


def district_weather_from_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load raw weather responses and publish the table of temperature, rain and humidity per district."""
    warehouse = warehouse or create_scratch_folder(spark, "warehouse")
    weather = _run_load_and_read(
        spark, data_dir, warehouse, replace(jobs.WEATHER, history=None)
    )
    pivoted = weather_by_district(weather, read_table(spark, data_dir, "district_grid"))
    return publish_table(pivoted, "district_weather", ByDay("base_date"), warehouse)


def area_snapshot_from_feeds(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load raw crowd, weather and event responses and publish the area snapshot table."""
    warehouse = warehouse or create_scratch_folder(spark, "warehouse")
    loads = [
        replace(load, history=None)
        for load in (jobs.POPULATION, jobs.WEATHER, jobs.EVENTS)
    ]
    tables = run_concurrently(
        spark,
        [
            partial(_run_load_and_read, spark, data_dir, warehouse, load)
            for load in loads
        ],
    )
    lookup_tables = [
        read_table(spark, data_dir, name) for name in ("area_district", "district_grid")
    ]
    return publish_table(
        build_area_snapshot(*tables, *lookup_tables),
        "area_snapshot",
        ByBucket("area_name"),
        warehouse,
    )


def _run_load_and_read(
    spark: SparkSession, data_dir: str, warehouse: str | None, load: LoadSpec
) -> DataFrame:
    return run_load(
        spark, data_dir, warehouse or create_scratch_folder(spark, "warehouse"), load
    ).table.read()
