"""The seven load jobs: how each validates responses, parses them into rows and writes those rows."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide import schemas
from citytide.operators.joins import lookup
from citytide.operators.places import lookup_station
from citytide.operators.shaping import filter_active_events
from citytide.schemas import (
    AIR_DAY_KEY,
    INT,
    LONG,
    LINEAGE_COLUMNS,
    TEXT,
    TIME,
    WEATHER_KEY,
)
from citytide.sinks import modes
from citytide.sinks.table import ByBucket, ByDay, ByHour, Table, TableSpec, open_table
from citytide.sources import feeds, layouts, validation
from citytide.sources.layouts import Layout
from citytide.sources.tables import (
    has_table,
    read_table,
    get_total_table_bytes,
    table_path,
)
from citytide.storage import Folder, cached, materialized

REJECTED_SCHEMA = {
    "response_id": LONG,
    "run_id": LONG,
    "city": TEXT,
    "fetched_at": TIME,
    "reason": TEXT,
    "status": INT,
    "body": TEXT,
}

_ADOPTED = "_ADOPTED"

WriteFn = Callable[[Table, DataFrame], None]


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one target table from one landing table.

    ``admit`` is a validation policy from ``sources.validation``. ``scan`` receives the validated responses, then
    the tables named in ``lookups``. ``history`` names a table of historical rows, which is imported into the
    target once, using ``adopt`` if set and ``write`` otherwise. If a late response can invalidate responses
    that are already loaded, ``withdraw_by`` names the columns that identify the rows to retract.
    """

    name: str
    layout: Layout
    target: TableSpec
    admit: Callable[[DataFrame], DataFrame]
    scan: Callable[..., DataFrame]
    write: WriteFn
    lookups: tuple[str, ...] = ()
    history: str | None = None
    adopt: WriteFn | None = None
    withdraw_by: tuple[str, ...] = ()

    @property
    def rejected(self) -> TableSpec:
        """The spec of the table that stores this load's rejected responses."""
        return TableSpec(
            f"{self.target.name}_rejected", REJECTED_SCHEMA, ByDay("fetched_at")
        )

    def open(
        self, spark: SparkSession, data_dir: str, warehouse: str
    ) -> AbstractContextManager[Table]:
        """Open the target for writing. A new table is partitioned based on the input size in ``data_dir``."""
        return open_table(
            spark,
            warehouse,
            self.target,
            get_total_table_bytes(spark, data_dir, self.layout.table, self.history),
        )

    def rows_of(self, admitted: DataFrame, data_dir: str) -> DataFrame:
        return self.scan(
            admitted,
            *(
                read_table(admitted.sparkSession, data_dir, name)
                for name in self.lookups
            ),
        )


def running_events(admitted: DataFrame) -> DataFrame:
    """Return the events that were active at fetch time, treating each response as a separate poll."""
    active_events = filter_active_events(
        feeds.scan_events(admitted), F.col("fetched_at")
    )
    return active_events.withColumns(
        {"polled_at": F.col("fetched_at"), "poll_id": F.col("response_id")}
    )


def scan_district_bulletins(admitted: DataFrame, district_grid: DataFrame) -> DataFrame:
    """Parse warning bulletins and add the district of the requested station."""
    return lookup_station(feeds.scan_warnings(admitted), district_grid)


def polled_bulletins(admitted: DataFrame, district_grid: DataFrame) -> DataFrame:
    """Add poll columns to :func:`scan_district_bulletins`. Each run is one poll, timestamped by its last response."""
    polls = admitted.groupBy(*validation.RUN_KEY).agg(
        F.max("fetched_at").alias("polled_at")
    )
    bulletins = lookup(
        scan_district_bulletins(admitted, district_grid),
        polls,
        validation.RUN_KEY,
        identity=tuple(LINEAGE_COLUMNS),
    )
    return bulletins.withColumn("poll_id", F.col("run_id"))


def refresh_bulletins(table: Table, rows: DataFrame) -> None:
    """Keep each city's latest poll. Finding it takes several passes, so the joined bulletins are materialized first."""
    with materialized(table.conform(rows), "bulletins") as bulletins:
        modes.refresh_groups(table, bulletins, "city")


POPULATION = LoadSpec(
    "load_population",
    layouts.CROWD,
    TableSpec("population", schemas.POPULATION, ByHour("conn_time")),
    admit=validation.stop_run_at_first_bad,
    scan=feeds.scan_population,
    write=modes.merge_distinct,
    history="population",
    withdraw_by=tuple(schemas.POPULATION),
)

FORECAST = LoadSpec(
    "load_forecast",
    layouts.FORECAST,
    TableSpec("forecast", schemas.FORECAST, ByHour("conn_time")),
    admit=validation.skip_bad_responses,
    scan=feeds.scan_forecast,
    write=modes.merge_distinct,
    history="forecast",
)

AIR_HISTORY = LoadSpec(
    "load_air_history",
    layouts.AIR,
    TableSpec(
        "air_history", schemas.AIR, ByHour("msr_date", "msr_time"), LINEAGE_COLUMNS
    ),
    admit=validation.skip_bad_responses,
    scan=feeds.scan_air,
    write=partial(modes.append_load, once_by=tuple(LINEAGE_COLUMNS)),
    history="air_history",
    adopt=modes.append_missing,
)

AIR_DAILY = LoadSpec(
    "load_air_daily",
    layouts.AIR,
    TableSpec("air_daily", schemas.AIR, ByDay("msr_date"), LINEAGE_COLUMNS),
    admit=validation.skip_bad_responses,
    scan=feeds.scan_air,
    write=partial(modes.upsert_by_event_time, keys=AIR_DAY_KEY, measured=["msr_time"]),
    history="air_history",
)

EVENTS = LoadSpec(
    "load_events",
    layouts.EVENT,
    TableSpec(
        "cultural_event",
        {"city": TEXT, **schemas.EVENT},
        ByBucket("city"),
        modes.POLL_COLUMNS,
    ),
    admit=validation.need_running_event,
    scan=running_events,
    write=partial(modes.refresh_groups, key="city"),
)

WEATHER = LoadSpec(
    "load_weather",
    layouts.WEATHER,
    TableSpec(
        "weather", schemas.WEATHER, ByHour("base_date", "base_time"), LINEAGE_COLUMNS
    ),
    admit=validation.fail_whole_run,
    scan=feeds.scan_weather,
    write=partial(modes.upsert_by_load_time, keys=WEATHER_KEY),
    history="weather",
    withdraw_by=tuple(LINEAGE_COLUMNS),
)

WARNINGS = LoadSpec(
    "load_warnings",
    layouts.WARNING,
    TableSpec(
        "warning",
        {"city": TEXT, **schemas.WARNING},
        ByBucket("city"),
        modes.POLL_COLUMNS,
    ),
    admit=partial(validation.fail_whole_run, need_records=True),
    scan=polled_bulletins,
    write=refresh_bulletins,
    lookups=("district_grid",),
    withdraw_by=("city", "poll_id"),
)

LOADS = {
    load.name: load
    for load in (
        POPULATION,
        FORECAST,
        AIR_HISTORY,
        AIR_DAILY,
        EVENTS,
        WEATHER,
        WARNINGS,
    )
}


def read_history(load: LoadSpec, table: Table, data_dir: str) -> DataFrame | None:
    """Read the load's history table from ``data_dir``, or return None if it is missing or is the target itself."""
    spark = table.spark
    if not load.history or not has_table(spark, data_dir, load.history):
        return None
    if Folder(spark, table_path(data_dir, load.history)).uri == table.folder.uri:
        return None
    return table.conform(read_table(spark, data_dir, load.history))


def has_imported_history(table: Table) -> bool:
    """Return whether history has already been imported into the table."""
    return table.folder.has(_ADOPTED)


def import_history(
    load: LoadSpec, table: Table, data_dir: str, batch: DataFrame | None = None
) -> None:
    """Import the load's history unless it was already imported, and write ``batch`` if given.

    The table may already contain data. An interrupted import is retried on the next call.
    """
    history = (
        None if has_imported_history(table) else read_history(load, table, data_dir)
    )
    if history is not None:
        if load.adopt is None and batch is not None:
            # A single write avoids rewriting history partitions for the batch.
            history = history.unionByName(table.conform(batch))
            batch = None
        (load.adopt or load.write)(table, history)
        table.folder.mark(_ADOPTED)
    if batch is not None:
        load.write(table, batch)


def load_responses(
    load: LoadSpec, table: Table, responses: DataFrame, data_dir: str
) -> None:
    """Validate a batch of responses, record the rejected ones, and write the rows of the accepted ones.

    ``data_dir`` contains the load's history and lookup tables.
    """
    with cached(validation.check_responses(responses, load.layout)) as checked:
        load_admitted(load, table, load.admit(checked), data_dir)


def load_admitted(
    load: LoadSpec, table: Table, validated: DataFrame, data_dir: str
) -> None:
    """Like :func:`load_responses`, for cached responses with the load's validation policy already applied."""
    # Run sequentially: concurrent jobs would both miss the cache and parse the response bodies twice.
    record_rejected(load, table, validated)
    import_history(load, table, data_dir, load.rows_of(validated, data_dir))


def record_rejected(load: LoadSpec, table: Table, validated: DataFrame) -> None:
    """Append responses with a rejection ``reason`` to the rejected table. Idempotent per ``response_id``."""
    rejected = validated.filter(F.col("reason").isNotNull())
    modes.append_load(table.beside(load.rejected), rejected, once_by=["response_id"])
