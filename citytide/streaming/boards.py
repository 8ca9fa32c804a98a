"""Live reports on the crowd stream. Each maintains small state tables alongside its output table, and
recomputes only the days or areas affected by each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from citytide.functions.times import extract_date, hour_start
from citytide.operators.joins import lookup
from citytide.operators.places import join_district, lookup_area
from citytide.operators.sequences import with_previous
from citytide.operators.shaping import union_labelled
from citytide.schemas import (
    AIR,
    DATE,
    INT,
    LONG,
    LINEAGE_COLUMNS,
    POPULATION,
    POPULATION_KEY,
    TEXT,
    TIME,
    Columns,
)
from citytide.sinks.modes import (
    replace_rows,
    merge,
    read_matching_rows,
    upsert_by_event_time,
    upsert_by_load_time,
)
from citytide.sinks.table import ByBucket, ByDay, ByHour, Table, TableSpec, open_table
from citytide.sources import layouts
from citytide.sources.feeds import scan_air, scan_population
from citytide.sources.tables import read_stream, read_table, get_total_table_bytes
from citytide.sources.validation import check_responses
from citytide.storage import cached, materialized, create_scratch_folder
from citytide.streaming.follow import Pace, run_foreach_batch


def _select_columns(table: Columns, *names: str) -> Columns:
    return {name: table[name] for name in names}


_STAMP = {"created_date": TIME}
_LEVEL = _select_columns(POPULATION, *POPULATION_KEY, "area_congest")
_CROWD = _select_columns(POPULATION, "conn_time", "area_congest", "area_population_max")
_AIR = _select_columns(AIR, "msr_date", "msr_time", "grade", "pm25")

AREA_BOARD = TableSpec(
    "area_board",
    {"area_name": TEXT, "guname": TEXT, **_CROWD, **_AIR},
    ByBucket("area_name"),
)
NEWEST_CROWD = TableSpec(
    "area_board_crowd",
    {"area_name": TEXT, **_CROWD, **_STAMP},
    ByBucket("area_name"),
    LINEAGE_COLUMNS,
)
NEWEST_AIR = TableSpec(
    "area_board_air",
    {"msrstename": TEXT, **_AIR, **_STAMP},
    ByBucket("msrstename"),
    LINEAGE_COLUMNS,
)

DISTRICT_HOURS = TableSpec(
    "district_crowd_hourly",
    {
        "guname": TEXT,
        "hour_start": TIME,
        "readings": LONG,
        "areas": LONG,
        "peak_people": INT,
    },
    ByHour("hour_start"),
)
READING_PEAKS = TableSpec(
    "district_crowd_readings",
    _select_columns(POPULATION, *POPULATION_KEY, "area_population_max"),
    ByHour("conn_time"),
)

LEVEL_CHANGES = TableSpec(
    "level_changes",
    {**_LEVEL, "previous_time": TIME, "previous_level": TEXT},
    ByDay("conn_time"),
)
LEVELS = TableSpec(
    "level_readings", {**_LEVEL, **_STAMP}, ByDay("conn_time"), LINEAGE_COLUMNS
)
AREA_DAYS = TableSpec(
    "level_days", {"area_name": TEXT, "days": ArrayType(DATE)}, ByBucket("area_name")
)


def stream_area_board(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each area's latest crowd level joined to its district's latest air reading, from both streams."""
    common_columns = ("response_id", "fetched_at", "status", "body")
    streams = {
        layout.name: read_stream(
            spark, data_dir, layout.table, pace.files_per_batch
        ).select(*common_columns)
        for layout in (layouts.CROWD, layouts.AIR)
    }
    with _open(spark, data_dir, warehouse, AREA_BOARD) as board_table:
        crowd_table = board_table.beside(NEWEST_CROWD)
        air_table = board_table.beside(NEWEST_AIR)

        def process_batch(batch_df: DataFrame) -> None:
            area_district_df = read_table(spark, data_dir, "area_district")
            feed = F.col("feed")
            air_df = air_table.conform(
                scan_air(
                    check_responses(
                        batch_df.filter(feed == layouts.AIR.name), layouts.AIR
                    )
                )
            )
            with _readings(
                batch_df.filter(feed == layouts.CROWD.name), crowd_table
            ) as crowd_df, cached(air_df):
                upsert_by_event_time(
                    crowd_table, crowd_df, ["area_name"], ["conn_time"]
                )
                upsert_by_event_time(
                    air_table, air_df, ["msrstename"], ["msr_date", "msr_time"]
                )
                air_areas_df = join_district(
                    area_district_df,
                    air_df.select("msrstename").distinct(),
                    "left_semi",
                )
                with materialized(
                    crowd_df.select("area_name").union(
                        air_areas_df.select("area_name")
                    ),
                    "areas",
                ) as affected_areas_df:
                    latest_crowd_df = lookup_area(
                        read_matching_rows(
                            crowd_table, affected_areas_df, ["area_name"]
                        ),
                        area_district_df,
                    )
                    latest_air_df = air_table.stored(
                        air_table.touched_by(
                            latest_crowd_df.withColumnRenamed("guname", "msrstename")
                        )
                    )
                    board_df = join_district(
                        latest_crowd_df,
                        latest_air_df.select("msrstename", *_AIR),
                        "left",
                    )
                    replace_rows(
                        board_table,
                        read_matching_rows(
                            board_table, affected_areas_df, ["area_name"]
                        ),
                        board_df,
                    )

        run_foreach_batch(
            union_labelled(streams, "feed"), board_table, process_batch, pace
        )
    return board_table.read()


def stream_district_crowd_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate reading count, area count and peak crowd per district and hour.

    Duplicates are counted once, and late records are included.
    """

    def aggregate_peaks(readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy(*POPULATION_KEY).agg(
            F.max("area_population_max").alias("area_population_max")
        )

    with _open(spark, data_dir, warehouse, DISTRICT_HOURS) as hourly_table:
        peaks_table = hourly_table.beside(READING_PEAKS)

        def process_batch(batch_df: DataFrame) -> None:
            with _readings(batch_df, peaks_table) as readings_df:
                merge(peaks_table, readings_df, POPULATION_KEY, aggregate_peaks)
                affected_partitions = peaks_table.touched_by(readings_df)
            area_hourly_df = (
                peaks_table.stored(affected_partitions)
                .groupBy("area_name", hour_start("conn_time").alias("hour_start"))
                .agg(
                    F.count("*").alias("count"),
                    F.max("area_population_max").alias("peak"),
                )
            )
            district_hourly_df = (
                lookup_area(
                    area_hourly_df,
                    read_table(spark, data_dir, "area_district"),
                    "inner",
                )
                .groupBy("guname", "hour_start")
                .agg(
                    F.sum("count").alias("readings"),
                    F.count("*").alias("areas"),
                    F.max("peak").alias("peak_people"),
                )
            )
            replace_rows(
                hourly_table,
                hourly_table.stored(
                    set(affected_partitions) & set(hourly_table.partitions())
                ),
                district_hourly_df,
            )

        run_foreach_batch(
            read_stream(spark, data_dir, layouts.CROWD.table, pace.files_per_batch),
            hourly_table,
            process_batch,
            pace,
        )
    return hourly_table.read()


def stream_level_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a change log of each area's crowd level. Late or revised readings insert, update or delete entries."""
    with _open(spark, data_dir, warehouse, LEVEL_CHANGES) as changes_table:
        levels_table = changes_table.beside(LEVELS)
        area_days_table = changes_table.beside(AREA_DAYS)

        def process_batch(batch_df: DataFrame) -> None:
            with _readings(batch_df, levels_table) as readings_df:
                upsert_by_load_time(levels_table, readings_df, POPULATION_KEY)
                batch_days_df = _merge_day_lists(
                    readings_df.select(
                        "area_name", F.array(extract_date("conn_time")).alias("days")
                    )
                )
                merge(area_days_table, batch_days_df, ["area_name"], _merge_day_lists)
                with materialized(
                    _expand_to_adjacent_days(
                        batch_days_df,
                        read_matching_rows(
                            area_days_table, batch_days_df, ["area_name"]
                        ),
                    ),
                    "days",
                ) as days:
                    _recompute_change_log(changes_table, levels_table, days)

        run_foreach_batch(
            read_stream(spark, data_dir, layouts.CROWD.table, pace.files_per_batch),
            changes_table,
            process_batch,
            pace,
        )
    return changes_table.read()


def _recompute_change_log(
    changes_table: Table, levels_table: Table, days: DataFrame
) -> None:
    readings_df = _filter_to_area_days(
        levels_table.stored(levels_table.touched_by(days)).select(*_LEVEL), days
    )
    lagged_df = with_previous(
        readings_df, ["area_name"], "conn_time", carry=["area_congest"]
    )
    candidates_df = lagged_df.select(*_LEVEL, "previous.*").toDF(*LEVEL_CHANGES.columns)
    recompute_days_df = days.filter("redone")
    old_df = changes_table.stored(changes_table.touched_by(recompute_days_df))
    new_df = candidates_df.filter("area_congest <> previous_level")
    replace_rows(
        changes_table,
        _filter_to_area_days(old_df, recompute_days_df),
        _filter_to_area_days(new_df, recompute_days_df),
    )


def _merge_day_lists(lists: DataFrame) -> DataFrame:
    """Merge each area's ``days`` into one sorted, deduplicated array, so it holds at most one element per day."""
    days_by_area = lists.select("area_name", F.explode("days").alias("day")).groupBy(
        "area_name"
    )
    return days_by_area.agg(
        F.sort_array(F.collect_set("day")).cast(ArrayType(DATE)).alias("days")
    )


def _expand_to_adjacent_days(
    affected_days_df: DataFrame, area_days_df: DataFrame
) -> DataFrame:
    """Return each area's affected days plus its previous and next days with readings, as the date ``conn_time``.

    ``redone`` flags the days whose change log is recomputed: the affected day and the next one. The previous day
    only supplies the preceding reading.
    """
    days_df = (
        affected_days_df.toDF("area_name", "own")
        .join(area_days_df, "area_name")
        .withColumn("day", F.explode("own"))
    )
    offsets_df = days_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    offset = F.col("step")
    adjacent_day = F.get(
        "days", F.array_position("days", F.col("day")).cast("int") - 1 + offset
    )
    expanded_df = offsets_df.select(
        "area_name", adjacent_day.alias("conn_time"), (offset >= 0).alias("redone")
    ).dropna()
    return expanded_df.groupBy("area_name", "conn_time").agg(
        F.max("redone").alias("redone")
    )


def _filter_to_area_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    day = extract_date("conn_time").alias("_day")
    return lookup(
        rows.select("*", day),
        days.select("area_name", day),
        ["area_name", "_day"],
        "left_semi",
    ).drop("_day")


def _open(
    spark: SparkSession, data_dir: str, warehouse: str | None, spec: TableSpec
) -> AbstractContextManager[Table]:
    expected_bytes = get_total_table_bytes(spark, data_dir, layouts.CROWD.table)
    return open_table(
        spark,
        warehouse or create_scratch_folder(spark, "warehouse"),
        spec,
        expected_bytes,
    )


@contextmanager
def _readings(responses: DataFrame, table: Table) -> Iterator[DataFrame]:
    """Yield the crowd records of valid responses, conformed to the table's schema and cached to avoid reparsing."""
    with cached(
        table.conform(scan_population(check_responses(responses, layouts.CROWD)))
    ) as readings_df:
        yield readings_df
