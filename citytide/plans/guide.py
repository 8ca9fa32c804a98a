"""Visitor guide reports: events, crowd levels, air quality and weather by district.

A naive implementation of several of these reports would join a district's readings to all of its events and
weather rows before deduplicating. To avoid that row explosion, each input is reduced before the join.

Daily air quality is derived from ``air_history``. In a warehouse, ``air_table="air_daily"`` reads it precomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import split_date_and_time, extract_date
from citytide.operators.joins import (
    broadcast_fan_out,
    collapse_duplicates,
    fan_out_join,
    interval_join,
    lookup,
    expand_duplicates,
    view_lookup,
    in_interval,
)
from citytide.operators.latest import (
    ascending,
    first_per_key,
    latest_per_area,
    latest_per_category,
    latest_per_key,
    latest_per_title,
)
from citytide.operators.places import join_grid, lookup_district
from citytide.operators.shaping import (
    conditional_max,
    drop_sentinel,
    filter_categories,
    filter_district,
    max_date_and_time,
    pivot_measures,
    project_joined,
)
from citytide.operators.sizing import saturates_cores, fits_broadcast
from citytide.plans.inputs import InputTables
from citytide.schemas import (
    AIR_VALUES,
    CELL_KEY,
    EVENT_FIELDS,
    HUMIDITY,
    PLACEHOLDER_TITLE,
    RAIN,
    TEMPERATURE,
)
from citytide.sinks.catalog import session_table

DEFAULT_DISTRICT = "가람솔구"

CONDITIONS = (TEMPERATURE, RAIN, HUMIDITY)
SNAPSHOT_TABLES = (
    "population",
    "weather",
    "cultural_event",
    "area_district",
    "district_grid",
)

_AIR_DETAIL = ("msradmcode", *AIR_VALUES)
_AIR_SUMMARY = ("maxindex", "grade", "ozone", "pm10", "pm25")
_CROWD_LEVEL = ("area_congest", "area_congest_msg")
_EVENT_LABEL = ("title", "codename", "date_range", "place")


def district_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature, rain and humidity columns for each district and observation time."""
    inputs = InputTables(spark, data_dir)
    return weather_by_district(inputs.table("weather"), inputs.table("district_grid"))


def weather_by_district(weather: DataFrame, district_grid: DataFrame) -> DataFrame:
    """Pivot the observations per grid cell, then join each cell to its districts."""
    pivoted = pivot_measures(weather, [*CELL_KEY, "base_date", "base_time"], CONDITIONS)
    return join_grid(pivoted, district_grid).select(
        "base_date", "base_time", "region", "t1h", "rn1", "reh"
    )


def event_crowding(
    spark: SparkSession,
    data_dir: str,
    whole_days: bool = False,
    view: str = "event_crowding",
) -> DataFrame:
    """Join events to every stored crowd reading in their district and date range, and register the result as ``view``.

    The reading date is compared with the event bounds as a string. ``2024-01-10`` sorts before
    ``2024-01-10 00:00:00.0``, so the first day is excluded unless ``whole_days`` is set.

    Readings that would produce identical output rows are collapsed with a count before the join and expanded after it.
    """
    inputs = InputTables(spark, data_dir)
    reading_counts = collapse_duplicates(
        inputs.table("population").select("area_name", _day_string(), *_CROWD_LEVEL)
    )
    event_cols = ("title", "guname", "place", "strtdate", "end_date")
    events = _with_first_active_day(
        inputs.table("cultural_event").select(*event_cols, "is_free"), whole_days
    )
    district_readings = inputs.with_district(
        reading_counts, how="inner", join=view_lookup
    )
    joined = interval_join(
        district_readings, events, ["guname"], "day", "opening", "end_date"
    )
    return session_table(
        expand_duplicates(joined, [*event_cols, *_CROWD_LEVEL, "is_free", "area_name"]),
        view,
    )


def forecast_air(
    spark: SparkSession,
    data_dir: str,
    view: str = "forecast_air",
    air_table: str = "air_history",
) -> DataFrame:
    """Join every stored forecast to daily air readings on city and target time, and register the result as ``view``.

    A reading can come from any district in the area's city. Forecasts that would produce identical output
    rows are collapsed with a count before the join and expanded after it.
    """
    inputs = InputTables(spark, data_dir)
    daily_air = inputs.daily_air(air_table).select(
        "msrstename", "msr_date", "msr_time", *_AIR_SUMMARY
    )
    air = lookup_district(
        daily_air, inputs.table("district_grid"), "city", on="msrstename", how="inner"
    )
    forecast_counts = collapse_duplicates(
        inputs.forecasts().select(
            "area_name", "fcst_time", "fcst_yn", "fcst_congest_level"
        )
    )
    # The count aggregation already hash-partitions the forecasts, unless they are small enough for Spark to coalesce.
    broadcast_join = partial(
        broadcast_fan_out, dealt=saturates_cores(inputs.forecasts())
    )
    # Each district belongs to one city, so the lookup adds no rows and the size check can use the daily readings.
    join_fn = broadcast_join if fits_broadcast(daily_air) else fan_out_join
    joined = join_air_on_target_time(
        inputs.with_district(forecast_counts, "city", how="inner", join=view_lookup),
        air,
        "city",
        join_fn,
    )
    output_cols = (
        "area_name",
        "msrstename",
        "fcst_yn",
        "predict_date",
        "predict_time",
        "fcst_congest_level",
        *_AIR_SUMMARY,
    )
    return session_table(expand_duplicates(joined, output_cols), view)


def join_air_on_target_time(
    forecasts: DataFrame,
    air: DataFrame,
    place: str,
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join forecasts to air readings on the ``place`` column and the forecast's target time.

    Adds the target time as the string columns ``predict_date`` and ``predict_time``.
    """
    target_date, target_time = split_date_and_time("fcst_time")
    keyed_forecasts = forecasts.withColumns(
        {"msr_date": target_date, "msr_time": target_time}
    )
    joined = join(
        keyed_forecasts, air.drop("created_date"), [place, "msr_date", "msr_time"]
    )
    return joined.withColumns(
        {
            "predict_date": F.col("msr_date").cast("string"),
            "predict_time": F.col("msr_time"),
        }
    )


def event_outlook(
    spark: SparkSession,
    data_dir: str,
    by_date: bool = False,
    whole_days: bool = False,
    air_table: str = "air_history",
) -> DataFrame:
    """Return one row per event title with its crowd level, crowd forecast and air quality.

    Equivalent to joining ``event_crowding`` to ``forecast_air`` on area and district, then keeping each
    title's row with the latest forecast time of day, so yesterday's 23:00 ranks above today's 09:00.
    ``by_date`` orders by date first. Events with the same title in different districts share one row.

    The full join is never computed: the inputs are reduced to the top-ranked forecast per area and the
    top-ranked area per district and day, and each event is joined only to the days of its own district.
    """
    inputs = InputTables(spark, data_dir)
    order_cols = (
        ["predict_date", "predict_time"]
        if by_date
        else ["predict_time", "predict_date"]
    )

    area_days = area_day_outlooks(spark, data_dir, order_cols, air_table)
    forecast_cols = ("fcst_congest_level", *_AIR_SUMMARY)
    district_days = latest_per_key(
        area_days, ["guname", "day"], order_cols, ["area_name"]
    ).select("guname", "day", "area_name", *_CROWD_LEVEL, *forecast_cols, *order_cols)

    listings = inputs.table("cultural_event").select(
        "title", "guname", "place", "is_free", "strtdate", "end_date"
    )
    events = _with_first_active_day(listings, whole_days)
    candidates = lookup(
        events,
        district_days,
        ["guname"],
        "inner",
        in_interval("day", "opening", "end_date"),
    )
    output_cols = ("title", "guname", "place", *_CROWD_LEVEL, "is_free", *forecast_cols)
    latest_outlooks = latest_per_title(
        candidates.select(*order_cols, "area_name", "day", *output_cols), order_cols
    )
    return latest_outlooks.select(
        *output_cols, F.lit(1).cast("long").alias("seq"), "predict_time"
    )


def area_day_outlooks(
    spark: SparkSession,
    data_dir: str,
    latest: Sequence[str] = ("predict_date", "predict_time"),
    air_table: str = "air_history",
) -> DataFrame:
    """Return the last crowd level per area and ``day``, joined to the area's latest forecast.

    Only forecasts that match an air reading in the area's district are considered, ordered by the ``latest`` columns.
    """
    inputs = InputTables(spark, data_dir)
    forecast_levels = (
        inputs.forecasts()
        .select("area_name", "fcst_time", "fcst_congest_level")
        .distinct()
    )
    district_air = inputs.daily_air(air_table).withColumnRenamed("msrstename", "guname")
    joined = join_air_on_target_time(
        inputs.with_district(forecast_levels, "city", how="inner"),
        district_air,
        "guname",
    )
    outlooks = latest_per_key(
        joined, ["area_name"], latest, ["fcst_congest_level"]
    ).select(
        "area_name",
        "guname",
        "predict_date",
        "predict_time",
        "fcst_congest_level",
        *_AIR_SUMMARY,
    )
    readings = inputs.table("population").select("*", _day_string())
    latest_per_day = latest_per_key(
        readings, ["area_name", "day"], ["conn_time", "created_date"]
    )
    return latest_per_day.select("area_name", "day", *_CROWD_LEVEL).join(
        outlooks, "area_name"
    )


def events_with_air(
    spark: SparkSession,
    data_dir: str,
    district: str = DEFAULT_DISTRICT,
    air_table: str = "air_history",
) -> DataFrame:
    """Join a district's events to all of its daily air readings, regardless of the event dates."""
    inputs = InputTables(spark, data_dir)
    events = filter_district(inputs.table("cultural_event"), district).select(
        *EVENT_FIELDS
    )
    daily_air = filter_district(inputs.daily_air(air_table), district, "msrstename")
    # Safe to broadcast at any table size: a single district has one row per calendar day.
    joined = events.join(F.broadcast(daily_air), F.col("guname") == F.col("msrstename"))
    return project_joined(
        joined, events, before=[], after=["msr_date", "msr_time", *_AIR_DETAIL]
    )


def events_with_conditions(
    spark: SparkSession,
    data_dir: str,
    district: str = DEFAULT_DISTRICT,
    air_table: str = "air_history",
) -> DataFrame:
    """Left join ``events_with_air`` to the latest weather on the exact air measurement time.

    The weather is the most recently loaded across all grid cells and is not specific to the district.
    For per-district conditions, see ``event_conditions_now``.
    """
    latest_weather = get_latest_weather(InputTables(spark, data_dir).table("weather"))
    joined = left_join_latest_weather(
        events_with_air(spark, data_dir, district, air_table), latest_weather
    )
    return joined.select(
        "latest_date", "latest_time", *EVENT_FIELDS, "t1h", "rn1", "reh", *_AIR_DETAIL
    )


def get_latest_weather(weather: DataFrame) -> DataFrame:
    """Return exactly one row with the last loaded temperature, rain and humidity, and their maximum date and time."""
    latest_observations = latest_per_category(filter_categories(weather, CONDITIONS))
    return latest_observations.agg(*max_date_and_time(), *conditional_max(CONDITIONS))


def left_join_latest_weather(air: DataFrame, latest_weather: DataFrame) -> DataFrame:
    """Left join air readings to the single row from :func:`get_latest_weather` on date and time."""
    join_condition = (F.col("msr_date") == F.col("latest_date")) & (
        F.col("msr_time") == F.col("latest_time")
    )
    return air.join(F.broadcast(latest_weather), join_condition, "left")


def area_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's latest crowd level, with the latest temperature and one event for its district."""
    return build_area_snapshot(
        *map(InputTables(spark, data_dir).table, SNAPSHOT_TABLES)
    )


def build_area_snapshot(
    population: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    area_district: DataFrame,
    district_grid: DataFrame,
) -> DataFrame:
    """Filter :func:`join_area_context` to rows that have both a temperature observation and an event.

    The title filter runs after the event is selected. If the placeholder title sorts first, the district's
    areas are dropped even when it has other events.
    """
    areas = join_area_context(population, weather, events, area_district, district_grid)
    complete_areas = drop_sentinel(
        areas.filter(F.col("base_date").isNotNull()), "title", PLACEHOLDER_TITLE
    )
    return complete_areas.drop("base_date", "base_time")


def join_area_context(
    population: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    area_district: DataFrame,
    district_grid: DataFrame,
) -> DataFrame:
    """Join each area's latest reading to its grid cell's latest temperature and its district's first event by title.

    Each input is deduplicated to one row per key before joining. Columns without a match are null.
    """
    latest_readings = latest_per_area(population).select(
        "area_name", "conn_time", "area_congest"
    )
    temperatures = latest_per_key(
        filter_categories(weather, [TEMPERATURE]),
        CELL_KEY,
        ["base_date", "base_time", "created_date"],
    ).select(*CELL_KEY, "base_date", "base_time", F.col("obsr_value").alias("temp"))
    first_events = first_per_key(
        events.select("guname", *_EVENT_LABEL), ["guname"], ascending(*_EVENT_LABEL)
    )
    cells = district_grid.select(F.col("region").alias("guname"), *CELL_KEY)
    districts = lookup(cells, temperatures, CELL_KEY).join(
        first_events, "guname", "full"
    )
    joined = latest_readings.join(
        lookup(area_district, districts, ["guname"]), "area_name", "left"
    )
    area_cols = ("conn_time", "guname", "area_name", "area_congest")
    return joined.select(
        *area_cols,
        "base_date",
        "base_time",
        "temp",
        "codename",
        "title",
        "date_range",
        "place",
    )


def _day_string() -> Column:
    return extract_date("conn_time").cast("string").alias("day")


def _with_first_active_day(events: DataFrame, whole_days: bool) -> DataFrame:
    """Add ``opening``, the inclusive lower bound for matching date strings to the event."""
    return events.withColumn(
        "opening", F.substring("strtdate", 1, 10) if whole_days else F.col("strtdate")
    )
