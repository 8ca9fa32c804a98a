"""Common views over the stored tables: latest records, filters, joins and simple aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import (
    HOUR,
    MINUTE,
    TimestampLike,
    split_date_and_time,
    format_base_time,
    hour_start,
    hourly_sequence,
    combine_date_and_time,
    parse_event_time,
    resolve_run_time,
    floor_div_interval,
)
from citytide.operators import latest, places, shaping
from citytide.operators.joins import interval_join, lookup
from citytide.operators.sequences import find_gaps
from citytide.plans import guide
from citytide.plans.inputs import EVENT_KEY, SENSOR_FAILURE_THRESHOLD, InputTables
from citytide.schemas import CATEGORIES, CELL_KEY, PLACEHOLDER_TITLE
from citytide.sources.tables import read_table


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded observation for each grid cell, time and category."""
    return latest.latest_observation_version(read_table(spark, data_dir, "weather"))


def weather_of_categories(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = guide.CONDITIONS
) -> DataFrame:
    """Filter ``current_weather`` to ``categories``, by default temperature, rain and humidity."""
    return shaping.filter_categories(current_weather(spark, data_dir), categories)


def cell_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five weather categories into columns per grid cell and time, including cells with no district."""
    return shaping.pivot_measures(
        read_table(spark, data_dir, "weather"),
        [*CELL_KEY, "base_date", "base_time"],
        CATEGORIES,
    )


def district_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``current_weather`` in long format, with one row per observation and district in its grid cell."""
    return places.join_grid(
        current_weather(spark, data_dir), read_table(spark, data_dir, "district_grid")
    )


def weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with each category's maximum, excluding sensor failures but including superseded values."""
    valid_observations = read_table(spark, data_dir, "weather").filter(
        F.abs("obsr_value") < SENSOR_FAILURE_THRESHOLD
    )
    return valid_observations.agg(*shaping.conditional_max(CATEGORIES))


def last_loaded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded observation per category, to help detect stale categories."""
    return latest.latest_per_category(read_table(spark, data_dir, "weather"))


def weather_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row summary of the latest weather used by ``events_with_conditions``."""
    return guide.get_latest_weather(read_table(spark, data_dir, "weather"))


def weather_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing hours between each grid cell's first and last observation, in the API's request format."""
    return _find_missing_hours(_read_cell_hours(spark, data_dir), until=F.lit(None))


def missing_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours to backfill per grid cell: interior gaps, plus trailing hours up to the latest of any cell."""
    hours = _read_cell_hours(spark, data_dir)
    return _find_missing_hours(hours, until=hours.agg(F.max("hour")).scalar())


def _read_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    observation_hour = hour_start(
        combine_date_and_time("base_date", "base_time")
    ).alias("hour")
    return read_table(spark, data_dir, "weather").select(*CELL_KEY, observation_hour)


def _find_missing_hours(hours: DataFrame, until: Column) -> DataFrame:
    gaps = find_gaps(hours, CELL_KEY, "hour", HOUR).withColumn(
        "end", F.coalesce(F.col("next_seen") - F.lit(HOUR), until)
    )
    missing_hour = F.explode(
        hourly_sequence(F.col("last_seen") + F.lit(HOUR), F.col("end"))
    )
    base_date, base_time = format_base_time("hour")
    return gaps.withColumn("hour", missing_hour).select(
        *CELL_KEY, base_date.alias("base_date"), base_time.alias("base_time")
    )


def daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest air quality reading for each district and day."""
    return InputTables(spark, data_dir).daily_air()


def daily_air_with_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each district's daily air quality to the latest weather on exact date and time."""
    return guide.left_join_latest_weather(
        daily_air(spark, data_dir), weather_headline(spark, data_dir)
    )


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each forecast."""
    return latest.latest_forecast_version(read_table(spark, data_dir, "forecast"))


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored forecasts and distinct areas per target date and time. Null target times form their own group."""
    target_date, target_time = split_date_and_time("fcst_time")
    by_target = read_table(spark, data_dir, "forecast").groupBy(
        target_date.cast("string").alias("predict_date"),
        target_time.alias("predict_time"),
    )
    return by_target.agg(
        F.count("*").alias("forecast_rows"),
        F.count_distinct("area_name").alias("areas"),
    )


def forecast_levels_by_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts per crowd level whose target time matches their district's daily air quality reading."""
    inputs = InputTables(spark, data_dir)
    forecast_counts = (
        inputs.forecasts()
        .groupBy("area_name", "fcst_time", "fcst_congest_level")
        .count()
    )
    air = inputs.daily_air().withColumnRenamed("msrstename", "guname")
    joined = guide.join_air_on_target_time(
        inputs.with_district(forecast_counts, how="inner"),
        air,
        "guname",
        partial(lookup, how="inner"),
    )
    by_level = joined.groupBy(
        "guname", "predict_date", "predict_time", "grade", "fcst_congest_level"
    )
    return by_level.agg(F.sum("count").alias("forecasts"))


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crowd reading for each area."""
    return latest.latest_per_area(read_table(spark, data_dir, "population"))


def readings_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one crowd reading per area and time, enriched with the area's district."""
    inputs = InputTables(spark, data_dir)
    return places.lookup_area(inputs.readings(), inputs.table("area_district"))


def area_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = "2024-01-15 02:00:00",
) -> DataFrame:
    """Return the age in minutes of each area's latest reading at ``as_of``; pass None for the current time.

    Readings after ``as_of`` are ignored, so areas that had not reported by then are omitted.
    """
    readings_as_of = read_table(spark, data_dir, "population").filter(
        F.col("conn_time") <= resolve_run_time(as_of)
    )
    areas = readings_as_of.groupBy("area_name").agg(
        F.max("conn_time").alias("last_seen")
    )
    return areas.withColumn(
        "age_minutes",
        floor_div_interval(resolve_run_time(as_of) - F.col("last_seen"), MINUTE),
    )


def area_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered ``area_snapshot`` for every area. Nulls show why an area is excluded from the snapshot."""
    return guide.join_area_context(
        *map(InputTables(spark, data_dir).table, guide.SNAPSHOT_TABLES)
    )


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored event listings, keeping the earliest load time of each."""
    return shaping.distinct_rows(read_table(spark, data_dir, "cultural_event"))


def titled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings whose title is neither null nor the placeholder."""
    return shaping.drop_sentinel(
        read_table(spark, data_dir, "cultural_event"), "title", PLACEHOLDER_TITLE
    )


def newest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded listing for each non-placeholder title."""
    return latest.latest_per_title(titled_listings(spark, data_dir), ["created_date"])


def district_listings(
    spark: SparkSession, data_dir: str, district: str = guide.DEFAULT_DISTRICT
) -> DataFrame:
    """Return the stored listings for ``district``."""
    return shaping.filter_district(
        read_table(spark, data_dir, "cultural_event"), district
    )


def running_listings(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = "2024-01-14 15:00:00",
    whole_days: bool = False,
) -> DataFrame:
    """Return the listings active at ``as_of``, which a refresh would keep; pass None for the current time."""
    return shaping.filter_active_events(
        read_table(spark, data_dir, "cultural_event"),
        resolve_run_time(as_of),
        whole_days,
    )


def listings_with_bad_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings whose start or end is not a valid timestamp, or that end before they start."""
    bounds = {
        "starts": parse_event_time("strtdate"),
        "ends": parse_event_time("end_date"),
    }
    listings = read_table(spark, data_dir, "cultural_event").select(
        "hmpg_addr", "title", "strtdate", "end_date"
    )
    return listings.withColumns(bounds).filter(
        ~(F.col("starts") <= F.col("ends")).eqNullSafe(True)
    )


def listings_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored listing with its district's city (first column) and weather grid cell (last columns)."""
    listings = read_table(spark, data_dir, "cultural_event")
    enriched = places.lookup_district(
        listings, read_table(spark, data_dir, "district_grid"), "city", *CELL_KEY
    )
    return shaping.project_joined(enriched, listings, before=["city"], after=CELL_KEY)


def free_and_paid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct free and paid event titles in each district."""
    counts = [
        F.count(shaping.value_if(F.col("is_free") == label, "title")).alias(
            f"{label}_titles"
        )
        for label in ("free", "paid")
    ]
    titles = (
        titled_listings(spark, data_dir).select("guname", "title", "is_free").distinct()
    )
    return titles.groupBy("guname").agg(*counts)


def events_with_newest_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its district's latest air quality reading, dropping events in districts with no monitor."""
    inputs = InputTables(spark, data_dir)
    air = latest.latest_per_key(
        inputs.table("air_history"),
        ["msrstename"],
        ["msr_date", "msr_time", "created_date"],
    )
    return places.join_district(
        inputs.events(),
        air.select("msrstename", "msr_date", "msr_time", "grade", "pm25"),
    )


def event_air_days(
    spark: SparkSession, data_dir: str, closed: str = "both"
) -> DataFrame:
    """Join each event to its district's air quality on each event day. ``closed`` sets which bounds are inclusive."""
    inputs = InputTables(spark, data_dir)
    air = inputs.daily_air().select(
        F.col("msrstename").alias("guname"), "msr_date", "grade", "pm25"
    )
    event_days = interval_join(
        air, inputs.events(), ["guname"], "msr_date", "start_day", "end_day", closed
    )
    return event_days.select(*EVENT_KEY, "msr_date", "grade", "pm25")
