"""Reports that join population, air quality and weather data by district and time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import (
    TimestampLike,
    extract_date,
    hour_start,
    combine_date_and_time,
    timestamp_ntz_literal,
)
from citytide.operators.joins import as_of_join, lookup
from citytide.operators.latest import (
    latest_observation_version,
    latest_per_area,
    latest_per_key,
)
from citytide.operators.places import join_district, join_grid
from citytide.operators.shaping import filter_categories, pivot_measures
from citytide.plans.inputs import InputTables, is_busy
from citytide.schemas import CELL_KEY, RAIN, TEMPERATURE
from citytide.sinks.modes import publish_table
from citytide.sinks.table import ByDay


def event_conditions_now(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-01-14 15:00:00"
) -> DataFrame:
    """Return events active on the ``as_of`` date, with the latest district air, weather and congestion at that time."""
    inputs = InputTables(spark, data_dir)
    as_of_ts = timestamp_ntz_literal(as_of)

    def get_latest_as_of(
        df: DataFrame, keys: list[str], date_col: str, time_col: str
    ) -> DataFrame:
        # The date predicate is redundant, but unlike the timestamp predicate it is pushed down to the Parquet scan.
        filtered_df = df.filter(
            (F.col(date_col) <= extract_date(as_of_ts))
            & (combine_date_and_time(date_col, time_col) <= as_of_ts)
        )
        return latest_per_key(filtered_df, keys, [date_col, time_col, "created_date"])

    air_df = get_latest_as_of(
        inputs.table("air_history"), ["msrstename"], "msr_date", "msr_time"
    )
    categories = (TEMPERATURE, RAIN)
    observations_df = filter_categories(inputs.table("weather"), categories)
    latest_observations_df = get_latest_as_of(
        observations_df, [*CELL_KEY, "category"], "base_date", "base_time"
    )
    weather_df = join_grid(
        pivot_measures(latest_observations_df, CELL_KEY, categories),
        inputs.table("district_grid"),
        "guname",
    )
    areas_df = latest_per_area(
        inputs.table("population").filter(F.col("conn_time") <= as_of_ts)
    )
    areas_by_district = inputs.with_district(
        areas_df.select("area_name", "area_congest"), how="inner"
    ).groupBy("guname")
    congestion_df = areas_by_district.agg(
        F.count("*").alias("areas"), F.count_if(is_busy()).alias("busy_areas")
    )

    active_events_df = inputs.events().filter(
        extract_date(as_of_ts).between(F.col("start_day"), F.col("end_day"))
    )
    with_air_df = join_district(
        active_events_df, air_df.select("msrstename", "grade", "pm25"), "left"
    )
    weather_congestion_df = weather_df.drop(*CELL_KEY).join(
        congestion_df, "guname", "full"
    )
    return lookup(with_air_df, weather_congestion_df, ["guname"]).fillna(
        0, ["areas", "busy_areas"]
    )


def district_hourly_conditions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one wide row per district and hour from that hour's latest population, air and temperature readings."""
    inputs = InputTables(spark, data_dir)

    def get_latest_per_hour(
        df: DataFrame, keys: list[str], measured_at: Column
    ) -> DataFrame:
        bucketed_df = df.withColumn("measured_at", measured_at).withColumn(
            "hour_start", hour_start("measured_at")
        )
        return latest_per_key(
            bucketed_df, [*keys, "hour_start"], ["measured_at", "created_date"]
        )

    join_keys = ["guname", "hour_start"]
    areas_df = get_latest_per_hour(
        inputs.table("population"), ["area_name"], F.col("conn_time")
    )
    district_areas_df = inputs.with_district(
        areas_df.select("area_name", "hour_start", "area_population_max"), how="inner"
    )
    population_df = district_areas_df.groupBy(*join_keys).agg(
        F.count("*").alias("areas"), F.sum("area_population_max").alias("people")
    )
    latest_air_df = get_latest_per_hour(
        inputs.table("air_history"),
        ["msrstename"],
        combine_date_and_time("msr_date", "msr_time"),
    )
    air_df = latest_air_df.select(
        F.col("msrstename").alias("guname"), "hour_start", "grade", "pm25"
    )
    temperatures_df = get_latest_per_hour(
        _read_temperatures(inputs),
        list(CELL_KEY),
        combine_date_and_time("base_date", "base_time"),
    )
    weather_df = join_grid(
        temperatures_df.select(*CELL_KEY, "hour_start", "t1h"),
        inputs.table("district_grid"),
        "guname",
    ).drop(*CELL_KEY)

    hourly_df = (
        population_df.join(air_df, join_keys, "full")
        .join(weather_df, join_keys, "full")
        .fillna({"areas": 0})
    )
    return publish_table(
        hourly_df, "district_hourly_conditions", ByDay("hour_start"), warehouse
    )


def readings_with_conditions(
    spark: SparkSession, data_dir: str, look_back_hours: int = 3
) -> DataFrame:
    """As-of join each population reading to its district's latest air and temperature within ``look_back_hours``."""
    inputs = InputTables(spark, data_dir)
    look_back = timedelta(hours=look_back_hours)
    readings_df = inputs.with_district(
        inputs.readings().select("area_name", "conn_time", "area_congest"), *CELL_KEY
    )
    air_df = inputs.air_readings().select(
        F.col("msrstename").alias("guname"),
        F.col("measured_at").alias("air_time"),
        "grade",
        "pm25",
    )
    weather_df = latest_observation_version(_read_temperatures(inputs)).select(
        *CELL_KEY,
        combine_date_and_time("base_date", "base_time").alias("weather_time"),
        "t1h",
    )
    with_air_df = as_of_join(
        readings_df, air_df, ["guname"], "conn_time", "air_time", look_back
    )
    return as_of_join(
        with_air_df, weather_df, CELL_KEY, "conn_time", "weather_time", look_back
    ).select(
        "area_name",
        "conn_time",
        "guname",
        "area_congest",
        "air_time",
        "grade",
        "pm25",
        "weather_time",
        "t1h",
    )


def _read_temperatures(inputs: InputTables) -> DataFrame:
    return filter_categories(inputs.table("weather"), [TEMPERATURE]).withColumnRenamed(
        "obsr_value", "t1h"
    )
