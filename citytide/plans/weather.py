"""Daily weather summaries, observation version history, and JSON export in the feed's format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions import payloads
from citytide.functions.text import format_decimal
from citytide.functions.times import format_base_time, combine_date_and_time
from citytide.operators.places import join_grid
from citytide.operators.sequences import versions
from citytide.operators.shaping import with_columns_evaluated_once, value_if
from citytide.operators.sizing import estimate_task_count
from citytide.plans.inputs import InputTables
from citytide.schemas import CELL_KEY, HUMIDITY, RAIN, TEMPERATURE, WEATHER_KEY
from citytide.sinks.modes import publish_table
from citytide.sinks.table import ByDay
from citytide.sources import layouts


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperature range, rain and humidity per district, after corrections and excluding sensor failures."""
    inputs = InputTables(spark, data_dir)
    temperature, rain, humidity = (
        value_if(F.col("category") == category, "obsr_value")
        for category in (TEMPERATURE, RAIN, HUMIDITY)
    )
    metrics = {
        "min_temp": F.min(temperature),
        "max_temp": F.max(temperature),
        "rain_total": F.sum(rain),
        "rainy_hours": F.count_if(rain > 0),
        "mean_humidity": F.avg(humidity),
    }
    by_cell_day = inputs.observations().groupBy(*CELL_KEY, "base_date")
    daily_metrics = by_cell_day.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return join_grid(daily_metrics, inputs.table("district_grid")).select(
        "region", "base_date", *metrics
    )


def weather_version_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the version history (SCD Type 2) of each weather value, which the upsert does not retain."""
    weather = InputTables(spark, data_dir).table("weather")
    num_tasks = estimate_task_count(weather)
    deduplicated = weather.repartition(num_tasks, *CELL_KEY, "created_date").distinct()
    history = versions(
        deduplicated, WEATHER_KEY, "created_date", "obsr_value", num_tasks
    )
    return publish_table(history, "weather_versions", ByDay("base_date"), warehouse)


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize current observations as one JSON message per grid cell and time, parseable with the weather layout."""
    keys = (*CELL_KEY, "base_date", "base_time")
    # Each group has only one value per category, so the collected list stays small.
    items = F.sort_array(
        F.collect_list(F.struct("category", format_decimal("obsr_value").alias("text")))
    )
    messages = (
        InputTables(spark, data_dir)
        .observations()
        .groupBy(*keys)
        .agg(items.alias("items"))
    )
    base_date, base_time = format_base_time(
        combine_date_and_time("base_date", "base_time")
    )

    def build_record(item: Column) -> Column:
        category = item["category"].alias("category")
        value = item["text"].alias("obsrValue")
        return F.struct("baseDate", "baseTime", category, *CELL_KEY, value)

    payload = payloads.json_payload(
        F.transform("items", build_record), layouts.WEATHER.path
    )
    timestamped = with_columns_evaluated_once(
        messages, baseDate=base_date, baseTime=base_time
    )
    return timestamped.select(
        *keys, F.array_size("items").alias("item_count"), payload.alias("payload")
    )
