"""Crowd time-series reports: per-area baselines, anomalies and city-level rollups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import (
    extract_date,
    hour_start,
    is_weekend,
    combine_date_and_time,
)
from citytide.operators.joins import lookup
from citytide.operators.latest import (
    ascending,
    descending,
    latest_per_key,
    top_n_per_key,
)
from citytide.operators.quantiles import exact_median, rank_distinct_values
from citytide.operators.sequences import find_episodes
from citytide.operators.shaping import value_if, filter_not_null
from citytide.plans.inputs import InputTables, is_busy
from citytide.schemas import CELL_KEY, RAIN
from citytide.sinks.catalog import named_table

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def population_with_district(
    spark: SparkSession,
    data_dir: str,
    name: str = "population_with_district",
    warehouse: str | None = None,
) -> DataFrame:
    """Publish every stored crowd reading with its district as the catalog table ``name``."""
    inputs = InputTables(spark, data_dir)
    return named_table(
        inputs.with_district(inputs.table("population")), name, warehouse
    )


def crowd_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's mean and median crowd size and share of busy readings by hour, for weekdays and weekends."""
    keys = ("area_name", "is_weekend", "hour_of_day")
    time_cols = {
        "is_weekend": is_weekend("conn_time"),
        "hour_of_day": F.hour("conn_time"),
    }
    readings = InputTables(spark, data_dir).sized_readings().withColumns(time_cols)
    size_counts = rank_distinct_values(
        readings, keys, "size", F.count_if(is_busy()).alias("busy")
    )
    reading_count = F.sum("occurrences")
    return size_counts.groupBy(*keys).agg(
        reading_count.alias("readings"),
        (F.sum(F.col("size") * F.col("occurrences")) / reading_count).alias(
            "mean_size"
        ),
        exact_median("size").alias("median_size"),
        (F.sum("busy") / reading_count).alias("busy_share"),
    )


def crowd_surges(
    spark: SparkSession, data_dir: str, factor: float = 1.5, min_peers: int = 5
) -> DataFrame:
    """Return readings of at least ``factor`` times the median crowd size for their area and hour of day."""
    keys = ("area_name", "hour_of_day")
    hourly = (
        InputTables(spark, data_dir)
        .sized_readings()
        .withColumn("hour_of_day", F.hour("conn_time"))
    )
    readings = filter_not_null(hourly.select(*keys, "conn_time", "size"), *keys)
    size = F.col("size")
    median_size = F.col("usual_size")
    baselines = (
        rank_distinct_values(readings, keys, "size")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("peers"),
            exact_median("size").alias("usual_size"),
        )
        .filter((F.col("peers") >= min_peers) & (median_size > 0))
    )
    surges = lookup(readings, baselines, keys, "inner", size >= median_size * factor)
    return surges.select(
        "area_name",
        "conn_time",
        size.alias("crowd_size"),
        median_size,
        (size / median_size).alias("ratio"),
    )


def crowding_episodes(
    spark: SparkSession, data_dir: str, max_pause_minutes: int = 90
) -> DataFrame:
    """Sessionize each area's consecutive busy or crowded readings into episodes.

    An episode ends at any other reading or at a gap longer than ``max_pause_minutes``.
    """
    readings = InputTables(spark, data_dir).readings()
    max_gap = timedelta(minutes=max_pause_minutes)
    episodes = find_episodes(
        readings,
        ["area_name"],
        "conn_time",
        is_busy(),
        max_gap,
        peak_of="area_population_max",
    )
    return episodes.withColumnsRenamed({"row_count": "readings", "peak": "peak_people"})


def busiest_areas_daily(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` areas by peak population per city and day, with the time each first peaked."""
    inputs = InputTables(spark, data_dir)
    readings = inputs.readings().select(
        "area_name",
        extract_date("conn_time").alias("reading_day"),
        F.col("area_population_max").alias("peak_people"),
        F.col("conn_time").alias("peak_time"),
    )
    peaks = latest_per_key(
        readings.dropna(),
        ["area_name", "reading_day"],
        ["peak_people"],
        ties=["peak_time"],
    )
    peaks_with_city = inputs.with_district(peaks, "city", how="inner")
    rank_order = descending("peak_people") + ascending("area_name")
    ranked = top_n_per_key(
        peaks_with_city, ["city", "reading_day"], rank_order, places, "place_no"
    )
    return ranked.select(
        "city", "reading_day", "place_no", "area_name", "peak_people", "peak_time"
    )


def crowd_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily mean crowd size and size-weighted male share by area, district, city and overall."""
    inputs = InputTables(spark, data_dir)
    size = F.col("size")
    male_rate = F.col("male_rate")
    weight = value_if((size > 0) & male_rate.between(0, 100), size)
    area_daily = (
        inputs.sized_readings()
        .groupBy(extract_date("conn_time").alias("reading_day"), "area_name")
        .agg(
            F.count("*").alias("count"),
            F.sum(size).alias("size"),
            F.sum(weight).alias("weight"),
            F.sum(weight * male_rate).alias("weighted_rate"),
        )
    )
    keys = ("reading_day", "city", "guname", "area_name")
    grain = F.get(
        F.lit(["area", "district", "city", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        inputs.with_district(area_daily, "city")
        .groupingSets([keys[:depth] for depth in (4, 3, 2, 1)], *keys)
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("readings"),
            (F.sum("size") / F.sum("count")).alias("mean_size"),
            (F.sum("weighted_rate") / F.sum("weight")).alias("male_rate"),
        )
        .select("grain", *keys, "readings", "mean_size", "male_rate")
    )


def rain_effect_on_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's mean crowd size in wet and dry hours, using its grid cell's rainfall for that clock hour."""
    inputs = InputTables(spark, data_dir)
    by_area_hour = inputs.sized_readings().groupBy(
        "area_name", hour_start("conn_time").alias("hour")
    )
    area_hourly = by_area_hour.agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    rain = inputs.observations(RAIN).select(
        *CELL_KEY,
        combine_date_and_time("base_date", "base_time").alias("hour"),
        "obsr_value",
    )
    agg_exprs = []
    for prefix, condition in (
        ("wet", F.col("obsr_value") > 0),
        ("dry", F.col("obsr_value") <= 0),
    ):
        reading_count = F.sum(value_if(condition, "count"))
        agg_exprs.append(
            F.coalesce(reading_count, F.lit(0)).alias(f"{prefix}_readings")
        )
        agg_exprs.append(
            (F.sum(value_if(condition, "size")) / reading_count).alias(f"{prefix}_mean")
        )
    return (
        lookup(
            inputs.with_district(area_hourly, *CELL_KEY, how="inner"),
            rain,
            [*CELL_KEY, "hour"],
            "inner",
        )
        .groupBy("area_name")
        .agg(*agg_exprs)
        .select("area_name", "wet_readings", "dry_readings", "wet_mean", "dry_mean")
        .withColumn("wet_to_dry", F.try_divide("wet_mean", "dry_mean"))
    )


def approx_crowd_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the population upper bound per city and hour of day, for alert thresholds.

    Rows are not deduplicated. Each task shuffles one small sketch per group, and the rank error is at most 0.1%.
    """
    inputs = InputTables(spark, data_dir)
    readings = inputs.table("population").select(
        "area_name",
        F.hour("conn_time").alias("hour_of_day"),
        F.col("area_population_max").cast("double").alias("size"),
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "size", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        inputs.with_district(readings.dropna(), "city")
        .groupBy("city", "hour_of_day")
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
