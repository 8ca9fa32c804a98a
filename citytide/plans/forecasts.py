"""Accuracy and coverage reports for the crowd forecasts supplied by the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytide.functions.times import DAY, HOUR, extract_date, time_slot_index
from citytide.operators.joins import lookup
from citytide.operators.latest import latest_per_key
from citytide.operators.shaping import value_if, filter_not_null
from citytide.operators.sizing import fits_broadcast, estimate_task_count
from citytide.plans.inputs import InputTables, midpoint
from citytide.schemas import (
    FORECAST_BOUNDS,
    FORECAST_KEY,
    POPULATION_BOUNDS,
    POPULATION_KEY,
)
from citytide.sinks.modes import publish_table
from citytide.sinks.table import ByDay

# Log2 of the number of HyperLogLog registers (lgConfigK); 16 gives a standard error of 0.4%.
_SKETCH_BITS = 16


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crowd forecast bias, MAE and RMSE per area and lead time. A positive error is an overestimate."""
    signed_error = midpoint(*FORECAST_BOUNDS) - midpoint(*POPULATION_BOUNDS)
    error = F.col("error")
    return (
        _join_actuals(InputTables(spark, data_dir), FORECAST_BOUNDS, POPULATION_BOUNDS)
        .select("area_name", _lead_hours(), signed_error.alias("error"))
        .dropna()
        .groupBy("area_name", "lead_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasts against a persistence baseline (the crowd size at issue time), per city and lead time.

    ``skill`` is the relative reduction in MAE from the baseline; a negative value means the forecast is worse.
    """
    inputs = InputTables(spark, data_dir)
    num_partitions = estimate_task_count(inputs.table("forecast"))
    # Force a sort-merge join: with a reading per issue, this side is far larger than its narrow projection suggests.
    baseline = (
        inputs.sized_readings()
        .select(*POPULATION_KEY, "size")
        .repartition(num_partitions, *POPULATION_KEY)
        .hint("merge")
    )
    actual_size = midpoint(*POPULATION_BOUNDS)
    signed_error = midpoint(*FORECAST_BOUNDS) - actual_size
    errors = {
        "forecast_error": F.col("miss"),
        "no_change_error": F.col("size") - F.col("outcome"),
    }
    pairs = (
        _join_actuals(inputs, FORECAST_BOUNDS, POPULATION_BOUNDS)
        .select(
            *POPULATION_KEY,
            _lead_hours(),
            signed_error.alias("miss"),
            actual_size.alias("outcome"),
        )
        .filter(F.col("miss").isNotNull())
        .repartition(num_partitions, *POPULATION_KEY)
        .join(baseline, list(POPULATION_KEY))
    )
    # The join spreads each area across all partitions, but partial aggregation by city is still effective.
    can_broadcast = fits_broadcast(inputs.table("area_district")) and fits_broadcast(
        inputs.table("district_grid")
    )
    agg_input = inputs.with_district(pairs, "city") if can_broadcast else pairs
    error_sums = agg_input.groupBy(
        "city" if can_broadcast else "area_name", "lead_hours"
    ).agg(
        F.count("*").alias("count"),
        *[F.sum(F.abs(error)).alias(name) for name, error in errors.items()],
    )
    return (
        (error_sums if can_broadcast else inputs.with_district(error_sums, "city"))
        .groupBy("city", "lead_hours")
        .agg(
            F.sum("count").alias("pairs"),
            *[(F.sum(name) / F.sum("count")).alias(name) for name in errors],
        )
        .withColumn("skill", 1 - F.try_divide("forecast_error", "no_change_error"))
    )


def forecast_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-city confusion matrix of congestion levels, as counts and as shares of each forecast level."""
    inputs = InputTables(spark, data_dir)
    level_cols = ["fcst_congest_level", "area_congest"]
    pairs = _join_actuals(inputs, ["fcst_congest_level"], ["area_congest"]).dropna(
        subset=level_cols
    )
    area_counts = pairs.groupBy("area_name", *level_cols).count()
    city_counts = (
        inputs.with_district(area_counts, "city")
        .groupBy("city", *level_cols)
        .agg(F.sum("count").alias("pairs"))
    )
    forecast_level_window = Window.partitionBy("city", "fcst_congest_level")
    return city_counts.withColumn(
        "share", F.col("pairs") / F.sum("pairs").over(forecast_level_window)
    )


def forecast_with_district_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecast per area and target time to the district's air quality reading at that exact time."""
    inputs = InputTables(spark, data_dir)
    forecast_cols = ("conn_time", "fcst_congest_level", *FORECAST_BOUNDS)
    forecasts = inputs.with_district(
        get_latest_forecasts(inputs.forecasts()).select(
            "area_name", "fcst_time", *forecast_cols
        )
    )
    air_quality = inputs.air_readings().select(
        F.col("msrstename").alias("guname"),
        F.col("measured_at").alias("fcst_time"),
        "grade",
        "pm10",
        "pm25",
    )
    return lookup(forecasts, air_quality, ["guname", "fcst_time"]).select(
        *forecasts.columns, "grade", "pm10", "pm25"
    )


def approx_forecast_coverage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the distinct area-hours forecast per issue day and over its trailing 7-day window.

    Publishes one HyperLogLog sketch per day. Sketches are mergeable, so any date range needs only that small table.
    """
    by_issue_day = (
        InputTables(spark, data_dir)
        .forecasts()
        .groupBy(extract_date("conn_time").alias("issue_day"))
    )
    sketch = F.hll_sketch_agg(F.xxhash64("area_name", "fcst_time"), _SKETCH_BITS)
    daily_sketches = by_issue_day.agg(
        F.count("*").alias("row_count"), sketch.alias("targets")
    )
    published = publish_table(
        daily_sketches, "forecast_coverage", ByDay("issue_day"), warehouse
    )
    is_same_day = F.col("days_later") == 0
    return (
        published.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("issue_day", "days_later").alias("issue_day"))
        .agg(
            F.max(value_if(is_same_day, "row_count")).alias("row_count"),
            F.max(value_if(is_same_day, F.hll_sketch_estimate("targets"))).alias(
                "day_targets"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("targets")).alias("week_targets"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued forecast for each area and target time."""
    return latest_per_key(
        forecasts, ["area_name", "fcst_time"], ["conn_time", "created_date"]
    )


def _lead_hours() -> Column:
    """Return the lead time in clock hours from issue to target, for rows produced by :func:`_join_actuals`."""
    return (
        (F.col("hour") - time_slot_index("conn_time", HOUR))
        .cast("int")
        .alias("lead_hours")
    )


def _join_actuals(
    inputs: InputTables, forecast_cols: Sequence[str], actual_cols: Sequence[str]
) -> DataFrame:
    """Join each forecast to its area's latest reading in the target clock ``hour``, keeping the given columns.

    Actuals are collected into one map per area and week. A single shuffle of the forecasts then serves both
    deduplication and the join, and co-locates enough of each area's rows that per-area aggregations shuffle little.
    """
    num_partitions = estimate_task_count(inputs.table("forecast"))
    week = 7 * DAY

    def deduplicate(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return latest_per_key(
            df.repartition(num_partitions, *partition_cols),
            list(dict.fromkeys([*partition_cols, *FORECAST_KEY])),
        )

    target_week = time_slot_index("fcst_time", week)
    target_hour = time_slot_index("fcst_time", HOUR)
    forecasts = inputs.forecasts().select(
        *FORECAST_KEY, *forecast_cols, "created_date", target_week.alias("week")
    )
    readings = filter_not_null(inputs.table("population"), "conn_time").withColumn(
        "hour", time_slot_index("conn_time", HOUR)
    )
    actuals = latest_per_key(
        readings, ["area_name", "hour"], ["conn_time", "created_date"]
    )
    actuals_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*actual_cols)))
    ).alias("by_hour")
    weekly_actuals = actuals.groupBy(
        "area_name", time_slot_index("conn_time", week).alias("week")
    ).agg(actuals_by_hour)
    return (
        lookup(
            forecasts,
            weekly_actuals,
            ["area_name", "week"],
            "inner",
            identity=["conn_time"],
            settle=deduplicate,
        )
        .withColumns(
            {"hour": target_hour, "outcome": F.try_element_at("by_hour", target_hour)}
        )
        .filter(F.col("outcome").isNotNull())
        .select("area_name", "conn_time", "hour", *forecast_cols, "outcome.*")
    )
