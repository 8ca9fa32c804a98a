"""Air quality time-series reports. Measures are stored as strings; only plain numeric values are valid."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.text import parse_measure
from citytide.functions.times import HOUR, hour_start, hourly_sequence
from citytide.operators.joins import lookup
from citytide.operators.places import lookup_district
from citytide.operators.sequences import (
    find_episodes,
    with_rolling_24h_totals,
    with_previous,
)
from citytide.operators.shaping import parse_columns, filter_not_null
from citytide.plans.inputs import InputTables
from citytide.schemas import (
    AIR_DAY_KEY,
    AIR_KEY,
    AIR_MEASURES,
    BAD_GRADES,
    CELL_KEY,
    HUMIDITY,
    RAIN,
    TEMPERATURE,
    WIND,
)


def air_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, maximum and coverage of each of the six pollutants per district."""
    measure_aggs = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count("*").alias("readings"),
            F.count(name).alias("usable"),
            F.avg(name).alias("mean_value"),
            F.max(name).alias("max_value"),
        )
        for name in AIR_MEASURES
    ]
    daily_df = (
        _read_air_measures(spark, data_dir, *AIR_MEASURES)
        .groupBy(*AIR_DAY_KEY)
        .agg(F.array(*measure_aggs).alias("measures"))
    )
    return daily_df.select(*AIR_DAY_KEY, F.inline("measures"))


def air_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and sample count of PM10 and PM2.5 at each reading."""
    pm_cols = ("pm10", "pm25")
    readings_df = _read_air_measures(spark, data_dir, *pm_cols).select(
        "msrstename", "measured_at", *pm_cols
    )
    totals_df = with_rolling_24h_totals(
        readings_df, ["msrstename"], "measured_at", pm_cols
    )
    means_df = totals_df.withColumns(
        {
            f"{name}_mean": F.try_divide(f"{name}_sum", f"{name}_count")
            for name in pm_cols
        }
    )
    return means_df.select(
        "msrstename",
        "measured_at",
        "pm10_count",
        "pm10_mean",
        "pm25_count",
        "pm25_mean",
    )


def air_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in each district's PM2.5 series by linear interpolation on the hour."""
    readings_df = (
        _read_air_measures(spark, data_dir, "pm25")
        .select("msrstename", "measured_at", "pm25")
        .dropna()
    )
    current_ts = F.col("measured_at")
    previous_ts = F.col("previous.measured_at")
    output_ts = F.col("moment")
    is_fillable = current_ts - previous_ts <= F.lit(timedelta(hours=max_gap_hours))
    missing_hours = F.when(
        is_fillable,
        F.array_remove(
            hourly_sequence(hour_start(previous_ts) + F.lit(HOUR), current_ts),
            current_ts,
        ),
    )
    timestamps = F.coalesce(
        F.array_append(missing_hours, current_ts), F.array(current_ts)
    )
    interpolated_pm25 = F.col("previous.pm25") + (
        F.col("pm25") - F.col("previous.pm25")
    ) * (
        (output_ts - previous_ts).cast("decimal(18,6)").cast("double")
        / (current_ts - previous_ts).cast("decimal(18,6)").cast("double")
    )
    return (
        with_previous(readings_df, ["msrstename"], "measured_at", carry=["pm25"])
        .withColumn("moment", F.explode(timestamps))
        .select(
            "msrstename",
            output_ts.alias("measured_at"),
            F.when(output_ts < current_ts, interpolated_pm25)
            .otherwise(F.col("pm25"))
            .alias("pm25"),
            (output_ts < current_ts).alias("is_filled"),
        )
    )


def bad_air_episodes(
    spark: SparkSession, data_dir: str, max_pause_hours: int = 2
) -> DataFrame:
    """Find continuous periods of bad or very bad air quality per district, with the peak PM2.5 of each."""
    readings_df = _read_air_measures(spark, data_dir, "pm25")
    max_pause = timedelta(hours=max_pause_hours)
    episodes_df = find_episodes(
        readings_df,
        ["msrstename"],
        "measured_at",
        F.col("grade").isin(*BAD_GRADES),
        max_pause,
        "pm25",
    )
    return episodes_df.withColumnsRenamed(
        {"row_count": "readings", "peak": "peak_pm25"}
    )


def air_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of PM2.5 with temperature, rain, humidity and wind per district.

    The correlation is null if there are fewer than three pairs or either variable is constant.
    """
    inputs = InputTables(spark, data_dir)
    pm25_df = (
        _read_air_measures(spark, data_dir, "pm25").select(*AIR_KEY, "pm25").dropna()
    )
    with_grid_df = lookup_district(
        pm25_df, inputs.table("district_grid"), *CELL_KEY, on="msrstename", how="inner"
    )
    weather_df = inputs.observations(TEMPERATURE, RAIN, HUMIDITY, WIND)
    renamed_weather_df = weather_df.withColumnsRenamed(
        {"base_date": "msr_date", "base_time": "msr_time"}
    )
    pairs_df = lookup(
        with_grid_df, renamed_weather_df, [*CELL_KEY, "msr_date", "msr_time"], "inner"
    )
    has_variance = (F.min("pm25") < F.max("pm25")) & (
        F.min("obsr_value") < F.max("obsr_value")
    )
    pearson = F.try_divide(
        F.covar_pop("pm25", "obsr_value"),
        F.stddev_pop("pm25") * F.stddev_pop("obsr_value"),
    )
    return pairs_df.groupBy("msrstename", "category").agg(
        F.count("*").alias("pairs"),
        F.when(has_variance & (F.count("*") >= 3), pearson).alias("correlation"),
    )


def pm25_imputation_model(
    spark: SparkSession, data_dir: str, min_pairs: int = 10
) -> DataFrame:
    """Impute missing PM2.5 from PM10 using a least-squares linear regression per district.

    The estimate is null for districts with fewer than ``min_pairs`` complete readings or constant PM10.
    """
    pm_df = _read_air_measures(spark, data_dir, "pm10", "pm25").select(
        *AIR_KEY, "pm10", "pm25"
    )
    readings_df = filter_not_null(pm_df, "msrstename", "pm10")
    can_fit = (F.count("*") >= min_pairs) & (F.min("pm10") < F.max("pm10"))
    coefficients_df = (
        readings_df.filter(F.col("pm25").isNotNull())
        .groupBy("msrstename")
        .agg(
            F.count("*").alias("training_pairs"),
            F.when(can_fit, F.regr_slope("pm25", "pm10")).alias("slope"),
            F.regr_intercept("pm25", "pm10").alias("intercept"),
        )
    )
    estimate = F.col("intercept") + F.col("slope") * F.col("pm10")
    return lookup(
        readings_df.filter(F.col("pm25").isNull()), coefficients_df, ["msrstename"]
    ).select(
        *AIR_KEY,
        F.coalesce("training_pairs", F.lit(0)).alias("training_pairs"),
        "slope",
        F.when(estimate < 0, 0.0).otherwise(estimate).alias("pm25_estimate"),
    )


def _read_air_measures(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Load air readings and parse ``measures`` as numbers. Invalid values become null."""
    return parse_columns(
        InputTables(spark, data_dir).air_readings(),
        dict.fromkeys(measures, parse_measure),
    )
