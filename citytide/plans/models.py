"""Per-area crowd models trained on population readings.

Both predictors store a few parameters per area and hour. They are fitted with aggregations and applied
with a join, so each model is distributed across the cluster like any other table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytide.functions.times import (
    TimestampLike,
    is_weekend,
    combine_date_and_time,
    timestamp_ntz_literal,
)
from citytide.operators.joins import as_of_join, lookup
from citytide.operators.shaping import value_if
from citytide.plans.inputs import InputTables
from citytide.schemas import CELL_KEY, CROWD_LEVELS, RAIN
from citytide.sinks.modes import publish_table
from citytide.sinks.table import ByBucket
from citytide.storage import materialize

log = logging.getLogger(__name__)

DEFAULT_CUT = "2024-01-12 00:00:00"

_SLOT = ("area_name", "hour", "weekend")

# Smoothing weight: the number of readings at which a slot's own mean weighs as much as its area's prior.
_PATTERN_WEIGHT = 4
_RAIN_LOOK_BACK = timedelta(hours=3)
_MOST_RESTARTS, _LEAST_RESTARTS = 10, 2


def crowd_size_model(
    spark: SparkSession,
    data_dir: str,
    cut: TimestampLike = DEFAULT_CUT,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict crowd sizes from ``cut`` onward using each area's weekly profile fitted on earlier readings.

    The errors of the model and of a per-area mean baseline are logged and published as
    ``crowd_size_scores``.
    """
    predictions = materialize(
        _predict_crowd_sizes(InputTables(spark, data_dir), cut), "predictions"
    )
    _publish_metrics(
        _evaluate_size_predictions(predictions), "crowd_size_scores", warehouse
    )
    return predictions.drop("baseline")


def crowd_size_scores(
    spark: SparkSession, data_dir: str, cut: TimestampLike = DEFAULT_CUT
) -> DataFrame:
    """Return the size model's and baseline's mean absolute error on held-out readings of areas seen in training."""
    return _evaluate_size_predictions(
        _predict_crowd_sizes(InputTables(spark, data_dir), cut)
    )


def congestion_level_model(
    spark: SparkSession,
    data_dir: str,
    cut: TimestampLike = DEFAULT_CUT,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict an area's congestion level from time and rainfall, as a fallback for crowd feed outages.

    Trains on readings before ``cut`` and predicts the rest. The accuracies of the model and of a
    majority-class baseline are logged and published as ``congestion_level_scores``.
    """
    predictions = materialize(
        _predict_crowd_levels(InputTables(spark, data_dir), cut), "predictions"
    )
    _publish_metrics(
        _evaluate_level_predictions(predictions), "congestion_level_scores", warehouse
    )
    return predictions.drop("baseline")


def congestion_level_scores(
    spark: SparkSession, data_dir: str, cut: TimestampLike = DEFAULT_CUT
) -> DataFrame:
    """Return the level model's and baseline's accuracy on held-out readings."""
    return _evaluate_level_predictions(
        _predict_crowd_levels(InputTables(spark, data_dir), cut)
    )


def area_rhythm_clusters(
    spark: SparkSession, data_dir: str, kinds: int = 4
) -> DataFrame:
    """Group areas into up to ``kinds`` clusters by daily profile, using k-means over 24 hourly means.

    Each profile is normalized by its own mean, so an area's size has no effect. Areas with a zero
    mean or no readings in any hour of the day are excluded.
    """
    by_area_hour = (
        InputTables(spark, data_dir)
        .sized_readings()
        .groupBy("area_name", F.hour("conn_time").alias("hour"))
    )
    means_by_hour = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    hourly_means = (
        by_area_hour.agg(F.avg("size").alias("mean"))
        .filter(F.col("mean") > 0)
        .groupBy("area_name")
        .agg(means_by_hour.alias("means"), F.avg("mean").alias("level"))
        .filter(F.array_size("means") == 24)
    )
    peak_hour = (
        (F.array_position("means", F.array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour")
    )
    profile = F.transform("means", lambda mean: mean / F.col("level")).alias("profile")
    area_profiles = materialize(
        hourly_means.select("area_name", peak_hour, profile), "profiles"
    )

    kinds = area_profiles.select("profile").distinct().limit(kinds).count()
    if kinds < 2:
        clustered_df = area_profiles.withColumn("cluster_no", F.lit(0))
    else:
        features_df = area_profiles.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        clustered_df = (
            _fit_best_kmeans(features_df, kinds).transform(features_df).drop("features")
        )
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(24)])
    centroids = clustered_df.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered_df.join(F.broadcast(centroids), "cluster_no").select(
        "area_name", "peak_hour", "cluster_no", distance.alias("distance")
    )


def _fit_best_kmeans(features_df: DataFrame, kinds: int) -> KMeansModel:
    """Return the lowest-cost fit with no empty cluster, trying extra seeds only while every fit has one."""
    candidates = []
    for seed in range(_MOST_RESTARTS):
        model = KMeans(
            k=kinds, seed=seed, maxIter=100, initSteps=3, predictionCol="cluster_no"
        ).fit(features_df)
        num_empty_clusters = kinds - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates.append((num_empty_clusters, model.summary.trainingCost, seed, model))
        if len(candidates) >= _LEAST_RESTARTS and min(candidates)[0] == 0:
            return min(candidates)[-1]
    raise RuntimeError(
        f"each of {_MOST_RESTARTS} fits left one of the {kinds} kinds without an area"
    )


def _predict_crowd_sizes(inputs: InputTables, cut: TimestampLike) -> DataFrame:
    sizes = inputs.sized_readings().select("area_name", "conn_time", "size")
    # On a log scale, hour and weekend effects are additive and spikes barely affect the mean.
    log_size = F.log1p(F.greatest("size", F.lit(0)))
    readings = materialize(
        _add_time_features_and_split(sizes, cut), "readings"
    ).withColumn("log_size", log_size)
    area_means = (
        readings.filter("training")
        .groupBy("area_name")
        .agg(F.avg("size").alias("baseline"))
    )
    model = _fit_weekly_profile(readings, ["log_size"]).join(
        area_means, "area_name", "left"
    )
    return lookup(
        readings.filter("NOT training"), materialize(model, "model"), _SLOT
    ).select(
        "area_name",
        "conn_time",
        F.col("size").alias("actual_size"),
        F.greatest(F.expm1("usual_log_size"), F.lit(0.0)).alias("predicted_size"),
        "baseline",
    )


def _evaluate_size_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("baseline").isNotNull()).agg(
        F.lit("mean_absolute_error").alias("measure"),
        F.count("*").alias("readings"),
        F.avg(F.abs(F.col("predicted_size") - F.col("actual_size"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("actual_size"))).alias("baseline"),
    )


def _predict_crowd_levels(inputs: InputTables, cut: TimestampLike) -> DataFrame:
    """Predict levels with naive Bayes, scoring each as P(level | slot) * P(rain state | level)."""
    level = F.col("area_congest")
    labelled_df = (
        inputs.readings()
        .filter(level.isin(*CROWD_LEVELS))
        .select("area_name", "conn_time", level)
    )
    rain = inputs.observations(RAIN).select(
        *CELL_KEY,
        combine_date_and_time("base_date", "base_time").alias("measured"),
        "obsr_value",
    )
    with_rain = as_of_join(
        inputs.with_district(labelled_df, *CELL_KEY),
        rain,
        CELL_KEY,
        "conn_time",
        "measured",
        _RAIN_LOOK_BACK,
    )
    features_df = _add_time_features_and_split(
        with_rain.select(*labelled_df.columns, (F.col("obsr_value") > 0).alias("wet")),
        cut,
    )
    readings = materialize(features_df, "readings")

    is_raining = F.col("wet")
    majority_level, rain_prob = _compute_level_priors(readings.filter("training"))

    def score_level(name: str) -> Column:
        likelihood = (
            F.when(is_raining, rain_prob[name])
            .when(~is_raining, 1 - rain_prob[name])
            .otherwise(1.0)
        )
        return F.struct(
            (F.col(f"usual_{name}") * likelihood).alias("weight"),
            F.lit(name).alias("level"),
        )

    one_hot_df = readings.withColumns(
        {name: (level == name).cast("double") for name in CROWD_LEVELS}
    )
    model = materialize(_fit_weekly_profile(one_hot_df, CROWD_LEVELS), "model")
    return lookup(readings.filter("NOT training"), model, _SLOT).select(
        *labelled_df.columns,
        F.greatest(*map(score_level, CROWD_LEVELS))["level"].alias("predicted_level"),
        F.lit(majority_level).alias("baseline"),
    )


def _compute_level_priors(training: DataFrame) -> tuple[str, dict[str, float]]:
    """Return the most frequent level and each level's rain probability, smoothed towards the overall rate."""
    is_raining = F.col("wet")
    overall_rain_prob = (F.count_if(is_raining) + 1) / (F.count(is_raining) + 2)

    def aggregate_level_stats(name: str) -> Column:
        has_level = F.col("area_congest") == name
        rain_count = F.count_if(has_level & is_raining)
        observed_count = F.count_if(has_level & is_raining.isNotNull())
        rain_prob = (rain_count + overall_rain_prob * _PATTERN_WEIGHT) / (
            observed_count + _PATTERN_WEIGHT
        )
        return F.struct(
            F.count_if(has_level).alias("readings"), rain_prob.alias("wet_share")
        ).alias(name)

    level_stats = training.agg(*map(aggregate_level_stats, CROWD_LEVELS)).first()
    majority_level = max(CROWD_LEVELS, key=lambda name: level_stats[name].readings)
    return majority_level, {name: level_stats[name].wet_share for name in CROWD_LEVELS}


def _evaluate_level_predictions(predictions: DataFrame) -> DataFrame:
    level = F.col("area_congest")
    return predictions.agg(
        F.lit("accuracy").alias("measure"),
        F.count("*").alias("readings"),
        F.avg((F.col("predicted_level") == level).cast("double")).alias("model"),
        F.avg((F.col("baseline") == level).cast("double")).alias("baseline"),
    )


def _add_time_features_and_split(readings: DataFrame, cut: TimestampLike) -> DataFrame:
    event_time = F.col("conn_time")
    return readings.withColumns(
        {
            "hour": F.hour(event_time),
            "weekend": is_weekend(event_time),
            "training": event_time < timestamp_ntz_literal(cut),
        }
    )


def _fit_weekly_profile(readings: DataFrame, values: Sequence[str]) -> DataFrame:
    """Estimate ``usual_<value>`` for every slot that has a reading, using only the training readings.

    An area's prior is its hourly mean plus one weekend offset shared by all hours, as there is too little
    weekend data to fit an offset per hour. Unseen hours or areas fall back to the adjacent hours, then the
    area mean, then the global mean. The windows run over slots, of which an area has at most 48.
    """
    training = F.col("training")
    weekend = F.col("weekend")
    count = F.col("count")
    slot_stats = readings.groupBy(*_SLOT).agg(
        F.count_if(training).alias("count"),
        *[F.avg(value_if(training, value)).alias(value) for value in values],
    )
    global_means = slot_stats.agg(
        *[F.avg(value).alias(value) for value in values]
    ).first()
    area_window = Window.partitionBy("area_name")
    hour_window = area_window.orderBy("hour").rangeBetween(0, 0)
    adjacent_window = area_window.orderBy("hour").rangeBetween(-1, 1)

    def compute_hourly_offset(col_name: str) -> Column:
        return F.max(value_if(weekend, col_name)).over(hour_window) - F.max(
            value_if(~weekend, col_name)
        ).over(hour_window)

    def compute_area_offset(col_name: str) -> Column:
        return F.coalesce(
            F.when(weekend, F.avg(f"shift_{col_name}").over(area_window)), F.lit(0.0)
        )

    def compute_smoothed_mean(col_name: str) -> Column:
        weekday_value = F.col(col_name) - F.col(f"shift_{col_name}")
        fallbacks = [
            F.avg(weekday_value).over(adjacent_window),
            F.avg(weekday_value).over(area_window),
            F.lit(global_means[col_name] or 0.0),
        ]
        hourly_mean = F.try_divide(
            F.sum(weekday_value * count).over(hour_window),
            F.sum(count).over(hour_window),
        )
        prior = F.coalesce(hourly_mean, *fallbacks) + F.col(f"shift_{col_name}")
        return (count * F.coalesce(col_name, F.lit(0.0)) + _PATTERN_WEIGHT * prior) / (
            count + _PATTERN_WEIGHT
        )

    return (
        slot_stats.withColumns(
            {f"shift_{value}": compute_hourly_offset(value) for value in values}
        )
        .withColumns({f"shift_{value}": compute_area_offset(value) for value in values})
        .select(
            *_SLOT,
            *[compute_smoothed_mean(value).alias(f"usual_{value}") for value in values],
        )
    )


def _publish_metrics(metrics_df: DataFrame, name: str, warehouse: str | None) -> None:
    metric = publish_table(metrics_df, name, ByBucket("measure", 1), warehouse).first()
    log.info(
        "%s: %s is %s against a baseline of %s",
        name,
        metric.measure,
        metric.model,
        metric.baseline,
    )
