"""Test sketches against exact aggregates, models against holdout data, and text processing against plain Python."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from citytide.plans import crowds, events, forecasts, models, records, weather
from citytide.plans.inputs_sql import (
    AREA_PLACES,
    OBSERVATIONS,
    READINGS,
    SIZED_READINGS,
)
from citytide.schemas import POPULATION_BOUNDS
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.samples import at, response, write_tables

CUTOFF_SQL = "TIMESTAMP '2024-01-12'"
CONGESTION_LEVELS = ("low", "normal", "busy", "crowded")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""SELECT city, hour(conn_time), list(area_population_max) FROM population
        LEFT JOIN {AREA_PLACES} USING (area_name) WHERE area_population_max IS NOT NULL GROUP BY ALL"""
    groups = {
        (city, hour): np.array(values)
        for city, hour, values in rows_of(run_sql(data_dir, sql))
    }
    for city, hour, count, *estimates in rows_of(
        crowds.approx_crowd_percentiles(spark, data_dir)
    ):
        values = groups.pop((city, hour))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1
    assert not groups


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    sql = """WITH f AS (SELECT conn_time::DATE AS issued, (area_name, fcst_time) AS target FROM forecast
            WHERE fcst_time IS NOT NULL)
        SELECT issued, count(*), count(DISTINCT target),
            (SELECT count(DISTINCT target) FROM f week WHERE week.issued BETWEEN f.issued - 6 AND f.issued)
        FROM f GROUP BY issued ORDER BY issued"""
    estimates = sorted(rows_of(forecasts.approx_forecast_coverage(spark, data_dir)))
    for estimate, exact in zip(estimates, rows_of(run_sql(data_dir, sql)), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_json_payloads_match_observations_and_parse_as_weather_responses(
    spark, awkward_dir, tmp_path
):
    messages = rows_of(weather.json_payload(spark, awkward_dir))
    decoded = []
    for nx, ny, day, time, count, payload in messages:
        items = json.loads(payload)["response"]["body"]["items"]["item"]
        assert len(items) == count and items == sorted(
            items, key=lambda item: item["category"]
        )
        for item in items:
            assert list(item) == [
                "baseDate",
                "baseTime",
                "category",
                "nx",
                "ny",
                "obsrValue",
            ]
            assert list(item.values())[:5] == [
                f"{day:%Y%m%d}",
                time[:2] + time[3:5],
                item["category"],
                nx,
                ny,
            ]
            decoded.append(
                (nx, ny, day, time, item["category"], float(item["obsrValue"]))
            )
    sql = (
        f"SELECT nx, ny, base_date, base_time, category, obsr_value FROM {OBSERVATIONS}"
    )
    assert_same_rows(decoded, rows_of(run_sql(awkward_dir, sql)))

    round_trip_dir = write_tables(
        tmp_path,
        weather_responses=[response(i, row[-1]) for i, row in enumerate(messages)],
    )
    assert_same_rows(
        records.weather_records(spark, round_trip_dir).select("category", "obsr_value"),
        [r[4:] for r in decoded],
    )


def test_duplicate_listings_match_python_reference(spark, data_dir):
    groups = defaultdict(list)
    listings = run_sql(
        data_dir, "SELECT guname, place, strtdate, title FROM cultural_event"
    )
    for *venue_and_date, title in rows_of(listings):
        if None not in venue_and_date and title not in (None, "NONE"):
            normalized_title = re.sub(
                "[ \t\r\n]+", " ", unicodedata.normalize("NFKC", title).lower()
            ).strip(" ")
            groups[(*venue_and_date, normalized_title)].append(title)
    duplicates = {
        key: titles for key, titles in groups.items() if key[-1] and len(titles) > 1
    }
    assert duplicates
    expected = [
        (*key, len(titles), len(set(titles)), min(titles))
        for key, titles in duplicates.items()
    ]
    assert_same_rows(events.duplicate_event_listings(spark, data_dir), expected)


def test_size_model_outperforms_area_mean_baseline(spark, medium_dir, warehouse):
    predictions = rows_of(
        models.crowd_size_model(spark, medium_dir, warehouse=warehouse)
    )
    holdout_sql = f"SELECT area_name, conn_time, size FROM {SIZED_READINGS} WHERE conn_time >= {CUTOFF_SQL}"
    assert_same_rows(
        [row[:3] for row in predictions], rows_of(run_sql(medium_dir, holdout_sql))
    )
    train_means_sql = f"SELECT area_name, avg(size) FROM {SIZED_READINGS} WHERE conn_time < {CUTOFF_SQL} GROUP BY 1"
    means = dict(rows_of(run_sql(medium_dir, train_means_sql)))
    errors = [
        (prediction - size, means[area] - size)
        for area, _, size, prediction in predictions
        if area in means
    ]
    model_mae, baseline_mae = np.abs(errors).mean(axis=0).tolist()
    assert model_mae <= 0.7 * baseline_mae
    saved_scores_df = spark.read.parquet(
        f"{warehouse}/crowd_size_scores.parquet"
    ).select("readings", "model", "baseline")
    assert_same_rows(saved_scores_df, [(len(errors), model_mae, baseline_mae)])
    scores_df = models.crowd_size_scores(spark, medium_dir).select(
        "readings", "model", "baseline"
    )
    assert_same_rows(scores_df, [(len(errors), model_mae, baseline_mae)])


def test_level_model_outperforms_majority_class_baseline(spark, medium_dir, warehouse):
    predictions = rows_of(
        models.congestion_level_model(spark, medium_dir, warehouse=warehouse)
    )
    labeled_sql = f"FROM {READINGS} WHERE area_congest IN {CONGESTION_LEVELS}"
    holdout = run_sql(
        medium_dir,
        f"SELECT area_name, conn_time, area_congest {labeled_sql} AND conn_time >= {CUTOFF_SQL}",
    )
    assert_same_rows([row[:3] for row in predictions], rows_of(holdout))
    ((majority_class,),) = rows_of(
        run_sql(
            medium_dir,
            f"SELECT mode(area_congest) {labeled_sql} AND conn_time < {CUTOFF_SQL}",
        )
    )
    accuracy, baseline = np.mean(
        [
            (level == prediction, level == majority_class)
            for *_, level, prediction in predictions
        ],
        0,
    ).tolist()
    assert accuracy >= baseline + 0.08
    saved_scores_df = spark.read.parquet(
        f"{warehouse}/congestion_level_scores.parquet"
    ).select("model", "baseline")
    assert_same_rows(saved_scores_df, [(accuracy, baseline)])
    scores_df = models.congestion_level_scores(spark, medium_dir).select(
        "model", "baseline"
    )
    assert_same_rows(scores_df, [(accuracy, baseline)])


def test_kmeans_fit_raises_on_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(models, "_MOST_RESTARTS", 1)
    identical_features_df = spark.range(3).select(
        array_to_vector(F.array(F.lit(1.0))).alias("features")
    )
    with pytest.raises(RuntimeError, match="without an area"):
        models._fit_best_kmeans(identical_features_df, kinds=2)


@pytest.mark.parametrize(
    ("model", "is_sound"),
    [
        (models.crowd_size_model, lambda size: math.isfinite(size) and size >= 0),
        (models.congestion_level_model, lambda level: level in CONGESTION_LEVELS),
    ],
)
def test_predictions_cover_unseen_areas_without_target_leakage(
    spark, awkward, tmp_path, model, is_sound
):
    def predict(subdir: str, level: str, size: int) -> list[tuple]:
        overrides = {
            "area_congest": level,
            "area_population_min": size,
            "area_population_max": size,
        }
        readings = [
            *awkward["population"],
            {"area_name": "New", "conn_time": at("13 07:00")},
        ]
        population = [
            {**row, **overrides} if row["conn_time"] >= at("12 00:00") else row
            for row in readings
        ]
        predictions_df = model(
            spark,
            write_tables(tmp_path / subdir, **{**awkward, "population": population}),
        )
        return [
            (area, time, prediction)
            for area, time, _, prediction in rows_of(predictions_df)
        ]

    low_crowd_predictions = predict("quiet", "low", 1)
    assert all(
        is_sound(prediction) for *_, prediction in low_crowd_predictions
    ) and any(area == "New" for area, *_ in low_crowd_predictions)
    assert_same_rows(predict("packed", "crowded", 90_000), low_crowd_predictions)


def test_rhythm_clusters_are_compact_and_assign_areas_to_nearest_centroid(
    spark, medium_dir
):
    sql = f"""SELECT area_name, list(mean ORDER BY hour_of_day)
        FROM (SELECT area_name, hour(conn_time) AS hour_of_day, avg(size) AS mean FROM {SIZED_READINGS} GROUP BY ALL)
        WHERE mean > 0 GROUP BY area_name HAVING count(*) = 24 ORDER BY area_name"""
    areas, means = map(np.array, zip(*rows_of(run_sql(medium_dir, sql))))
    result = sorted(rows_of(models.area_rhythm_clusters(spark, medium_dir)))
    actual_areas, peak_hours, cluster_ids, distances = map(np.array, zip(*result))
    assert (
        list(actual_areas) == list(areas)
        and list(peak_hours) == list(means.argmax(axis=1))
        and set(cluster_ids) == {0, 1, 2, 3}
    )

    profiles = means / means.mean(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (distances**2).sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("shapes", [1, 4])
def test_rhythm_cluster_count_matches_distinct_profile_count(spark, tmp_path, shapes):
    peak_hours = [0] * 30 + list(range(1, shapes))
    readings = [
        {
            "area_name": str(area),
            "conn_time": f"10 {hour:02}:00",
            **dict.fromkeys(POPULATION_BOUNDS, size),
        }
        for area, peak_hour in enumerate(peak_hours)
        for hour in range(24)
        for size in [25 if hour == peak_hour else 1]
    ]
    result = rows_of(
        models.area_rhythm_clusters(spark, write_tables(tmp_path, population=readings))
    )
    assert {cluster_id for _, _, cluster_id, _ in result} == set(range(shapes))
    assert [distance for *_, distance in result] == pytest.approx([0] * len(peak_hours))


@pytest.mark.parametrize(
    "job",
    [
        crowds.approx_crowd_percentiles,
        events.duplicate_event_listings,
        forecasts.approx_forecast_coverage,
        models.area_rhythm_clusters,
        models.congestion_level_model,
        models.crowd_size_model,
        weather.json_payload,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
