"""Tests for shuffle counts and shuffle partition sizing on large tables. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from citytide.operators import sizing
from citytide.plans import forecasts, loading, loading_sql, views, weather
from tests.compare import assert_matches_sql, get_reference_sql
from tests.samples import (
    at,
    body,
    crowd_record,
    list_parquet_files,
    response,
    write_tables,
)
from tests.test_plans import get_physical_plan

# Expected task count for a 1,000-row table in the small_tasks session.
TASKS = 20


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write ten days of data for two areas and grid cells. Each key is loaded on two days; half change value."""
    tables = {"forecast": [], "population": [], "weather": []}
    for i in range(1000):
        time = at("01 00:00") + timedelta(hours=i // 4)
        location_id = i // 2 % 2
        value = i - (i % 4 == 1)
        load_metadata = {"created_date": time + timedelta(days=i % 2)}
        area = {
            "area_name": f"Area {location_id}",
            "conn_time": time,
            "fcst_yn": "Y",
            **load_metadata,
        }
        bounds = {"min_predict_population": value, "max_predict_population": 2 * value}
        tables["forecast"].append(
            {**area, "fcst_time": time + timedelta(hours=2), **bounds}
        )
        tables["population"].append(
            {**area, "area_population_min": value, "area_population_max": 3 * value}
        )
        cell = {
            "nx": location_id,
            "ny": 1,
            "base_date": time.day,
            "base_time": f"{time:%H:%M:%S}",
            "category": "T1H",
        }
        tables["weather"].append({**cell, "obsr_value": float(value), **load_metadata})
    responses = [response(1, body("crowd", [crowd_record()]))]
    return write_tables(
        tmp_path_factory.mktemp("shuffles"), crowd_responses=responses, **tables
    )


def shuffles(plan: str, by: str = "") -> list[int]:
    """Return the partition count of each shuffle whose partitioning expressions contain ``by``."""
    exchanges = re.findall(r"Exchange \w+partitioning\((.*), (\d+)\), [A-Z]", plan)
    return [
        int(num_partitions) for columns, num_partitions in exchanges if by in columns
    ]


def find_write_plan(writes: list[tuple[str, str]], path_fragment: str) -> str:
    return next(plan for path, plan in writes if path_fragment in path)


def test_initial_load_shuffles_once_with_partitions_sized_to_input(
    small_tasks, data, warehouse, writes
):
    assert_matches_sql(
        loading.load_forecast(small_tasks, data, warehouse),
        data,
        loading_sql.LOAD_FORECAST,
    )
    assert shuffles(find_write_plan(writes, "/forecast.parquet"), by="conn_time") == [
        TASKS + 1
    ]
    assert "REBALANCE" not in find_write_plan(writes, "/forecast.parquet")
    assert len(list_parquet_files(f"{warehouse}/forecast.parquet")) < 2 * TASKS


def test_large_warehouse_tables_are_not_reshuffled_on_write(small_tasks, data, writes):
    loading.run_all_loads(small_tasks, data, names=["load_population", "load_weather"])
    for table, time_column in (("population", "conn_time"), ("weather", "base_date")):
        plan = find_write_plan(writes, f"/{table}.parquet")
        assert len(shuffles(plan, by=time_column)) == 1 and "REBALANCE" not in plan


def test_reports_are_written_without_rebalancing(spark, small_dir, writes, monkeypatch):
    monkeypatch.setattr(sizing, "_SPLIT_BELOW_BYTES_PER_CORE", 1)
    assert_matches_sql(
        loading.run_all_reports(spark, small_dir),
        small_dir,
        loading_sql.RUN_ALL_REPORTS,
    )
    assert not any(
        "REBALANCE" in find_write_plan(writes, f"/{name}.parquet")
        for name in loading.REPORT_DISTRICTS
    )
    assert len(shuffles(find_write_plan(writes, "/forecast_air.parquet"))) == 1


def test_rows_added_per_slot_are_counted_in_one_shuffle(small_tasks, tmp_path, writes):
    records = [crowd_record(AREA_NM=f"Area {i}") for i in range(30)]
    responses = [
        response(1, body("crowd", records[:20])),
        response(2, body("crowd", records), "15 03:00"),
    ]
    data_dir = write_tables(tmp_path, crowd_responses=responses)
    assert_matches_sql(
        loading.catch_up_forecast(small_tasks, data_dir),
        data_dir,
        loading_sql.CATCH_UP_FORECAST,
    )
    assert (
        len(
            shuffles(find_write_plan(writes, "/forecast_slots.parquet"), by="fcst_time")
        )
        == 1
    )


def test_compaction_shuffles_once(small_tasks, data, writes):
    assert_matches_sql(
        loading.compact_forecast(small_tasks, data), data, loading_sql.COMPACT_FORECAST
    )
    assert shuffles(find_write_plan(writes, "/_staged/")) == [TASKS]


def test_forecast_accuracy_deduplicates_and_joins_actuals_in_one_shuffle(
    small_tasks, data
):
    result_df = forecasts.forecast_accuracy(small_tasks, data)
    assert shuffles(get_physical_plan(result_df), by="_slice") == [
        TASKS,
        TASKS,
    ] and not shuffles(get_physical_plan(result_df), by="fcst_time")
    assert_matches_sql(result_df, data, get_reference_sql(forecasts.forecast_accuracy))


def test_forecast_skill_sizes_issue_time_join_and_aggregates_by_city(
    spark, small_tasks, data
):
    large_df, small_df = (
        forecasts.forecast_skill(session, data) for session in (small_tasks, spark)
    )
    # One shuffle per join side. The plan repeats the join twice more under the downstream lookup's hot-key branches.
    assert shuffles(get_physical_plan(large_df), by="conn_time").count(TASKS) == 2 * 3
    assert len(shuffles(get_physical_plan(small_df), by="lead_hours")) <= 1
    for result_df in (large_df, small_df):
        assert_matches_sql(result_df, data, get_reference_sql(forecasts.forecast_skill))


def test_weather_history_sizes_every_shuffle_to_row_count(small_tasks, data, writes):
    job = weather.weather_version_history
    assert_matches_sql(job(small_tasks, data), data, get_reference_sql(job))
    assert set(
        shuffles(find_write_plan(writes, "/weather_versions.parquet"), by="nx")
    ) == {TASKS}


def test_forecast_versions_are_sorted_only_after_shuffle(small_tasks, data):
    result_df = views.current_forecasts(small_tasks, data)
    assert (
        shuffles(get_physical_plan(result_df)) == [TASKS]
        and "Sort" not in get_physical_plan(result_df).split("Exchange")[1]
    )
    assert_matches_sql(result_df, data, get_reference_sql(views.current_forecasts))
