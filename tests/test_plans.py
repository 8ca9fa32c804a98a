"""Check physical plans for predicate pushdown, column pruning, pre-shuffle reduction and broadcast joins."""

from __future__ import annotations

import re

import pytest

from citytide.cli import discover_jobs
from citytide.plans import (
    air,
    conditions,
    crowds,
    events,
    forecasts,
    guide,
    quality,
    records,
    responses,
    views,
    weather,
)
from citytide.sources import layouts, validation
from citytide.sources.feeds import read_checked_responses

# These jobs materialize a table before returning, so their plan only shows the scan of that table.
EAGER_JOBS = {
    "approx_forecast_coverage",
    "district_hourly_conditions",
    "event_listing_changes",
    "linked_event_series",
    "population_with_district",
    "rejected_responses",
    "warning_history",
    "weather_version_history",
}
REPORT_JOBS = {
    name: job
    for name, job in discover_jobs(
        air, conditions, crowds, events, forecasts, guide, quality, responses, weather
    ).items()
    if name not in EAGER_JOBS
}


def get_physical_plan(df, run: bool = False) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_at_a_time_python_udfs(
    strained, small_dir, name
):
    plan = get_physical_plan(REPORT_JOBS[name](strained, small_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") == (name == "duplicate_event_listings")


def test_district_filter_is_pushed_down_to_both_scans(spark, small_dir):
    plan = get_physical_plan(guide.events_with_air(spark, small_dir, "North"))
    assert "EqualTo(guname,North)" in plan and "EqualTo(msrstename,North)" in plan


@pytest.mark.parametrize(
    ("job", "table"),
    [(guide.event_crowding, "population"), (guide.forecast_air, "forecast")],
)
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_view_filter_is_pushed_down_to_every_scan_of_large_table(
    request, session, small_dir, job, table
):
    session = request.getfixturevalue(session)
    job(session, small_dir, view="pairs")
    plan = get_physical_plan(
        session.sql("SELECT * FROM pairs WHERE area_name = 'Pier'")
    )
    scans = re.findall(rf"FileScan .*/{table}\.parquet.*", plan)
    assert scans and all("EqualTo(area_name,Pier)" in scan for scan in scans)


@pytest.mark.parametrize(
    "policy", [validation.stop_run_at_first_bad, validation.fail_whole_run]
)
def test_few_failed_runs_are_broadcast_without_shuffling_large_landing_table(
    spark, medium_dir, policy
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    checked_df = read_checked_responses(session, medium_dir, layouts.CROWD)
    plan = get_physical_plan(policy(checked_df))
    assert "BroadcastHashJoin" in plan and plan.count(
        "Exchange hash"
    ) == get_physical_plan(checked_df).count("Exchange hash")


def test_area_snapshot_prunes_columns_and_reduces_each_table_before_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(guide.area_snapshot(spark, small_dir))
    assert "EqualTo(category,T1H)" in plan
    assert "area_congest_msg" not in plan and "program" not in plan
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 3


def test_large_lookup_is_shuffled_and_only_bounded_hot_key_list_is_broadcast(
    strained, small_dir
):
    plan = get_physical_plan(views.readings_with_district(strained, small_dir))
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)
    assert "SortMergeJoin" in plan and set(broadcast_inputs) == {
        "TakeOrderedAndProject"
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (air.air_gap_fill, "air_history"),
        (air.air_weather_correlation, "air_history"),
        (air.pm25_imputation_model, "air_history"),
        (conditions.readings_with_conditions, "population"),
        (crowds.busiest_areas_daily, "population"),
        (crowds.crowd_rollup, "population"),
        (crowds.crowd_surges, "population"),
        (crowds.rain_effect_on_crowds, "population"),
        (events.event_crowd_summary, "population"),
        (events.quietest_visit_hours, "forecast"),
        (forecasts.forecast_level_confusion, "forecast"),
        (forecasts.forecast_with_district_air, "forecast"),
        (guide.area_snapshot, "population"),
        (guide.district_weather, "weather"),
        (guide.event_crowding, "population"),
        (guide.event_outlook, "forecast"),
        (guide.forecast_air, "forecast"),
    ],
)
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_large_table_is_scanned_once(request, session, small_dir, job, table):
    plan = get_physical_plan(job(request.getfixturevalue(session), small_dir), run=True)
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", plan)) == 1


def test_filtering_records_does_not_reparse_json(spark, small_dir):
    records_df = records.crowd_records(spark, small_dir)
    filtered_df = records_df.filter("male_rate > 1 AND area_name < 'x'")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        records_df
    ).count("from_json")
