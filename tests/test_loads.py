"""Test which responses the loads accept or reject, and how they behave on reruns. Malformed bodies are synthetic."""

from __future__ import annotations

import sys
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from citytide.loads import jobs, maintenance
from citytide.plans import guide, loading, loading_sql
from citytide.sinks.table import Table
from citytide.sources.validation import InvalidResponses
from citytide.streaming import tables
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.samples import (
    append_data_file,
    air_record,
    at,
    body,
    crowd_record,
    event_record,
    jan_date,
    response,
    warning_record,
    weather_record,
    write_tables,
)


def read_rejected_rows(spark, warehouse, load_spec):
    return (
        Table(spark, warehouse, load_spec.rejected)
        .read()
        .select("response_id", "reason", "body")
    )


def test_population_run_stops_at_first_invalid_response_while_forecast_run_continues(
    spark, tmp_path, warehouse
):
    times = ["2024-01-15 01:00", "2024-01-15 25:00", "2024-01-15 03:00"]
    responses = [
        response(i, body("crowd", [crowd_record(PPLTN_TIME=time)]), run_id=1)
        for i, time in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, crowd_responses=responses)
    assert rows_of(
        loading.load_population(spark, data_dir, warehouse).select("conn_time")
    ) == [(at("15 01:00"),)]
    assert loading.load_forecast(spark, data_dir, warehouse).count() == 2
    rejected_row = (1, "bad_time", responses[1]["body"])
    assert_same_rows(
        read_rejected_rows(spark, warehouse, jobs.POPULATION),
        [rejected_row, (2, "run_stopped", None)],
    )
    assert_same_rows(
        read_rejected_rows(spark, warehouse, jobs.FORECAST), [rejected_row]
    )


def test_weather_tie_break_prefers_new_rows_then_later_responses_then_later_records(
    spark, tmp_path
):
    key = {
        "base_date": 15,
        "base_time": "01:00:00",
        "category": "T1H",
        "nx": 1,
        "ny": 1,
    }
    bodies = {
        response_id: body(
            "weather",
            [weather_record(obsrValue=f"{response_id}.{digit}") for digit in (9, 5)],
        )
        for response_id in (2, 1)
    }
    existing_rows = [{**key, "obsr_value": 9.0, "created_date": "15 02:00"}]
    data_dir = write_tables(
        tmp_path,
        weather=existing_rows,
        weather_responses=[response(*item) for item in bodies.items()],
    )
    assert rows_of(loading.load_weather(spark, data_dir)) == [
        (jan_date(15), "01:00:00", "T1H", 1, 1, 2.5, at("15 02:00"))
    ]


def test_events_load_until_last_day_starts_and_are_retained_after_rejected_responses(
    spark, tmp_path, warehouse
):
    day_ranges = [(14, 16), (15, 16), (14, 15), (15, 15)]
    event_records = [
        event_record(start_day, end_day, TITLE=f"{start_day}-{end_day}")
        for start_day, end_day in day_ranges
    ]
    data_dir = write_tables(
        tmp_path / "first", event_responses=[response(1, body("event", event_records))]
    )
    loading.load_events(spark, data_dir, warehouse)

    later_responses = [
        response(2, body("event", event_records), "17 02:00"),
        response(3, "", "18 02:00"),
    ]
    events_df = loading.load_events(
        spark,
        write_tables(tmp_path / "later", event_responses=later_responses),
        warehouse,
    )
    assert_same_rows(events_df.select("title"), [("14-16",), ("15-16",)])
    assert_same_rows(
        read_rejected_rows(spark, warehouse, jobs.EVENTS),
        [(2, "empty", None), (3, "not_json", "")],
    )


def test_warnings_load_from_latest_valid_run_with_district_of_requested_station(
    spark, tmp_path, warehouse
):
    gale_body = body("warning", [warning_record()])
    responses = [
        response(1, gale_body, "15 01:00", run_id=1),
        response(2, gale_body, "15 01:01", run_id=1, stn_id=999),
        response(3, gale_body, "15 02:00", run_id=2),
        response(4, "oops", "15 02:01", run_id=2),
        response(5, "{}", "15 03:00", run_id=3),
    ]
    grid = [
        {"region": "North", "stn_id": 400, "city": "Aston"},
        {"region": "Office", "stn_id": 109, "city": "Aston"},
    ]
    warnings_df = loading.load_warnings(
        spark,
        write_tables(tmp_path, warning_responses=responses, district_grid=grid),
        warehouse,
    )
    expected_loaded = [("109", "North", at("15 01:00")), ("109", None, at("15 01:01"))]
    assert_same_rows(
        warnings_df.select("stnid", "guname", "created_date"), expected_loaded
    )
    expected_rejected = [
        (3, "run_failed", None),
        (4, "not_json", "oops"),
        (5, "empty", None),
    ]
    assert_same_rows(
        read_rejected_rows(spark, warehouse, jobs.WARNINGS), expected_rejected
    )


@pytest.fixture
def air_dir(tmp_path) -> str:
    existing_row = {"msr_date": 15, "msr_time": "00:00:00", "msrstename": "North"}
    responses = [response(1, body("air", [air_record()] * 2)), response(2, "")]
    return write_tables(
        tmp_path / "air", air_history=[existing_row] * 2, air_responses=responses
    )


def inject_failure(
    load_spec: jobs.LoadSpec, failure_count: int, step: str = "write"
) -> tuple[jobs.LoadSpec, list]:
    """Return a copy of the load spec with a failing ``step``, and a list with one entry per call to that step.

    The first ``failure_count`` calls raise after the step has completed its work.
    """
    calls = []

    def run_step_then_fail(table, df):
        calls.append(getattr(load_spec, step)(table, df))
        if len(calls) <= failure_count:
            raise OSError("connection lost")

    return replace(load_spec, **{step: run_step_then_fail}), calls


def test_incremental_catch_up_produces_same_ledger_and_table_after_crash(
    spark, awkward, tmp_path, warehouse, monkeypatch
):
    responses = [
        {**row, "fetched_at": f"15 0{row['response_id'] % 4}:30"}
        for row in awkward["crowd_responses"]
    ]
    duplicates = [
        {**row, "response_id": row["response_id"] + 100, "fetched_at": "15 02:00"}
        for row in responses
    ]
    data_dir = write_tables(
        tmp_path / "data",
        forecast=awkward["forecast"],
        crowd_responses=responses + duplicates,
    )
    assert (
        loading.catch_up_forecast(
            spark, data_dir, warehouse, until="2024-01-15 01:59"
        ).count()
        == 1
    )

    def merge_then_exit(*args):
        jobs.load_admitted(*args)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(maintenance, "load_admitted", merge_then_exit)
        loading.catch_up_forecast(spark, data_dir, warehouse, slots_per_step=1)
    assert_matches_sql(
        loading.catch_up_forecast(spark, data_dir, warehouse),
        data_dir,
        loading_sql.CATCH_UP_FORECAST,
    )
    assert_matches_sql(
        Table(spark, warehouse, jobs.FORECAST.target).read(),
        data_dir,
        loading_sql.LOAD_FORECAST,
    )


def test_catch_up_reprocesses_completed_hour_with_late_arriving_responses(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        crowd_responses=[response(1, body("crowd", [crowd_record()]))],
    )
    loading.catch_up_forecast(spark, data_dir, warehouse)
    append_data_file(
        data_dir,
        "crowd_responses",
        [response(2, body("crowd", [crowd_record(AREA_NM="Hill")])), response(3, "")],
    )
    assert rows_of(loading.catch_up_forecast(spark, data_dir, warehouse)) == [
        (at("15 02:00"), 3, 1, 2)
    ]


def test_slot_interrupted_before_merge_is_counted_once(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        crowd_responses=[response(1, body("crowd", [crowd_record()]))],
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(maintenance, "load_admitted", lambda *args: sys.exit())
        loading.catch_up_forecast(spark, data_dir, warehouse)
    append_data_file(
        data_dir,
        "crowd_responses",
        [response(2, body("crowd", [crowd_record(AREA_NM="Hill")]))],
    )
    assert rows_of(loading.catch_up_forecast(spark, data_dir, warehouse)) == [
        (at("15 02:00"), 2, 0, 2)
    ]

    append_data_file(
        data_dir,
        "crowd_responses",
        [response(3, body("crowd", [crowd_record()]), "15 01:50")],
    )
    ledger_df = loading.catch_up_forecast(spark, data_dir, warehouse)
    assert_same_rows(ledger_df, [(at("15 01:00"), 1, 0, 1), (at("15 02:00"), 2, 0, 1)])


def test_invalidated_weather_run_rolls_back_to_previous_values(
    spark, tmp_path, warehouse
):
    def make_weather_body(value: int, *categories: str) -> str:
        return body(
            "weather",
            [
                weather_record(category=category, obsrValue=value)
                for category in categories
            ],
        )

    existing_row = {
        "base_date": 15,
        "base_time": "01:00:00",
        "category": "T1H",
        "nx": 1,
        "ny": 1,
        "obsr_value": 0.0,
    }
    responses = [
        response(1, make_weather_body(1, "RN1"), city="Elsewhere"),
        response(2, make_weather_body(2, "T1H", "RN1", "REH")),
    ]
    data_dir = write_tables(
        tmp_path / "data", weather=[existing_row], weather_responses=responses
    )
    assert (
        rows_of(loading.load_weather(spark, data_dir, warehouse).select("obsr_value"))
        == [(2.0,)] * 3
    )
    append_data_file(data_dir, "weather_responses", [response(3, "", run_id=2)])
    weather_df = loading.load_weather(spark, data_dir, warehouse)
    assert_same_rows(
        weather_df.select("category", "obsr_value"), [("T1H", 0.0), ("RN1", 1.0)]
    )


def test_invalidated_warning_run_rolls_back_to_previous_run(spark, tmp_path, warehouse):
    responses = [
        response(
            run_id,
            body("warning", [warning_record(title=f"run {run_id}")]),
            f"1{run_id} 01:00",
        )
        for run_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "data", warning_responses=responses)
    assert rows_of(
        loading.load_warnings(spark, data_dir, warehouse).select("title")
    ) == [("run 2",)]
    append_data_file(data_dir, "warning_responses", [response(3, "", run_id=2)])
    assert rows_of(
        loading.load_warnings(spark, data_dir, warehouse).select("title")
    ) == [("run 1",)]


def test_late_arriving_invalid_response_stops_population_run_at_its_position(
    spark, tmp_path, warehouse
):
    areas = {1: "Hill", 3: "Hill", 4: "Pier"}
    responses = [
        response(response_id, body("crowd", [crowd_record(AREA_NM=area)]), run_id=1)
        for response_id, area in areas.items()
    ]
    data_dir = write_tables(tmp_path / "data", crowd_responses=responses)
    assert loading.load_population(spark, data_dir, warehouse).count() == 2
    append_data_file(data_dir, "crowd_responses", [response(2, "", run_id=1)])
    assert rows_of(
        loading.load_population(spark, data_dir, warehouse).select("area_name")
    ) == [("Hill",)]


def test_air_history_is_loaded_when_table_was_created_by_stream(
    spark, air_dir, warehouse
):
    assert tables.stream_air_append(spark, air_dir, warehouse).count() == 2
    assert_matches_sql(
        loading.load_air_history(spark, air_dir, warehouse),
        air_dir,
        loading_sql.LOAD_AIR_HISTORY,
    )


def test_reports_read_loaded_air_daily_and_preserve_existing_output_on_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    bodies = {
        "air_responses": body("air", [air_record()]),
        "event_responses": body("event", [event_record()] * 2),
    }
    data_dir = write_tables(
        tmp_path / "data",
        **{
            table_name: [response(1, payload)] for table_name, payload in bodies.items()
        },
    )
    run_reports = partial(
        loading.run_all_reports,
        spark,
        data_dir,
        warehouse,
        "North",
        ["events_with_air"],
    )
    assert rows_of(run_reports()) == [("events_with_air", "North", 2)]
    report_df = guide.events_with_air(spark, warehouse, "North", "air_daily")
    assert not any("air_history" in path for path in report_df.inputFiles())

    monkeypatch.setattr(
        guide,
        "events_with_air",
        lambda *_, **__: report_df.filter("raise_error(title) IS NULL"),
    )
    with pytest.raises(Exception, match="Opera"):
        run_reports()
    assert spark.read.parquet(f"{warehouse}/events_with_air.parquet").count() == 2


def test_compaction_is_idempotent(spark, awkward_dir, warehouse):
    first_run_counts = rows_of(loading.compact_forecast(spark, awkward_dir, warehouse))
    assert any(after < before for _, before, after in first_run_counts)
    assert_same_rows(
        loading.compact_forecast(spark, awkward_dir, warehouse),
        [(day, n, n) for day, _, n in first_run_counts],
    )
