"""Test reports on small synthetic datasets, with hand-computed results that cover ties, nulls and boundaries."""

from __future__ import annotations

import math

import pytest

from citytide.plans import (
    air,
    conditions,
    crowds,
    events,
    forecasts,
    records,
    responses,
    views,
)
from citytide.sources.validation import InvalidResponses
from tests.compare import assert_same_rows
from tests.samples import (
    air_record,
    at,
    body,
    crowd_record,
    event_record,
    format_midnight,
    jan_date,
    response,
    warning_record,
    weather_record,
    write_tables,
)

REVISION_FIELDS = {"created_date": "20 00:00"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables.

    The location lookups contain only the areas Pier and Hill, both in the North district of the city Aston.
    """
    location_tables = {
        "area_district": [
            {"area_name": area, "guname": "North"} for area in ("Pier", "Hill")
        ],
        "district_grid": [
            {"region": "North", "nx": 1, "ny": 1, "stn_id": 400, "city": "Aston"}
        ],
    }
    return lambda job, **tables: job(
        spark, write_tables(tmp_path / job.__name__, **location_tables, **tables)
    )


def reading(
    area: str,
    time: str,
    midpoint: int | None,
    level: str | None = "low",
    **overrides: object,
) -> dict:
    """Build a population reading with min and max bounds ten below and above ``midpoint``."""
    bounds = {
        "area_population_min": None if midpoint is None else midpoint - 10,
        "area_population_max": (midpoint or 0) + 10,
    }
    return {
        "area_name": area,
        "conn_time": time,
        "area_congest": level,
        **bounds,
        **overrides,
    }


def forecast(
    area: str,
    issued_at: str,
    target: str | None,
    population: int | None,
    level: str | None = "low",
    **overrides,
) -> dict:
    bounds = {
        "min_predict_population": population,
        "max_predict_population": population,
    }
    return {
        "area_name": area,
        "conn_time": issued_at,
        "fcst_time": target,
        "fcst_congest_level": level,
        **bounds,
        **overrides,
    }


def observation(
    time: str, category: str, value: float | None, nx: int = 1, **overrides: object
) -> dict:
    time_fields = {"base_date": at(time).date(), "base_time": f"{at(time):%H:%M:%S}"}
    return {
        **time_fields,
        "nx": nx,
        "ny": 1,
        "category": category,
        "obsr_value": value,
        **overrides,
    }


def air_reading(time: str, district: str = "North", **values: object) -> dict:
    return {
        "msrstename": district,
        "msr_date": at(time).date(),
        "msr_time": f"{at(time):%H:%M:%S}",
        **values,
    }


def event(title: str, first: int, last: int, district: str = "North") -> dict:
    return {
        "guname": district,
        "title": title,
        "strtdate": format_midnight(first),
        "end_date": format_midnight(last),
    }


# Pier's actual value for the 10:00 hour is the revised 10:59 reading: population 100, level "busy".
ACTUAL_READINGS = [
    reading("Pier", "10 09:59", 40),
    reading("Pier", "10 10:00", 500),
    reading("Pier", "10 10:59", 700),
    reading("Pier", "10 10:59", 100, "busy", **REVISION_FIELDS),
    reading("Pier", "10 11:00", None, None),
    reading("Lost", "10 10:00", 20, "BUSY"),
]
FORECASTS = [
    forecast("Pier", "10 09:59", "10 10:00", 999, "crowded"),
    *[forecast("Pier", "10 09:59", "10 10:00", 130, **REVISION_FIELDS)] * 2,
    forecast("Pier", "10 09:00", "10 10:30", 60),
    forecast("Pier", "10 07:00", "10 09:00", None),
    forecast("Pier", "10 09:59", "10 11:00", 50),
    forecast("Pier", "10 09:59", "10 12:00", 50),
    forecast("Pier", "10 08:00", None, None),
    forecast("Lost", "10 08:00", "10 10:00", 25),
]


def test_forecast_accuracy(run):
    result_df = run(
        forecasts.forecast_accuracy, population=ACTUAL_READINGS, forecast=FORECASTS
    )
    assert_same_rows(
        result_df,
        [("Pier", 1, 2, -5.0, 35.0, math.sqrt(1250)), ("Lost", 2, 1, 5.0, 5.0, 5.0)],
    )


def test_forecast_level_confusion(run):
    result_df = run(
        forecasts.forecast_level_confusion,
        population=ACTUAL_READINGS,
        forecast=FORECASTS,
    )
    expected = [
        ("Aston", "low", "busy", 2, 2 / 3),
        ("Aston", "low", "low", 1, 1 / 3),
        (None, "low", "BUSY", 1, 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_forecast_skill_requires_reading_at_issue_time(run):
    result_df = run(
        forecasts.forecast_skill,
        population=[*ACTUAL_READINGS, reading("Lost", "10 08:00", 20)],
        forecast=FORECASTS,
    )
    assert_same_rows(
        result_df, [("Aston", 1, 1, 30.0, 60.0, 0.5), (None, 2, 1, 5.0, 0.0, None)]
    )


def test_forecast_targets_truncate_fractional_seconds(run):
    targets = [
        ("Pier", "10 09:00"),
        ("Pier", "10 09:00:00.9"),
        ("pier", "10 09:00"),
        ("Pier", None),
    ]
    result_df = run(
        views.forecast_targets,
        forecast=[forecast(area, "10 08:00", time, 1) for area, time in targets],
    )
    assert_same_rows(result_df, [("2024-01-10", "09:00:00", 3, 2), (None, None, 1, 1)])


def test_crowd_rollup(run):
    population = [
        reading("Pier", "10 00:00", 999, male_rate=50.0),
        reading("Pier", "10 00:00", 100, male_rate=100.0, **REVISION_FIELDS),
        reading("Pier", "10 23:59", 300, male_rate=0.0),
        reading("Hill", "10 12:00", 200, male_rate=100.5),
        reading("Hill", "10 13:00", None, male_rate=50.0),
        reading("Lost", "10 12:00", 0, male_rate=50.0),
    ]
    assert_same_rows(
        run(crowds.crowd_rollup, population=population),
        [
            ("area", jan_date(10), "Aston", "North", "Pier", 2, 200.0, 25.0),
            ("area", jan_date(10), "Aston", "North", "Hill", 1, 200.0, None),
            ("area", jan_date(10), None, None, "Lost", 1, 0.0, None),
            ("district", jan_date(10), "Aston", "North", None, 3, 200.0, 25.0),
            ("district", jan_date(10), None, None, None, 1, 0.0, None),
            ("city", jan_date(10), "Aston", None, None, 3, 200.0, 25.0),
            ("city", jan_date(10), None, None, None, 1, 0.0, None),
            ("all", jan_date(10), None, None, None, 4, 150.0, 25.0),
        ],
    )


def test_rain_effect_on_crowds(run):
    rainfall_by_time = {"09:00": 0.1, "10:00": 5.0, "11:00": 900.0, "12:30": 1.0}
    weather = [
        observation(f"10 {time}", "RN1", value)
        for time, value in rainfall_by_time.items()
    ]
    population_by_time = {
        "09:00": 40,
        "09:59": 60,
        "10:00": 200,
        "11:00": 999,
        "12:30": 999,
    }
    population = [
        *(
            reading("Pier", f"10 {time}", midpoint)
            for time, midpoint in population_by_time.items()
        ),
        reading("Hill", "10 10:30", 0),
    ]
    revised_weather = [*weather, observation("10 10:00", "RN1", 0.0, **REVISION_FIELDS)]
    result_df = run(
        crowds.rain_effect_on_crowds, population=population, weather=revised_weather
    )
    assert_same_rows(
        result_df, [("Pier", 2, 1, 50.0, 200.0, 0.25), ("Hill", 0, 1, None, 0.0, None)]
    )


EVENT_WINDOW_TABLES = {
    "cultural_event": [
        *[event("Fair", 10, 11)] * 2,
        event("Reversed", 11, 10),
        event("NONE", 1, 20),
        event("Far", 1, 20, "South"),
    ],
    "population": [
        reading("Pier", "09 23:59", 50, "busy"),
        reading("Pier", "10 00:00", 999, "busy"),
        reading("Pier", "10 00:00", 100, "BUSY", **REVISION_FIELDS),
        reading("Pier", "11 23:59", 200, "crowded"),
        reading("Hill", "11 12:00", None, None),
        reading("Hill", "12 00:00", 550, "busy"),
    ],
}


def test_event_crowd_summary(run):
    result_df = run(events.event_crowd_summary, **EVENT_WINDOW_TABLES).drop(
        "guname", "start_day", "end_day"
    )
    assert_same_rows(
        result_df,
        [("Fair", 3, 2, 1, 210), ("Reversed", 0, 0, 0, None), ("Far", 0, 0, 0, None)],
    )


def test_event_crowd_uplift(run):
    result_df = run(events.event_crowd_uplift, **EVENT_WINDOW_TABLES).drop(
        "guname", "start_day", "end_day"
    )
    assert_same_rows(
        result_df,
        [
            ("Fair", 150.0, 300.0, 0.5),
            ("Reversed", None, 225.0, None),
            ("Far", None, None, None),
        ],
    )


def test_quietest_visit_hours(run):
    levels = {
        "14 09:00": "low",
        "14 10:00": "normal",
        "14 11:00": "low",
        "14 12:00": "busy",
        "14 13:00": "busy",
        "15 00:00": "low",
    }
    forecast_rows = [
        *(
            forecast("Pier", "14 09:00", target, 1, level)
            for target, level in levels.items()
        ),
        forecast("Pier", "14 08:00", "14 13:00", 1, "low", **REVISION_FIELDS),
        forecast("Pier", "14 09:01", "14 13:00", 1, "low"),
        forecast("Hill", "14 08:00", "14 11:00", 1, "busy"),
        forecast("Hill", "14 08:00", "14 12:00", 1, "LOW"),
    ]
    result_df = run(
        events.quietest_visit_hours,
        forecast=forecast_rows,
        cultural_event=[event("Fair", 14, 14), event("Over", 1, 13)],
    )
    expected_hours = [
        (1, at("14 10:00"), 1.0, 1),
        (2, at("14 11:00"), 1.0, 2),
        (3, at("14 12:00"), 2.0, 1),
    ]
    assert_same_rows(
        result_df,
        [
            ("North", "Fair", jan_date(14), jan_date(14), *ranked_hour)
            for ranked_hour in expected_hours
        ],
    )


def test_event_conditions_now(run):
    result_df = run(
        conditions.event_conditions_now,
        cultural_event=[
            event("Fair", 1, 14),
            event("Soon", 15, 16),
            event("Far", 14, 14, "South"),
        ],
        air_history=[
            air_reading("14 14:00", grade="good", **REVISION_FIELDS),
            air_reading("14 15:00", grade="bad", pm25="-"),
            air_reading("14 16:00"),
        ],
        weather=[
            observation("14 15:00", "T1H", -999.0),
            observation("14 13:00", "RN1", 2.0),
            observation("14 14:00", "RN1", None),
        ],
        population=[
            reading("Pier", "14 15:00", 1),
            reading("Pier", "14 15:00", 1, "busy", **REVISION_FIELDS),
            reading("Hill", "14 15:01", 1),
        ],
    )
    expected = [
        ("Fair", "bad", "-", -999.0, None, 1, 1),
        ("Far", None, None, None, None, 0, 0),
    ]
    assert_same_rows(result_df.drop("guname", "start_day", "end_day"), expected)


def test_pm25_imputation_requires_ten_pairs_with_nonzero_variance(run):
    def make_station_readings(district: str, pm10_values: list[int]) -> list[dict]:
        training_rows = [
            air_reading(f"10 {hour:02}:00", district, pm10=str(n), pm25=str(n // 2 - 5))
            for hour, n in enumerate(pm10_values)
        ]
        return [*training_rows, air_reading("11 00:00", district, pm10="50", pm25=" 5")]

    readings = (
        make_station_readings("North", [*range(20, 40, 2)])
        + make_station_readings("Few", [*range(20, 38, 2)])
        + make_station_readings("Flat", [20] * 10)
    )
    result_df = run(
        air.pm25_imputation_model,
        air_history=[
            *readings,
            air_reading("11 01:00", pm10="4"),
            air_reading("11 02:00", pm10="-"),
        ],
    )
    expected = [
        ("North", 10, 0.5, 20.0),
        ("North", 10, 0.5, 0.0),
        ("Few", 9, None, None),
        ("Flat", 10, None, None),
    ]
    assert_same_rows(result_df.drop("msr_date", "msr_time"), expected)


def test_event_listing_changes(run):
    def make_listings(**titles: str) -> list[dict]:
        return [
            event_record(HMPG_ADDR=url, TITLE=title) for url, title in titles.items()
        ]

    edited_listing = event_record(HMPG_ADDR="b", TITLE="Opera ", PLACE="Hall")
    response_rows = [
        response(
            3,
            body(
                "event",
                [
                    *make_listings(a="Other", d="New"),
                    *make_listings(a="Fair"),
                    edited_listing,
                    event_record(),
                ],
            ),
            "16 02:00",
        ),
        response(1, "<html>", "15 03:00"),
        response(
            2, body("event", make_listings(a="Fair", b="Opera", c="Gone")), "16 02:00"
        ),
        response(4, body("event", make_listings(e="First")), city="Elsewhere"),
    ]
    result_df = run(
        responses.event_listing_changes, event_responses=response_rows
    ).drop("city", "fetched_at")
    assert_same_rows(
        result_df,
        [
            (3, "b", "edited", "PLACE,TITLE"),
            (3, "c", "removed", None),
            (3, "d", "added", None),
        ],
    )


def test_warning_history(run):
    gale = warning_record()
    frost = warning_record(title="Frost")
    response_rows = [
        response(1, body("warning", [gale, gale]), "15 01:00"),
        response(2, body("warning", [gale, frost]), "15 02:00"),
        response(3, body("warning", [frost]), "15 02:00"),
        response(4, "oops", "15 03:00", run_id=3),
        response(5, body("warning", [gale]), "15 01:00", stn_id=999),
        response(6, "{}", "15 02:00", stn_id=999),
    ]
    assert_same_rows(
        run(responses.warning_history, warning_responses=response_rows).drop("tmfc"),
        [
            (400, "Gale", "North", at("15 01:00"), at("15 02:00"), 2, False),
            (400, "Frost", "North", at("15 02:00"), at("15 02:00"), 2, True),
            (999, "Gale", None, at("15 01:00"), at("15 01:00"), 1, False),
        ],
    )


def test_feed_outages(run):
    valid_body = body("crowd", [crowd_record()])
    invalid_population_body = body("crowd", [crowd_record(AREA_PPLTN_MIN="many")])
    response_args = [
        (9, "", "10 00:00"),
        (2, valid_body, "15 01:00"),
        (3, invalid_population_body, "15 01:00"),
        (1, "", "15 05:00"),
        (5, valid_body, "15 05:01"),
        (6, "", "16 00:00"),
    ]
    result_df = run(
        responses.feed_outages,
        crowd_responses=[response(*args) for args in response_args],
    )
    shared_outages = [
        (9, at("10 00:00"), 1, None, at("15 01:00")),
        (6, at("16 00:00"), 1, at("15 05:01"), None),
    ]
    assert_same_rows(
        result_df.drop("city", "request_key"),
        [
            *(
                (layout, *outage)
                for layout in ("crowd", "forecast")
                for outage in shared_outages
            ),
            ("crowd", 3, at("15 01:00"), 2, at("15 01:00"), at("15 05:01")),
            ("forecast", 1, at("15 05:00"), 1, at("15 01:00"), at("15 05:01")),
        ],
    )


def test_envelope_totals(run):
    json_fragments = [
        '"totalCount":"007","items":{"item":[1,1,null]}',
        '"totalCount":2,"items":""',
        '"totalCount":2.0',
        f'"totalCount":{10**18}',
    ]
    response_rows = [
        response(i, f'{{"response":{{"body":{{{fragment}}}}}}}')
        for i, fragment in enumerate(json_fragments)
    ]
    page = {
        **response(0, '{"culturalEventInfo":{"list_total_count":0,"row":[{}]}}'),
        "feed": "event",
    }
    result_df = run(
        responses.envelope_totals,
        warning_responses=[
            *response_rows,
            response(8, '{"response":5}'),
            response(9, "[]"),
        ],
        recorded_pages=[page],
    )
    expected = [
        (0, 7, 3, 4),
        (1, 2, 0, 2),
        (2, None, 0, None),
        (3, None, 0, None),
        (8, None, 0, None),
        (0, 0, 1, -1),
    ]
    assert_same_rows(result_df.drop("source_table", "feed"), expected)


def test_missing_weather_hours_extend_to_latest_hour_across_all_grid_cells(run):
    weather = [
        observation("10 22:59", "PTY", None),
        observation("11 00:30", "T1H", 1.0),
        observation("11 02:00", "T1H", 1.0, nx=2),
    ]
    missing_hours = [
        (1, 1, "20240110", "2300"),
        (1, 1, "20240111", "0100"),
        (1, 1, "20240111", "0200"),
    ]
    assert_same_rows(run(views.missing_weather_hours, weather=weather), missing_hours)
    assert_same_rows(run(views.weather_hour_gaps, weather=weather), missing_hours[:1])


def test_area_freshness_ignores_readings_after_as_of_time(run):
    reading_times = [
        ("Pier", "15 00:29:30"),
        ("Pier", "15 02:01"),
        ("Hill", "15 02:00"),
        ("Lost", "16 00:00"),
    ]
    result_df = run(
        views.area_freshness,
        population=[reading(area, time, 1) for area, time in reading_times],
    )
    assert_same_rows(result_df.drop("last_seen"), [("Pier", 90), ("Hill", 0)])


def test_weather_extremes_include_superseded_values(run):
    weather = [
        observation("10 01:00", "WSD", 5.9),
        observation("10 01:00", "WSD", 5.6, **REVISION_FIELDS),
        observation("10 02:00", "WSD", 900.0),
    ]
    assert_same_rows(
        run(views.weather_extremes, weather=weather), [(None, None, None, None, 5.9)]
    )


def test_restamped_weather_records_keep_only_latest_version_per_observation(run):
    response_rows = [
        response(
            response_id, body("weather", [weather_record(obsrValue=response_id)]), time
        )
        for response_id, time in ((1, "15 03:00"), (2, "15 02:00"))
    ]
    result_df = run(records.restamped_weather_records, weather_responses=response_rows)
    assert_same_rows(
        result_df.select("obsr_value", "created_date"), [(1.0, at("16 04:00"))]
    )


def test_air_history_with_landed_does_not_duplicate_loaded_readings(run):
    response_rows = [
        response(i, body("air", [air_record()]), f"15 0{i}:00") for i in (2, 3)
    ]
    loaded_row = air_reading(
        "15 01:00", grade="good", pm25="7", created_date="15 02:00"
    )
    result_df = run(
        records.air_history_with_landed,
        air_responses=response_rows,
        air_history=[loaded_row],
    )
    assert_same_rows(
        result_df.select("created_date"), [(at("15 02:00"),), (at("15 03:00"),)]
    )


def test_complete_weather_runs_excludes_invalid_runs_and_raises_in_strict_mode(
    spark, tmp_path
):
    valid_body = body("weather", [weather_record()] * 2)
    data_dir = write_tables(
        tmp_path,
        weather_responses=[
            response(1, valid_body),
            response(2, valid_body),
            response(3, "", run_id=2),
        ],
    )
    assert_same_rows(
        records.complete_weather_runs(spark, data_dir), [("Aston", 1, 1, 2)]
    )
    with pytest.raises(InvalidResponses, match="1 x not_json"):
        records.complete_weather_runs(spark, data_dir, strict=True)
