"""Tests for response validation and rejection reasons. All malformed bodies are synthetic."""

from __future__ import annotations

import pytest

from citytide.schemas import LINEAGE_COLUMNS
from citytide.sources import feeds, layouts, validation
from citytide.sources.feeds import read_checked_responses
from tests.compare import assert_same_rows, rows_of
from tests.samples import (
    air_record,
    at,
    body,
    crowd_record,
    event_record,
    forecast_step,
    response,
    warning_record,
    weather_record,
    write_tables,
)

VALID_BODY = body("crowd", [crowd_record()])

VALIDATION_CASES = {
    layouts.CROWD: [
        (VALID_BODY, None),
        (f" \n{VALID_BODY}\n", None),
        (body("crowd", []), None),
        (
            body(
                "crowd",
                [
                    crowd_record(
                        AREA_PPLTN_MIN=100, MALE_PPLTN_RATE=0.0005, EXTRA={"a": [1]}
                    )
                ],
            ),
            None,
        ),
        (body("crowd", [crowd_record(FCST_YN="Y", FCST_PPLTN="broken")]), None),
        *[
            (text, "not_json")
            for text in (
                None,
                "",
                "<a/>",
                VALID_BODY[:-1],
                f"[{VALID_BODY}]",
                "null",
                '"text"',
                '{"a":NaN}',
            )
        ],
        *[
            (VALID_BODY + suffix, "not_json")
            for suffix in (" x", "}", "]", ",", VALID_BODY, f",{VALID_BODY}", "]}")
        ],
        *[
            (f'{VALID_BODY}],"ended":{sentinel}}} <html>', "not_json")
            for sentinel in ("true", '"true"', '""')
        ],
        (VALID_BODY.replace('"', "'"), "not_json"),
        (VALID_BODY.replace("calm", "ca\nlm"), "not_json"),
        (VALID_BODY.replace("}]", "},]"), "not_json"),
        *[
            (body("crowd", non_array), "no_path")
            for non_array in (None, "", "[]", crowd_record())
        ],
        ('{"CityRtd":{"citydata_ppltn":[]}}', "no_path"),
        (VALID_BODY.replace("AREA_CD", "area_cd"), "missing_field"),
        *[
            (body("crowd", [crowd_record(), non_object]), "missing_field")
            for non_object in (None, 1, "text", [])
        ],
        (
            body("crowd", [crowd_record(PPLTN_TIME="x"), crowd_record(AREA_CD=None)]),
            "missing_field",
        ),
        (
            body(
                "crowd", [crowd_record(AREA_PPLTN_MIN="x"), crowd_record(PPLTN_TIME="")]
            ),
            "bad_time",
        ),
        (
            body("crowd", [crowd_record(AREA_PPLTN_MAX=200.0, AREA_CD="x" * 21)]),
            "bad_number",
        ),
        (body("crowd", [crowd_record(AREA_NM="가" * 17)]), "too_wide"),
    ],
    layouts.FORECAST: [
        (
            body("crowd", [crowd_record(AREA_PPLTN_MIN="x", AREA_CONGEST_LVL=None)]),
            None,
        ),
        (
            body(
                "crowd",
                [
                    crowd_record(
                        FCST_YN="y", FCST_PPLTN=[forecast_step(FCST_TIME="x"), 5]
                    )
                ],
            ),
            None,
        ),
        *[
            (
                body("crowd", [crowd_record(FCST_YN="Y", FCST_PPLTN=steps)]),
                "missing_field",
            )
            for steps in (None, "", [1])
        ],
        (
            body(
                "crowd",
                [crowd_record(FCST_YN="Y", FCST_PPLTN=[forecast_step(FCST_TIME="x")])],
            ),
            "bad_time",
        ),
        (
            body(
                "crowd",
                [
                    crowd_record(
                        FCST_YN="Y", FCST_PPLTN=[forecast_step(FCST_PPLTN_MIN="")]
                    )
                ],
            ),
            "bad_number",
        ),
    ],
    layouts.AIR: [
        (
            body(
                "air", [air_record(MSRSTENAME="가람솔구", GRADE=None, PM10="service")]
            ),
            None,
        ),
        (body("air", [air_record(MSRDATE="")]), "missing_field"),
        (body("air", [air_record(MSRSTENAME="가람솔빛구")]), "too_wide"),
    ],
    layouts.WEATHER: [
        (body("weather", [weather_record(baseDate=20240115, obsrValue=-999)]), None),
        ('{"response":{"header":{}}}', "no_path"),
        (
            body("weather", [weather_record(baseDate="2024011", baseTime="50100")]),
            "bad_time",
        ),
    ],
    layouts.WARNING: [
        *[
            (text, None)
            for text in (
                "{}",
                '{"response":{"body":null}}',
                body("warning", None),
                body("warning", []),
            )
        ],
        (body("warning", [warning_record(tmFc="soon")]), None),
        ("no warnings", "not_json"),
        ('{"response":{"body":{"items":""}}}', "no_path"),
        (body("warning", [7]), "missing_field"),
    ],
    layouts.EVENT: [
        (body("event", [event_record(1, 2, TITLE=None, PLACE="x" * 501)]), None),
        (body("event", [event_record(PLAYER="x" * 501, PLACE="x" * 500)]), None),
        (body("event", [event_record(TITLE=None)]), "missing_field"),
        (body("event", [event_record(END_DATE="TBD", TITLE=None)]), "bad_time"),
        (body("event", [event_record(PLACE="가" * 167)]), "too_wide"),
    ],
}


def checked(spark, data_dir, layout, responses):
    return read_checked_responses(
        spark, write_tables(data_dir, **{layout.table: responses}), layout
    )


@pytest.mark.parametrize("layout", VALIDATION_CASES, ids=lambda layout: layout.name)
def test_assigns_first_matching_rejection_reason(spark, tmp_path, layout):
    responses = [
        response(i, text) for i, (text, _) in enumerate(VALIDATION_CASES[layout])
    ]
    reasons = dict(
        rows_of(
            checked(spark, tmp_path, layout, responses).select("response_id", "reason")
        )
    )
    assert [
        (text, reasons[i]) for i, (text, _) in enumerate(VALIDATION_CASES[layout])
    ] == VALIDATION_CASES[layout]


def test_status_error_takes_precedence_and_only_invalid_responses_retain_body(
    spark, tmp_path
):
    responses = [
        response(1, VALID_BODY, status=500),
        response(2, "<a/>", status=None),
        response(3, VALID_BODY),
    ]
    result_df = checked(spark, tmp_path, layouts.CROWD, responses).select(
        "response_id", "reason", "body"
    )
    assert_same_rows(
        result_df, [(1, "status", VALID_BODY), (2, "status", "<a/>"), (3, None, None)]
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (validation.skip_bad_responses, [None, "not_json", None, None]),
        (validation.stop_run_at_first_bad, [None, "not_json", "run_stopped", None]),
        (validation.fail_whole_run, ["run_failed", "not_json", "run_failed", None]),
    ],
)
def test_error_policy_determines_which_responses_are_rejected(
    spark, tmp_path, policy, expected
):
    run_responses = [
        response(i, text, run_id=1)
        for i, text in enumerate([VALID_BODY, "", VALID_BODY])
    ]
    responses = [*run_responses, response(3, VALID_BODY, run_id=1, city="Elsewhere")]
    result_df = policy(checked(spark, tmp_path, layouts.CROWD, responses))
    assert_same_rows(result_df.select("response_id", "reason"), enumerate(expected))


def test_feed_record_path_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(f"{layouts.RECORD_PATH_SETTING}.crowd", "data/Other.root")
    responses = [response(1, VALID_BODY), response(2, '{"data":{"Other.root":[]}}')]
    checked_df = checked(session, tmp_path, layouts.FORECAST, responses)
    assert_same_rows(
        checked_df.select("response_id", "reason"), [(1, "no_path"), (2, None)]
    )


def test_require_valid_raises_with_counts_by_reason(spark, tmp_path):
    checked_df = checked(
        spark,
        tmp_path,
        layouts.CROWD,
        [response(1, VALID_BODY), response(2, ""), response(3, "")],
    )
    assert validation.require_valid(checked_df.filter("response_id = 1")).count() == 1
    with pytest.raises(validation.InvalidResponses, match="2 x not_json"):
        validation.require_valid(checked_df)


def test_forecast_steps_require_exact_flag_match(spark, tmp_path):
    steps = [forecast_step(), forecast_step(FCST_TIME="2024-01-15 04:00")]
    records = [
        crowd_record(FCST_YN=flag, FCST_PPLTN=record_steps)
        for flag, record_steps in (("Y", steps), ("Y", []), ("y", steps))
    ]
    forecast_df = feeds.scan_forecast(
        checked(
            spark, tmp_path, layouts.FORECAST, [response(1, body("crowd", records))]
        )
    )
    assert_same_rows(
        forecast_df.select("record_no", "fcst_time"),
        [(1, at("15 03:00")), (1, at("15 04:00")), (3, None)],
    )


def test_empty_string_becomes_null_for_air_but_not_for_events(spark, tmp_path):
    title = 'It\'s \\ "on" · 🎭\n'
    data_dir = write_tables(
        tmp_path,
        air_responses=[
            response(
                1, body("air", [air_record(GRADE="", PM10="0", PM25=0, OZONE=" ")])
            )
        ],
        event_responses=[
            response(
                1, body("event", [dict(reversed(event_record(TITLE=title).items()))])
            )
        ],
    )
    air_df = feeds.scan_air(read_checked_responses(spark, data_dir, layouts.AIR))
    assert rows_of(air_df.select("grade", "pm10", "pm25", "ozone", "carbon")) == [
        (None, "0", "0", " ", None)
    ]
    events_df = feeds.scan_events(
        read_checked_responses(spark, data_dir, layouts.EVENT)
    )
    assert rows_of(events_df.select("title", "use_fee")) == [(title, "")]


def test_exploding_record_range_preserves_original_positions(spark, tmp_path):
    responses = [
        response(count, body("crowd", [crowd_record()] * count))
        for count in (0, 1, 2, 5)
    ]
    checked_df = checked(spark, tmp_path, layouts.CROWD, responses)
    assert_same_rows(
        feeds.explode_records(checked_df, 2, 3).select(*LINEAGE_COLUMNS),
        [(2, 2), (5, 2), (5, 3)],
    )
    assert_same_rows(
        feeds.explode_records(checked_df, 5).select(*LINEAGE_COLUMNS), [(5, 5)]
    )
    with pytest.raises(ValueError):
        feeds.explode_records(checked_df, 0, 3)
