from __future__ import annotations

import json
import urllib.parse
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citytide.functions import geo, payloads, text, times
from citytide.schemas import DOUBLE, TEXT, TIME, to_struct_type
from tests.compare import rows_of
from tests.samples import at, make_df, jan_date

# Falls in the daylight saving gap in New York, the time zone of the `strained` session.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, function, values, data_type=TEXT) -> list:
    return [
        value
        for (value,) in rows_of(
            make_df(spark, {"v": data_type}, [(v,) for v in values]).select(
                function("v")
            )
        )
    ]


@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            text.parse_int,
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n", "1.0", "٣"],
        ),
        (
            text.parse_decimal,
            {"-1.50": -1.5, "3": 3.0},
            ["1.", ".5", "1e3", "NaN", "1d", "1,5"],
        ),
        (text.parse_measure, {"0": 0.0, "0.018": 0.018}, ["-1", "-", " 5", "service"]),
        (
            times.parse_day,
            {"2024-01-09": jan_date(9)},
            ["2024-1-9", "2023-02-29", "0000-01-01", "2024-01-09 "],
        ),
        (
            times.parse_minute_time,
            {"2024-03-10 02:30": DST_GAP_TIME},
            [
                "2024-01-09 24:00",
                "2024-01-09 9:00",
                "2024-01-09T09:00",
                "2024-01-09 09:00:00",
            ],
        ),
        (
            times.parse_event_time,
            {
                "2024-01-10 00:00:00.0": at("10 00:00"),
                "2024-01-10 00:00:00.123456": at("10 00:00:00.123456"),
            },
            [
                "2024-01-10 00:00:00",
                "2024-01-10 00:00:00.1234567",
                "2024-01-10 23:59:60.0",
                "TBD",
            ],
        ),
        (
            times.parse_compact_time,
            {"202403100230": DST_GAP_TIME},
            ["20240310023", "202402300000", "2024031002300"],
        ),
        (times.parse_base_date, {"20240109": jan_date(9)}, ["2024019", "20241301"]),
        (
            times.parse_base_time,
            {"0600": "06:00:00", "2359": "23:59:00"},
            ["600", "2400", "0660"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(strained, reader, accepted, refused):
    refused = [*refused, "", None]
    assert apply(strained, reader, [*accepted, *refused]) == [
        *accepted.values(),
        *[None] * len(refused),
    ]


def test_time_arithmetic_ignores_session_time_zone(strained):
    timestamp = times.timestamp_ntz_literal(DST_GAP_TIME + timedelta(microseconds=5))
    columns = [
        times.hour_start(timestamp),
        *times.split_date_and_time(timestamp),
        *times.format_base_time(timestamp),
        times.floor_div_interval(
            timestamp - times.timestamp_ntz_literal("2024-03-10"), times.MINUTE
        ),
        F.unix_seconds(times.to_utc_instant(timestamp)),
    ]
    epoch_seconds = int(DST_GAP_TIME.replace(tzinfo=timezone.utc).timestamp())
    expected = (
        DST_GAP_TIME.replace(minute=0),
        DST_GAP_TIME.date(),
        "02:30:00",
        "20240310",
        "0230",
        150,
        epoch_seconds,
    )
    assert rows_of(strained.range(1).select(columns)) == [expected]


def test_local_time_rolls_over_to_next_day_and_preserves_minutes(strained):
    local_time = times.to_local_time(times.timestamp_ntz_literal("2024-01-09 15:45"))
    assert rows_of(strained.range(1).select(*times.format_base_time(local_time))) == [
        ("20240110", "0045")
    ]


def test_run_time_defaults_to_current_time_in_feed_time_zone(strained):
    ((now,),) = rows_of(strained.range(1).select(times.resolve_run_time()))
    expected = datetime.now(timezone(timedelta(hours=9))).replace(tzinfo=None)
    assert abs(now - expected) < timedelta(minutes=5)


@pytest.mark.parametrize("moment", ["tomorrow", "2024-01-09 10:00+02:00"])
def test_timestamp_ntz_literal_requires_naive_timestamp(moment):
    with pytest.raises(ValueError):
        times.timestamp_ntz_literal(moment)


def test_negative_intervals_are_floored(spark):
    def seconds_after_noon(col_name):
        return times.floor_div_interval(
            F.col(col_name) - times.timestamp_ntz_literal("2024-01-01 12:00"),
            timedelta(seconds=1),
        )

    timestamps = ["01 11:59:58", "01 11:59:59.5", "01 12:00:00", "01 12:00:00.9"]
    assert apply(spark, seconds_after_noon, timestamps, TIME) == [-2, -1, 0, 0]


@few_examples
@given(st.lists(st.text(), min_size=20, max_size=20))
def test_percent_encoding_matches_standard_library(spark, texts):
    texts = [*texts, "a b+c*d~e%7E/가"]
    assert apply(spark, text.percent_encode, texts) == [
        urllib.parse.quote(value, safe="") for value in texts
    ]


@few_examples
@given(st.lists(st.floats(-900, 900), min_size=20, max_size=20))
def test_formatted_decimals_round_trip_exactly(spark, values):
    values = [*values, 0.00025, -1.2345678901234567e-200]
    assert (
        apply(
            spark,
            lambda col_name: text.parse_decimal(text.format_decimal(col_name)),
            values,
            DOUBLE,
        )
        == values
    )


def test_number_quoting_preserves_number_format_and_leaves_strings_unchanged(spark):
    json_like_string = 'she said \\":1.50, and "x": 2.0}'
    bodies = [
        '{"a": 0.030}',
        '{"b":1.5,"a":0.0005 }',
        '{"a":-1E3}',
        '{"a":12}',
        json.dumps({"b": 0.5, "a": json_like_string}),
    ]

    def extract_field(col_name):
        parsed = payloads.parse_json_object(
            payloads.keep_number_spelling(col_name), to_struct_type({"a": TEXT})
        )
        return payloads.get_nested_field(parsed, ["a"])

    assert apply(spark, extract_field, bodies) == [
        "0.030",
        "0.0005",
        "-1E3",
        "12",
        json_like_string,
    ]


def test_number_quoting_handles_multi_megabyte_body(spark):
    body = json.dumps(
        {"rows": [{"text": 'x\\"' * 5}] * 100_000, "long": "\\" * 500_000, "last": 1.25}
    )
    (quoted,) = apply(spark, payloads.keep_number_spelling, [body])
    assert quoted == body.replace("1.25", '"1.25"')


def test_fold_spelling_normalizes_unicode_case_and_whitespace(spark):
    assert apply(
        spark, text.fold_spelling, [" Ｃafe\u0301\t\r\n NIGHT\u3000", None]
    ) == ["café night", None]


def test_haversine_distance_across_antimeridian(spark):
    ((distance_m,),) = rows_of(
        spark.range(1).select(
            geo.haversine_distance_m(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
        )
    )
    assert distance_m == pytest.approx(111_194.9, abs=0.1)
