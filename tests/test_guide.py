"""Test edge cases of the guide queries on small datasets."""

from __future__ import annotations

import pytest

from citytide.plans import guide, views
from tests.compare import assert_same_rows, rows_of
from tests.samples import format_midnight, jan_date, write_tables

LOCATION_TABLES = {
    "area_district": [
        {"area_name": "Pier", "guname": "North"},
        {"area_name": "Hill", "guname": "South"},
    ],
    "district_grid": [
        {"region": "North", "nx": 1, "ny": 1, "stn_id": 1, "city": "Aston"},
        {"region": "South", "nx": 1, "ny": 1, "stn_id": 2, "city": "Aston"},
        {"region": "Abroad", "nx": 5, "ny": 5, "stn_id": 3, "city": "Brill"},
    ],
}


def event(title="Opera", guname="North", first=10, last=12) -> dict:
    return {
        "title": title,
        "guname": guname,
        "strtdate": format_midnight(first),
        "end_date": format_midnight(last),
    }


def observation(category, day, time, value=1.0) -> dict:
    return {
        "category": category,
        "base_date": day,
        "base_time": time,
        "nx": 1,
        "ny": 1,
        "obsr_value": value,
    }


def air(district, day, time) -> dict:
    return {"msrstename": district, "msr_date": day, "msr_time": time}


def forecast(target) -> dict:
    return {"area_name": "Pier", "conn_time": "10 00:00", "fcst_time": target}


def test_district_weather_returns_null_row_per_district_for_unreported_categories(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, **LOCATION_TABLES, weather=[observation("PTY", 10, "06:00:00")]
    )
    expected = [
        (jan_date(10), "06:00:00", district, None, None, None)
        for district in ("North", "South")
    ]
    assert_same_rows(guide.district_weather(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("whole_days", "days"), [(False, ["11", "12"]), (True, ["10", "11", "12"])]
)
def test_event_crowding_excludes_first_day_unless_whole_days_is_set(
    spark, tmp_path, whole_days, days
):
    readings = [
        {"area_name": "Pier", "conn_time": f"{day} 12:00", "area_congest": str(day)}
        for day in range(10, 14)
    ]
    data_dir = write_tables(
        tmp_path, **LOCATION_TABLES, population=readings, cultural_event=[event()]
    )
    guide.event_crowding(spark, data_dir, whole_days)
    assert_same_rows(
        spark.sql("SELECT area_congest FROM event_crowding"), [(day,) for day in days]
    )


def test_forecast_air_joins_latest_reading_of_each_district_in_same_city(
    spark, tmp_path
):
    readings = [
        air("North", 10, "10:00:00"),
        *(air(district, 10, "11:00:00") for district in ("North", "South", "Abroad")),
    ]
    data_dir = write_tables(
        tmp_path,
        **LOCATION_TABLES,
        air_history=readings,
        forecast=map(forecast, ["10 10:00", "10 11:00"]),
    )
    guide.forecast_air(spark, data_dir)
    result_df = spark.sql("SELECT msrstename, predict_time FROM forecast_air")
    assert_same_rows(result_df, [("North", "11:00:00"), ("South", "11:00:00")])


@pytest.mark.parametrize(("by_date", "time"), [(False, "23:00:00"), (True, "09:00:00")])
def test_event_outlook_selects_latest_time_of_day_unless_by_date_is_set(
    spark, tmp_path, by_date, time
):
    data_dir = write_tables(
        tmp_path,
        **LOCATION_TABLES,
        cultural_event=[event()],
        population=[{"area_name": "Pier", "conn_time": "11 12:00"}],
        air_history=[air("North", 10, "23:00:00"), air("North", 11, "09:00:00")],
        forecast=map(forecast, ["10 23:00", "11 09:00"]),
    )
    assert rows_of(
        guide.event_outlook(spark, data_dir, by_date).select("title", "predict_time")
    ) == [("Opera", time)]


def test_conditions_use_independent_max_date_and_time_and_require_matching_air_reading(
    spark, tmp_path
):
    district = "O'Hara -- North"
    data_dir = write_tables(
        tmp_path,
        cultural_event=[event(guname=district), event()],
        air_history=[air(district, day, "23:00:00") for day in (10, 11)],
        weather=[
            observation("T1H", 11, "00:00:00", -3.0),
            observation("REH", 10, "23:00:00", 80.0),
        ],
    )
    result_df = guide.events_with_conditions(spark, data_dir, district)
    expected = [(jan_date(11), "23:00:00", -3.0, None, 80.0), (None,) * 5]
    assert_same_rows(
        result_df.select("latest_date", "latest_time", "t1h", "rn1", "reh"), expected
    )


def test_area_snapshot_drops_area_when_placeholder_title_sorts_first(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **LOCATION_TABLES,
        population=[
            {"area_name": area, "conn_time": "11 12:00"}
            for area in ("Pier", "Hill", "Unknown")
        ],
        weather=[
            observation("T1H", 10, "06:00:00", 4.0),
            observation("T1H", 10, "07:00:00", None),
        ],
        cultural_event=[
            event("NONE"),
            event("Opera"),
            event("NONE", "South"),
            event("Ballet", "South"),
        ],
    )
    assert rows_of(
        guide.area_snapshot(spark, data_dir).select("area_name", "temp", "title")
    ) == [("Hill", None, "Ballet")]


def test_running_listings_include_last_day_when_whole_days_is_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, cultural_event=[event(first=12, last=12)])
    assert views.running_listings(spark, data_dir, "2024-01-12 02:00").isEmpty()
    assert (
        views.running_listings(
            spark, data_dir, "2024-01-12 02:00", whole_days=True
        ).count()
        == 1
    )
