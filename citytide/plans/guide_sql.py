"""DuckDB SQL for the visitor guide reports. These queries join first and rank afterwards."""

from citytide.plans.inputs_sql import (
    AIR_DAYS,
    AREA_PLACES,
    WEATHER_VALUES,
    first_row_per_key,
)
from citytide.sources.feeds_sql import EVENT_COLUMNS

_AIR_DETAIL_COLUMNS = "msradmcode, maxindex, grade, pollutant, nitrogen, ozone, carbon, sulfurous, pm10, pm25"

WEATHER_PIVOT_COLUMNS = """max(obsr_value) FILTER (category = 'T1H') AS t1h, max(obsr_value) FILTER (category = 'RN1') AS rn1,
    max(obsr_value) FILTER (category = 'REH') AS reh"""


def weather_by_district(weather: str) -> str:
    return f"""
        SELECT base_date, base_time, region, {WEATHER_PIVOT_COLUMNS}
        FROM {weather} JOIN district_grid USING (nx, ny) GROUP BY ALL"""


DISTRICT_WEATHER = weather_by_district(WEATHER_VALUES)

_READINGS_DURING_EVENTS = """
    FROM population p JOIN area_district USING (area_name) JOIN cultural_event USING (guname)
    WHERE strftime(conn_time, '%Y-%m-%d') BETWEEN strtdate AND end_date"""

EVENT_CROWDING = f"""
    SELECT title, guname, place, strtdate, end_date, area_congest, area_congest_msg, is_free, area_name
    {_READINGS_DURING_EVENTS}"""

FORECAST_AIR = f"""
    SELECT area_name, msrstename, fcst_yn, strftime(fcst_time, '%Y-%m-%d') AS predict_date,
        strftime(fcst_time, '%H:%M:%S') AS predict_time, fcst_congest_level, maxindex, grade, ozone, pm10, pm25
    FROM forecast JOIN {AREA_PLACES} area USING (area_name)
    JOIN (SELECT * FROM {AIR_DAYS} JOIN district_grid ON msrstename = region) air
        ON area.city = air.city AND msr_date = fcst_time::DATE AND msr_time = strftime(fcst_time, '%H:%M:%S')"""

EVENT_OUTLOOK = f"""
    SELECT title, guname, place, area_congest, area_congest_msg, is_free,
        fcst_congest_level, maxindex, grade, ozone, pm10, pm25,
        row_number() OVER (
            PARTITION BY title
            ORDER BY predict_time DESC, predict_date DESC, crowd.area_name, fcst_congest_level,
                conn_time::DATE, conn_time DESC, loaded DESC, place, is_free) AS seq,
        predict_time
    FROM (SELECT title, guname, place, is_free, area_name, area_congest, area_congest_msg, conn_time,
              p.created_date AS loaded
          {_READINGS_DURING_EVENTS}) crowd
    JOIN (SELECT DISTINCT * FROM ({FORECAST_AIR})) air ON crowd.area_name = air.area_name AND guname = msrstename
    QUALIFY seq = 1"""

AREA_DAY_OUTLOOKS = f"""
    SELECT area_name, strftime(conn_time, '%Y-%m-%d') AS day, area_congest, area_congest_msg, guname,
        predict_date, predict_time, fcst_congest_level, maxindex, grade, ozone, pm10, pm25
    FROM population JOIN area_district USING (area_name)
    JOIN (SELECT DISTINCT * FROM ({FORECAST_AIR})) USING (area_name) WHERE guname = msrstename
    QUALIFY row_number() OVER (
        PARTITION BY area_name, conn_time::DATE
        ORDER BY conn_time DESC, created_date DESC, predict_date DESC, predict_time DESC, fcst_congest_level) = 1"""

EVENTS_WITH_AIR = f"""
    SELECT {EVENT_COLUMNS}, msr_date, msr_time, {_AIR_DETAIL_COLUMNS}
    FROM cultural_event JOIN {AIR_DAYS} ON guname = msrstename WHERE guname = '가람솔구'"""

LATEST_PER_CATEGORY = first_row_per_key(
    "weather", "category", "created_date DESC, base_date DESC, base_time DESC, nx, ny"
)

NEWEST_WEATHER = f"""
    SELECT max(base_date) AS latest_date, max(base_time) AS latest_time, {WEATHER_PIVOT_COLUMNS}
    FROM {LATEST_PER_CATEGORY} WHERE category IN ('T1H', 'RN1', 'REH')"""

EVENTS_WITH_CONDITIONS = f"""
    SELECT latest_date, latest_time, {EVENT_COLUMNS}, t1h, rn1, reh, {_AIR_DETAIL_COLUMNS}
    FROM ({EVENTS_WITH_AIR}) LEFT JOIN ({NEWEST_WEATHER}) ON msr_date = latest_date AND msr_time = latest_time"""


def build_area_snapshot(population: str, weather: str, events: str) -> str:
    """Build the area snapshot query. Only readings are deduplicated before the join; events and temperatures fan out."""
    return f"""
        SELECT * FROM (
            SELECT conn_time, guname, area_name, area_congest, obsr_value AS temp, codename, title, date_range, place
            FROM {first_row_per_key(population, "area_name", "conn_time DESC, created_date DESC, area_congest")}
            JOIN {AREA_PLACES} USING (area_name) JOIN {weather} w USING (nx, ny) JOIN {events} USING (guname)
            WHERE category = 'T1H'
            QUALIFY row_number() OVER (
                PARTITION BY area_name
                ORDER BY base_date DESC, base_time DESC, w.created_date DESC, title, codename, date_range, place) = 1)
        WHERE title <> 'NONE'"""


AREA_SNAPSHOT = build_area_snapshot("population", "weather", "cultural_event")
