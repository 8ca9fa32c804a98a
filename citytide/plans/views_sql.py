"""DuckDB SQL for the common views over the stored tables."""

from citytide.plans.guide_sql import LATEST_PER_CATEGORY, NEWEST_WEATHER
from citytide.plans.inputs_sql import (
    AIR_DAYS,
    AREA_PLACES,
    EVENTS,
    READINGS,
    WEATHER_VALUES,
    first_row_per_key,
)
from citytide.sources.feeds_sql import EVENT_COLUMNS, is_event_time

_CATEGORY_PIVOT_COLUMNS = ", ".join(
    f"max(obsr_value) FILTER (category = '{code}') AS {code.lower()}"
    for code in ("T1H", "RN1", "REH", "PTY", "WSD")
)
_STARTS, _ENDS = (
    f"(CASE WHEN {is_event_time(column)} THEN try_cast({column} AS TIMESTAMP) END)"
    for column in ("strtdate", "end_date")
)

CURRENT_WEATHER = f"SELECT * FROM {WEATHER_VALUES}"

WEATHER_OF_CATEGORIES = (
    f"SELECT * FROM {WEATHER_VALUES} WHERE category IN ('T1H', 'RN1', 'REH')"
)

CELL_WEATHER = f"SELECT nx, ny, base_date, base_time, {_CATEGORY_PIVOT_COLUMNS} FROM {WEATHER_VALUES} GROUP BY ALL"

DISTRICT_OBSERVATIONS = (
    f"SELECT w.*, region FROM {WEATHER_VALUES} w JOIN district_grid USING (nx, ny)"
)

WEATHER_EXTREMES = (
    f"SELECT {_CATEGORY_PIVOT_COLUMNS} FROM weather WHERE abs(obsr_value) < 900"
)

LAST_LOADED_OBSERVATIONS = f"SELECT * FROM {LATEST_PER_CATEGORY}"

WEATHER_HEADLINE = NEWEST_WEATHER

_MISSING_HOURS_TEMPLATE = """
    WITH seen AS (SELECT nx, ny, date_trunc('hour', base_date + base_time::TIME) AS moment FROM weather),
    spans AS (
        SELECT nx, ny, generate_series(min(moment), {end}, INTERVAL 1 HOUR) AS moments FROM seen GROUP BY nx, ny)
    SELECT nx, ny, strftime(moment, '%Y%m%d') AS base_date, strftime(moment, '%H%M') AS base_time
    FROM (SELECT nx, ny, unnest(moments) AS moment FROM spans EXCEPT SELECT * FROM seen)"""

WEATHER_HOUR_GAPS = _MISSING_HOURS_TEMPLATE.format(end="max(moment)")

MISSING_WEATHER_HOURS = _MISSING_HOURS_TEMPLATE.format(
    end="(SELECT max(moment) FROM seen)"
)

FORECAST_TARGETS = """
    SELECT strftime(fcst_time, '%Y-%m-%d') AS predict_date, strftime(fcst_time, '%H:%M:%S') AS predict_time,
        count(*) AS forecast_rows, count(DISTINCT area_name) AS areas
    FROM forecast GROUP BY ALL"""

DAILY_AIR = f"SELECT * FROM {AIR_DAYS}"

DAILY_AIR_WITH_HEADLINE = f"""
    SELECT * FROM {AIR_DAYS} LEFT JOIN ({NEWEST_WEATHER}) ON msr_date = latest_date AND msr_time = latest_time"""

CURRENT_FORECASTS = f"SELECT * FROM {first_row_per_key('forecast', 'area_name, conn_time, fcst_time', 'created_date DESC')}"

FORECAST_LEVELS_BY_AIR = f"""
    SELECT guname, strftime(fcst_time, '%Y-%m-%d') AS predict_date, strftime(fcst_time, '%H:%M:%S') AS predict_time,
        grade, fcst_congest_level, count(*) AS forecasts
    FROM forecast JOIN area_district USING (area_name) JOIN {AIR_DAYS}
        ON guname = msrstename AND msr_date = fcst_time::DATE AND msr_time = strftime(fcst_time, '%H:%M:%S')
    GROUP BY ALL"""

NEWEST_READINGS = f"SELECT * FROM {first_row_per_key('population', 'area_name', 'conn_time DESC, created_date DESC')}"

READINGS_WITH_DISTRICT = (
    f"SELECT r.*, guname FROM {READINGS} r LEFT JOIN area_district USING (area_name)"
)

AREA_FRESHNESS = """
    SELECT area_name, max(conn_time) AS last_seen,
        floor(epoch(TIMESTAMP '2024-01-15 02:00:00' - max(conn_time)) / 60)::BIGINT AS age_minutes
    FROM population WHERE conn_time <= TIMESTAMP '2024-01-15 02:00:00' GROUP BY area_name"""

AREA_OVERVIEW = f"""
    SELECT conn_time, guname, area_name, area_congest, base_date, base_time, obsr_value AS temp,
        codename, title, date_range, place
    FROM ({NEWEST_READINGS}) LEFT JOIN {AREA_PLACES} USING (area_name)
    LEFT JOIN (SELECT * FROM weather WHERE category = 'T1H') w USING (nx, ny) LEFT JOIN cultural_event USING (guname)
    QUALIFY row_number() OVER (
        PARTITION BY area_name
        ORDER BY base_date DESC, base_time DESC, w.created_date DESC, title, codename, date_range, place) = 1"""

DISTINCT_LISTINGS = f"SELECT {EVENT_COLUMNS}, min(created_date) AS created_date FROM cultural_event GROUP BY ALL"

TITLED_LISTINGS = "SELECT * FROM cultural_event WHERE title <> 'NONE'"

NEWEST_LISTINGS = f"SELECT * FROM {first_row_per_key(f'({TITLED_LISTINGS})', 'title', f'created_date DESC, {EVENT_COLUMNS}')}"

DISTRICT_LISTINGS = "SELECT * FROM cultural_event WHERE guname = '가람솔구'"

RUNNING_LISTINGS = f"""
    SELECT * FROM cultural_event
    WHERE {_STARTS} < TIMESTAMP '2024-01-14 15:00:00' AND TIMESTAMP '2024-01-14 15:00:00' <= {_ENDS}"""

LISTINGS_WITH_BAD_BOUNDS = f"""
    SELECT hmpg_addr, title, strtdate, end_date, {_STARTS} AS starts, {_ENDS} AS ends
    FROM cultural_event WHERE starts IS NULL OR ends IS NULL OR ends < starts"""

LISTINGS_WITH_CITY = "SELECT city, e.*, nx, ny FROM cultural_event e LEFT JOIN district_grid ON guname = region"

FREE_AND_PAID_TITLES = f"""
    SELECT guname, count(DISTINCT title) FILTER (is_free = 'free') AS free_titles,
        count(DISTINCT title) FILTER (is_free = 'paid') AS paid_titles
    FROM ({TITLED_LISTINGS}) GROUP BY guname"""

EVENTS_WITH_NEWEST_AIR = f"""
    SELECT e.*, msr_date, msr_time, grade, pm25
    FROM {EVENTS} e JOIN {first_row_per_key(AIR_DAYS, "msrstename", "msr_date DESC")} ON guname = msrstename"""

EVENT_AIR_DAYS = f"""
    SELECT e.*, msr_date, grade, pm25
    FROM {EVENTS} e JOIN {AIR_DAYS} ON guname = msrstename AND msr_date BETWEEN start_day AND end_day"""
