"""DuckDB SQL for the reports that join crowd, air quality and weather data."""

from citytide.plans.inputs_sql import (
    AIR_READINGS,
    AREA_PLACES,
    EVENTS,
    READINGS,
    WEATHER_VALUES,
    first_row_per_key,
)

_WEATHER = (
    f"(SELECT *, base_date + base_time::TIME AS measured_at FROM {WEATHER_VALUES})"
)
_TEMPERATURES = f"(SELECT * FROM {_WEATHER} WHERE category = 'T1H')"
_NOW = "TIMESTAMP '2024-01-14 15:00:00'"

EVENT_CONDITIONS_NOW = f"""
    WITH air AS {first_row_per_key(f"{AIR_READINGS} WHERE measured_at <= {_NOW}", "msrstename", "measured_at DESC")},
    cells AS {first_row_per_key(f"{_WEATHER} WHERE measured_at <= {_NOW}", "nx, ny, category", "measured_at DESC")},
    sky AS (SELECT * FROM cells JOIN district_grid USING (nx, ny)),
    newest AS {first_row_per_key(f"{READINGS} WHERE conn_time <= {_NOW}", "area_name", "conn_time DESC")},
    crowds AS (SELECT * FROM newest JOIN area_district USING (area_name))
    SELECT e.*, grade, pm25,
        (SELECT obsr_value FROM sky WHERE region = e.guname AND category = 'T1H') AS t1h,
        (SELECT obsr_value FROM sky WHERE region = e.guname AND category = 'RN1') AS rn1,
        (SELECT count(*) FROM crowds WHERE guname = e.guname) AS areas,
        (SELECT count(*) FROM crowds WHERE guname = e.guname AND area_congest IN ('busy', 'crowded')) AS busy_areas
    FROM {EVENTS} e LEFT JOIN air ON guname = msrstename WHERE {_NOW}::DATE BETWEEN start_day AND end_day"""


def _latest_per_hour(source: str, keys: str, time_col: str) -> str:
    hourly = f"(SELECT *, date_trunc('hour', {time_col}) AS hour_start FROM {source})"
    return first_row_per_key(hourly, f"{keys}, hour_start", f"{time_col} DESC")


DISTRICT_HOURLY_CONDITIONS = f"""
    SELECT guname, hour_start, count(area_name) AS areas, sum(area_population_max)::BIGINT AS people,
        max(grade) AS grade, max(pm25) AS pm25, max(obsr_value) AS t1h
    FROM (SELECT guname, hour_start, area_name, area_population_max
          FROM {_latest_per_hour(READINGS, "area_name", "conn_time")} JOIN area_district USING (area_name)
          UNION ALL BY NAME
          SELECT msrstename AS guname, hour_start, grade, pm25
          FROM {_latest_per_hour(AIR_READINGS, "msrstename", "measured_at")}
          UNION ALL BY NAME
          SELECT region AS guname, hour_start, obsr_value
          FROM {_latest_per_hour(_TEMPERATURES, "nx, ny", "measured_at")} JOIN district_grid USING (nx, ny))
    WHERE guname IS NOT NULL GROUP BY guname, hour_start"""

READINGS_WITH_CONDITIONS = f"""
    SELECT area_name, conn_time, guname, area_congest, air.measured_at AS air_time, grade, pm25,
        sky.measured_at AS weather_time, obsr_value AS t1h
    FROM {READINGS} LEFT JOIN {AREA_PLACES} p USING (area_name)
    LEFT JOIN {AIR_READINGS} air
        ON guname = msrstename AND air.measured_at BETWEEN conn_time - INTERVAL 3 HOUR AND conn_time
    LEFT JOIN {_TEMPERATURES} sky
        ON p.nx = sky.nx AND p.ny = sky.ny AND sky.measured_at BETWEEN conn_time - INTERVAL 3 HOUR AND conn_time
    QUALIFY row_number() OVER (PARTITION BY area_name, conn_time ORDER BY air_time DESC, weather_time DESC) = 1"""
