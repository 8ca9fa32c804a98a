"""DuckDB SQL for the expected output of the live reports once every response has been processed."""

from citytide.plans.inputs_sql import first_row_per_key
from citytide.sources.feeds_sql import AIR_ROWS, CROWD_ROWS

_LATEST_FIRST_ORDER = "created_date DESC, response_id DESC, record_no DESC"

STREAM_AREA_BOARD = f"""
    SELECT area_name, guname, conn_time, area_congest, area_population_max, msr_date, msr_time, grade, pm25
    FROM {first_row_per_key(CROWD_ROWS, "area_name", f"conn_time DESC, {_LATEST_FIRST_ORDER}")}
    LEFT JOIN area_district USING (area_name)
    LEFT JOIN {first_row_per_key(AIR_ROWS, "msrstename", f"msr_date DESC, msr_time DESC, {_LATEST_FIRST_ORDER}")}
        ON guname = msrstename"""

STREAM_DISTRICT_CROWD_HOURLY = f"""
    SELECT guname, date_trunc('hour', conn_time) AS hour_start, count(DISTINCT (area_name, conn_time)) AS readings,
        count(DISTINCT area_name) AS areas, max(area_population_max) AS peak_people
    FROM {CROWD_ROWS} JOIN area_district USING (area_name) WHERE guname IS NOT NULL GROUP BY ALL"""

STREAM_LEVEL_CHANGES = f"""
    SELECT area_name, conn_time, area_congest, lag(conn_time) OVER w AS previous_time,
        lag(area_congest) OVER w AS previous_level
    FROM {first_row_per_key(CROWD_ROWS, "area_name, conn_time", _LATEST_FIRST_ORDER)}
    WINDOW w AS (PARTITION BY area_name ORDER BY conn_time) QUALIFY area_congest <> previous_level"""
