"""DuckDB SQL for the event reports."""

from citytide.plans.inputs_sql import (
    EVENTS,
    READINGS,
    SIZED_READINGS,
    first_row_per_key,
)
from citytide.sources.feeds_sql import WARNING_ROWS, is_time

EVENT_CALENDAR = f"""
    SELECT guname, calendar_day, count(*) AS running,
        count(*) FILTER (calendar_day = start_day) AS opening, count(*) FILTER (calendar_day = end_day) AS closing
    FROM {EVENTS} JOIN (SELECT DATE '2024-01-01' + range::INTEGER AS calendar_day FROM range(31))
        ON calendar_day BETWEEN start_day AND end_day
    GROUP BY ALL"""

EVENT_CROWD_SUMMARY = f"""
    SELECT e.*, count(area_name) AS readings, count(DISTINCT area_name) AS areas,
        count(*) FILTER (area_congest IN ('busy', 'crowded')) AS busy_readings, max(area_population_max) AS peak_people
    FROM {EVENTS} e LEFT JOIN (SELECT * FROM {READINGS} JOIN area_district USING (area_name)) r
        ON e.guname = r.guname AND conn_time::DATE BETWEEN start_day AND end_day
    GROUP BY ALL"""

EVENT_CROWD_UPLIFT = f"""
    SELECT *, mean_during / nullif(mean_outside, 0) AS uplift
    FROM (SELECT e.*, avg(size) FILTER (conn_time::DATE BETWEEN start_day AND end_day) AS mean_during,
              avg(size) FILTER (conn_time::DATE NOT BETWEEN start_day AND end_day) AS mean_outside
          FROM {EVENTS} e
          LEFT JOIN (SELECT * FROM {SIZED_READINGS} JOIN area_district USING (area_name)) r ON e.guname = r.guname
          GROUP BY ALL)"""

_UPCOMING_FORECASTS = "forecast WHERE conn_time <= TIMESTAMP '2024-01-14 09:00:00' AND fcst_time > TIMESTAMP '2024-01-14 09:00:00'"

QUIETEST_VISIT_HOURS = f"""
    WITH hours AS (
        SELECT guname, fcst_time, avg(score) AS mean_level, count(*) AS areas
        FROM {first_row_per_key(_UPCOMING_FORECASTS, "area_name, fcst_time", "conn_time DESC, created_date DESC")}
        JOIN (VALUES ('low', 0), ('normal', 1), ('busy', 2), ('crowded', 3)) scores(fcst_congest_level, score)
            USING (fcst_congest_level)
        JOIN area_district USING (area_name) GROUP BY ALL)
    SELECT guname, title, start_day, end_day,
        (row_number() OVER (PARTITION BY guname, title, start_day, end_day ORDER BY mean_level, fcst_time))::INTEGER
            AS choice_no,
        fcst_time, mean_level, areas
    FROM {EVENTS} JOIN hours USING (guname) WHERE fcst_time::DATE BETWEEN start_day AND end_day
    QUALIFY choice_no <= 3"""

EVENTS_UNDER_WARNING = f"""
    WITH sent AS (
        SELECT DISTINCT region AS guname, title AS bulletin, try_strptime(tmfc, '%Y%m%d%H%M') AS issued
        FROM {WARNING_ROWS} JOIN district_grid USING (stn_id) WHERE {is_time("tmfc", "%Y%m%d%H%M")})
    SELECT guname, title, start_day, end_day, count(*) AS bulletins, max(issued) AS last_issued,
        first(bulletin ORDER BY issued DESC, bulletin) AS last_bulletin
    FROM {EVENTS} JOIN sent USING (guname) WHERE issued::DATE BETWEEN start_day AND end_day GROUP BY ALL"""

LINKED_EVENT_SERIES = """
    WITH RECURSIVE listed AS (SELECT * FROM cultural_event WHERE hmpg_addr <> ''),
    links AS (
        SELECT a.hmpg_addr AS here, b.hmpg_addr AS there FROM listed a JOIN listed b USING (title)
        WHERE title NOT IN ('', 'NONE')
        UNION SELECT a.hmpg_addr, b.hmpg_addr FROM listed a JOIN listed b USING (org_link) WHERE org_link <> ''),
    reached(hmpg_addr, other) AS (
        SELECT hmpg_addr, hmpg_addr FROM listed
        UNION SELECT hmpg_addr, there FROM reached JOIN links ON other = here),
    members AS (SELECT hmpg_addr, min(other) AS series_id FROM reached GROUP BY ALL)
    SELECT DISTINCT hmpg_addr, series_id, count(DISTINCT hmpg_addr) OVER w AS series_listings,
        count(DISTINCT guname) OVER w AS series_districts
    FROM members JOIN listed USING (hmpg_addr) WINDOW w AS (PARTITION BY series_id)"""
