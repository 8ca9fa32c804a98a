"""DuckDB SQL for the expected contents of each table after its load."""

from citytide.plans import guide_sql
from citytide.plans.inputs_sql import first_row_per_key
from citytide.sources import feeds_sql as feeds


def select_table_columns(rows: str) -> str:
    return f"SELECT * EXCLUDE (response_id, record_no, run_id, city) FROM {rows}"


def deduplicate_rows(rows: str) -> str:
    return f"SELECT * EXCLUDE (created_date), min(created_date) AS created_date FROM ({rows}) GROUP BY ALL"


def upsert_sql(
    rows: str, keys: str, order: str = "created_date DESC", stored: str | None = None
) -> str:
    combined = (
        f"(SELECT * FROM {rows} UNION ALL BY NAME SELECT * FROM {stored})"
        if stored
        else rows
    )
    return select_table_columns(
        first_row_per_key(
            combined, keys, f"{order}, response_id DESC NULLS LAST, record_no DESC"
        )
    )


AIR_DAY = ("msrstename, msr_date", "msr_time DESC, created_date DESC")
OBSERVATION = "nx, ny, base_date, base_time, category"

_READINGS_BEFORE_FIRST_BAD = select_table_columns(f"""
    {feeds.CROWD_ROWS} r WHERE NOT EXISTS (
        SELECT 1 FROM {feeds.CROWD_CHECKED} bad
        WHERE reason IS NOT NULL AND bad.city = r.city AND bad.run_id = r.run_id
            AND bad.response_id < r.response_id)""")

_WEATHER_OF_WHOLE_RUNS = f"""(
    SELECT * FROM {feeds.WEATHER_ROWS}
    ANTI JOIN (SELECT city, run_id FROM {feeds.WEATHER_CHECKED} WHERE reason IS NOT NULL) USING (city, run_id))"""

LOAD_POPULATION = deduplicate_rows(
    f"SELECT * FROM population UNION ALL {_READINGS_BEFORE_FIRST_BAD}"
)

LOAD_FORECAST = deduplicate_rows(
    f"SELECT * FROM forecast UNION ALL {select_table_columns(feeds.FORECAST_ROWS)}"
)

LOAD_AIR_HISTORY = (
    f"SELECT * FROM air_history UNION ALL {select_table_columns(feeds.AIR_ROWS)}"
)

LOAD_AIR_DAILY = upsert_sql(feeds.AIR_ROWS, *AIR_DAY, stored="air_history")

LOAD_WEATHER = upsert_sql(_WEATHER_OF_WHOLE_RUNS, OBSERVATION, stored="weather")

LOAD_EVENTS = f"""
    SELECT city, {feeds.EVENT_COLUMNS}, created_date FROM {feeds.EVENT_ROWS} WHERE running
    QUALIFY rank() OVER (PARTITION BY city ORDER BY created_date DESC, response_id DESC) = 1"""

LOAD_WARNINGS = f"""
    WITH newest AS (
        SELECT city, run_id FROM {feeds.WARNING_CHECKED} GROUP BY city, run_id
        HAVING count(reason) = 0 AND max(len(records)) > 0
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY max(fetched_at) DESC, run_id DESC) = 1)
    SELECT r.city, stnid, region AS guname, title, tmfc, created_date
    FROM {feeds.WARNING_ROWS} r JOIN newest USING (city, run_id) LEFT JOIN district_grid USING (stn_id)"""

RUN_ALL_LOADS = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, count(*) AS responses, count(reason) AS invalid_responses,
        (SELECT count(*) FROM ({table_sql})) AS table_rows FROM {responses_sql}"""
    for job, responses_sql, table_sql in (
        ("load_population", feeds.CROWD_CHECKED, LOAD_POPULATION),
        ("load_forecast", feeds.FORECAST_CHECKED, LOAD_FORECAST),
        ("load_air_history", feeds.AIR_CHECKED, LOAD_AIR_HISTORY),
        ("load_air_daily", feeds.AIR_CHECKED, LOAD_AIR_DAILY),
        ("load_events", feeds.EVENT_CHECKED, LOAD_EVENTS),
        ("load_weather", feeds.WEATHER_CHECKED, LOAD_WEATHER),
        ("load_warnings", feeds.WARNING_CHECKED, LOAD_WARNINGS),
    )
)

CATCH_UP_FORECAST = f"""
    WITH arrivals AS (
        SELECT * REPLACE ('-infinity'::TIMESTAMP AS created_date) FROM forecast
        UNION ALL {select_table_columns(feeds.FORECAST_ROWS)}),
    added AS (
        SELECT date_trunc('hour', created_date) AS slot_start, count(*) AS new_rows
        FROM ({deduplicate_rows("FROM arrivals")}) GROUP BY ALL)
    SELECT slot_start, count(*) AS responses, count(reason) AS skipped, coalesce(max(new_rows), 0) AS rows_added
    FROM (SELECT date_trunc('hour', fetched_at) AS slot_start, reason FROM {feeds.FORECAST_CHECKED})
    LEFT JOIN added USING (slot_start) GROUP BY ALL"""

COMPACT_FORECAST = """
    SELECT conn_time::DATE AS issue_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
    FROM (SELECT * EXCLUDE (created_date), count(*) AS copies FROM forecast GROUP BY ALL) GROUP BY ALL"""

_FRESH_WEATHER = f"({upsert_sql(_WEATHER_OF_WHOLE_RUNS, OBSERVATION)})"

DISTRICT_WEATHER_FROM_FEED = guide_sql.weather_by_district(_FRESH_WEATHER)

AREA_SNAPSHOT_FROM_FEEDS = guide_sql.build_area_snapshot(
    f"({deduplicate_rows(_READINGS_BEFORE_FIRST_BAD)})",
    _FRESH_WEATHER,
    f"({LOAD_EVENTS})",
)

_REPORT_COUNTS = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {district_expr} AS district, count(*) AS row_count FROM ({sql}) GROUP BY 2"
    for report, district_expr, sql in (
        ("district_weather", "region", guide_sql.DISTRICT_WEATHER),
        ("event_crowding", "guname", guide_sql.EVENT_CROWDING),
        ("forecast_air", "msrstename", guide_sql.FORECAST_AIR),
        ("event_outlook", "NULL::VARCHAR", guide_sql.EVENT_OUTLOOK),
        ("events_with_air", "guname", guide_sql.EVENTS_WITH_AIR),
        ("events_with_conditions", "guname", guide_sql.EVENTS_WITH_CONDITIONS),
        ("area_snapshot", "guname", guide_sql.AREA_SNAPSHOT),
    )
)

# The inner CTEs shadow the stored tables, so the unmodified report queries read the newly loaded data.
RUN_ALL_REPORTS = f"""
    WITH new_population AS MATERIALIZED ({LOAD_POPULATION}), new_forecast AS MATERIALIZED ({LOAD_FORECAST}),
        new_air AS MATERIALIZED ({LOAD_AIR_DAILY}), new_weather AS MATERIALIZED ({LOAD_WEATHER}),
        new_events AS MATERIALIZED ({LOAD_EVENTS})
    SELECT * FROM (
        WITH population AS (FROM new_population), forecast AS (FROM new_forecast), air_history AS (FROM new_air),
            weather AS (FROM new_weather), cultural_event AS (SELECT * EXCLUDE (city) FROM new_events)
        {_REPORT_COUNTS})"""
