"""DuckDB SQL for the views of landed records."""

from citytide.plans.inputs_sql import first_row_per_key
from citytide.plans.loading_sql import OBSERVATION, select_table_columns
from citytide.plans.responses_sql import UNION_RESPONSES
from citytide.sources import feeds_sql as feeds
from citytide.sources.feeds_sql import (
    json_field,
    is_decimal,
    is_int,
    is_time,
    explode_records_sql,
)


def _time(expr: str, time_format: str) -> str:
    return f"(CASE WHEN {is_time(expr, time_format)} THEN try_strptime({expr}, '{time_format}') END)"


CROWD_RECORDS = f"SELECT * EXCLUDE (run_id, city) FROM {feeds.CROWD_ROWS}"

FORECAST_RECORDS = f"SELECT * EXCLUDE (run_id, city) FROM {feeds.FORECAST_ROWS}"

AIR_RECORDS = f"SELECT * EXCLUDE (run_id, city) FROM {feeds.AIR_ROWS}"

WEATHER_RECORDS = f"SELECT * EXCLUDE (run_id, city) FROM {feeds.WEATHER_ROWS}"

EVENT_RECORDS = f"SELECT * EXCLUDE (run_id, city, running) FROM {feeds.EVENT_ROWS}"

WARNING_RECORDS = f"SELECT * EXCLUDE (run_id, city) FROM {feeds.WARNING_ROWS}"

WARNING_OFFICES = f"""
    SELECT stn_id, stnid, count(DISTINCT (title, tmfc)) AS bulletins, region AS guname
    FROM {feeds.WARNING_ROWS} LEFT JOIN district_grid USING (stn_id) GROUP BY ALL"""

AIR_HISTORY_WITH_LANDED = f"""
    SELECT * FROM air_history UNION ALL ({select_table_columns(feeds.AIR_ROWS)} EXCEPT ALL SELECT * FROM air_history)"""

RESTAMPED_WEATHER_RECORDS = f"""
    SELECT * REPLACE (TIMESTAMP '2024-01-16 04:00:00' AS created_date)
    FROM {first_row_per_key(f"({WEATHER_RECORDS})", OBSERVATION, "created_date DESC, response_id DESC, record_no DESC")}"""

RAW_CROWD_RECORDS = f"""
    SELECT response_id, record_no, {json_field("PPLTN_TIME")} AS conn_time, {json_field("AREA_NM")} AS area_name,
        {json_field("AREA_CD")} AS area_code, {json_field("FCST_YN")} AS fcst_yn,
        {json_field("AREA_CONGEST_LVL")} AS area_congest, {json_field("AREA_CONGEST_MSG")} AS area_congest_msg,
        {json_field("AREA_PPLTN_MIN")} AS area_population_min, {json_field("AREA_PPLTN_MAX")} AS area_population_max,
        {json_field("MALE_PPLTN_RATE")} AS male_rate, {json_field("FEMALE_PPLTN_RATE")} AS female_rate
    FROM {explode_records_sql(feeds.CROWD_ENVELOPES)}"""

SALVAGED_CROWD_RECORDS = f"""
    SELECT * REPLACE (
        {_time("conn_time", "%Y-%m-%d %H:%M")} AS conn_time,
        CASE WHEN {is_int("area_population_min")} THEN area_population_min::INTEGER END AS area_population_min,
        CASE WHEN {is_int("area_population_max")} THEN area_population_max::INTEGER END AS area_population_max,
        CASE WHEN {is_decimal("male_rate")} THEN male_rate::DOUBLE END AS male_rate,
        CASE WHEN {is_decimal("female_rate")} THEN female_rate::DOUBLE END AS female_rate)
    FROM ({RAW_CROWD_RECORDS})"""

_NON_EMPTY_COUNTS = ", ".join(
    f"count(*) FILTER ({json_field(name.upper())} <> '') AS {name}"
    for name in "maxindex grade pollutant nitrogen ozone carbon sulfurous pm10 pm25".split()
)

AIR_FIELD_COVERAGE = f"""
    SELECT nullif({json_field("MSRSTENAME")}, '') AS msrstename, count(*) AS records, {_NON_EMPTY_COUNTS}
    FROM {explode_records_sql(feeds.AIR_ENVELOPES)} GROUP BY 1"""

CROWD_RECORD_AGES = f"""
    SELECT floor(epoch(fetched_at - {_time(json_field("PPLTN_TIME"), "%Y-%m-%d %H:%M")}) / 60)::BIGINT AS age_minutes,
        count(*) AS records
    FROM {explode_records_sql(feeds.CROWD_ENVELOPES)} GROUP BY 1"""

AIR_STAMPS = f"""
    SELECT *, {_time("stamp", "%Y%m%d%H%M")}::DATE AS msr_date,
        strftime({_time("stamp", "%Y%m%d%H%M")}, '%H:%M:%S') AS msr_time
    FROM (SELECT {json_field("MSRDATE")} AS stamp, count(*) AS records FROM {explode_records_sql(feeds.AIR_ENVELOPES)} GROUP BY 1)"""

WEATHER_STAMPS = f"""
    SELECT *, {_time("date_text", "%Y%m%d")}::DATE AS base_date,
        strftime({_time("time_text", "%H%M")}, '%H:%M:%S') AS base_time
    FROM (SELECT {json_field("baseDate")} AS date_text, {json_field("baseTime")} AS time_text, count(*) AS records
          FROM {explode_records_sql(feeds.WEATHER_ENVELOPES)} GROUP BY 1, 2)"""

CITY_RECORD_TOTALS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, response_id, city,
        CASE WHEN {is_int("total")} THEN total::INTEGER END AS announced, len(records)::INTEGER AS delivered
    FROM (SELECT *, CASE WHEN reason IS NULL THEN {json_field(f"{root}.list_total_count", "body")} END AS total
          FROM {envelopes} WHERE reason IS NULL)"""
    for feed, root, envelopes in (
        ("air", "ListAirQualityByDistrictService", feeds.AIR_ENVELOPES),
        ("event", "culturalEventInfo", feeds.EVENT_ENVELOPES),
    )
)

FORECAST_VERDICTS = f"SELECT response_id, area_name, reason IS NULL AS loads, reason FROM {feeds.FORECAST_CHECKED}"

COMPLETE_WEATHER_RUNS = f"""
    SELECT city, run_id, count(*) AS responses, sum(len(records))::BIGINT AS records
    FROM {feeds.WEATHER_CHECKED} GROUP BY city, run_id HAVING count(reason) = 0"""

POLL_TIMES = f"""
    SELECT feed, city, run_id, min(fetched_at) AS started, min(fetched_at) - INTERVAL 9 HOUR AS started_in_zone
    FROM ({UNION_RESPONSES}) GROUP BY ALL"""
