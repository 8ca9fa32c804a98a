"""DuckDB SQL for the weather reports."""

from citytide.plans.inputs_sql import OBSERVATIONS

WEATHER_DAILY_SUMMARY = f"""
    SELECT region, base_date,
        min(obsr_value) FILTER (category = 'T1H') AS min_temp, max(obsr_value) FILTER (category = 'T1H') AS max_temp,
        sum(obsr_value) FILTER (category = 'RN1') AS rain_total,
        count(*) FILTER (category = 'RN1' AND obsr_value > 0) AS rainy_hours,
        avg(obsr_value) FILTER (category = 'REH') AS mean_humidity
    FROM {OBSERVATIONS} JOIN district_grid USING (nx, ny) GROUP BY ALL"""

_LOAD_ORDER_WINDOW = "WINDOW w AS (PARTITION BY nx, ny, base_date, base_time, category ORDER BY created_date)"

WEATHER_VERSION_HISTORY = f"""
    SELECT nx, ny, base_date, base_time, category, (row_number() OVER w)::INTEGER AS version_no, obsr_value,
        created_date AS valid_from, lead(created_date) OVER w AS valid_to
    FROM (SELECT * FROM (SELECT DISTINCT * FROM weather) {_LOAD_ORDER_WINDOW}
          QUALIFY row_number() OVER w = 1 OR obsr_value IS DISTINCT FROM lag(obsr_value) OVER w)
    {_LOAD_ORDER_WINDOW}"""
