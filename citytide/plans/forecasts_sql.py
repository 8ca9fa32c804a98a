"""DuckDB SQL for the forecast reports."""

from citytide.plans.inputs_sql import (
    AIR_READINGS,
    AREA_PLACES,
    SIZED_READINGS,
    first_row_per_key,
)

_FORECASTS_WITH_ACTUALS = f"""
    {first_row_per_key("forecast", "area_name, conn_time, fcst_time", "created_date DESC")} f
    JOIN {first_row_per_key("population", "area_name, date_trunc('hour', conn_time)", "conn_time DESC, created_date DESC")} p
        ON f.area_name = p.area_name AND date_trunc('hour', fcst_time) = date_trunc('hour', p.conn_time)"""

_FORECAST_ERRORS = f"""(
    SELECT f.area_name, f.conn_time,
        (epoch(date_trunc('hour', fcst_time) - date_trunc('hour', f.conn_time)) / 3600)::INTEGER AS lead_hours,
        (area_population_min::DOUBLE + area_population_max) / 2 AS outcome,
        (min_predict_population::DOUBLE + max_predict_population) / 2 - outcome AS miss
    FROM {_FORECASTS_WITH_ACTUALS} WHERE miss IS NOT NULL)"""

FORECAST_ACCURACY = f"""
    SELECT area_name, lead_hours, count(*) AS pairs, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
        sqrt(avg(miss * miss)) AS rms_error
    FROM {_FORECAST_ERRORS} GROUP BY ALL"""

FORECAST_SKILL = f"""
    SELECT city, lead_hours, count(*) AS pairs, avg(abs(miss)) AS forecast_error,
        avg(abs(size - outcome)) AS no_change_error, 1 - forecast_error / nullif(no_change_error, 0) AS skill
    FROM {_FORECAST_ERRORS} JOIN {SIZED_READINGS} USING (area_name, conn_time) LEFT JOIN {AREA_PLACES} USING (area_name)
    GROUP BY city, lead_hours"""

FORECAST_LEVEL_CONFUSION = f"""
    SELECT city, fcst_congest_level, area_congest, count(*) AS pairs,
        count(*) / sum(count(*)) OVER (PARTITION BY city, fcst_congest_level) AS share
    FROM {_FORECASTS_WITH_ACTUALS} LEFT JOIN {AREA_PLACES} a ON f.area_name = a.area_name
    WHERE fcst_congest_level IS NOT NULL AND area_congest IS NOT NULL
    GROUP BY city, fcst_congest_level, area_congest"""

FORECAST_WITH_DISTRICT_AIR = f"""
    SELECT area_name, fcst_time, conn_time, fcst_congest_level, min_predict_population, max_predict_population,
        guname, grade, pm10, pm25
    FROM {first_row_per_key("forecast", "area_name, fcst_time", "conn_time DESC, created_date DESC")}
    LEFT JOIN area_district USING (area_name)
    LEFT JOIN {AIR_READINGS} ON guname = msrstename AND fcst_time = measured_at
    WHERE fcst_time IS NOT NULL"""
