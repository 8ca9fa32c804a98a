"""DuckDB SQL for the air quality reports."""

from citytide.plans.inputs_sql import AIR_READINGS, OBSERVATIONS, usable

_DUST = f"""(
    SELECT msrstename, msr_date, msr_time, measured_at, {usable("pm10")} AS pm10, {usable("pm25")} AS pm25
    FROM {AIR_READINGS})"""

AIR_DAILY_STATS = " UNION ALL ".join(
    f"""SELECT msrstename, msr_date, '{name}' AS measure_name, count(*) AS readings, count({usable(name)}) AS usable,
        avg({usable(name)}) AS mean_value, max({usable(name)}) AS max_value FROM {AIR_READINGS} GROUP BY 1, 2"""
    for name in ("nitrogen", "ozone", "carbon", "sulfurous", "pm10", "pm25")
)

AIR_ROLLING_24H = f"""
    SELECT a.msrstename, a.measured_at, count(b.pm10) AS pm10_count, avg(b.pm10) AS pm10_mean,
        count(b.pm25) AS pm25_count, avg(b.pm25) AS pm25_mean
    FROM {_DUST} a JOIN {_DUST} b ON a.msrstename = b.msrstename
        AND b.measured_at > a.measured_at - INTERVAL 24 HOUR AND b.measured_at <= a.measured_at
    GROUP BY ALL"""

AIR_GAP_FILL = f"""
    WITH points AS (
        SELECT msrstename, measured_at, pm25, lead(measured_at) OVER w AS next_at, lead(pm25) OVER w AS next_pm25
        FROM {_DUST} WHERE pm25 IS NOT NULL WINDOW w AS (PARTITION BY msrstename ORDER BY measured_at)),
    hours AS (
        SELECT *, unnest(generate_series(date_trunc('hour', measured_at), next_at, INTERVAL 1 HOUR)) AS moment
        FROM points WHERE next_at <= measured_at + INTERVAL 6 HOUR)
    SELECT msrstename, measured_at, pm25, false AS is_filled FROM points
    UNION ALL
    SELECT msrstename, moment,
        pm25 + (next_pm25 - pm25) * epoch(moment - measured_at) / epoch(next_at - measured_at), true
    FROM hours WHERE moment > measured_at AND moment < next_at"""

BAD_AIR_EPISODES = f"""
    WITH graded AS (SELECT *, coalesce(grade IN ('bad', 'very bad'), false) AS bad FROM {AIR_READINGS}),
    marked AS (
        SELECT *,
            coalesce(lag(bad) OVER w AND measured_at <= lag(measured_at) OVER w + INTERVAL 2 HOUR, false) AS goes_on
        FROM graded WINDOW w AS (PARTITION BY msrstename ORDER BY measured_at)),
    numbered AS (
        SELECT *, sum((NOT goes_on)::INTEGER) OVER (PARTITION BY msrstename ORDER BY measured_at) AS episode
        FROM marked WHERE bad)
    SELECT msrstename, min(measured_at) AS started, max(measured_at) AS ended, count(*) AS readings,
        max({usable("pm25")}) AS peak_pm25
    FROM numbered GROUP BY msrstename, episode"""

AIR_WEATHER_CORRELATION = f"""
    SELECT msrstename, category, count(*) AS pairs,
        CASE WHEN count(*) >= 3 AND count(DISTINCT pm25) > 1 AND count(DISTINCT obsr_value) > 1
             THEN corr(pm25, obsr_value) END AS correlation
    FROM {_DUST} JOIN district_grid ON msrstename = region JOIN {OBSERVATIONS} USING (nx, ny)
    WHERE pm25 IS NOT NULL AND base_date = msr_date AND base_time = msr_time
        AND category IN ('T1H', 'RN1', 'REH', 'WSD')
    GROUP BY ALL"""

PM25_IMPUTATION_MODEL = f"""
    WITH fitted AS (
        SELECT *, count(pm25) OVER w AS training_pairs, regr_intercept(pm25, pm10) OVER w AS intercept,
            CASE WHEN count(pm25) OVER w >= 10 AND count(DISTINCT pm10) FILTER (pm25 IS NOT NULL) OVER w > 1
                 THEN regr_slope(pm25, pm10) OVER w END AS slope
        FROM {_DUST} WHERE pm10 IS NOT NULL WINDOW w AS (PARTITION BY msrstename))
    SELECT msrstename, msr_date, msr_time, training_pairs, slope,
        CASE WHEN slope IS NOT NULL THEN greatest(intercept + slope * pm10, 0) END AS pm25_estimate
    FROM fitted WHERE pm25 IS NULL"""
