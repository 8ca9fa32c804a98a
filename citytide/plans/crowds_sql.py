"""DuckDB SQL for the crowd reports."""

from citytide.plans.inputs_sql import (
    AREA_PLACES,
    OBSERVATIONS,
    READINGS,
    SIZED_READINGS,
)

_IS_BUSY = "coalesce(area_congest IN ('busy', 'crowded'), false)"

POPULATION_WITH_DISTRICT = "SELECT population.*, guname FROM population LEFT JOIN area_district USING (area_name)"

CROWD_HOURLY_PROFILE = f"""
    SELECT area_name, isodow(conn_time) >= 6 AS is_weekend, hour(conn_time)::INTEGER AS hour_of_day,
        count(*) AS readings, avg(size) AS mean_size, median(size) AS median_size, avg({_IS_BUSY}::INTEGER) AS busy_share
    FROM {SIZED_READINGS} GROUP BY ALL"""

CROWD_SURGES = f"""
    SELECT area_name, conn_time, size AS crowd_size, usual_size, size / usual_size AS ratio
    FROM (SELECT *, median(size) OVER w AS usual_size, count(*) OVER w AS peers
          FROM {SIZED_READINGS} WINDOW w AS (PARTITION BY area_name, hour(conn_time)))
    WHERE peers >= 5 AND usual_size > 0 AND size >= 1.5 * usual_size"""

CROWDING_EPISODES = f"""
    WITH marked AS (
        SELECT *, {_IS_BUSY} AS busy,
            coalesce(lag({_IS_BUSY}) OVER w AND conn_time <= lag(conn_time) OVER w + INTERVAL 90 MINUTE, false) AS goes_on
        FROM {READINGS} WINDOW w AS (PARTITION BY area_name ORDER BY conn_time)),
    numbered AS (
        SELECT *, sum((NOT goes_on)::INTEGER) OVER (PARTITION BY area_name ORDER BY conn_time) AS episode
        FROM marked WHERE busy)
    SELECT area_name, min(conn_time) AS started, max(conn_time) AS ended, count(*) AS readings,
        max(area_population_max) AS peak_people
    FROM numbered GROUP BY area_name, episode"""

BUSIEST_AREAS_DAILY = f"""
    WITH peaks AS (
        SELECT area_name, conn_time::DATE AS reading_day, max(area_population_max) AS peak_people,
            first(conn_time ORDER BY area_population_max DESC, conn_time) AS peak_time
        FROM {READINGS} WHERE area_population_max IS NOT NULL GROUP BY ALL)
    SELECT city, reading_day,
        (row_number() OVER (PARTITION BY city, reading_day ORDER BY peak_people DESC, area_name))::INTEGER AS place_no,
        area_name, peak_people, peak_time
    FROM peaks JOIN {AREA_PLACES} USING (area_name) WHERE city IS NOT NULL QUALIFY place_no <= 3"""

_GRAINS = {
    "area": "city, guname, area_name,",
    "district": "city, guname,",
    "city": "city,",
    "all": "",
}

CROWD_ROLLUP = " UNION ALL BY NAME ".join(
    f"""SELECT '{grain}' AS grain, conn_time::DATE AS reading_day, {keys} count(*) AS readings, avg(size) AS mean_size,
        sum(size * r.male_rate) FILTER (size > 0 AND r.male_rate BETWEEN 0 AND 100)
            / sum(size) FILTER (size > 0 AND r.male_rate BETWEEN 0 AND 100) AS male_rate
    FROM {SIZED_READINGS} r LEFT JOIN {AREA_PLACES} USING (area_name) GROUP BY {keys} reading_day"""
    for grain, keys in _GRAINS.items()
)

RAIN_EFFECT_ON_CROWDS = f"""
    SELECT area_name,
        count(*) FILTER (obsr_value > 0) AS wet_readings, count(*) FILTER (obsr_value <= 0) AS dry_readings,
        avg(size) FILTER (obsr_value > 0) AS wet_mean, avg(size) FILTER (obsr_value <= 0) AS dry_mean,
        wet_mean / nullif(dry_mean, 0) AS wet_to_dry
    FROM {SIZED_READINGS} JOIN {AREA_PLACES} USING (area_name) JOIN {OBSERVATIONS} USING (nx, ny)
    WHERE category = 'RN1' AND base_date + base_time::TIME = date_trunc('hour', conn_time)
    GROUP BY area_name"""
