"""DuckDB subqueries for the input tables shared by the reports."""

from citytide.sources.feeds_sql import is_time


def first_row_per_key(source: str, keys: str, order: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def usable(measure: str) -> str:
    return f"CASE WHEN regexp_full_match({measure}, '[0-9]+([.][0-9]+)?') THEN try_cast({measure} AS DOUBLE) END"


def _day(column: str) -> str:
    date_prefix = f"left({column}, 10)"
    return f"CASE WHEN {is_time(date_prefix, '%Y-%m-%d')} THEN try_cast({date_prefix} AS DATE) END"


READINGS = first_row_per_key("population", "area_name, conn_time", "created_date DESC")

SIZED_READINGS = f"""(
    SELECT *, (area_population_min::DOUBLE + area_population_max) / 2 AS size
    FROM {READINGS} WHERE area_population_min IS NOT NULL AND area_population_max IS NOT NULL)"""

AIR_READINGS = f"""(
    SELECT *, msr_date + msr_time::TIME AS measured_at
    FROM {first_row_per_key("air_history", "msrstename, msr_date, msr_time", "created_date DESC")})"""

AIR_DAYS = first_row_per_key(
    "air_history", "msrstename, msr_date", "msr_time DESC, created_date DESC"
)

WEATHER_VALUES = first_row_per_key(
    "weather", "nx, ny, base_date, base_time, category", "created_date DESC"
)

OBSERVATIONS = (
    f"(SELECT * FROM {WEATHER_VALUES} WHERE obsr_value > -900 AND obsr_value < 900)"
)

EVENTS = f"""(
    SELECT DISTINCT guname, title, {_day("strtdate")} AS start_day, {_day("end_date")} AS end_day
    FROM cultural_event
    WHERE guname IS NOT NULL AND title <> 'NONE' AND start_day IS NOT NULL AND end_day IS NOT NULL)"""

AREA_PLACES = "(SELECT area_name, guname, city, nx, ny FROM area_district LEFT JOIN district_grid ON guname = region)"
