"""DuckDB SQL for the expected output of each transfer job, assuming an empty target."""

from citytide.loads.jobs import LOADS
from citytide.plans import loading_sql
from citytide.plans.inputs_sql import AIR_DAYS, READINGS, WEATHER_VALUES
from citytide.plans.loading_sql import deduplicate_rows
from citytide.schemas import TABLES, TEXT

IMPORT_POPULATION = deduplicate_rows("SELECT * FROM population")

IMPORT_WEATHER = f"SELECT * FROM {WEATHER_VALUES}"

IMPORT_AIR_DAILY = f"SELECT * FROM {AIR_DAYS}"

IMPORT_AIR_HISTORY = "SELECT * FROM air_history"

IMPORT_LOOKUP = "SELECT * FROM area_district"

CATALOG_TABLE = "SELECT * FROM weather"

CATALOG_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TABLES
)

READINGS_VIEW = f"SELECT * FROM {READINGS}"

JDBC_SINK = f"SELECT * FROM {AIR_DAYS}"

LOAD_SQL_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, created_date::DATE AS load_day, count(*) AS row_count,
        sum({" + ".join(f"({name} IS NULL)::INTEGER" for name in load.target.columns)})::BIGINT AS null_values,
        sum(strlen(concat({", ".join(name for name, dtype in load.target.columns.items() if dtype == TEXT)})))::BIGINT
            AS text_bytes,
        max(created_date) AS last_loaded
    FROM ({getattr(loading_sql, job.upper())}) GROUP BY 2"""
    for job, load in LOADS.items()
)
