"""DuckDB SQL for the data quality checks on the stored tables."""

LOAD_LATENESS = """
    WITH loaded(source_table, measured_at, created_date) AS (
        SELECT 'population', conn_time, created_date FROM population
        UNION ALL SELECT 'air_history', msr_date + msr_time::TIME, created_date FROM air_history
        UNION ALL SELECT 'weather', base_date + base_time::TIME, created_date FROM weather),
    delays AS (
        SELECT source_table, measured_at::DATE AS measured_day,
            floor((epoch_us(created_date) - epoch_us(measured_at)) / 1e6)::BIGINT AS delay
        FROM loaded)
    SELECT source_table, measured_day, count(*) AS row_count, count(*) FILTER (delay > 7200) AS late_rows,
        list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay_s, max(delay) AS max_delay_s
    FROM delays GROUP BY source_table, measured_day"""

CROWD_REPORTING_GAPS = """
    WITH times AS (
        SELECT area_name, conn_time AS last_seen,
            lead(conn_time) OVER (PARTITION BY area_name ORDER BY conn_time) AS next_seen,
            epoch_us(coalesce(next_seen, max(conn_time) OVER ())) - epoch_us(conn_time) AS pause_us
        FROM (SELECT DISTINCT area_name, conn_time FROM population))
    SELECT area_name, last_seen, next_seen, pause_us // 60000000 AS gap_minutes
    FROM times WHERE pause_us > 240 * 60e6"""

POPULATION_KEY_CONFLICTS = """
    SELECT area_name, conn_time, count(*) AS stored_rows,
        count(DISTINCT row(area_code, area_congest, area_congest_msg, area_population_min, area_population_max,
            male_rate, female_rate, fcst_yn)) AS versions,
        count(DISTINCT area_congest) AS levels, min(created_date) AS first_loaded, max(created_date) AS last_loaded
    FROM population GROUP BY area_name, conn_time HAVING versions > 1"""

_MAPPED_AREAS = (
    "SELECT area_name FROM area_district JOIN district_grid ON guname = region"
)
_MAPPED_DISTRICTS = "SELECT region FROM district_grid"

UNMAPPED_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, {key} AS key_text, count(*) AS row_count
    FROM {table} WHERE NOT coalesce(({key}) IN ({lookup_query}), false) GROUP BY key_text"""
    for table, key, lookup_query in (
        ("population", "area_name", _MAPPED_AREAS),
        ("forecast", "area_name", _MAPPED_AREAS),
        ("air_history", "msrstename", _MAPPED_DISTRICTS),
        ("cultural_event", "guname", _MAPPED_DISTRICTS),
        ("weather", "nx || ',' || ny", "SELECT nx || ',' || ny FROM district_grid"),
    )
)
