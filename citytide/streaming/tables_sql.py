"""DuckDB SQL for the expected contents of each streaming table after all responses are ingested."""

from citytide.plans import loading_sql as batch
from citytide.sources import feeds_sql as feeds

STREAM_AIR_APPEND = batch.select_table_columns(feeds.AIR_ROWS)

STREAM_AIR_DAILY_LATEST = batch.upsert_sql(feeds.AIR_ROWS, *batch.AIR_DAY)

STREAM_POPULATION_DISTINCT = batch.deduplicate_rows(
    batch.select_table_columns(feeds.CROWD_ROWS)
)

STREAM_FORECAST_DISTINCT = batch.deduplicate_rows(
    batch.select_table_columns(feeds.FORECAST_ROWS)
)

STREAM_WEATHER_UPSERT = batch.upsert_sql(
    feeds.WEATHER_ROWS, batch.OBSERVATION, stored="weather"
)

STREAM_EVENT_SNAPSHOT = batch.LOAD_EVENTS

STREAM_WARNING_SNAPSHOT = batch.LOAD_WARNINGS

# Valid only if no response arrives behind the watermark, e.g. when all arrive in one micro-batch.
STREAM_BOUNDED_LATENESS = f"""
    SELECT DISTINCT * EXCLUDE (created_date) FROM ({batch.select_table_columns(feeds.CROWD_ROWS)})
    WHERE created_date BETWEEN conn_time - INTERVAL 6 HOUR AND conn_time + INTERVAL 6 HOUR"""
