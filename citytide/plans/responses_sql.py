"""DuckDB SQL for the feed polling and response monitoring reports."""

from citytide.plans.inputs_sql import first_row_per_key
from citytide.sources import feeds_sql as feeds

REQUEST_MANIFEST = """
    SELECT 'crowd' AS feed, area_name AS request_key,
        '/{key}/json/citydata_ppltn/1/5/' || url_encode(area_name) AS path FROM area_district
    UNION SELECT 'air', city, '/{key}/json/ListAirQualityByDistrictService/1/25/' FROM district_grid
    UNION SELECT 'event', city, '/{key}/json/culturalEventInfo/1/1000' FROM district_grid
    UNION SELECT 'weather', nx || ',' || ny,
        '/getUltraSrtNcst?serviceKey={key}&numOfRows=1000&pageNo=2&dataType=json&base_date=20240116&base_time=0045'
            || '&nx=' || nx || '&ny=' || ny
        FROM district_grid WHERE nx IS NOT NULL AND ny IS NOT NULL
    UNION SELECT 'warning', stn_id::VARCHAR,
        '/getWthrWrnList?ServiceKey={key}&stnId=' || stn_id || '&pageNo=1&dataType=json' FROM district_grid"""

UNION_RESPONSES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, response_id, run_id, city, fetched_at, status, body FROM {feed}_responses"
    for feed in ("crowd", "air", "weather", "warning", "event")
)

FEED_HEALTH_HOURLY = f"""
    SELECT feed, city, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
        count(DISTINCT run_id) AS runs, count(*) FILTER (status IS NULL) AS timeouts,
        count(*) FILTER (status <> 200) AS http_errors,
        count(*) FILTER (status = 200 AND coalesce(body, '') = '') AS empty_bodies,
        coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM ({UNION_RESPONSES}) GROUP BY ALL"""

REJECTED_RESPONSES = " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, response_id, run_id, city, fetched_at, reason
    FROM {checked_sql} WHERE reason IS NOT NULL"""
    for layout, checked_sql in (
        ("crowd", feeds.CROWD_CHECKED),
        ("forecast", feeds.FORECAST_CHECKED),
        ("air", feeds.AIR_CHECKED),
        ("weather", feeds.WEATHER_CHECKED),
        ("warning", feeds.WARNING_CHECKED),
        ("event", feeds.EVENT_CHECKED),
    )
)

SOURCE_ROW_RANGE = f"""
    SELECT response_id, record_no, {feeds.json_field("AREA_NM")} AS area_nm, {feeds.json_field("PPLTN_TIME")} AS ppltn_time,
        greatest(max(record_no) OVER (PARTITION BY response_id) - 5, 0) AS records_beyond
    FROM {feeds.explode_records_sql(feeds.CROWD_ENVELOPES)} QUALIFY record_no BETWEEN 1 AND 5"""

CHECK_WIDTHS = (
    f"WITH listed AS MATERIALIZED {feeds.explode_records_sql(feeds.EVENT_ENVELOPES)} "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS field_name, count(content) AS checked, count(*) FILTER (strlen(content) > 500) AS too_wide,
        count(*) FILTER (strlen(content) > 500 AND length(content) <= 500) AS wide_in_bytes_only,
        max(strlen(content))::INTEGER AS max_bytes
    FROM (SELECT {feeds.json_field(name)} AS content FROM listed)"""
        for name in feeds.WIDTH_LIMITED_EVENT_FIELDS
    )
)

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{name}' END"
    for column, name in feeds.EVENT_FIELD_NAMES.items()
)

EVENT_LISTING_CHANGES = f"""
    WITH polls AS (
        SELECT response_id AS poll, city, fetched_at,
            lag(response_id) OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS poll_before
        FROM {feeds.EVENT_CHECKED} WHERE reason IS NULL QUALIFY poll_before IS NOT NULL),
    listed AS {first_row_per_key(f"{feeds.EVENT_ROWS} WHERE hmpg_addr <> ''", "response_id, hmpg_addr", "record_no DESC")},
    earlier AS (SELECT poll, {feeds.EVENT_COLUMNS} FROM listed JOIN polls ON response_id = poll_before),
    later AS (SELECT poll, {feeds.EVENT_COLUMNS} FROM listed JOIN polls ON response_id = poll)
    SELECT poll AS response_id, hmpg_addr, city, fetched_at,
        CASE WHEN earlier.poll IS NULL THEN 'added' WHEN later.poll IS NULL THEN 'removed' ELSE 'edited' END
            AS change_type,
        CASE WHEN change_type = 'edited' THEN list_aggregate(list_sort([{_CHANGED_FIELDS}]), 'string_agg', ',') END
            AS changed_fields
    FROM earlier FULL JOIN later USING (poll, hmpg_addr) JOIN polls USING (poll)
    WHERE change_type <> 'edited' OR changed_fields IS NOT NULL"""

_VALID_WARNING_POLLS = f"{feeds.WARNING_CHECKED} WHERE reason IS NULL"

WARNING_HISTORY = f"""
    WITH newest AS {first_row_per_key(_VALID_WARNING_POLLS, "stn_id", "fetched_at DESC, response_id DESC")}
    SELECT stn_id, title, tmfc, region AS guname, min(created_date) AS first_seen, max(created_date) AS last_seen,
        count(DISTINCT r.response_id) AS polls, bool_or(r.response_id = newest.response_id) AS still_listed
    FROM {feeds.WARNING_ROWS} r JOIN newest USING (stn_id) LEFT JOIN district_grid USING (stn_id) GROUP BY ALL"""

_ALL_CHECKED_RESPONSES = " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, response_id, city, {key_expr} AS request_key, fetched_at, reason FROM {checked_sql}"""
    for layout, key_expr, checked_sql in (
        ("crowd", "area_name", feeds.CROWD_CHECKED),
        ("forecast", "area_name", feeds.FORECAST_CHECKED),
        ("air", "city", feeds.AIR_CHECKED),
        ("weather", "nx || ',' || ny", feeds.WEATHER_CHECKED),
        ("warning", "stn_id::VARCHAR", feeds.WARNING_CHECKED),
        ("event", "city", feeds.EVENT_CHECKED),
    )
)

FEED_OUTAGES = f"""
    WITH placed AS (
        SELECT *, count(good_at) OVER so_far AS spell, max(good_at) OVER so_far AS last_good_at,
            min(good_at) OVER (so_far ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
        FROM (SELECT *, CASE WHEN reason IS NULL THEN fetched_at END AS good_at FROM ({_ALL_CHECKED_RESPONSES}))
        WINDOW so_far AS (PARTITION BY layout, city, request_key ORDER BY fetched_at, response_id))
    SELECT layout, first(response_id ORDER BY fetched_at, response_id) AS first_response_id, city, request_key,
        min(fetched_at) AS started_at, count(*) AS failures, last_good_at, recovered_at
    FROM placed WHERE reason IS NOT NULL GROUP BY layout, city, request_key, spell, last_good_at, recovered_at"""

ENVELOPE_TOTALS = " UNION ALL ".join(
    f"""SELECT source_table, response_id, '{feed}' AS feed,
        CASE WHEN regexp_full_match(doc ->> '$.{total_path}', '[0-9]{{1,18}}')
            THEN try_cast(doc ->> '$.{total_path}' AS BIGINT) END AS announced,
        coalesce(json_array_length(doc, '$.{records_path}'), 0)::BIGINT AS delivered, announced - delivered AS undelivered
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM (
        SELECT '{feed}_responses' AS source_table, response_id, status, body FROM {feed}_responses
        UNION ALL SELECT 'recorded_pages', response_id, status, body FROM recorded_pages WHERE feed = '{feed}'))
    WHERE status = 200 AND json_type(doc) = 'OBJECT'"""
    for feed, total_path, records_path in (
        (
            "air",
            "ListAirQualityByDistrictService.list_total_count",
            "ListAirQualityByDistrictService.row",
        ),
        ("event", "culturalEventInfo.list_total_count", "culturalEventInfo.row"),
        ("weather", "response.body.totalCount", "response.body.items.item"),
        ("warning", "response.body.totalCount", "response.body.items.item"),
    )
)
