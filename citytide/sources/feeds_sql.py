"""DuckDB SQL for validating landed responses and parsing their records.

``*_CHECKED`` is a landing table with ``records`` and ``reason`` columns. ``*_ROWS`` holds the typed records of
its valid responses. The rules are deliberately reimplemented here rather than derived from the layouts, so that
a bug in either implementation shows up as a mismatch.
"""


def json_field(name: str, record: str = "record") -> str:
    return f"json_extract_string({record}, '$.{name}')"


def _any_missing(field_names: str, record: str = "record") -> str:
    return " OR ".join(
        f"{json_field(name, record)} IS NULL" for name in field_names.split()
    )


def _any_too_wide(record: str = "record", **max_widths: int) -> str:
    return " OR ".join(
        f"strlen({json_field(name, record)}) > {max_width}"
        for name, max_width in max_widths.items()
    )


def is_time(expr: str, time_format: str) -> str:
    """Build a SQL predicate checking that ``expr`` is a valid time that round-trips through ``time_format``."""
    parsed = f"try_strptime({expr}, '{time_format}')"
    return f"coalesce(year({parsed}) >= 1 AND strftime({parsed}, '{time_format}') = {expr}, false)"


def is_event_time(expr: str) -> str:
    has_valid_prefix = is_time(f"left({expr}, 19)", "%Y-%m-%d %H:%M:%S")
    return f"({has_valid_prefix} AND regexp_full_match(substr({expr}, 20), '[.][0-9]{{1,6}}'))"


def is_int(expr: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND try_cast({expr} AS INTEGER) IS NOT NULL)"


def is_decimal(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"


def _envelopes_sql(table: str, json_path: str, no_path: str | None = None) -> str:
    return f"""(
        SELECT * EXCLUDE (doc),
            CASE WHEN json_type(doc, '{json_path}') = 'ARRAY' THEN json_extract(doc, '{json_path}[*]') END AS records,
            CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                 WHEN {no_path or "records IS NULL"} THEN 'no_path' END AS reason
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table}))"""


def explode_records_sql(responses: str) -> str:
    """Build a subquery with one row per ``record`` of each valid response."""
    return f"""(
        SELECT * EXCLUDE (records, body), unnest(records) AS record,
            generate_subscripts(records, 1)::INTEGER AS record_no
        FROM {responses} WHERE reason IS NULL)"""


def _checked(envelopes: str, **rejection_rules: str) -> str:
    when_clauses = " ".join(
        f"WHEN list_bool_or(list_transform(records, lambda record: {predicate})) THEN '{reason}'"
        for reason, predicate in rejection_rules.items()
    )
    return f"(SELECT * REPLACE (coalesce(reason, CASE {when_clauses} END) AS reason) FROM {envelopes})"


_MINUTE_FORMAT = "%Y-%m-%d %H:%M"
_LINEAGE_COLUMNS = "fetched_at AS created_date, response_id, record_no, run_id, city"

CROWD_ENVELOPES = _envelopes_sql("crowd_responses", '$."CityRtd.citydata_ppltn"')

CROWD_CHECKED = _checked(
    CROWD_ENVELOPES,
    missing_field=_any_missing(
        "PPLTN_TIME AREA_NM AREA_CD AREA_CONGEST_LVL AREA_CONGEST_MSG AREA_PPLTN_MIN AREA_PPLTN_MAX "
        "MALE_PPLTN_RATE FEMALE_PPLTN_RATE FCST_YN"
    ),
    bad_time=f"NOT {is_time(json_field('PPLTN_TIME'), _MINUTE_FORMAT)}",
    bad_number=f"""NOT ({is_int(json_field("AREA_PPLTN_MIN"))} AND {is_int(json_field("AREA_PPLTN_MAX"))}
        AND {is_decimal(json_field("MALE_PPLTN_RATE"))} AND {is_decimal(json_field("FEMALE_PPLTN_RATE"))})""",
    too_wide=_any_too_wide(
        AREA_NM=50, AREA_CD=20, AREA_CONGEST_LVL=20, AREA_CONGEST_MSG=1000, FCST_YN=10
    ),
)

CROWD_ROWS = f"""(
    SELECT try_strptime({json_field("PPLTN_TIME")}, '{_MINUTE_FORMAT}') AS conn_time,
        {json_field("AREA_NM")} AS area_name, {json_field("AREA_CD")} AS area_code,
        {json_field("AREA_CONGEST_LVL")} AS area_congest, {json_field("AREA_CONGEST_MSG")} AS area_congest_msg,
        try_cast({json_field("AREA_PPLTN_MIN")} AS INTEGER) AS area_population_min,
        try_cast({json_field("AREA_PPLTN_MAX")} AS INTEGER) AS area_population_max,
        try_cast({json_field("MALE_PPLTN_RATE")} AS DOUBLE) AS male_rate,
        try_cast({json_field("FEMALE_PPLTN_RATE")} AS DOUBLE) AS female_rate,
        {json_field("FCST_YN")} AS fcst_yn, {_LINEAGE_COLUMNS}
    FROM {explode_records_sql(CROWD_CHECKED)})"""

_HAS_FORECAST = f"{json_field('FCST_YN')} = 'Y'"
_FORECAST_STEPS = "json_extract(record, '$.FCST_PPLTN[*]')"


def _any_step_matches(predicate: str) -> str:
    return f"({_HAS_FORECAST} AND list_bool_or(list_transform({_FORECAST_STEPS}, lambda step: {predicate})))"


_STEP_MISSING = _any_missing(
    "FCST_TIME FCST_CONGEST_LVL FCST_PPLTN_MIN FCST_PPLTN_MAX", "step"
)
_STEP_TIME_VALID = is_time(json_field("FCST_TIME", "step"), _MINUTE_FORMAT)
_STEP_NUMBERS_VALID = f"{is_int(json_field('FCST_PPLTN_MIN', 'step'))} AND {is_int(json_field('FCST_PPLTN_MAX', 'step'))}"

FORECAST_CHECKED = _checked(
    CROWD_ENVELOPES,
    missing_field=f"""{_any_missing("PPLTN_TIME AREA_NM AREA_CD FCST_YN")} OR {_any_step_matches(_STEP_MISSING)}
        OR ({_HAS_FORECAST} AND json_type(record, '$.FCST_PPLTN') IS DISTINCT FROM 'ARRAY')""",
    bad_time=f"NOT {is_time(json_field('PPLTN_TIME'), _MINUTE_FORMAT)} OR "
    + _any_step_matches(f"NOT {_STEP_TIME_VALID}"),
    bad_number=_any_step_matches(f"NOT ({_STEP_NUMBERS_VALID})"),
    too_wide=_any_too_wide(AREA_NM=50, AREA_CD=20, FCST_YN=10)
    + " OR "
    + _any_step_matches(_any_too_wide("step", FCST_CONGEST_LVL=30)),
)

FORECAST_ROWS = f"""(
    SELECT try_strptime({json_field("PPLTN_TIME")}, '{_MINUTE_FORMAT}') AS conn_time,
        {json_field("AREA_NM")} AS area_name, {json_field("AREA_CD")} AS area_code, {json_field("FCST_YN")} AS fcst_yn,
        try_strptime({json_field("FCST_TIME", "step")}, '{_MINUTE_FORMAT}') AS fcst_time,
        {json_field("FCST_CONGEST_LVL", "step")} AS fcst_congest_level,
        try_cast({json_field("FCST_PPLTN_MIN", "step")} AS INTEGER) AS min_predict_population,
        try_cast({json_field("FCST_PPLTN_MAX", "step")} AS INTEGER) AS max_predict_population, {_LINEAGE_COLUMNS}
    FROM (SELECT *, unnest(CASE WHEN {_HAS_FORECAST} THEN {_FORECAST_STEPS} ELSE [NULL] END) AS step
          FROM {explode_records_sql(FORECAST_CHECKED)}))"""

AIR_ENVELOPES = _envelopes_sql("air_responses", "$.ListAirQualityByDistrictService.row")

AIR_CHECKED = _checked(
    AIR_ENVELOPES,
    missing_field=f"coalesce({json_field('MSRDATE')}, '') = '' OR coalesce({json_field('MSRSTENAME')}, '') = ''",
    bad_time=f"NOT {is_time(json_field('MSRDATE'), '%Y%m%d%H%M')}",
    too_wide=_any_too_wide(
        MSRSTENAME=12, MSRADMCODE=6, MAXINDEX=4, GRADE=12, POLLUTANT=16
    )
    + " OR "
    + _any_too_wide(NITROGEN=10, OZONE=10, CARBON=10, SULFUROUS=10, PM10=10, PM25=10),
)

_AIR_TEXT_COLUMNS = "msradmcode msrstename maxindex grade pollutant nitrogen ozone carbon sulfurous pm10 pm25".split()

AIR_ROWS = f"""(
    SELECT measured::DATE AS msr_date, strftime(measured, '%H:%M:%S') AS msr_time,
        {", ".join(f"nullif({json_field(name.upper())}, '') AS {name}" for name in _AIR_TEXT_COLUMNS)}, {_LINEAGE_COLUMNS}
    FROM (SELECT *, try_strptime({json_field("MSRDATE")}, '%Y%m%d%H%M') AS measured FROM {explode_records_sql(AIR_CHECKED)}))"""

WEATHER_ENVELOPES = _envelopes_sql("weather_responses", "$.response.body.items.item")

WEATHER_CHECKED = _checked(
    WEATHER_ENVELOPES,
    missing_field=_any_missing("baseDate baseTime category nx ny obsrValue"),
    bad_time=f"NOT ({is_time(json_field('baseDate'), '%Y%m%d')} AND {is_time(json_field('baseTime'), '%H%M')})",
    bad_number=f"NOT ({is_int(json_field('nx'))} AND {is_int(json_field('ny'))} AND {is_decimal(json_field('obsrValue'))})",
    too_wide=_any_too_wide(category=8),
)

WEATHER_ROWS = f"""(
    SELECT try_strptime({json_field("baseDate")}, '%Y%m%d')::DATE AS base_date,
        strftime(try_strptime({json_field("baseTime")}, '%H%M'), '%H:%M:%S') AS base_time,
        {json_field("category")} AS category,
        try_cast({json_field("nx")} AS INTEGER) AS nx, try_cast({json_field("ny")} AS INTEGER) AS ny,
        try_cast({json_field("obsrValue")} AS DOUBLE) AS obsr_value, {_LINEAGE_COLUMNS}
    FROM {explode_records_sql(WEATHER_CHECKED)})"""

WARNING_CHECKED = _checked(
    _envelopes_sql(
        "warning_responses",
        "$.response.body.items.item",
        no_path="""json_type(doc, '$.response') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.response.body') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.response.body.items') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.response.body.items.item') NOT IN ('ARRAY', 'NULL')""",
    ),
    missing_field=_any_missing("stnId title tmFc"),
    too_wide=_any_too_wide(title=500),
)

WARNING_ROWS = f"""(
    SELECT stn_id, {json_field("stnId")} AS stnid, {json_field("title")} AS title, {json_field("tmFc")} AS tmfc, {_LINEAGE_COLUMNS}
    FROM {explode_records_sql(WARNING_CHECKED)})"""

EVENT_COLUMNS = (
    "codename, guname, title, date_range, place, org_name, use_trgt, use_fee, player, program, etc_desc, org_link, "
    "main_img, rgstdate, ticket, strtdate, end_date, themecode, lot, lat, is_free, hmpg_addr"
)
EVENT_FIELD_NAMES = {
    name: name.upper().replace("DATE_RANGE", "DATE")
    for name in EVENT_COLUMNS.split(", ")
}
WIDTH_LIMITED_EVENT_FIELDS = "TITLE PLACE ORG_NAME USE_TRGT USE_FEE PROGRAM ETC_DESC ORG_LINK MAIN_IMG HMPG_ADDR".split()

_HAS_VALID_BOUNDS = f"({is_event_time(json_field('STRTDATE'))} AND {is_event_time(json_field('END_DATE'))})"
_IS_RUNNING = f"""({_HAS_VALID_BOUNDS} AND try_cast({json_field("STRTDATE")} AS TIMESTAMP) < fetched_at
    AND fetched_at <= try_cast({json_field("END_DATE")} AS TIMESTAMP))"""

EVENT_ENVELOPES = _envelopes_sql("event_responses", "$.culturalEventInfo.row")

EVENT_CHECKED = _checked(
    EVENT_ENVELOPES,
    missing_field=f"{_any_missing('STRTDATE END_DATE')} OR ({_IS_RUNNING} AND ({_any_missing(' '.join(EVENT_FIELD_NAMES.values()))}))",
    bad_time=f"NOT {_HAS_VALID_BOUNDS}",
    too_wide=f"{_IS_RUNNING} AND ({_any_too_wide(**dict.fromkeys(WIDTH_LIMITED_EVENT_FIELDS, 500))})",
)

EVENT_ROWS = f"""(
    SELECT {", ".join(f"{json_field(name)} AS {column}" for column, name in EVENT_FIELD_NAMES.items())},
        {_LINEAGE_COLUMNS}, {_IS_RUNNING} AS running
    FROM {explode_records_sql(EVENT_CHECKED)})"""
