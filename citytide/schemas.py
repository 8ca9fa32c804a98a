"""Schemas of the landing tables, the stored tables and the two lookup tables.

Timestamps are wall-clock times with no time zone. Times of day are ``HH:mm:ss`` strings, which sort chronologically.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()

Columns = dict[str, DataType]


def to_struct_type(columns: Columns) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _landing_columns(**request_columns: DataType) -> Columns:
    return {
        "response_id": LONG,
        "run_id": LONG,
        "city": TEXT,
        **request_columns,
        "fetched_at": TIME,
        "status": INT,
        "body": TEXT,
    }


# Crowd levels, in ascending order of congestion.
CROWD_LEVELS = ("low", "normal", "busy", "crowded")
BUSY_LEVELS = ("busy", "crowded")

# Weather categories: temperature, hourly rainfall, relative humidity, precipitation type and wind speed.
CATEGORIES = ("T1H", "RN1", "REH", "PTY", "WSD")
TEMPERATURE, RAIN, HUMIDITY, PRECIPITATION, WIND = CATEGORIES

# The two worst of the four air quality grades.
BAD_GRADES = ("bad", "very bad")

# Sentinel title that editors use for listings that do not represent a real event.
PLACEHOLDER_TITLE = "NONE"

AIR_MEASURES = ("nitrogen", "ozone", "carbon", "sulfurous", "pm10", "pm25")
AIR_VALUES = ("maxindex", "grade", "pollutant", *AIR_MEASURES)

# The fields of an event listing, in feed order. "lot" holds the latitude and "lat" the longitude.
EVENT_FIELDS = (
    "codename",
    "guname",
    "title",
    "date_range",
    "place",
    "org_name",
    "use_trgt",
    "use_fee",
    "player",
    "program",
    "etc_desc",
    "org_link",
    "main_img",
    "rgstdate",
    "ticket",
    "strtdate",
    "end_date",
    "themecode",
    "lot",
    "lat",
    "is_free",
    "hmpg_addr",
)

POPULATION_KEY = ("area_name", "conn_time")
POPULATION_BOUNDS = ("area_population_min", "area_population_max")
POPULATION: Columns = {
    "conn_time": TIME,
    "area_name": TEXT,
    "area_code": TEXT,
    "area_congest": TEXT,
    "area_congest_msg": TEXT,
    "area_population_min": INT,
    "area_population_max": INT,
    "male_rate": DOUBLE,
    "female_rate": DOUBLE,
    "fcst_yn": TEXT,
    "created_date": TIME,
}

FORECAST_KEY = ("area_name", "conn_time", "fcst_time")
FORECAST_BOUNDS = ("min_predict_population", "max_predict_population")
FORECAST: Columns = {
    "conn_time": TIME,
    "area_name": TEXT,
    "area_code": TEXT,
    "fcst_yn": TEXT,
    "fcst_time": TIME,
    "fcst_congest_level": TEXT,
    "min_predict_population": INT,
    "max_predict_population": INT,
    "created_date": TIME,
}

AIR_KEY = ("msrstename", "msr_date", "msr_time")
AIR_DAY_KEY = ("msrstename", "msr_date")
AIR: Columns = {
    "msr_date": DATE,
    "msr_time": TEXT,
    "msradmcode": TEXT,
    "msrstename": TEXT,
    **dict.fromkeys(AIR_VALUES, TEXT),
    "created_date": TIME,
}

CELL_KEY = ("nx", "ny")
WEATHER_KEY = (*CELL_KEY, "base_date", "base_time", "category")
WEATHER: Columns = {
    "base_date": DATE,
    "base_time": TEXT,
    "category": TEXT,
    "nx": INT,
    "ny": INT,
    "obsr_value": DOUBLE,
    "created_date": TIME,
}

EVENT: Columns = {**dict.fromkeys(EVENT_FIELDS, TEXT), "created_date": TIME}
WARNING: Columns = {
    "stnid": TEXT,
    "guname": TEXT,
    "title": TEXT,
    "tmfc": TEXT,
    "created_date": TIME,
}

# Lineage of a loaded row: its source response and its position in the response body.
LINEAGE_COLUMNS: Columns = {"response_id": LONG, "record_no": INT}

# Recorded feed responses, with one row per request attempt for a page.
PAGE: Columns = {
    "response_id": LONG,
    "feed": TEXT,
    "request_key": TEXT,
    "path": TEXT,
    "status": INT,
    "body": TEXT,
}

TABLES: dict[str, Columns] = {
    "crowd_responses": _landing_columns(area_name=TEXT),
    "air_responses": _landing_columns(),
    "weather_responses": _landing_columns(nx=INT, ny=INT),
    "warning_responses": _landing_columns(stn_id=LONG),
    "event_responses": _landing_columns(),
    "recorded_pages": PAGE,
    "population": POPULATION,
    "forecast": FORECAST,
    "air_history": AIR,
    "weather": WEATHER,
    "cultural_event": EVENT,
    "area_district": {"area_name": TEXT, "guname": TEXT},
    "district_grid": {
        "region": TEXT,
        "nx": INT,
        "ny": INT,
        "stn_id": LONG,
        "city": TEXT,
    },
}
