"""Response layouts for each feed: the JSON path to the records and the validation rules for each field."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from citytide.functions.text import ColumnOrName, parse_decimal, parse_int
from citytide.functions.times import (
    parse_base_date,
    parse_base_time,
    parse_compact_time,
    parse_event_time,
    parse_minute_time,
)
from citytide.operators.shaping import is_event_active
from citytide.schemas import AIR_MEASURES, EVENT_FIELDS

# Config key prefix. "<prefix>.<feed>" overrides that feed's record path, given as slash-separated JSON keys.
RECORD_PATH_SETTING = "spark.citytide.recordPath"


@dataclass(frozen=True)
class FieldFormat:
    """A parser for a field's text, and the rejection reason to use when the parser returns null."""

    read: Callable[[ColumnOrName], Column]
    reason: str
    stays_text: bool = False


INTEGER = FieldFormat(parse_int, "bad_number")
DECIMAL = FieldFormat(parse_decimal, "bad_number")
MINUTE_TIME = FieldFormat(parse_minute_time, "bad_time")
COMPACT_TIME = FieldFormat(parse_compact_time, "bad_time")
BASE_DATE = FieldFormat(parse_base_date, "bad_time")
BASE_TIME = FieldFormat(parse_base_time, "bad_time")
EVENT_TIME = FieldFormat(parse_event_time, "bad_time", stays_text=True)


@dataclass(frozen=True)
class Field:
    """A JSON field and its target column. ``width`` is in UTF-8 bytes; ``items`` makes it an array of structs."""

    name: str
    column: str
    format: FieldFormat | None = None
    width: int | None = None
    optional: bool = False
    items: tuple[Field, ...] = ()


@dataclass(frozen=True)
class Layout:
    """A specification for parsing and validating the responses in a landing table.

    ``conditional`` fields are validated only in records for which ``condition`` is true.
    """

    name: str
    table: str
    path: tuple[str, ...]
    fields: tuple[Field, ...]
    conditional: tuple[Field, ...] = ()
    condition: Callable[[Column], Column] | None = None
    path_optional: bool = False
    empty_is_null: bool = False

    @property
    def feed(self) -> str:
        return self.table.removesuffix("_responses")

    def record_path(self, spark: SparkSession) -> tuple[str, ...]:
        """Return the JSON path to the records: the session's override for this feed if set, otherwise ``path``."""
        configured_path = spark.conf.get(f"{RECORD_PATH_SETTING}.{self.feed}", None)
        return tuple(configured_path.split("/")) if configured_path else self.path

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return self.fields + self.conditional

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.all_fields]

    def only(self, *names: str) -> Layout:
        """Return a copy of this layout pruned to the named fields, so the parser can skip the others."""
        selected_fields = tuple(
            field for field in self.all_fields if field.name in names
        )
        return replace(self, fields=selected_fields, conditional=(), condition=None)


def merge_layouts(layouts: Sequence[Layout]) -> Layout:
    """Merge the fields of layouts that read the same table, so a single parse serves all of them."""
    fields = dict.fromkeys(field for layout in layouts for field in layout.all_fields)
    return replace(layouts[0], fields=tuple(fields), conditional=(), condition=None)


def has_forecast(record: Column) -> Column:
    return record["FCST_YN"] == "Y"


def runs_when_fetched(record: Column) -> Column:
    return is_event_active(record["STRTDATE"], record["END_DATE"], F.col("fetched_at"))


# Field names match the source feeds; widths match the target warehouse columns.
_CROWD_PATH = ("CityRtd.citydata_ppltn",)
_WEATHER_PATH = ("response", "body", "items", "item")

_AREA_FIELDS = (
    Field("PPLTN_TIME", "conn_time", MINUTE_TIME),
    Field("AREA_NM", "area_name", width=50),
    Field("AREA_CD", "area_code", width=20),
    Field("FCST_YN", "fcst_yn", width=10),
)

CROWD = Layout(
    "crowd",
    "crowd_responses",
    _CROWD_PATH,
    (
        *_AREA_FIELDS,
        Field("AREA_CONGEST_LVL", "area_congest", width=20),
        Field("AREA_CONGEST_MSG", "area_congest_msg", width=1000),
        Field("AREA_PPLTN_MIN", "area_population_min", INTEGER),
        Field("AREA_PPLTN_MAX", "area_population_max", INTEGER),
        Field("MALE_PPLTN_RATE", "male_rate", DECIMAL),
        Field("FEMALE_PPLTN_RATE", "female_rate", DECIMAL),
    ),
)

FORECAST_STEP = (
    Field("FCST_TIME", "fcst_time", MINUTE_TIME),
    Field("FCST_CONGEST_LVL", "fcst_congest_level", width=30),
    Field("FCST_PPLTN_MIN", "min_predict_population", INTEGER),
    Field("FCST_PPLTN_MAX", "max_predict_population", INTEGER),
)

FORECAST = Layout(
    "forecast",
    "crowd_responses",
    _CROWD_PATH,
    _AREA_FIELDS,
    conditional=(Field("FCST_PPLTN", "steps", items=FORECAST_STEP),),
    condition=has_forecast,
)

AIR = Layout(
    "air",
    "air_responses",
    ("ListAirQualityByDistrictService", "row"),
    (
        Field("MSRDATE", "measured_at", COMPACT_TIME),
        Field("MSRADMCODE", "msradmcode", width=6, optional=True),
        Field("MSRSTENAME", "msrstename", width=12),
        Field("MAXINDEX", "maxindex", width=4, optional=True),
        Field("GRADE", "grade", width=12, optional=True),
        Field("POLLUTANT", "pollutant", width=16, optional=True),
        *(Field(name.upper(), name, width=10, optional=True) for name in AIR_MEASURES),
    ),
    empty_is_null=True,
)

WEATHER = Layout(
    "weather",
    "weather_responses",
    _WEATHER_PATH,
    (
        Field("baseDate", "base_date", BASE_DATE),
        Field("baseTime", "base_time", BASE_TIME),
        Field("category", "category", width=8),
        Field("nx", "nx", INTEGER),
        Field("ny", "ny", INTEGER),
        Field("obsrValue", "obsr_value", DECIMAL),
    ),
)

WARNING = Layout(
    "warning",
    "warning_responses",
    _WEATHER_PATH,
    (
        Field("stnId", "stnid"),
        Field("title", "title", width=500),
        Field("tmFc", "tmfc"),
    ),
    path_optional=True,
)

EVENT_TEXT_WIDTH = 500
WIDTH_LIMITED_EVENT_FIELDS = (
    "TITLE",
    "PLACE",
    "ORG_NAME",
    "USE_TRGT",
    "USE_FEE",
    "PROGRAM",
    "ETC_DESC",
    "ORG_LINK",
    "MAIN_IMG",
    "HMPG_ADDR",
)
_EVENT_BOUNDS = ("strtdate", "end_date")


def _event_text_field(column: str) -> Field:
    name = "DATE" if column == "date_range" else column.upper()
    return Field(
        name,
        column,
        width=EVENT_TEXT_WIDTH if name in WIDTH_LIMITED_EVENT_FIELDS else None,
    )


EVENT = Layout(
    "event",
    "event_responses",
    ("culturalEventInfo", "row"),
    tuple(Field(column.upper(), column, EVENT_TIME) for column in _EVENT_BOUNDS),
    conditional=tuple(
        _event_text_field(column)
        for column in EVENT_FIELDS
        if column not in _EVENT_BOUNDS
    ),
    condition=runs_when_fetched,
)

LAYOUTS = (CROWD, FORECAST, AIR, WEATHER, WARNING, EVENT)

# The polled feeds. Each lands in the table "<feed>_responses".
FEED_LAYOUTS = {layout.feed: layout for layout in (CROWD, AIR, WEATHER, WARNING, EVENT)}
FEEDS = tuple(FEED_LAYOUTS)

# Matches a valid total record count, whether the feed sends it as a JSON string or a number.
TOTAL_PATTERN = "[0-9]{1,18}"


def get_total_count_path(
    feed: str, record_path: Sequence[str]
) -> tuple[str, ...] | None:
    """Return the JSON path to a feed's total record count across all pages, or None for the crowd feed."""
    row_count_path = (*record_path[:-1], "list_total_count")
    item_count_path = (*record_path[:-2], "totalCount")
    return {
        "air": row_count_path,
        "event": row_count_path,
        "weather": item_count_path,
        "warning": item_count_path,
    }.get(feed)
