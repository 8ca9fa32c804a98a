"""Builders for small test tables and feed responses. All names, text and malformed data are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from citytide.schemas import DATE, EVENT_FIELDS, TABLES, TIME, Columns, to_struct_type

RECORD_PATHS = {
    "crowd": ["CityRtd.citydata_ppltn"],
    "air": ["ListAirQualityByDistrictService", "row"],
    "weather": ["response", "body", "items", "item"],
    "warning": ["response", "body", "items", "item"],
    "event": ["culturalEventInfo", "row"],
}


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def list_parquet_files(directory: Path | str) -> set[Path]:
    """List the Parquet files under a directory recursively. Every write generates new file names."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def at(day_and_time: str) -> datetime:
    """Parse a day and time such as ``"10 09:30"`` into a January 2024 datetime."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def jan_date(day: int) -> date:
    return date(2024, 1, day)


def make_arrow_table(columns: Columns, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from row dicts.

    Missing values are null, except ``created_date``, which defaults to 2024-01-01 00:00. Timestamps may be given
    as strings for :func:`at` and dates as day numbers for :func:`jan_date`.
    """

    def coerce_value(row: dict, name: str) -> object:
        raw_value = row.get(name, "01 00:00" if name == "created_date" else None)
        if columns[name] == TIME and isinstance(raw_value, str):
            return at(raw_value)
        return (
            jan_date(raw_value)
            if columns[name] == DATE and isinstance(raw_value, int)
            else raw_value
        )

    records = [{name: coerce_value(row, name) for name in columns} for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(to_struct_type(columns)))


def make_df(spark: SparkSession, columns: Columns, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, [dict(zip(columns, row)) for row in rows]),
        to_struct_type(columns),
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name in TABLES:
        append_data_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_data_file(
    data_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append rows to a table in a data directory as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def body(feed: str, records: object) -> str:
    for key in reversed(RECORD_PATHS[feed]):
        records = {key: records}
    return json.dumps(records, ensure_ascii=False)


def response(
    sequence_number: int,
    body_text: str | None,
    fetched_at: str | datetime = "15 02:00",
    **overrides: object,
) -> dict:
    request = {
        "run_id": sequence_number,
        "city": "Aston",
        "area_name": "Pier",
        "nx": 1,
        "ny": 1,
        "stn_id": 400,
    }
    return {
        "response_id": sequence_number,
        **request,
        "fetched_at": fetched_at,
        "status": 200,
        "body": body_text,
        **overrides,
    }


def crowd_record(**overrides: object) -> dict:
    return {
        "PPLTN_TIME": "2024-01-15 01:45",
        "AREA_NM": "Pier",
        "AREA_CD": "A1",
        "AREA_CONGEST_LVL": "low",
        "AREA_CONGEST_MSG": "calm",
        "AREA_PPLTN_MIN": "100",
        "AREA_PPLTN_MAX": "200",
        "MALE_PPLTN_RATE": "40.5",
        "FEMALE_PPLTN_RATE": "59.5",
        "FCST_YN": "N",
        **overrides,
    }


def forecast_step(**overrides: object) -> dict:
    bounds = {"FCST_PPLTN_MIN": "1", "FCST_PPLTN_MAX": "2"}
    return {
        "FCST_TIME": "2024-01-15 03:00",
        "FCST_CONGEST_LVL": "low",
        **bounds,
        **overrides,
    }


def air_record(**overrides: object) -> dict:
    return {
        "MSRDATE": "202401150100",
        "MSRSTENAME": "North",
        "GRADE": "good",
        "PM25": "7",
        **overrides,
    }


def weather_record(**overrides: object) -> dict:
    grid_cell = {"nx": 1, "ny": 1}
    return {
        "baseDate": "20240115",
        "baseTime": "0100",
        "category": "T1H",
        **grid_cell,
        "obsrValue": "1.5",
        **overrides,
    }


def warning_record(**overrides: object) -> dict:
    return {"stnId": 109, "title": "Gale", "tmFc": 202401150030, **overrides}


def format_midnight(day: int) -> str:
    return f"2024-01-{day:02} 00:00:00.0"


def event_record(first_day: int = 14, last_day: int = 20, **overrides: object) -> dict:
    empty_fields = {
        name.upper().replace("DATE_RANGE", "DATE"): "" for name in EVENT_FIELDS
    }
    bounds = {
        "STRTDATE": format_midnight(first_day),
        "END_DATE": format_midnight(last_day),
    }
    return {**empty_fields, "GUNAME": "North", "TITLE": "Opera", **bounds, **overrides}
