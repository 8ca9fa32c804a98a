"""Parse validated responses into typed table rows.

Each ``scan_*`` function takes the output of ``check_responses`` for its layout and parses the responses
with no rejection ``reason``. In addition to the table's columns, rows keep ``response_id``, ``record_no``
(1-based), ``run_id``, ``city`` and ``fetched_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import split_date_and_time
from citytide.operators.shaping import (
    parse_columns,
    empty_to_null,
    project_fields,
    with_load_time,
)
from citytide.sources import layouts
from citytide.sources.layouts import Field, Layout
from citytide.sources.tables import read_table
from citytide.sources.validation import check_responses


def read_checked_responses(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    """Read and validate the layout's landing table, adding ``records`` and ``reason`` columns."""
    return check_responses(read_table(spark, data_dir, layout.table), layout)


def scan_population(checked: DataFrame) -> DataFrame:
    """Return one crowd reading per record."""
    return _scan_records(checked, layouts.CROWD)


def scan_forecast(checked: DataFrame) -> DataFrame:
    """Return one row per forecast step; see :func:`explode_forecast`."""
    return explode_forecast(_scan_records(checked, layouts.FORECAST))


def scan_air(checked: DataFrame) -> DataFrame:
    """Return one air quality reading per record, with empty strings as null and the timestamp split into date and time."""
    day, time = split_date_and_time("measured_at")
    return _scan_records(checked, layouts.AIR).withColumns(
        {"msr_date": day, "msr_time": time}
    )


def scan_weather(checked: DataFrame) -> DataFrame:
    """Return one weather observation per record, using the grid cell reported in the record."""
    return _scan_records(checked, layouts.WEATHER)


def scan_warnings(checked: DataFrame) -> DataFrame:
    """Return one bulletin per record, with both the requested ``stn_id`` and the issuing ``stnid``."""
    return _scan_records(checked, layouts.WARNING)


def scan_events(checked: DataFrame) -> DataFrame:
    """Return one event listing per record, whether active or not, with all strings unchanged."""
    return _scan_records(checked, layouts.EVENT)


def explode_forecast(records: DataFrame) -> DataFrame:
    """Explode ``steps`` into one row per step when ``fcst_yn`` is exactly Y, so an empty array yields no rows.

    Any other flag yields one row with null step columns, even if steps are present. ``explode_outer``
    alone would get both cases wrong.
    """
    has_forecast = F.col("fcst_yn") == "Y"
    null_step_array = F.array(
        F.lit(None).cast(records.schema["steps"].dataType.elementType)
    )
    steps_df = records.withColumn(
        "step",
        F.explode(F.when(has_forecast, F.col("steps")).otherwise(null_step_array)),
    )
    return cast_fields(
        _extract_text_fields(steps_df.drop("steps"), "step", layouts.FORECAST_STEP),
        layouts.FORECAST_STEP,
    )


def explode_records(
    responses: DataFrame, first: int = 1, last: int | None = None
) -> DataFrame:
    """Explode valid responses into ``record`` and ``record_no`` rows, for positions ``first`` to ``last`` inclusive."""
    if first < 1 or (last is not None and last < first):
        raise ValueError(f"not a range of positions counted from 1: {first} to {last}")
    records = F.col("records")
    if first > 1 or last is not None:
        records = F.slice(
            records, first, F.array_size(records) if last is None else last - first + 1
        )
    passthrough_columns = [
        name
        for name in responses.columns
        if name not in ("records", "reason", "status", "body")
    ]
    valid_df = responses.filter(F.col("reason").isNull())
    exploded_df = valid_df.select(
        *passthrough_columns, F.posexplode(records).alias("record_no", "record")
    )
    return exploded_df.withColumn("record_no", F.col("record_no") + first)


def extract_raw_records(responses: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per record, with each field's raw string value in its target column."""
    raw_df = _extract_text_fields(
        explode_records(responses), "record", layout.all_fields
    )
    return (
        empty_to_null(raw_df, [field.column for field in layout.all_fields])
        if layout.empty_is_null
        else raw_df
    )


def cast_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each field's column according to its format. Unparseable values become null."""
    typed_fields = [
        field for field in fields if field.format and not field.format.stays_text
    ]
    return parse_columns(
        raw_df, {field.column: field.format.read for field in typed_fields}
    )


def _scan_records(checked: DataFrame, layout: Layout) -> DataFrame:
    return with_load_time(
        cast_fields(extract_raw_records(checked, layout), layout.all_fields)
    )


def _extract_text_fields(
    df: DataFrame, record_column: str, fields: Sequence[Field]
) -> DataFrame:
    return project_fields(
        df, record_column, {field.name: field.column for field in fields}
    ).drop(record_column)
