"""Record-level views of the landed responses, before any load merges them.

Use these to trace a stored row back to its response, or to inspect the contents of a rejected response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from citytide import schemas
from citytide.functions.payloads import (
    parse_json_object,
    is_valid_parse,
    get_nested_field,
    build_nested_schema,
)
from citytide.functions.text import parse_int
from citytide.functions.times import (
    FEED_TIMEZONE,
    MINUTE,
    TimestampLike,
    parse_base_date,
    parse_base_time,
    parse_minute_time,
    resolve_run_time,
    split_compact_time,
    to_local_time,
    floor_div_interval,
)
from citytide.operators.latest import latest_per_key
from citytide.operators.places import lookup_station
from citytide.operators.shaping import (
    with_columns_evaluated_once,
    with_load_time,
    union_all,
    union_labelled,
)
from citytide.plans.responses import union_responses
from citytide.schemas import LINEAGE_COLUMNS, TEXT, to_struct_type
from citytide.sources import feeds, layouts
from citytide.sources.feeds import read_checked_responses
from citytide.sources.tables import read_table
from citytide.sources.validation import (
    RUN_KEY,
    fail_whole_run,
    read_envelopes,
    require_valid,
    skip_bad_responses,
)
from citytide.storage import materialize


def crowd_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all crowd readings from valid responses."""
    return feeds.scan_population(
        read_checked_responses(spark, data_dir, layouts.CROWD)
    ).select(*schemas.POPULATION, *LINEAGE_COLUMNS)


def forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecast steps from valid responses, with a row of nulls for each record without a forecast."""
    return feeds.scan_forecast(
        read_checked_responses(spark, data_dir, layouts.FORECAST)
    ).select(*schemas.FORECAST, *LINEAGE_COLUMNS)


def air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all air quality readings from valid responses."""
    return feeds.scan_air(read_checked_responses(spark, data_dir, layouts.AIR)).select(
        *schemas.AIR, *LINEAGE_COLUMNS
    )


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weather observations from valid responses."""
    return feeds.scan_weather(
        read_checked_responses(spark, data_dir, layouts.WEATHER)
    ).select(*schemas.WEATHER, *LINEAGE_COLUMNS)


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all event listings from valid responses, including past and future events."""
    return feeds.scan_events(
        read_checked_responses(spark, data_dir, layouts.EVENT)
    ).select(*schemas.EVENT, *LINEAGE_COLUMNS)


def warning_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bulletins from valid responses, with the requested station and the issuing office."""
    bulletins = feeds.scan_warnings(
        read_checked_responses(spark, data_dir, layouts.WARNING)
    )
    return bulletins.select(
        "stn_id", "stnid", "title", "tmfc", "created_date", *LINEAGE_COLUMNS
    )


def warning_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bulletins per issuing office for each district's station."""
    distinct_bulletins = (
        warning_records(spark, data_dir)
        .select("stn_id", "stnid", "title", "tmfc")
        .distinct()
    )
    office_counts = distinct_bulletins.groupBy("stn_id", "stnid").agg(
        F.count("*").alias("bulletins")
    )
    return lookup_station(office_counts, read_table(spark, data_dir, "district_grid"))


def air_history_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored air history with pending readings from the landing table, without loading them.

    A landed reading is no longer pending once the history contains it with the same fetch time.
    """
    history_df = read_table(spark, data_dir, "air_history")
    landed_df = air_records(spark, data_dir).drop(*LINEAGE_COLUMNS)
    return union_all([history_df, landed_df.exceptAll(history_df)])


def restamped_weather_records(
    spark: SparkSession,
    data_dir: str,
    loaded_at: TimestampLike | None = "2024-01-16 04:00:00",
) -> DataFrame:
    """Return each observation's latest landed version with one load time, so a repair supersedes other loads."""
    latest_df = latest_per_key(
        weather_records(spark, data_dir),
        schemas.WEATHER_KEY,
        ["created_date", *LINEAGE_COLUMNS],
    )
    return with_load_time(latest_df, resolve_run_time(loaded_at))


def raw_crowd_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all crowd records as strings, including those that caused their response to be rejected."""
    return _read_unvalidated_records(spark, data_dir, layouts.CROWD).select(
        *LINEAGE_COLUMNS, *layouts.CROWD.columns
    )


def salvaged_crowd_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all crowd records to their target types, setting only the unparseable values to null."""
    return feeds.cast_fields(raw_crowd_records(spark, data_dir), layouts.CROWD.fields)


def air_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed air records and the non-empty values of each field, per district."""
    by_district = _read_unvalidated_records(spark, data_dir, layouts.AIR).groupBy(
        "msrstename"
    )
    return by_district.agg(
        F.count("*").alias("records"),
        *[F.count(name).alias(name) for name in schemas.AIR_VALUES],
    )


def crowd_record_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crowd records by age in minutes at fetch time. The age is null for an unparseable timestamp."""
    records = _read_unvalidated_records(
        spark, data_dir, layouts.CROWD.only("PPLTN_TIME")
    )
    age = floor_div_interval(
        F.col("fetched_at") - parse_minute_time("conn_time"), MINUTE
    )
    return records.groupBy(age.alias("age_minutes")).agg(F.count("*").alias("records"))


def air_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw air feed timestamp with its record count and parsed date and time (null if unparseable)."""
    records = _read_unvalidated_records(spark, data_dir, layouts.AIR.only("MSRDATE"))
    timestamp_counts = records.groupBy(F.col("measured_at").alias("stamp")).agg(
        F.count("*").alias("records")
    )
    return timestamp_counts.withColumns(
        dict(zip(("msr_date", "msr_time"), split_compact_time("stamp")))
    )


def weather_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weather feed date and time with its record count and parsed values (null if unparseable)."""
    records = _read_unvalidated_records(
        spark, data_dir, layouts.WEATHER.only("baseDate", "baseTime")
    )
    by_timestamp = records.groupBy(
        F.col("base_date").alias("date_text"), F.col("base_time").alias("time_text")
    )
    parsed_cols = {
        "base_date": parse_base_date("date_text"),
        "base_time": parse_base_time("time_text"),
    }
    return by_timestamp.agg(F.count("*").alias("records")).withColumns(parsed_cols)


def city_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total record count reported by each air and event response with the number it returned.

    A shortfall means that the requested row range is too small for that city.
    """
    envelope_schema = to_struct_type({"list_total_count": TEXT, "row": ArrayType(TEXT)})

    def get_record_counts(layout: layouts.Layout) -> DataFrame:
        root_path = layout.path[:1]
        ok_responses = read_table(spark, data_dir, layout.table).filter(
            F.col("status") == 200
        )
        parsed_df = with_columns_evaluated_once(
            ok_responses,
            body=parse_json_object(
                "body", build_nested_schema(root_path, envelope_schema)
            ),
        )
        envelope = get_nested_field(F.col("body"), root_path)
        return parsed_df.filter(
            is_valid_parse(F.col("body")) & envelope["row"].isNotNull()
        ).select(
            "response_id",
            "city",
            parse_int(envelope["list_total_count"]).alias("announced"),
            F.array_size(envelope["row"]).alias("delivered"),
        )

    return union_labelled(
        {
            layout.name: get_record_counts(layout)
            for layout in (layouts.AIR, layouts.EVENT)
        },
        "feed",
    )


def forecast_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the forecast load accepts each crowd response, with the rejection reason if not."""
    checked_df = skip_bad_responses(
        read_checked_responses(spark, data_dir, layouts.FORECAST)
    )
    return checked_df.select(
        "response_id", "area_name", F.col("reason").isNull().alias("loads"), "reason"
    )


def complete_weather_runs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return response and record counts for the weather runs that pass strict load validation.

    Runs with an invalid response are filtered out first. With ``strict`` they are kept, so validation raises.
    """
    checked_df = materialize(
        read_checked_responses(spark, data_dir, layouts.WEATHER).drop("body"),
        "responses",
    )
    candidate_df = (
        checked_df
        if strict
        else fail_whole_run(checked_df).filter(F.col("reason").isNull())
    )
    count_aggs = F.count("*").alias("responses"), F.sum(F.array_size("records")).alias(
        "records"
    )
    return require_valid(candidate_df).groupBy(*RUN_KEY).agg(*count_aggs)


def poll_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each run's start time in the feed time zone and in ``zone``, for matching against scheduler logs."""
    runs = (
        union_responses(spark, data_dir)
        .groupBy("feed", *RUN_KEY)
        .agg(F.min("fetched_at").alias("started"))
    )
    return runs.withColumn(
        "started_in_zone", to_local_time("started", zone, source=FEED_TIMEZONE)
    )


def _read_unvalidated_records(
    spark: SparkSession, data_dir: str, layout: layouts.Layout
) -> DataFrame:
    return feeds.extract_raw_records(
        read_envelopes(read_table(spark, data_dir, layout.table), layout), layout
    )
