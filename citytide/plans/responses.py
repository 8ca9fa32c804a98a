"""Reports on feed polling: requests, responses and changes between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from citytide.functions.payloads import (
    parse_json_object,
    is_valid_parse,
    is_json_object,
    get_nested_field,
    build_nested_schema,
)
from citytide.functions.text import is_full_match, exceeds_byte_width
from citytide.functions.times import TimestampLike, hour_start
from citytide.operators.joins import lookup
from citytide.operators.places import lookup_station
from citytide.operators.sequences import find_streaks, with_previous
from citytide.operators.shaping import (
    with_columns_evaluated_once,
    union_all,
    union_labelled,
    value_if,
)
from citytide.operators.sizing import ensure_parallelism
from citytide.schemas import TEXT
from citytide.sinks.modes import publish_table
from citytide.sinks.table import ByDay
from citytide.sources import layouts
from citytide.sources.feeds import (
    explode_records,
    read_checked_responses,
    scan_warnings,
)
from citytide.sources.manifest import Paging, plan_requests, request_key
from citytide.sources.tables import has_table, read_table
from citytide.sources.validation import get_rejection_reason, read_envelopes
from citytide.storage import materialize

_RESPONSE = ("response_id", "run_id", "city", "fetched_at")


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of_utc: TimestampLike | None = "2024-01-15 15:45",
    paging: Paging = Paging(),
) -> DataFrame:
    """List one poll's requests, each with its row range or page, local time and a ``{key}`` credential placeholder."""
    lookup_tables = [
        read_table(spark, data_dir, name) for name in ("area_district", "district_grid")
    ]
    return plan_requests(*lookup_tables, as_of_utc, paging).select(
        "feed", "request_key", "path"
    )


def union_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses of all five feeds."""
    tables = {
        feed: read_table(spark, data_dir, f"{feed}_responses") for feed in layouts.FEEDS
    }
    return union_labelled(
        {feed: df.select(*_RESPONSE, "status", "body") for feed, df in tables.items()},
        "feed",
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and volume per feed, city and hour, without parsing response bodies."""
    status = F.col("status")
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0))
    return (
        union_responses(spark, data_dir)
        .groupBy("feed", "city", hour_start("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status != 200).alias("http_errors"),
            F.count_if((status == 200) & (body_bytes == 0)).alias("empty_bodies"),
            F.sum(body_bytes).alias("body_bytes"),
        )
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each layout's invalid responses with rejection reasons, and publish the raw bodies to ``quarantine``."""
    invalid_df = (
        _validate_all_responses(spark, data_dir)
        .filter(F.col("reason").isNotNull())
        .drop("request_key")
    )
    return publish_table(invalid_df, "quarantine", ByDay("fetched_at"), warehouse).drop(
        "status", "body"
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive invalid responses per layout and polled area, cell, station or city.

    ``last_good_at`` and ``recovered_at`` are the fetch times of the valid responses before and after
    the outage. ``recovered_at`` is null while the outage is ongoing.
    """
    partition_keys = ["layout", "city", "request_key"]
    is_invalid = F.col("reason").isNotNull().alias("invalid")
    responses = _validate_all_responses(spark, data_dir).select(
        *partition_keys, "fetched_at", "response_id", is_invalid
    )
    return (
        find_streaks(
            responses, partition_keys, "fetched_at", "invalid", ["response_id"]
        )
        .filter("invalid")
        .select(
            "layout",
            F.col("first.response_id").alias("first_response_id"),
            "city",
            "request_key",
            F.col("first.fetched_at").alias("started_at"),
            F.col("row_count").alias("failures"),
            F.col("before").alias("last_good_at"),
            F.col("after").alias("recovered_at"),
        )
    )


def envelope_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total record count reported by each response and recorded page with the number it returned.

    ``undelivered`` counts the records that fetching only that page would miss. Crowd responses report no total.
    """

    def get_record_counts(feed: str) -> DataFrame:
        layout = layouts.FEED_LAYOUTS[feed]
        response_cols = ("response_id", "status", "body")
        sources = {layout.table: read_table(spark, data_dir, layout.table)}
        if has_table(spark, data_dir, "recorded_pages"):
            sources["recorded_pages"] = read_table(
                spark, data_dir, "recorded_pages"
            ).filter(F.col("feed") == feed)
        responses = union_labelled(
            {name: df.select(*response_cols) for name, df in sources.items()},
            "source_table",
        )
        record_path = layout.record_path(spark)
        total_path = layouts.get_total_count_path(feed, record_path)
        # Parse the records and the total separately, so a type mismatch along one JSON path does not hide the other.
        parsed_df = with_columns_evaluated_once(
            ensure_parallelism(responses.filter(F.col("status") == 200), "response_id"),
            listed=parse_json_object(
                "body", build_nested_schema(record_path, ArrayType(TEXT))
            ),
            stated=parse_json_object("body", build_nested_schema(total_path, TEXT)),
        )
        parsed_records = F.col("listed")
        parsed_total = F.col("stated")
        raw_total = F.when(
            is_valid_parse(parsed_total), get_nested_field(parsed_total, total_path)
        )
        reported_count = F.when(
            is_full_match(raw_total, layouts.TOTAL_PATTERN), raw_total.try_cast("long")
        )
        returned_count = F.coalesce(
            F.array_size(
                F.when(
                    is_valid_parse(parsed_records),
                    get_nested_field(parsed_records, record_path),
                )
            ),
            F.lit(0),
        )
        return parsed_df.filter(
            is_valid_parse(parsed_total) | is_json_object("body")
        ).select(
            "source_table",
            "response_id",
            F.lit(feed).alias("feed"),
            reported_count.alias("announced"),
            returned_count.cast("long").alias("delivered"),
            (reported_count - returned_count).alias("undelivered"),
        )

    return union_all(map(get_record_counts, ("air", "event", "weather", "warning")))


def source_row_range(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 5
) -> DataFrame:
    """Return records ``first`` to ``last`` of each crowd response, valid or not, and the count beyond ``last``."""
    layout = layouts.CROWD.only("AREA_NM", "PPLTN_TIME")
    responses = read_envelopes(read_table(spark, data_dir, layout.table), layout)
    with_overflow_count = responses.withColumn(
        "records_beyond", F.greatest(F.array_size("records") - last, F.lit(0))
    )
    return explode_records(with_overflow_count, first, last).select(
        "response_id",
        "record_no",
        F.col("record.AREA_NM").alias("area_nm"),
        F.col("record.PPLTN_TIME").alias("ppltn_time"),
        "records_beyond",
    )


def check_widths(
    spark: SparkSession, data_dir: str, width: int = layouts.EVENT_TEXT_WIDTH
) -> DataFrame:
    """Count the landed values of each event text field that would overflow a column of ``width`` bytes.

    ``wide_in_bytes_only`` counts those that would pass a character-length check.
    """

    def aggregate_width_stats(field_name: str) -> Column:
        text = F.col("record")[field_name]
        too_wide = exceeds_byte_width(text, width)
        return F.struct(
            F.lit(field_name).alias("field_name"),
            F.count(text).alias("checked"),
            F.count_if(too_wide).alias("too_wide"),
            F.count_if(too_wide & (F.length(text) <= width)).alias(
                "wide_in_bytes_only"
            ),
            F.max(F.octet_length(text)).alias("max_bytes"),
        )

    layout = layouts.EVENT.only(*layouts.WIDTH_LIMITED_EVENT_FIELDS)
    records = explode_records(
        read_envelopes(read_table(spark, data_dir, layout.table), layout)
    )
    field_stats = records.agg(
        F.array(*map(aggregate_width_stats, layouts.WIDTH_LIMITED_EVENT_FIELDS)).alias(
            "fields"
        )
    )
    return field_stats.select(F.inline("fields"))


def event_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or edited between consecutive valid polls of each city.

    Listings are keyed by homepage URL. Duplicates within a response resolve to the last record.
    """
    polls = _read_valid_responses(spark, data_dir, layouts.EVENT)
    poll_metadata = polls.select("city", "fetched_at", "response_id")
    poll_pairs = with_previous(
        poll_metadata,
        ["city"],
        "fetched_at",
        carry=["response_id"],
        ties=["response_id"],
    )
    exploded_pairs = poll_pairs.filter(F.col("previous").isNotNull()).select(
        *poll_metadata.columns,
        F.explode(F.array("previous.response_id", "response_id")).alias("listed_in"),
    )
    listings = explode_records(polls).select(
        F.col("response_id").alias("listed_in"),
        F.col("record.HMPG_ADDR").alias("hmpg_addr"),
        "record_no",
        "record",
    )
    is_current_poll = F.col("listed_in") == F.col("response_id")
    comparison_df = (
        listings.filter(F.col("hmpg_addr") != "")
        .join(exploded_pairs, "listed_in")
        .groupBy("response_id", "hmpg_addr", "city", "fetched_at")
        .agg(
            F.max_by("record", value_if(~is_current_poll, "record_no")).alias("before"),
            F.max_by("record", value_if(is_current_poll, "record_no")).alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    field_names = sorted(field.name for field in layouts.EVENT.all_fields)
    changed_fields = F.concat_ws(
        ",",
        *[F.when(~before[name].eqNullSafe(after[name]), name) for name in field_names],
    )
    change_cols = {
        "change_type": F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited"),
        "changed_fields": F.when(
            before.isNotNull() & after.isNotNull(), changed_fields
        ),
    }
    return (
        comparison_df.filter(~before.eqNullSafe(after))
        .withColumns(change_cols)
        .drop("before", "after")
    )


def warning_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each weather bulletin's history per station, which the refreshed table does not retain."""
    polls = _read_valid_responses(spark, data_dir, layouts.WARNING)
    poll_order = F.struct("fetched_at", "response_id")
    bulletin_stats = (
        scan_warnings(polls)
        .groupBy("stn_id", "title", "tmfc")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max(poll_order).alias("last_listed"),
            F.count_distinct("response_id").alias("polls"),
        )
    )
    with_latest_poll = lookup(
        bulletin_stats,
        polls.groupBy("stn_id").agg(F.max(poll_order).alias("newest")),
        ["stn_id"],
        "inner",
    )
    history = lookup_station(
        with_latest_poll, read_table(spark, data_dir, "district_grid")
    ).select(
        "stn_id",
        "title",
        "tmfc",
        "guname",
        "first_seen",
        F.col("last_listed.fetched_at").alias("last_seen"),
        "polls",
        (F.col("last_listed") == F.col("newest")).alias("still_listed"),
    )
    return publish_table(history, "warning_history", ByDay("first_seen"), warehouse)


def _validate_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response and layout, with the rejection ``reason`` if any. Each body is parsed once."""

    def validate_feed(feed: str) -> DataFrame:
        feed_layouts = [layout for layout in layouts.LAYOUTS if layout.feed == feed]
        layout_results = [
            F.struct(
                F.lit(layout.name).alias("layout"),
                get_rejection_reason(layout).alias("reason"),
            )
            for layout in feed_layouts
        ]
        parsed_df = read_envelopes(
            read_table(spark, data_dir, feed_layouts[0].table),
            layouts.merge_layouts(feed_layouts),
        )
        exploded_df = parsed_df.select(
            *_RESPONSE,
            request_key(feed),
            "status",
            "body",
            F.inline(F.array(*layout_results)),
        )
        return exploded_df.select(
            "layout", *_RESPONSE, "request_key", "reason", "status", "body"
        )

    return union_all(map(validate_feed, layouts.FEEDS))


def _read_valid_responses(
    spark: SparkSession, data_dir: str, layout: layouts.Layout
) -> DataFrame:
    """Materialize the layout's valid responses, so a report that reuses them parses them only once."""
    valid_df = read_checked_responses(spark, data_dir, layout).filter(
        F.col("reason").isNull()
    )
    return materialize(valid_df.drop("status", "body"), "responses")
