"""Event reports: joins to crowd readings, forecasts and weather warnings, plus duplicate and linked listings.

An event spans whole days, start and end dates inclusive. Data is pre-aggregated by district and day before
it is joined to events, so the join fan-out stays small regardless of a district's data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytide.functions.text import fold_spelling
from citytide.functions.times import (
    MINUTE,
    TimestampLike,
    extract_date,
    parse_compact_time,
    time_slot_index,
    timestamp_ntz_literal,
)
from citytide.operators.components import with_connected_component
from citytide.operators.joins import lookup, in_interval
from citytide.operators.latest import ascending, top_n_per_key
from citytide.operators.places import lookup_station
from citytide.operators.shaping import drop_sentinel, value_if
from citytide.plans.forecasts import get_latest_forecasts
from citytide.plans.inputs import EVENT_KEY, InputTables, is_busy
from citytide.schemas import CROWD_LEVELS, PLACEHOLDER_TITLE
from citytide.sources import layouts
from citytide.sources.feeds import read_checked_responses, scan_warnings
from citytide.storage import materialize


def event_calendar(
    spark: SparkSession, data_dir: str, month: str = "2024-01"
) -> DataFrame:
    """Count running, opening and closing events per district for each day of ``month``."""
    month_start = extract_date(timestamp_ntz_literal(f"{month}-01"))
    start = F.greatest("start_day", month_start)
    end = F.least("end_day", F.last_day(month_start))
    day = F.col("calendar_day")
    return (
        InputTables(spark, data_dir)
        .events()
        .filter(start <= end)
        .withColumn("calendar_day", F.explode(F.sequence(start, end)))
        .groupBy("guname", "calendar_day")
        .agg(
            F.count("*").alias("running"),
            F.count_if(day == F.col("start_day")).alias("opening"),
            F.count_if(day == F.col("end_day")).alias("closing"),
        )
    )


def event_crowd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings, distinct areas, busy readings and peak population in each event's district and date range.

    Distinct area counts are not additive across days. Each area is therefore counted only on its first day with
    readings during the event, identified by a previous reading day that is null or before the event's start.
    """
    inputs = InputTables(spark, data_dir)
    area_daily = (
        inputs.readings()
        .groupBy("area_name", extract_date("conn_time").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_busy()).alias("busy"),
            F.max("area_population_max").alias("peak"),
        )
        .withColumn(
            "day_before",
            F.lag("day").over(Window.partitionBy("area_name").orderBy("day")),
        )
    )
    district_daily = (
        inputs.with_district(area_daily, how="inner")
        .groupBy("guname", "day", "day_before")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("areas"),
            F.sum("busy").alias("busy"),
            F.max("peak").alias("peak"),
        )
    )
    is_first_occurrence = F.col("day_before").isNull() | (
        F.col("day_before") < F.col("start_day")
    )
    return (
        _join_on_event_days(inputs, district_daily, "left")
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("count").alias("readings"),
            F.sum(value_if(is_first_occurrence, "areas")).alias("areas"),
            F.sum("busy").alias("busy_readings"),
            F.max("peak").alias("peak_people"),
        )
        .fillna(0, ["readings", "areas", "busy_readings"])
    )


def event_crowd_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean crowd size in each event's district on event days and on all other days, and their ratio."""
    inputs = InputTables(spark, data_dir)
    by_area_day = inputs.sized_readings().groupBy(
        "area_name", extract_date("conn_time").alias("day")
    )
    area_daily = by_area_day.agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    by_district_day = inputs.with_district(area_daily, how="inner").groupBy(
        "guname", "day"
    )
    district_daily = by_district_day.agg(
        F.sum("count").alias("count"), F.sum("size").alias("size")
    )
    is_event_day = in_interval("day", "start_day", "end_day")
    mean_exprs = [
        (
            F.sum(value_if(condition, "size")) / F.sum(value_if(condition, "count"))
        ).alias(name)
        for name, condition in (
            ("mean_during", is_event_day),
            ("mean_outside", ~is_event_day),
        )
    ]
    event_means = (
        lookup(inputs.events(), district_daily, ["guname"])
        .groupBy(*EVENT_KEY)
        .agg(*mean_exprs)
    )
    return event_means.withColumn("uplift", F.try_divide("mean_during", "mean_outside"))


def quietest_visit_hours(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-01-14 09:00:00",
    choices: int = 3,
) -> DataFrame:
    """Return each event's ``choices`` upcoming hours with the lowest mean forecast congestion in its district."""
    inputs = InputTables(spark, data_dir)
    as_of_ts = timestamp_ntz_literal(as_of)
    upcoming = inputs.forecasts().filter(
        (F.col("conn_time") <= as_of_ts) & (F.col("fcst_time") > as_of_ts)
    )
    score = F.array_position(F.lit(list(CROWD_LEVELS)), F.col("fcst_congest_level")) - 1
    scores = (
        get_latest_forecasts(upcoming)
        .select("area_name", "fcst_time", score.alias("score"))
        .filter("score >= 0")
    )
    district_hourly = (
        inputs.with_district(scores, how="inner")
        .groupBy("guname", "fcst_time")
        .agg(F.avg("score").alias("mean_level"), F.count("*").alias("areas"))
        .withColumn("day", extract_date("fcst_time"))
    )
    # An event's top N hours are a subset of its days' top N, so prune per day before the join.
    rank_order = ascending("mean_level", "fcst_time")
    daily_top = top_n_per_key(
        district_hourly, ["guname", "day"], rank_order, choices, "choice_no"
    )
    event_top = top_n_per_key(
        _join_on_event_days(inputs, daily_top),
        EVENT_KEY,
        rank_order,
        choices,
        "choice_no",
    )
    return event_top.select(*EVENT_KEY, "choice_no", "fcst_time", "mean_level", "areas")


def events_under_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose district had weather bulletins on an event day, with the count and the latest bulletin."""
    inputs = InputTables(spark, data_dir)
    raw_warnings = scan_warnings(
        read_checked_responses(spark, data_dir, layouts.WARNING)
    )
    bulletins = (
        raw_warnings.select(
            "stn_id", "title", parse_compact_time("tmfc").alias("issued")
        )
        .dropna()
        .distinct()
    )
    latest_first = F.struct(-time_slot_index("issued", MINUTE), "title", "issued")
    station_daily = bulletins.groupBy(
        "stn_id", extract_date("issued").alias("day")
    ).agg(F.count("*").alias("count"), F.min(latest_first).alias("latest"))
    district_daily = lookup_station(
        station_daily, inputs.table("district_grid"), "inner"
    )
    return (
        _join_on_event_days(inputs, district_daily)
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("count").alias("bulletins"),
            F.min("latest")["issued"].alias("last_issued"),
            F.min("latest")["title"].alias("last_bulletin"),
        )
    )


def duplicate_event_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings that share a district, venue, start date and normalized title."""
    group_keys = ("guname", "place", "strtdate")
    listings = drop_sentinel(
        InputTables(spark, data_dir).table("cultural_event"), "title", PLACEHOLDER_TITLE
    )
    return (
        listings.dropna(subset=group_keys)
        .groupBy(*group_keys, "title")
        .count()
        .withColumn("title_key", fold_spelling("title"))
        .groupBy(*group_keys, "title_key")
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("spellings"),
            F.min("title").alias("first_title"),
        )
        # Use one predicate: a separate title_key filter would be pushed below the aggregate and normalize titles twice.
        .filter(F.when(F.col("listings") >= 2, F.col("title_key")) != "")
    )


def linked_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into series and tours: the connected components over shared titles and organizer links.

    Listings that share a value are linked to the one with the minimum ``hmpg_addr`` rather than pairwise, so even
    a very common title adds only one edge per listing.
    """
    listings = (
        InputTables(spark, data_dir)
        .table("cultural_event")
        .filter(F.col("hmpg_addr") != "")
    )
    link_keys = (
        listings.withColumn("title", F.nullif("title", F.lit(PLACEHOLDER_TITLE)))
        .unpivot("hmpg_addr", ["title", "org_link"], "kind", "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    hubs = link_keys.groupBy("kind", "text").agg(
        F.min("hmpg_addr").alias("b"), F.count("*").alias("listings")
    )
    edges = lookup(
        link_keys, hubs.filter("listings > 1"), ["kind", "text"], "inner"
    ).withColumnRenamed("hmpg_addr", "a")
    members = materialize(
        with_connected_component(
            listings.select("hmpg_addr", "guname").distinct(), "hmpg_addr", edges
        ),
        "members",
    )
    series = members.groupBy("component").agg(
        F.min("hmpg_addr").alias("series_id"),
        F.count_distinct("hmpg_addr").alias("series_listings"),
        F.count_distinct("guname").alias("series_districts"),
    )
    listing_components = members.select("hmpg_addr", "component").distinct()
    return lookup(listing_components, series, ["component"], "inner").drop("component")


def _join_on_event_days(
    inputs: InputTables, district_daily: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join events to ``district_daily`` on ``guname`` where ``day`` is within the event's date range."""
    return lookup(
        inputs.events(),
        district_daily,
        ["guname"],
        how,
        in_interval("day", "start_day", "end_day"),
    )
