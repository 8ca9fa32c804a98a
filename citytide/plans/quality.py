"""Data quality checks on the stored tables: load latency, reporting gaps, key conflicts and unmapped keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import (
    MINUTE,
    extract_date,
    combine_date_and_time,
    floor_div_interval,
)
from citytide.operators.places import lookup_district
from citytide.operators.quantiles import exact_percentile, rank_distinct_values
from citytide.operators.sequences import find_gaps
from citytide.operators.shaping import union_labelled
from citytide.plans.inputs import InputTables
from citytide.schemas import CELL_KEY, POPULATION, POPULATION_KEY
from citytide.sources.manifest import cell_key


def load_lateness(
    spark: SparkSession, data_dir: str, late_after_s: int = 7200
) -> DataFrame:
    """Summarize the delay from measurement to load per table and day, to help choose a lateness threshold."""
    inputs = InputTables(spark, data_dir)
    event_time_by_table = {
        "population": F.col("conn_time"),
        "air_history": combine_date_and_time("msr_date", "msr_time"),
        "weather": combine_date_and_time("base_date", "base_time"),
    }
    delay = floor_div_interval(
        F.col("created_date") - F.col("measured_at"), timedelta(seconds=1)
    )
    delays_by_table = {
        table_name: inputs.table(table_name)
        .withColumn("measured_at", event_time)
        .select(extract_date("measured_at").alias("measured_day"), delay.alias("delay"))
        for table_name, event_time in event_time_by_table.items()
    }
    group_keys = ("source_table", "measured_day")
    return (
        rank_distinct_values(
            union_labelled(delays_by_table, "source_table"), group_keys, "delay"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum(
                F.when(F.col("delay") > late_after_s, F.col("occurrences")).otherwise(0)
            ).alias("late_rows"),
            exact_percentile("delay", 99).alias("p99_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def crowd_reporting_gaps(
    spark: SparkSession, data_dir: str, limit_minutes: int = 240
) -> DataFrame:
    """Find each area's reporting gaps longer than ``limit_minutes``. ``next_seen`` is null for an ongoing gap."""
    population = InputTables(spark, data_dir).table("population")
    gap_threshold = timedelta(minutes=limit_minutes)
    max_event_time = population.agg(F.max("conn_time")).scalar()
    return (
        find_gaps(population, ["area_name"], "conn_time", gap_threshold)
        .withColumn(
            "pause", F.coalesce("next_seen", max_event_time) - F.col("last_seen")
        )
        .filter(F.col("pause") > F.lit(gap_threshold))
        .select(
            "area_name",
            "last_seen",
            "next_seen",
            floor_div_interval(F.col("pause"), MINUTE).alias("gap_minutes"),
        )
    )


def population_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of the population table's declared key (area and time) that have conflicting readings."""
    content_cols = [name for name in POPULATION if name != "created_date"]
    by_content = InputTables(spark, data_dir).table("population").groupBy(*content_cols)
    load_time = F.col("created_date")
    return (
        by_content.agg(
            F.count("*").alias("copies"),
            F.min(load_time).alias("first"),
            F.max(load_time).alias("last"),
        )
        .groupBy(*POPULATION_KEY)
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("versions"),
            F.count_distinct("area_congest").alias("levels"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
        )
        .filter(F.col("versions") > 1)
    )


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas, districts and grid cells missing from the lookup tables, with their row counts."""
    inputs = InputTables(spark, data_dir)
    grid = inputs.table("district_grid")
    areas = lookup_district(
        inputs.table("area_district"), grid, how="left_semi"
    ).select("area_name")
    districts = grid.select("region")
    cells = grid.dropna(subset=list(CELL_KEY)).select(cell_key()).distinct()

    def find_unmapped(
        table_name: str, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        counts = (
            inputs.table(table_name)
            .groupBy(join_key.alias("key_text"))
            .agg(F.count("*").alias("row_count"))
        )
        return counts.join(lookup_df.toDF("key_text"), "key_text", "left_anti")

    checks = (
        ("population", F.col("area_name"), areas),
        ("forecast", F.col("area_name"), areas),
        ("air_history", F.col("msrstename"), districts),
        ("cultural_event", F.col("guname"), districts),
        ("weather", cell_key(), cells),
    )
    return union_labelled(
        {name: find_unmapped(name, key, lookup_df) for name, key, lookup_df in checks},
        "source_table",
    )
