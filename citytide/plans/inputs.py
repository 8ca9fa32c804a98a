"""Cleaned input tables shared by the reports.

The stored tables retain every load, so a measurement can have duplicate or revised rows.
The row with the latest ``created_date`` is the current version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import combine_date_and_time, parse_day
from citytide.operators.joins import lookup
from citytide.operators.latest import (
    latest_air_per_day,
    latest_observation_version,
    latest_per_key,
)
from citytide.operators.places import lookup_area, lookup_district
from citytide.operators.shaping import drop_sentinel, filter_categories
from citytide.operators.sizing import fits_broadcast
from citytide.schemas import (
    AIR,
    AIR_KEY,
    BUSY_LEVELS,
    PLACEHOLDER_TITLE,
    POPULATION_BOUNDS,
    POPULATION_KEY,
)
from citytide.sources.tables import read_table

EVENT_KEY = ("guname", "title", "start_day", "end_day")

# A failed weather sensor reports an absolute value at or above this threshold.
SENSOR_FAILURE_THRESHOLD = 900


def is_busy() -> Column:
    """Return whether ``area_congest`` exactly matches one of ``BUSY_LEVELS``. The result is never null."""
    return F.col("area_congest").isin(*BUSY_LEVELS).eqNullSafe(True)


def midpoint(lower_col: str, upper_col: str) -> Column:
    """Estimate crowd size as the mean of its lower and upper bounds, or null if either is null."""
    return (F.col(lower_col).cast("double") + F.col(upper_col)) / 2


class InputTables:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        """Return crowd readings deduplicated by area and time."""
        return latest_per_key(self.table("population"), POPULATION_KEY)

    def sized_readings(self) -> DataFrame:
        """Return the readings that have both population bounds, with their midpoint as ``size``."""
        return (
            self.readings()
            .withColumn("size", midpoint(*POPULATION_BOUNDS))
            .filter(F.col("size").isNotNull())
        )

    def forecasts(self) -> DataFrame:
        """Return all stored forecasts with a non-null target time, including duplicates and revisions."""
        return self.table("forecast").filter(F.col("fcst_time").isNotNull())

    def air_readings(self) -> DataFrame:
        """Return air readings deduplicated by district and time, with a ``measured_at`` timestamp."""
        latest_readings = latest_per_key(self.table("air_history"), AIR_KEY)
        return latest_readings.withColumn(
            "measured_at", combine_date_and_time("msr_date", "msr_time")
        )

    def daily_air(self, source: str = "air_history") -> DataFrame:
        """Return the last air reading per district and day, derived from ``air_history`` or read from ``air_daily``."""
        if source not in ("air_history", "air_daily"):
            raise ValueError(
                f"daily air comes from air_history or air_daily, not {source!r}"
            )
        air = read_table(self.spark, self.data_dir, source, AIR)
        return air if source == "air_daily" else latest_air_per_day(air)

    def observations(self, *categories: str) -> DataFrame:
        """Return the latest version of each weather observation, excluding sensor failures and nulls.

        If the latest version is a sensor failure or null, the observation is dropped with no fallback to an older value.
        """
        weather = self.table("weather")
        latest_observations = latest_observation_version(
            filter_categories(weather, categories) if categories else weather
        )
        return latest_observations.filter(
            F.abs("obsr_value") < SENSOR_FAILURE_THRESHOLD
        )

    def events(self) -> DataFrame:
        """Return distinct events that have a district, a non-placeholder title, and valid start and end dates."""
        date_cols = [
            parse_day(F.substring(source_col, 1, 10)).alias(alias)
            for source_col, alias in (
                ("strtdate", "start_day"),
                ("end_date", "end_day"),
            )
        ]
        listings = drop_sentinel(
            self.table("cultural_event"), "title", PLACEHOLDER_TITLE
        )
        return listings.select("guname", "title", *date_cols).dropna().distinct()

    def with_district(
        self,
        df: DataFrame,
        *grid_columns: str,
        how: str = "left",
        join: Callable[..., DataFrame] = lookup,
    ) -> DataFrame:
        """Add the ``guname`` of each row's area, plus the requested ``grid_columns`` (``city``, ``nx``, ``ny``)."""
        areas = self.table("area_district")
        grid = self.table("district_grid")
        if not grid_columns:
            return lookup_area(df, areas, how, join)
        if fits_broadcast(areas) and fits_broadcast(grid):
            return lookup_district(
                lookup_area(df, areas, how), grid, *grid_columns, how=how
            )
        # Join the two lookup tables first so that df is shuffled once instead of twice.
        return lookup_area(
            df, lookup_district(areas, grid, *grid_columns, how=how), how, join
        )
