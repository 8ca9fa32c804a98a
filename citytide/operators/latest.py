"""Select the latest or top-ranked rows of each group.

These operators apply a map-side limit before the shuffle, so even a heavily skewed group
shuffles only a few rows per task. The exception is :func:`latest_forecast_version`,
whose groups are too small to benefit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytide.operators.sizing import estimate_task_count
from citytide.schemas import AIR_DAY_KEY, FORECAST_KEY, WEATHER_KEY


def ascending(*names: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in names]


def descending(*names: str) -> list[Column]:
    return [F.desc_nulls_last(name) for name in names]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("created_date",),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the first row of each group by ``order`` descending, then ``ties`` ascending. Nulls sort last."""
    return first_per_key(rows, keys, descending(*order) + ascending(*ties))


def latest_observation_version(weather: DataFrame) -> DataFrame:
    """Return the most recently loaded observation for each grid cell, time and category."""
    return latest_per_key(weather, WEATHER_KEY)


def latest_forecast_version(forecast: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each area, issue time and target time.

    A map-side limit would sort the millions of rows that each task reads and drop very few. Instead, the
    data is first repartitioned by area and issue time, with a task count based on the number of rows.
    """
    return latest_per_key(
        forecast.repartition(estimate_task_count(forecast), "area_name", "conn_time"),
        FORECAST_KEY,
    )


def latest_air_per_day(air: DataFrame) -> DataFrame:
    """Return the latest air quality reading for each district and day."""
    return latest_per_key(air, AIR_DAY_KEY, ["msr_time", "created_date"])


def latest_per_category(weather: DataFrame) -> DataFrame:
    """Return the most recently loaded observation for each category, across all grid cells."""
    return latest_per_key(
        weather, ["category"], ["created_date", "base_date", "base_time"], ["nx", "ny"]
    )


def latest_per_area(population: DataFrame) -> DataFrame:
    """Return the latest crowd reading for each area."""
    return latest_per_key(
        population, ["area_name"], ["conn_time", "created_date"], ["area_congest"]
    )


def latest_per_title(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest row per event title. Other columns break ties, left to right. Null titles form one group."""
    tiebreakers = [
        name for name in rows.columns if name != "title" and name not in order
    ]
    return latest_per_key(rows, ["title"], order, tiebreakers)
