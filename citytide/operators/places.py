"""Joins between areas, districts, cities, weather grid cells and warning stations.

The district name is the common join key, stored as ``guname``, ``msrstename`` or ``region``. Names must
match exactly, with no trimming or case folding.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytide.operators.joins import lookup, many_to_many_lookup
from citytide.schemas import CELL_KEY


def lookup_area(
    rows: DataFrame,
    area_district: DataFrame,
    how: str = "left",
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add ``guname``, the district of ``area_name``, along with any other columns of ``area_district``.

    An ``inner`` join drops rows without a district.
    """
    return join_fn(
        rows, area_district.filter(F.col("guname").isNotNull()), ["area_name"], how
    )


def lookup_district(
    rows: DataFrame,
    district_grid: DataFrame,
    *columns: str,
    on: str = "guname",
    how: str = "left",
) -> DataFrame:
    """Join on the district name in ``on`` and add ``columns``: any of ``city``, ``nx``, ``ny`` and ``stn_id``."""
    return lookup(
        rows, district_grid.select(F.col("region").alias(on), *columns), [on], how
    )


def lookup_station(
    rows: DataFrame, district_grid: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``guname``, the district of the requested ``stn_id``. The issuing office is ignored."""
    return lookup(
        rows,
        district_grid.select("stn_id", F.col("region").alias("guname")),
        ["stn_id"],
        how,
    )


def join_grid(
    rows: DataFrame, district_grid: DataFrame, district_col: str = "region"
) -> DataFrame:
    """Join each row to every district in its grid cell, adding the district name as ``district_col``."""
    return many_to_many_lookup(
        rows,
        district_grid.select(*CELL_KEY, F.col("region").alias(district_col)),
        CELL_KEY,
    )


def join_district(rows: DataFrame, air: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to every air quality reading for its ``guname``."""
    return lookup(rows, air.withColumnRenamed("msrstename", "guname"), ["guname"], how)
