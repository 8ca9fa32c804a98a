"""Exact nearest-neighbour search and distance-based clustering for points with ``lat`` and ``lon`` in degrees.

Both use a hierarchical grid of cubes whose width halves at each level, refined only where points are
dense. This avoids a quadratic self-join on hotspots, such as one location with a third of all points.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytide.functions.geo import EARTH_RADIUS_M, to_cartesian_m, haversine_distance_m
from citytide.operators.components import with_connected_component
from citytide.operators.joins import lookup, salted_join
from citytide.operators.latest import ascending, top_n_per_key
from citytide.operators.shaping import union_all
from citytide.operators.sizing import default_task_count, estimate_task_count
from citytide.storage import materialize

_AXES = ("x", "y", "z")
_STEPS = ("step_x", "step_y", "step_z")
_LEVEL_CUBE = (*_STEPS, "level")
_SITE = ("lat", "lon")

# Tolerance added to search radii so that floating-point error never excludes a neighbour.
_SLACK_M = 1e-6

# After this many subdivisions, the cube width is close to the rounding error of a computed distance.
_LEVELS = 36
_LEVELS_PER_PASS = 6

# Approximate join fan-out: the number of top-level cubes each occupied cube is paired with.
_CUBES_IN_REACH = 30


def find_nearest_neighbours(
    points_df: DataFrame, count: int, radius_m: float
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each point within ``radius_m``.

    ``points_df`` must have a unique, sortable ``id``, used as the tie-breaker. Returns ``id``, a 1-based
    ``neighbour_no``, ``neighbour`` (the neighbour's id) and ``distance_m``.
    """
    # Search for one extra neighbour because each point matches itself. Among points with identical
    # coordinates, at most k can be anyone's neighbour, and they share one search.
    k = count + 1
    points_df = materialize(points_df.select("id", *_SITE), "points")
    eligible_df = top_n_per_key(points_df, _SITE, ascending("id"), k, "_no")
    targets_df = _repartition_sites(
        materialize(_with_cartesian_coords(eligible_df), "targets")
    )
    searches_df = materialize(_plan_searches(targets_df, k, radius_m), "searches")
    levels = sorted(searches_df.agg(F.collect_set("level")).first()[0]) or [0]

    width = radius_m / F.pow(2, "level")
    search_radius = F.col("reach")
    search_bbox = [F.col(axis) - search_radius for axis in _AXES], [
        F.col(axis) + search_radius for axis in _AXES
    ]
    probes_df = _explode_overlapping_cubes(
        _repartition_sites(searches_df), *search_bbox, width
    ).select(*_LEVEL_CUBE, F.struct(*_SITE, *_AXES, "reach").alias("origin"))
    origin = F.col("origin")
    within_radius = (
        _euclidean_norm(F.col(axis) - origin[axis] for axis in _AXES) <= origin["reach"]
    )
    distance = haversine_distance_m(
        origin["lat"], origin["lon"], F.col("lat"), F.col("lon")
    )
    candidates_df = (
        salted_join(
            _assign_grid_cubes(targets_df, levels, radius_m),
            probes_df,
            _LEVEL_CUBE,
            where=within_radius,
        )
        .select(
            "origin.lat",
            "origin.lon",
            F.col("id").alias("neighbour"),
            distance.alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
    distance_order = ascending("distance_m", "neighbour")
    top_k_df = top_n_per_key(candidates_df, _SITE, distance_order, k, "_no")
    neighbours_df = lookup(
        points_df, top_k_df, _SITE, "inner", F.col("id") != F.col("neighbour")
    )
    ranked_df = top_n_per_key(
        neighbours_df, ["id"], distance_order, count, "neighbour_no"
    )
    return ranked_df.select("id", "neighbour_no", "neighbour", "distance_m")


def _plan_searches(targets_df: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Choose a grid ``level`` and a sufficient search radius (``reach``) for each location.

    If a cube contains at least ``k`` points, none of them needs to search beyond the farthest corner of their
    bounding box. Each pass tries a few finer levels, only on points still in dense cubes at the previous level.
    """
    search_dfs = [
        targets_df.withColumns({"level": F.lit(0), "reach": F.lit(float(radius_m))})
    ]
    dense_points_df = targets_df
    # Cubes smaller than the tolerance would only increase the number of cubes to probe.
    candidate_levels = range(1, math.ceil(math.log2(radius_m / _SLACK_M)))
    for start in range(0, len(candidate_levels), _LEVELS_PER_PASS):
        levels = candidate_levels[start : start + _LEVELS_PER_PASS]
        search_dfs.append(
            materialize(
                _narrow_search_bounds(dense_points_df, levels, k, radius_m), "narrowed"
            )
        )
        dense_points_df = (
            search_dfs[-1]
            .filter(F.col("level") == levels[-1])
            .select(*targets_df.columns)
        )
        if dense_points_df.isEmpty():
            break
    searches_by_site = union_all(search_dfs).groupBy(*_SITE, *_AXES)
    return searches_by_site.agg(
        F.max("level").alias("level"), (F.min("reach") + _SLACK_M).alias("reach")
    )


def _narrow_search_bounds(
    targets_df: DataFrame, levels: range, k: int, radius_m: float
) -> DataFrame:
    """Return the finest level and smallest search radius for targets in a cube with at least ``k`` points."""
    indexed_df = _assign_grid_cubes(targets_df, levels, radius_m)
    dense_cubes_df = (
        indexed_df.groupBy(*_LEVEL_CUBE)
        .agg(*_bounding_box_aggs())
        .filter(F.col("held") >= k)
    )
    low, high = F.col("low"), F.col("high")
    max_corner_distance = _euclidean_norm(
        F.greatest(F.col(axis) - low[axis], high[axis] - F.col(axis)) for axis in _AXES
    )
    cubes_by_target = salted_join(indexed_df, dense_cubes_df, _LEVEL_CUBE).groupBy(
        *targets_df.columns
    )
    return cubes_by_target.agg(
        F.max("level").alias("level"), F.min(max_corner_distance).alias("reach")
    )


def with_distance_cluster(points_df: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``component`` id using single-linkage clustering with a distance threshold of ``radius_m``.

    The top-level grid is fine enough that all points in a cube are connected, so only the edges
    between nearby cubes need to be computed.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    width = (chord - _SLACK_M) / math.sqrt(3)
    cartesian_df = materialize(_with_cartesian_coords(points_df), "points")
    sites_df = cartesian_df.select(*_SITE, *_AXES).distinct()
    indexed_df = cartesian_df.withColumn("_home", _cube(F.lit(width))).drop(*_AXES)
    return with_connected_component(
        indexed_df, "_home", _find_linked_cubes(sites_df, width, radius_m)
    ).drop("_home")


def _find_linked_cubes(sites_df: DataFrame, width: float, radius_m: float) -> DataFrame:
    """Return edges (``a``, ``b``) between top-level cubes that have a pair of sites within ``radius_m``.

    A pair of cubes is resolved once their extreme points confirm an edge or their bounding boxes rule one
    out. Cubes in unresolved pairs are subdivided, and their children are checked in the same way.
    """
    search_radius = radius_m + _SLACK_M
    bounds_df = materialize(
        _compute_cube_bounds(sites_df.withColumn("parent", F.lit(0)), width), "outlines"
    )
    # Each cube probes dozens of mostly empty cubes, so the full bounds are joined only to pairs that exist.
    num_partitions = estimate_task_count(bounds_df, _CUBES_IN_REACH)
    bboxes_df = bounds_df.select(
        "outline.cube", "outline.low", "outline.high"
    ).repartition(num_partitions, "cube")
    low, high = F.col("low"), F.col("high")
    search_bbox = [low[axis] - search_radius for axis in _AXES], [
        high[axis] + search_radius for axis in _AXES
    ]
    pairs_df = (
        _explode_overlapping_cubes(bboxes_df, *search_bbox, F.lit(width))
        .select(
            F.col("cube").alias("a"),
            F.struct(*_STEPS).cast(bboxes_df.schema["cube"].dataType).alias("b"),
        )
        .filter(F.col("a") < F.col("b"))
    )
    for join_key, side in (("b", "right"), ("a", "left")):
        side_bounds_df = bounds_df.select(
            F.col("outline.cube").alias(join_key), F.col("outline").alias(side)
        )
        pairs_df = pairs_df.repartition(num_partitions, join_key).join(
            side_bounds_df.hint("merge"), join_key
        )
    edge_dfs = []
    for _ in range(_LEVELS):
        candidates_df = materialize(
            _filter_candidate_pairs(pairs_df, radius_m), "cube_pairs"
        )
        edge_dfs.append(candidates_df.filter("linked").select("a", "b"))
        unresolved_df = candidates_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
        if unresolved_df.isEmpty():
            return union_all(edge_dfs)
        parent_cubes_df = unresolved_df.select(
            F.explode(F.array("left_cube", "right_cube")).alias("parent")
        ).distinct()
        remaining_sites_df = lookup(
            sites_df.withColumn("parent", _cube(F.lit(width))),
            parent_cubes_df,
            ["parent"],
            "left_semi",
        )
        sites_df = materialize(remaining_sites_df, "sites")
        width = width / 2
        pairs_df = unresolved_df
        for side in ("left", "right"):
            child_bounds_df = _compute_cube_bounds(sites_df, width).select(
                F.col("parent").alias(f"{side}_cube"), F.col("outline").alias(side)
            )
            pairs_df = pairs_df.join(child_bounds_df, f"{side}_cube")
    raise RuntimeError(
        f"after {_LEVELS} halvings, some sites still cannot be told to lie within {radius_m} m or not"
    )


def _compute_cube_bounds(sites_df: DataFrame, width: float) -> DataFrame:
    """Return each cube's ``parent`` and an ``outline`` struct with its bounding box and up to six extreme points."""
    extreme_points = [
        agg_func(F.struct(F.col(axis).alias("along"), *_SITE)).dropFields("along")
        for axis in _AXES
        for agg_func in (F.min, F.max)
    ]
    cubes_df = sites_df.groupBy("parent", _cube(F.lit(width)).alias("cube")).agg(
        *_bounding_box_aggs(),
        F.array_distinct(F.array(*extreme_points)).alias("outermost"),
    )
    has_more = (F.col("held") > F.array_size("outermost")).alias("has_more")
    return cubes_df.select(
        "parent",
        F.struct("cube", "low", "high", "outermost", has_more).alias("outline"),
    )


def _filter_candidate_pairs(pairs_df: DataFrame, radius_m: float) -> DataFrame:
    """Keep cube pairs that are confirmed as ``linked`` or cannot be ruled out yet."""
    left, right = F.col("left"), F.col("right")
    bbox_distance = _euclidean_norm(
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in _AXES
    )
    is_linked = F.exists(
        left["outermost"],
        lambda p: F.exists(
            right["outermost"],
            lambda q: haversine_distance_m(p["lat"], p["lon"], q["lat"], q["lon"])
            <= radius_m,
        ),
    )
    return (
        pairs_df.filter(bbox_distance <= radius_m + _SLACK_M)
        .withColumn("linked", is_linked)
        .filter(left["has_more"] | right["has_more"] | F.col("linked"))
        .select(
            "a",
            "b",
            left["cube"].alias("left_cube"),
            right["cube"].alias("right_cube"),
            "linked",
        )
    )


def _with_cartesian_coords(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns(to_cartesian_m(F.col("lat"), F.col("lon")))


def _repartition_sites(sites_df: DataFrame) -> DataFrame:
    """Repartition sites across all tasks before each is exploded into dozens of rows."""
    return sites_df.repartition(default_task_count(sites_df), *_SITE)


def _assign_grid_cubes(
    points_df: DataFrame, levels: Iterable[int], top_width: float
) -> DataFrame:
    """Return one row per point and grid ``level``, with the per-axis indices of the containing cube."""
    exploded_df = points_df.withColumn("level", F.explode(F.lit(list(levels))))
    width = top_width / F.pow(2, "level")
    return exploded_df.withColumns(
        {
            index_col: F.floor(F.col(axis) / width)
            for axis, index_col in zip(_AXES, _STEPS)
        }
    )


def _bounding_box_aggs() -> list[Column]:
    """Return aggregates for a cube's point count (``held``) and bounding box corners (``low`` and ``high``)."""
    corner_aggs = {"low": F.min, "high": F.max}
    bounds = [
        F.struct(*[agg_func(axis).alias(axis) for axis in _AXES]).alias(name)
        for name, agg_func in corner_aggs.items()
    ]
    return [F.count("*").alias("held"), *bounds]


def _cube(width: Column) -> Column:
    return F.struct(
        *[
            F.floor(F.col(axis) / width).alias(index_col)
            for axis, index_col in zip(_AXES, _STEPS)
        ]
    )


def _explode_overlapping_cubes(
    rows: DataFrame, low: list[Column], high: list[Column], width: Column
) -> DataFrame:
    """Explode each row into the indices of all cubes that overlap the box and may intersect the Earth's surface."""
    for index_col, start, end in zip(_STEPS, low, high):
        rows = rows.withColumn(
            index_col,
            F.explode(F.sequence(F.floor(start / width), F.floor(end / width))),
        )
    centre_altitude = (
        _euclidean_norm((F.col(index_col) + 0.5) * width for index_col in _STEPS)
        - EARTH_RADIUS_M
    )
    return rows.filter(F.abs(centre_altitude) <= width * math.sqrt(3) / 2 + _SLACK_M)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (x * x for x in components)))
