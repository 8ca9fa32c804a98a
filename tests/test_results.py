"""Tests that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from citytide.cli import JOBS, STREAMS
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.samples import write_tables

ALL_JOBS = {**JOBS, **STREAMS}

# Sketches, models, JSON output, Unicode folding and polling are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_crowd_percentiles",
    "approx_forecast_coverage",
    "area_rhythm_clusters",
    "congestion_level_model",
    "congestion_level_scores",
    "crowd_size_model",
    "crowd_size_scores",
    "duplicate_event_listings",
    "json_payload",
}

# These jobs register their results in the shared session catalog, so they must run serially.
NAMED_RESULTS = {
    "catalog_table",
    "catalog_tables",
    "event_crowding",
    "forecast_air",
    "population_with_district",
    "readings_view",
    "run_all_reports",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, strained, small_dir, awkward_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    setups = {
        "sample": (spark, small_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }
    catalog_lock = Lock()

    def run_comparison(tables: str, name: str) -> None:
        (session, data_dir), job = setups[tables], ALL_JOBS[name]
        with catalog_lock if name in NAMED_RESULTS else nullcontext():
            assert_matches_sql(job(session, data_dir), data_dir, get_reference_sql(job))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1.0), ("a", 1.0)],
        [("a", 1.001)],
        [("a", None)],
        [("a ", 1.0)],
        [("a", 1.0, 0)],
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
