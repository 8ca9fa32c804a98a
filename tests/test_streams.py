"""Tests that streaming output is independent of arrival order, batch boundaries, restarts and crashes."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from citytide.cli import STREAMS
from citytide.plans import loading
from citytide.sinks.table import Table
from citytide.streaming import boards, tables
from citytide.streaming.follow import Pace
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    get_reference_sql,
)
from tests.samples import (
    append_data_file,
    air_record,
    at,
    body,
    crowd_record,
    list_parquet_files,
    response,
    warning_record,
    write_tables,
)


def delete_last_checkpoint_commit(warehouse: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(warehouse).glob("*/_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(
    request, spark, awkward, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    landing_tables = {
        name: rows for name, rows in awkward.items() if name.endswith("_responses")
    }

    def run_with_crash(name: str, base_dir: Path) -> None:
        initial_rows = {table: rows[::3] for table, rows in landing_tables.items()}
        data_dir = write_tables(base_dir / "data", **{**awkward, **initial_rows})
        warehouse = str(base_dir / "warehouse")
        STREAMS[name](spark, data_dir, warehouse)
        delete_last_checkpoint_commit(warehouse)
        for table, rows in landing_tables.items():
            append_data_file(data_dir, table, rows[2::3])
            append_data_file(data_dir, table, rows[1::3])
        assert_matches_sql(
            STREAMS[name](spark, data_dir, warehouse, Pace(files_per_batch=1)),
            data_dir,
            get_reference_sql(STREAMS[name]),
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_with_crash, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(set(STREAMS) - {"stream_bounded_lateness"}, reverse=True)
)
def test_out_of_order_batches_and_crash_replay_match_reference_sql(
    interrupted_runs, name
):
    interrupted_runs[name].result()


def test_late_invalid_response_reverts_snapshot_to_previous_run_or_empty(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data")

    def ingest(*responses: dict) -> list[tuple]:
        append_data_file(data_dir, "warning_responses", responses)
        return rows_of(
            tables.stream_warning_snapshot(spark, data_dir, warehouse).select("title")
        )

    runs = [
        response(
            run, body("warning", [warning_record(title=f"run {run}")]), f"1{run} 01:00"
        )
        for run in (1, 2)
    ]
    assert ingest(*runs) == [("run 2",)]
    assert ingest(response(3, "", run_id=2)) == [("run 1",)]
    assert ingest(response(4, "", run_id=1), response(5, "{}", run_id=5)) == []
    run_status_df = (
        Table(spark, warehouse, tables.WARNING_RUNS).read().select("run_id", "reason")
    )
    assert_same_rows(
        run_status_df, [(1, "run_failed"), (2, "run_failed"), (5, "empty")]
    )


def test_batch_load_does_not_overwrite_newer_streamed_warnings(
    spark, tmp_path, warehouse
):
    def make_responses(title: str, fetched_at: str, cities: range) -> list[dict]:
        bulletin = body("warning", [warning_record(title=title)])
        return [response(city, bulletin, fetched_at, city=str(city)) for city in cities]

    stream_dir = write_tables(
        tmp_path / "streamed",
        warning_responses=make_responses("new", "15 02:00", range(20)),
    )
    tables.stream_warning_snapshot(spark, stream_dir, warehouse)
    replay_dir = write_tables(
        tmp_path / "replayed",
        warning_responses=make_responses("old", "14 02:00", range(5)),
    )
    warnings_df = loading.load_warnings(spark, replay_dir, warehouse)
    assert_same_rows(
        warnings_df.select("city", "title"), [(str(city), "new") for city in range(20)]
    )


def test_missing_data_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="air_responses"):
        tables.stream_air_append(spark, str(tmp_path / "nowhere"))


def reading(
    response_id: int, event_time: str, level: str = "low", fetched_at: str | None = None
) -> dict:
    record = crowd_record(PPLTN_TIME=f"2024-01-{event_time}", AREA_CONGEST_LVL=level)
    return response(
        response_id, body("crowd", [record]), fetched_at or f"20 00:{response_id:02}"
    )


def test_revised_reading_retracts_later_level_change(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        crowd_responses=[reading(1, "10 09:00"), reading(2, "14 09:00", "busy")],
    )
    level_changes = rows_of(boards.stream_level_changes(spark, data_dir, warehouse))
    assert level_changes == [("Pier", at("14 09:00"), "busy", at("10 09:00"), "low")]
    append_data_file(data_dir, "crowd_responses", [reading(3, "10 09:00", "busy")])
    assert boards.stream_level_changes(spark, data_dir, warehouse).isEmpty()


def test_single_district_batch_rewrites_only_affected_board_file(
    spark, tmp_path, warehouse
):
    crowd_body = body("crowd", [crowd_record(AREA_NM=f"Area {i}") for i in range(30)])
    area_districts = [{"area_name": "Area 7", "guname": "North"}]
    data_dir = write_tables(
        tmp_path / "data",
        crowd_responses=[response(1, crowd_body)],
        area_district=area_districts,
    )
    boards.stream_area_board(spark, data_dir, warehouse)
    files_before = list_parquet_files(warehouse)
    append_data_file(
        data_dir, "air_responses", [response(1, body("air", [air_record()]))]
    )
    board_df = boards.stream_area_board(spark, data_dir, warehouse)
    assert board_df.count() == 30 and rows_of(
        board_df.filter("grade = 'good'").select("area_name")
    ) == [("Area 7",)]
    assert len(files_before - list_parquet_files(warehouse)) == 1


def test_bounded_lateness_deduplicates_and_drops_only_out_of_bounds_rows(
    strained, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data")

    def ingest(*responses: dict):
        append_data_file(data_dir, "crowd_responses", responses)
        return tables.stream_bounded_lateness(
            strained, data_dir, warehouse, limit_minutes=60
        ).select("conn_time")

    on_time = reading(1, "10 09:00", fetched_at="10 09:05")
    future_dated = reading(2, "30 09:00", fetched_at="10 09:06")
    assert_same_rows(ingest(on_time, future_dated), [(at("10 09:00"),)])
    duplicate = reading(3, "10 09:00", fetched_at="10 09:50")
    at_limit = reading(4, "10 08:50", fetched_at="10 09:50")
    too_late = reading(5, "10 08:49", fetched_at="10 09:50")
    behind_watermark = reading(6, "10 05:00", fetched_at="10 05:05")
    accepted_df = ingest(
        duplicate, at_limit, too_late, behind_watermark, response(7, "")
    )
    assert_same_rows(accepted_df, [(at("10 09:00"),), (at("10 08:50"),)])
    rejected_dfs = [
        Table(strained, warehouse, spec).stored()
        for spec in (tables.GIVEN_UP, tables.TIMELY.rejected)
    ]
    reasons = {
        row.response_id: row.reason for df in rejected_dfs for row in df.collect()
    }
    assert reasons == {
        2: "dated_ahead",
        5: "too_late",
        6: "behind_watermark",
        7: "not_json",
    }
