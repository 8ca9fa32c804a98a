"""Tests for redundant input scans and parsing in load jobs. All rows and malformed bodies are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from citytide.loads import jobs
from citytide.plans import loading, loading_sql
from citytide.sinks import modes
from citytide.sinks.table import Table, open_table
from citytide.sources import layouts, validation
from citytide.sources.tables import read_table
from tests.compare import assert_matches_sql, rows_of
from tests.samples import (
    air_record,
    body,
    crowd_record,
    forecast_step,
    response,
    write_tables,
)
from tests.test_shuffles import find_write_plan


def measure_rows_scanned(spark, action) -> tuple[object, list[int]]:
    """Run ``action`` and return its result and the number of input records read by each of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    result = action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return result, [
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


def test_shared_parse_matches_validating_each_layout_separately(
    spark, awkward, tmp_path
):
    step = forecast_step()
    step_variants = [
        None,
        "",
        "oops",
        1.50,
        True,
        {},
        step,
        [],
        [None],
        [1, step],
        [step, "x"],
        [[step]],
        [{}],
        [step],
    ]
    records = [
        record
        for steps in step_variants
        for base_record in (
            crowd_record(FCST_YN="Y", MALE_PPLTN_RATE=0.0005),
            crowd_record(AREA_CD={"a": [1.0]}),
        )
        for record in (
            {"FCST_PPLTN": steps, **base_record},
            {**base_record, "FCST_PPLTN": steps},
        )
    ]
    bodies = [
        None,
        "",
        *(
            body("crowd", [record, other])
            for record in records
            for other in (record, None, 7)
        ),
    ]
    edge_case_responses = [response(10**6 + i, text) for i, text in enumerate(bodies)]
    data_dir = write_tables(
        tmp_path, crowd_responses=awkward["crowd_responses"] + edge_case_responses * 2
    )
    landing_df = read_table(spark, data_dir, "crowd_responses")
    with validation.checked_together(
        landing_df, [layouts.CROWD, layouts.FORECAST]
    ) as dfs_by_layout:
        for layout, shared_df in dfs_by_layout.items():
            standalone_df = validation.check_responses(landing_df, layout)
            assert shared_df.dtypes == standalone_df.dtypes
            assert sorted(shared_df.toJSON().collect()) == sorted(
                standalone_df.toJSON().collect()
            )


def test_bulletins_are_not_recomputed_across_poll_ranking_passes(
    strained, awkward_dir, writes
):
    assert_matches_sql(
        loading.load_warnings(strained, awkward_dir),
        awkward_dir,
        loading_sql.LOAD_WARNINGS,
    )
    assert "posexplode" not in find_write_plan(writes, "/warning.parquet")


def test_table_count_does_not_scan_rows(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        forecast=[{"conn_time": time} for time in ("01 00:00", "02 00:00", None)] * 100,
    )
    with open_table(spark, warehouse, jobs.FORECAST.target) as table:
        assert table.count() == 0
        table.append(read_table(spark, data_dir, "forecast"))
        count, rows_scanned = measure_rows_scanned(spark, table.count)
        assert count == len(rows_of(table.read())) == 300 and sum(rows_scanned) <= len(
            table.read().inputFiles()
        )
        modes.full_refresh(table, table.stored([]), on_empty="clear")
        assert table.count() == 0
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
