"""Test compaction's per-task resource use and crash recovery. All rows are synthetic."""

from __future__ import annotations

import sys

import pytest

from citytide.loads import jobs
from citytide.plans import loading
from citytide.sinks.table import PARTITION_BYTES_SETTING, Table
from tests.compare import assert_same_rows
from tests.samples import at, jan_date, write_tables

EXPECTED_ROWS = [
    (at("01 00:00"), "Pier", at("02 00:00")),
    (at("02 00:00"), None, None),
    (None, "", at("02 00:00")),
]
EXPECTED_REPORT = [(jan_date(1), 3, 1), (jan_date(2), 2, 1)]
COLUMNS = ("conn_time", "area_name", "created_date")


@pytest.fixture
def data(tmp_path) -> str:
    rows = [(at("01 00:00"), "Pier", at("03 00:00")), *EXPECTED_ROWS, *EXPECTED_ROWS]
    return write_tables(
        tmp_path / "data", forecast=[dict(zip(COLUMNS, row)) for row in rows]
    )


def read_compacted_table(spark, warehouse):
    return Table(spark, warehouse, jobs.FORECAST.target).read().select(*COLUMNS)


def test_write_plans_contain_no_sort(spark, data, warehouse):
    report_df = loading.compact_forecast(spark, data, warehouse)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    # Spark adds the sort to the write command itself, so it would only appear in the executed plans.
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [
        plan
        for plan in plans
        if f"InsertIntoHadoopFsRelationCommand file:{warehouse}" in plan
    ]
    assert len(write_plans) == 3 and not any("Sort [" in plan for plan in write_plans)
    assert_same_rows(report_df, EXPECTED_REPORT)
    assert_same_rows(read_compacted_table(spark, warehouse), EXPECTED_ROWS)
    assert (
        report_df.sparkSession is spark
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_crash_before_overwrite_loses_no_rows(spark, data, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "_overwrite", lambda *_: sys.exit())
        loading.compact_forecast(spark, data, warehouse)
    assert read_compacted_table(spark, warehouse).count() == 7
    loading.compact_forecast(spark, data, warehouse)
    assert_same_rows(read_compacted_table(spark, warehouse), EXPECTED_ROWS)


def test_task_handles_more_partitions_than_concurrent_writers(spark, tmp_path):
    hourly_session = spark.newSession()
    hourly_session.conf.set(PARTITION_BYTES_SETTING, "10")
    rows = [
        {"conn_time": f"0{day} {hour:02}:00"} for day in (1, 2) for hour in range(24)
    ]
    report_df = loading.compact_forecast(
        hourly_session, write_tables(tmp_path, forecast=rows * 2)
    )
    assert_same_rows(report_df, [(jan_date(1), 48, 24), (jan_date(2), 48, 24)])


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert loading.compact_forecast(spark, write_tables(tmp_path)).isEmpty()
