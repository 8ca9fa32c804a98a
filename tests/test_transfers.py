"""Tests for catalog tables and the JDBC sink, using a database embedded in the test's Spark process."""

from __future__ import annotations

from dataclasses import replace

import pytest
from citytide.plans import crowds
from citytide.schemas import DATE, TEXT
from citytide.sinks import jdbc
from tests.compare import assert_same_rows
from tests.samples import make_df, jan_date

COLUMNS = {"day": DATE, "text": TEXT}
FIRST_BATCH = [
    (jan_date(1), "가 'b' "),
    (jan_date(1), ""),
    (jan_date(9), None),
    (None, "undated"),
]
SECOND_BATCH = [(jan_date(2), "x"), (jan_date(2), "x")]


def test_republishing_replaces_existing_rows(spark):
    database = jdbc.default_database(spark)
    for rows in (FIRST_BATCH, SECOND_BATCH, []):
        jdbc.replace_database_table(make_df(spark, COLUMNS, rows), database, "replaced")
        assert_same_rows(
            jdbc.read_database_table(spark, database, "replaced", "day"), rows
        )


def test_write_to_existing_table_matches_columns_by_name(spark):
    database = jdbc.default_database(spark)
    df = make_df(spark, COLUMNS, FIRST_BATCH)
    jdbc.replace_database_table(df.limit(0), database, "reordered")
    jdbc.replace_database_table(df.select("text", "day"), database, "reordered")
    assert_same_rows(
        jdbc.read_database_table(spark, database, "reordered", "day").filter(
            "text = ''"
        ),
        [FIRST_BATCH[1]],
    )


@pytest.mark.parametrize(
    ("doubled_writes", "expected"), [(1, SECOND_BATCH), (9, FIRST_BATCH)]
)
def test_duplicates_from_task_retries_are_not_written_to_target_table(
    spark, monkeypatch, doubled_writes, expected
):
    database = jdbc.default_database(spark)
    table = f"guarded_{doubled_writes}"
    original_append = jdbc._append
    write_attempts = []
    jdbc.replace_database_table(make_df(spark, COLUMNS, FIRST_BATCH), database, table)

    def append_with_duplicates(df, *args):
        write_attempts.extend([] if df.isEmpty() else [df])
        original_append(
            df.union(df) if len(write_attempts) <= doubled_writes else df, *args
        )

    monkeypatch.setattr(jdbc, "_append", append_with_duplicates)
    if expected is FIRST_BATCH:
        with pytest.raises(RuntimeError, match="exactly 2 rows"):
            jdbc.replace_database_table(
                make_df(spark, COLUMNS, SECOND_BATCH), database, table
            )
    else:
        jdbc.replace_database_table(
            make_df(spark, COLUMNS, SECOND_BATCH), database, table
        )
    assert_same_rows(jdbc.read_database_table(spark, database, table, "day"), expected)


def test_constraint_violation_leaves_table_unchanged(spark):
    database = jdbc.default_database(spark)
    jdbc.replace_database_table(
        make_df(spark, COLUMNS, SECOND_BATCH[:1]), database, "constrained"
    )
    jdbc._execute_in_transaction(
        spark, database, 'CREATE UNIQUE INDEX one_a_day ON constrained ("day")'
    )
    with pytest.raises(Exception, match="duplicate key"):
        jdbc.replace_database_table(
            make_df(spark, COLUMNS, SECOND_BATCH), database, "constrained", scope="day"
        )
    assert_same_rows(
        jdbc.read_database_table(spark, database, "constrained", "day"),
        SECOND_BATCH[:1],
    )


def test_database_repr_hides_credentials():
    # The URL and password are dummy values.
    assert "hunter" not in repr(
        jdbc.Database("jdbc:x://db.example?password=hunter", {"password": "hunter"})
    )


def test_catalog_table_reflects_latest_write(spark, small_dir, awkward_dir, awkward):
    for data_dir in (small_dir, awkward_dir):
        crowds.population_with_district(spark, data_dir, name="placed_readings")
    assert spark.sql("SELECT * FROM placed_readings").count() == len(
        awkward["population"]
    )
