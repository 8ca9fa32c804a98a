from __future__ import annotations

import json

import pytest

from citytide import cli
from citytide.plans import crowds
from citytide.sinks import jdbc
from citytide.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import air_record, response


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == {*cli.JOBS, *cli.STREAMS}


def test_run_accepts_parameters_and_writes_full_result(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "busiest_areas_daily",
            "--data",
            small_dir,
            "--set",
            "places=1",
            "--out",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        crowds.busiest_areas_daily(spark, small_dir).filter("place_no = 1"),
    )


def test_batch_load_and_stream_share_table_without_duplicates(
    spark, small_dir, warehouse, capsys
):
    cli.main(
        [
            "load",
            "--data",
            small_dir,
            "--warehouse",
            warehouse,
            "--jobs",
            "load_air_history",
        ]
    )
    loaded_count = spark.read.parquet(f"{warehouse}/air_history.parquet").count()
    assert f" {loaded_count}|" in capsys.readouterr().out
    cli.main(
        ["stream", "stream_air_append", "--data", small_dir, "--warehouse", warehouse]
    )
    assert (
        spark.read.parquet(f"{warehouse}/air_history.parquet").count() == loaded_count
    )


def test_save_and_ingest_round_trip_responses_through_text_files(
    spark, small_dir, tmp_path
):
    export_dir = str(tmp_path / "files")
    landing_dir = str(tmp_path / "landing")
    cli.main(["save", "warning", "--data", small_dir, "--files", export_dir])
    cli.main(["ingest", "warning", "--data", landing_dir, "--files", export_dir])
    assert_same_rows(
        *(
            read_table(spark, data_dir, "warning_responses")
            for data_dir in (landing_dir, small_dir)
        )
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "area_snapshot", "--set", "colour=red"], "colour"),
        (["poll", "--feed", "tides=https://feeds.example"], "tides"),
        (["poll", "--feed", "air=https://feeds.example"], "CITYTIDE_AIR_KEY"),
    ],
)
def test_invalid_arguments_fail_fast(arguments, complaint, capsys, monkeypatch):
    monkeypatch.delenv("CITYTIDE_AIR_KEY", raising=False)
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err
