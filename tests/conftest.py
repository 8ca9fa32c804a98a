from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from citytide.operators.joins import ROWS_PER_SLICE_SETTING
from citytide.operators.sizing import ROWS_PER_TASK_SETTING
from citytide.session import build_session
from citytide.sinks.lease import LEASE_SETTING
from tests.awkward import generate_edge_case_tables
from tests.samples import sample_dir, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Send task results directly: the block manager may not find them after a test simulates shuffle file loss.
        "spark.task.maxDirectResultSize": "64m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        LEASE_SETTING: "3",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session that forces the large-data code paths and uses a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(ROWS_PER_SLICE_SETTING, "3")
    return session


@pytest.fixture
def small_tasks(strained: SparkSession) -> Iterator[SparkSession]:
    """The ``strained`` session, configured for 50 rows per task."""
    strained.conf.set(ROWS_PER_TASK_SETTING, "50")
    yield strained
    strained.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, str]]:
    """Record the path and physical plan of every subsequent Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        recorded_writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    awkward: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
