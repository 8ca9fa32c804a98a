"""Check that results are unchanged when Spark recomputes lost shuffle files, as it does after executor loss."""

from __future__ import annotations

from pathlib import Path

import pytest

from citytide.plans import conditions, guide, venues
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [guide.event_crowding, conditions.readings_with_conditions, venues.nearby_venues],
)
def test_result_is_unchanged_after_shuffle_file_loss(strained, awkward_dir, job):
    # The environment can override the configured local directories, so get them from the block manager.
    local_dirs = (
        strained._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result_df = job(strained, awkward_dir)
    expected = result_df.collect()
    lost_files = list_shuffle_files() - existing_files
    for path in lost_files:
        path.unlink(missing_ok=True)

    assert_same_rows(result_df.collect(), expected)
    assert (
        expected and lost_files and list_shuffle_files() - existing_files - lost_files
    )
