"""Size estimates for choosing query plans. Only :func:`estimate_task_count` runs a job; the rest use statistics."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.citytide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Minimum fraction of a full task that is worth scheduling on an idle core.
_LEAST_SHARE = 0.04
_SPLIT_BELOW_BYTES_PER_CORE = 4 * 1024**2
_PARSED_BYTES_PER_TASK = 8 * 1024**2
_MOST_TASKS_PER_FILE = 128


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which assumes filters and aggregates remove no rows."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(rows) <= int(number) * 1024 ** [
        "",
        "k",
        "m",
        "g",
        "t",
        "p",
    ].index(unit)


def default_task_count(rows: DataFrame) -> int:
    """Return the task count for a stage whose cost cannot be estimated from its input size."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(rows: DataFrame, fan_out: int = 1) -> int:
    """Count ``rows`` and estimate the tasks needed to sort or group ``fan_out`` times that many rows in memory.

    File and shuffle sizes are a poor proxy: a row of a few bytes on disk takes over a hundred in memory.
    """
    spark = rows.sparkSession
    fractional_tasks = (
        rows.count()
        * fan_out
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return max(
        math.ceil(fractional_tasks),
        min(
            int(fractional_tasks / _LEAST_SHARE), spark.sparkContext.defaultParallelism
        ),
        1,
    )


def saturates_cores(rows: DataFrame) -> bool:
    """Return whether the input is large enough for Spark to split it across all cores without repartitioning."""
    return (
        estimate_size_bytes(rows)
        >= rows.sparkSession.sparkContext.defaultParallelism
        * _SPLIT_BELOW_BYTES_PER_CORE
    )


def ensure_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition before expensive per-row work, unless the input is already spread over many small files.

    JSON compresses so well that a file too small for Spark to split can still be slow to parse, and a
    single row group of a larger file, which Spark never splits, can decompress to gigabytes.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not saturates_cores(rows):
        return rows.repartition(num_cores, unique_key)
    num_files = len(rows.inputFiles())
    num_tasks = min(
        estimate_size_bytes(rows) // _PARSED_BYTES_PER_TASK,
        num_files * _MOST_TASKS_PER_FILE,
    )
    return (
        rows.repartition(max(num_tasks, num_cores), unique_key)
        if num_tasks > num_files
        else rows
    )
