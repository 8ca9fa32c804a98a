"""Helpers for streaming responses into a table with ``foreachBatch``.

Spark's built-in streaming deduplication keeps the first of two duplicates and evicts state older than
the watermark. These jobs must keep the latest row and accept arbitrarily late data, so they use the
table itself as their state. Every micro-batch is applied by an idempotent load, so a batch that is
replayed after a restart takes effect exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from citytide.sinks.table import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options. By default, a stream processes all available files and then stops.

    With ``every`` set to a trigger interval such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    every: str | None = None
    files_per_batch: int | None = 10_000


def run_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame], None],
    options: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint of ``table``."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _run_stream(writer, (table.folder / "_checkpoint").path, options)


def with_state_partition_per_core(spark: SparkSession) -> SparkSession:
    """Return a copy of the session in which new streams use one state store partition per core.

    Each state partition writes its own files in every micro-batch, and Spark never coalesces these partitions,
    so a shuffle partition count that suits batch jobs is far too high for stateful streams.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


def _run_stream(writer: DataStreamWriter, checkpoint_path: str, options: Pace) -> None:
    """Start a streaming query and wait for it to terminate. If interrupted, stop the query first."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        # Poll, because an interrupt during a blocking call into Spark would surface as a connection error.
        while query.isActive:
            time.sleep(0.1)
        query.awaitTermination()
    finally:
        query.stop()
