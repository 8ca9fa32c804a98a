"""A partitioned Parquet table with crash-safe writes.

Loads read and rewrite only the partitions affected by their batch, using Spark's dynamic partition
overwrite. That leaves the table unchanged if a task fails, but its commit swaps partitions one at a time.
Replacement rows are therefore written in full to a staging directory first, so the next writer can
complete an interrupted commit from the staged copy.

Partition granularity is derived from the table's expected size at creation and stored with the table.
"""

from __future__ import annotations

import random
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from citytide.functions.times import extract_date, format_time_of_day
from citytide.operators.sizing import estimate_task_count
from citytide.schemas import DOUBLE, TEXT, Columns, to_struct_type
from citytide.session import with_settings
from citytide.sinks.lease import lease
from citytide.sources.tables import table_path
from citytide.storage import Folder

PARTITION_BYTES_SETTING = "spark.citytide.table.partitionBytes"
DEFAULT_PARTITION_BYTES = 32 * 2**20

_MOST_BUCKETS, _HOURS_A_DAY = 4096, 24
_SCALE = "_scale"
_STAGED = "_staged"
_EMPTIED = "_emptied"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

# Only the DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class ByDay:
    """Partition by the date of the ``source`` column."""

    source: str
    name = "day"

    def value(self) -> Column:
        return F.coalesce(extract_date(self.source).cast(TEXT), F.lit("undated"))

    def scaled(self, num_partitions: int) -> Partitioning:
        """Return the partitioning for a table expected to fill ``num_partitions`` partitions."""
        return self


@dataclass(frozen=True)
class ByHour:
    """Partition by the hour of the timestamp ``source``, or of the date ``source`` and the string ``time``.

    Tables expected to fill fewer than 24 partitions fall back to daily partitioning.
    """

    source: str
    time: str | None = None
    name = "hour"

    def value(self) -> Column:
        hour = F.substring(self.time or format_time_of_day(self.source), 1, 2)
        return F.concat_ws("_", ByDay(self.source).value(), hour)

    def scaled(self, num_partitions: int) -> Partitioning:
        return self if num_partitions >= _HOURS_A_DAY else ByDay(self.source)


@dataclass(frozen=True)
class ByBucket:
    """Hash-partition on ``source`` into at least ``count`` buckets, regardless of its cardinality."""

    source: str
    count: int = 8
    name = "bucket"

    def value(self) -> Column:
        return F.pmod(F.xxhash64(self.source), self.count).cast(TEXT)

    def scaled(self, num_partitions: int) -> Partitioning:
        return ByBucket(
            self.source, max(self.count, min(num_partitions, _MOST_BUCKETS))
        )


@dataclass(frozen=True)
class ByPoll:
    """Partition by ``feed`` and ``run_id``."""

    name = "poll"

    def value(self) -> Column:
        return F.concat_ws("-", "feed", "run_id")

    def scaled(self, num_partitions: int) -> Partitioning:
        return self


Partitioning = ByDay | ByHour | ByBucket | ByPoll


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. ``lineage`` columns are stored for internal use by loads."""

    name: str
    columns: Columns
    partitioning: Partitioning
    lineage: Columns = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, **self.lineage}


class Table:
    """The table defined by ``spec`` in the ``warehouse`` directory. Use :func:`open_table` to write to it."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        spec: TableSpec,
        num_partitions: int = 1,
    ):
        self.spark = spark
        self.warehouse = warehouse
        self.spec = spec
        self.folder = Folder(spark, table_path(warehouse, spec.name))
        self._parts = int(next(iter((self.folder / _SCALE).names()), num_partitions))
        self.partitioning = spec.partitioning.scaled(self._parts)
        self._key = self.partitioning.name

    def beside(self, spec: TableSpec) -> Table:
        """Return an auxiliary table in the same warehouse that only this table's writer may modify."""
        return Table(self.spark, self.warehouse, spec, self._parts).prepare()

    def prepare(self) -> Table:
        """Create the table if it does not exist, and complete any commit a previous writer left unfinished."""
        if not (self.folder / _SCALE).names():
            if self._parts > 1 and any("=" in name for name in self.folder.names()):
                # Data written without a scale marker uses the coarsest partitioning.
                return Table(self.spark, self.warehouse, self.spec).prepare()
            (self.folder / _SCALE).mark(str(self._parts))
        for name in (self.folder / _STAGED).names():
            staging_dir = self.folder / _STAGED / name
            if staging_dir.has(_READY) and not staging_dir.has(_PUBLISHED):
                self._publish(staging_dir)
        return self

    def partitions(self) -> list[str]:
        return self._partitions_in(self.folder)

    def touched_by(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to, typically a few hours, days or buckets."""
        existing_partitions = self.partitions()
        if not existing_partitions:
            return []
        batch_partitions = rows.agg(F.collect_set(self.partitioning.value())).first()[0]
        return sorted(set(existing_partitions) & set(batch_partitions))

    def read(self) -> DataFrame:
        """Return the table's current rows, without lineage columns."""
        return self.stored().select(*self.spec.columns)

    def count(self) -> int:
        """Return the row count from the Parquet footers, without scanning any rows."""
        return (
            Table(
                with_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
                self.warehouse,
                self.spec,
            )
            .read()
            .count()
        )

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return rows with their lineage columns. Directories outside ``partitions`` are pruned before file listing."""
        columns = self.spec.stored_columns
        selected_partitions = self.partitions() if partitions is None else partitions
        if not selected_partitions:
            return self.spark.range(0).select(*self._nulls(columns)).limit(0)
        reader = self.spark.read.schema(to_struct_type(columns))
        return reader.parquet(*map(self._partition_path, selected_partitions)).select(
            *columns
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project ``rows`` to the stored schema, with nulls for missing lineage columns. Raise on any other mismatch."""
        input_types = {column.name: column.dataType for column in rows.schema}
        missing_lineage = {
            name: data_type
            for name, data_type in self.spec.lineage.items()
            if name not in input_types
        }
        invalid_columns = [
            name
            for name, data_type in self.spec.stored_columns.items()
            if {**input_types, **missing_lineage}.get(name) != data_type
        ]
        if invalid_columns:
            raise TypeError(
                f"columns missing or of the wrong type for {self.spec.name}: {', '.join(invalid_columns)}"
            )
        return rows.select("*", *self._nulls(missing_lineage)).select(
            *self.spec.stored_columns
        )

    def arranged(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition ``rows`` by ``keys``, time columns first, with a task count based on the data size.

        Grouping by ``keys`` then needs no further shuffle. Neither does writing, since each task covers few table
        partitions. There is no map-side aggregation before the shuffle, so this suits keys with few rows each.
        """
        # Spark normalizes doubles when grouping, so it would not reuse a range partitioning on the raw values.
        non_double_keys = [
            name for name in keys if rows.schema[name].dataType != DOUBLE
        ]
        range_keys = dict.fromkeys(
            name
            for name in (*self._time_columns(), *non_double_keys)
            if name in non_double_keys
        )
        return rows.repartitionByRange(estimate_task_count(rows), *(range_keys or keys))

    def append(self, rows: DataFrame, arranged: bool = False) -> None:
        """Append ``rows``, avoiding a shuffle where possible if already ``arranged``. If a task fails, none are added."""
        self._add(rows, self.folder, arranged)

    def replace(
        self, rows: DataFrame, partitions: Collection[str], arranged: bool = False
    ) -> None:
        """Overwrite the existing ``partitions`` with ``rows``, creating new partitions as needed.

        ``rows`` may be derived from the partitions they replace. See :meth:`append` for ``arranged``.
        """
        if arranged and not self.partitions():
            self.append(rows, arranged)
            return
        if not partitions:
            self._overwrite(self._clustered(rows))
            return
        staging_dir = (self.folder / _STAGED).new_entry("rows")
        try:
            self._add(rows, staging_dir, arranged)
        except Exception:
            staging_dir.remove()
            raise
        for value in set(partitions) - set(self._partitions_in(staging_dir)):
            staging_dir.mark(f"{_EMPTIED}-{value}")
        staging_dir.mark(_READY)
        self._publish(staging_dir)
        staging_dir.remove()

    def _publish(self, staging_dir: Folder) -> None:
        columns = self.spec.stored_columns
        if self._partitions_in(staging_dir):
            self._overwrite(
                self.spark.read.schema(
                    to_struct_type({**columns, self._key: TEXT})
                ).parquet(staging_dir.path)
            )
        # Dynamic overwrite skips partitions that receive no rows, so overwrite those with an empty file.
        for value in _list_partition_values(f"{_EMPTIED}-", staging_dir):
            self.stored([]).write.mode("overwrite").parquet(self._partition_path(value))
        staging_dir.mark(_PUBLISHED)

    def _add(self, rows: DataFrame, folder: Folder, arranged: bool) -> None:
        if (
            arranged
            and isinstance(self.partitioning, ByBucket)
            and self.partitioning.count == 1
        ):
            # Write directly to the partition directory: partitionBy sorts rows even if there is only one partition.
            writer = self.conform(rows).write
            folder = folder / f"{self._key}=0"
        else:
            writer = self._writer(
                self._keyed(rows)
                if arranged and self._time_columns()
                else self._clustered(rows)
            )
        # A random attempt ID gives this job its own temporary directory, so it won't commit a killed job's output.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        writer.mode("append").parquet(folder.path)

    def _overwrite(self, keyed_df: DataFrame) -> None:
        self._writer(keyed_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder.path)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition key, so small partitions produce one file and large ones are split across tasks."""
        return self._keyed(rows).hint("rebalance", self._key)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return self.conform(rows).withColumn(self._key, self.partitioning.value())

    def _time_columns(self) -> list[str]:
        """Return the columns that order time-based partitions, or an empty list for other partitionings."""
        match self.spec.partitioning:
            case ByHour(source, str(time)):
                return [source, time]
            case ByHour(source) | ByDay(source):
                return [source]
        return []

    def _writer(self, keyed_df: DataFrame) -> DataFrameWriter:
        return keyed_df.write.partitionBy(self._key)

    def _partition_path(self, value: str) -> str:
        return f"{self.folder.path}/{self._key}={value}"

    def _partitions_in(self, folder: Folder) -> list[str]:
        return _list_partition_values(f"{self._key}=", folder)

    @staticmethod
    def _nulls(columns: Columns) -> list[Column]:
        return [
            F.expr(f"CAST(NULL AS {data_type.simpleString()}) AS `{name}`")
            for name, data_type in columns.items()
        ]


def _list_partition_values(prefix: str, folder: Folder) -> list[str]:
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]


@contextmanager
def open_table(
    spark: SparkSession, warehouse: str, spec: TableSpec, expected_bytes: int = 0
) -> Iterator[Table]:
    """Yield the table under an exclusive write lease. If it does not exist, create it sized for ``expected_bytes``."""
    num_partitions = (
        expected_bytes
        // int(spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)))
        + 1
    )
    with lease(Folder(spark, table_path(warehouse, spec.name)) / "_writers"):
        yield Table(spark, warehouse, spec, num_partitions).prepare()
