"""Directory helpers for Spark's configured file system, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate scratch paths written so far inside the innermost ``materialize_with_cleanup`` call.
_steps: ContextVar[list[ManagedPath]] = ContextVar("steps")


class Folder:
    """A directory on HDFS, an object store or a local disk. Wraps a path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def create(self) -> Folder:
        self._files.mkdirs(self._hadoop_path)
        return self

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def modified(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries()
        }

    def mark(self, name: str) -> None:
        """Write an empty marker file, or update its modification time if it exists."""
        self._files.create(self._entry(name), True).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        with closing(self._files.create(self._entry(name), True)) as stream:
            stream.write(bytearray(content))

    def new_entry(self, label: str) -> ManagedPath:
        """Return a unique child path, named with ``label`` and a random suffix."""
        return ManagedPath(self, f"{label}-{uuid.uuid4().hex}")

    def _entry(self, name: str):
        return self._hadoop_path.suffix(f"/{name}")

    def _entries(self) -> list:
        return (
            list(self._files.listStatus(self._hadoop_path))
            if self._files.exists(self._hadoop_path)
            else []
        )


class ManagedPath(Folder):
    """A file or directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        self.name = name

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="citytide-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared root. It is deleted when the Spark application exits."""
    return _create_scratch_path(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    folder = _create_scratch_path(rows.sparkSession, label)
    _steps.get([]).append(folder)
    return _write_and_read_back(rows, f"{folder.path}/{label}.parquet")


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete any intermediate results it materialized."""
    intermediate_paths: list[ManagedPath] = []
    token = _steps.set(intermediate_paths)
    try:
        rows = build_df()
    finally:
        _steps.reset(token)
    result_df = materialize(rows, label)
    for path in intermediate_paths:
        path.remove()
    return result_df


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so they do not accumulate in loops and streams."""
    folder = _create_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, f"{folder.path}/{label}.parquet")
    finally:
        folder.remove()


def _create_scratch_path(spark: SparkSession, label: str) -> ManagedPath:
    folder = Folder(spark, get_shared_root(spark)).new_entry(f"citytide-{label}")
    folder.create()
    folder.remove_at_exit()
    return folder


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
