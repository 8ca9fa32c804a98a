"""Helpers for building a tuned Spark session and sharing it between jobs."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from citytide.storage import Folder, create_scratch_folder

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress tenfold, so a file of a few megabytes is already worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Loads and streams repeatedly run a few hundred small plans, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    The settings only affect performance: every job returns the same rows in any other session.
    """
    builder = SparkSession.builder.appName("citytide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, so concurrent jobs are unaffected."""
    # ``newSession`` would lose any configuration set since the application started.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so that one job's short stages do not leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first exception in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it so Python tasks can import it on executors where it is not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive that ``--py-files`` already distributed.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    folder.write("citytide-tasks.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri}/citytide-tasks.zip")
    _contexts_with_package.add(context)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files as soon as the step has written its result.

    Otherwise they remain until the next garbage collection, and a multi-step job needs disk space for all of them.
    """
    with _cleanup_lock:
        # Contexts may overlap, including across threads. The last one to exit restores the original value.
        previous_values = _cleanup_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())
