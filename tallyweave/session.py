"""SparkSession defaults and the settings that control operator parallelism and partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SLICE_ROWS_SETTING = "spark.tallyweave.sliceRows"
DEFAULT_SLICE_ROWS = 8192
SMALL_SPLIT_BYTES = 2**24

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_DEFAULTS_LOCK = Lock()
_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its time zone, ANSI mode or parallelism."""
    builder = SparkSession.builder.appName("tallyweave")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def defaulted(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults to unset settings, under a lock, for one short call that copies them."""
    with _DEFAULTS_LOCK:
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        with configured(spark, settings):
            yield


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits, unless the session already sets a split size.

    A task that groups by an identifier holds nearly all its rows in memory, and a default-sized
    split contains millions of rows.
    """
    return configured(
        spark, {SPLIT_SETTING: spark.conf.get(SPLIT_SETTING, str(SMALL_SPLIT_BYTES))}
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if spark.conf.get(PARTITIONS_SETTING, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def slice_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
