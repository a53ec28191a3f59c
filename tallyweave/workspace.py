"""Scratch storage shared by all executors, used for lineage truncation and trial outputs."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyweave.filesystem import FileSystem
from tallyweave.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/tallyweave-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in scratch storage and delete it on exit."""
    path, delete_dir = _create_scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        delete_dir()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``rows`` to scratch storage and return a DataFrame that reads them back.

    The checkpoint survives executor loss, gives the planner size statistics and allows column
    pruning. It is kept until the application ends or the enclosing ``short_lived_copies`` exits.
    """
    return _copy(rows, purpose)[0]


def materialize_result(build_fn: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate checkpoints."""
    with ExitStack() as cleanup:
        with _cleanup_scope(cleanup):
            result_df = build_fn()
        return materialize(result_df, purpose)


class LoopState:
    """A DataFrame carried between loop iterations. Only the latest checkpoint is kept on disk."""

    def __init__(self, rows: DataFrame, purpose: str) -> None:
        self._purpose = purpose
        self.rows, self._remove = _copy(rows, purpose)

    def replace(self, rows: DataFrame) -> None:
        """Checkpoint ``rows``, then delete the previous checkpoint, which they may depend on."""
        delete_previous = self._remove
        self.rows, self._remove = _copy(rows, self._purpose)
        delete_previous()


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete the block's checkpoints on exit so they do not accumulate in streaming jobs."""
    with ExitStack() as cleanup, _cleanup_scope(cleanup):
        yield


@contextmanager
def _cleanup_scope(cleanup: ExitStack) -> Iterator[None]:
    token = _step_cleanup.set(cleanup)
    try:
        yield
    finally:
        _step_cleanup.reset(token)


def _copy(rows: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    spark = rows.sparkSession
    path, delete_dir = _create_scratch_folder(spark, purpose)
    if (cleanup := _step_cleanup.get()) is not None:
        cleanup.callback(delete_dir)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path), delete_dir


def _create_scratch_folder(
    spark: SparkSession, purpose: str
) -> tuple[str, Callable[[], None]]:
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).new_temporary_folder(root, f"tallyweave-{purpose}")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    path = tempfile.mkdtemp(prefix="tallyweave-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path
