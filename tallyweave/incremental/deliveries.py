"""Detect unprocessed rows and merge them into a table store in batches (deliveries).

The store tracks processed files and merged row IDs per feed. Feeds can therefore arrive in any
order and at any time, only new or modified files are read, and no row is merged twice. A
``row_id`` must always identify the same row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import Feed
from tallyweave.functions.times import format_month
from tallyweave.operators.rows import require_columns, union_all
from tallyweave.session import run_concurrently
from tallyweave.sources.store import Changes, TableStore, append
from tallyweave.sources.tables import list_files, read_feed

MERGED_FILES = "merged_files"
MERGED_ROWS = "merged_rows"


class _PendingInput(NamedTuple):
    feed: Feed
    files: DataFrame
    rows: DataFrame


def merge_pending(
    store: TableStore,
    sources: Sequence[tuple[Feed, str]],
    merge_fn: Callable[..., Changes],
    batch_key: Column | None = None,
) -> None:
    """Commit ``merge_fn(store, *dfs)`` once per batch, passing each source's new raw rows.

    Rows are batched by ``batch_key`` (default: month of ``exported_at``) in ascending order. If
    all sources are empty, a new store gets one empty batch to create its tables.
    """
    batch_key = format_month("exported_at") if batch_key is None else batch_key
    pending_inputs = run_concurrently(
        store.spark,
        [partial(_read_pending_input, store, *source) for source in sources],
    )
    batch_ids_df = union_all(
        pending.rows.select(batch_key.alias("cut")) for pending in pending_inputs
    ).distinct()
    batch_ids = sorted(
        (row.cut for row in batch_ids_df.collect()),
        key=lambda value: (value is None, value),
    )
    if not batch_ids and not store.deliveries:
        batch_ids = [None]

    def build_batch_changes(batch_id: object) -> Changes:
        batch_dfs = [
            pending.rows.filter(batch_key.eqNullSafe(batch_id))
            for pending in pending_inputs
        ]
        row_ids_df = union_all(
            df.select(F.lit(pending.feed.name).alias("feed"), "row_id")
            for pending, df in zip(pending_inputs, batch_dfs)
        )
        tracking_changes = {MERGED_ROWS: append(row_ids_df)}
        if batch_id == batch_ids[-1]:
            tracking_changes[MERGED_FILES] = append(
                union_all(pending.files for pending in pending_inputs)
            )
        return {**merge_fn(store, *batch_dfs), **tracking_changes}

    for batch_id in batch_ids:
        store.apply(
            f"delivery {store.deliveries + 1}: {batch_id}",
            partial(build_batch_changes, batch_id),
        )


def _read_pending_input(store: TableStore, feed: Feed, path: str) -> _PendingInput:
    spark = store.spark
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    files_df = list_files(spark, path).select(
        *(f"_metadata.{name}" for name in metadata_fields)
    )
    files_df = files_df.withColumn("feed", F.lit(feed.name))
    if MERGED_FILES in store.tables:
        files_df = files_df.join(store.read(MERGED_FILES), files_df.columns, "anti")
    # List files before reading rows, so a file arriving in between is never marked merged unread.
    unread_paths = (
        [row.file_path for row in files_df.collect()]
        if MERGED_FILES in store.tables
        else None
    )
    raw_df = read_feed(spark, feed, path, only_files=unread_paths)
    require_columns(raw_df, ["exported_at"], f"{path}, unless loaded with load-files,")
    if MERGED_ROWS in store.tables:
        min_row_id, max_row_id = map(
            F.lit, raw_df.agg(F.min("row_id"), F.max("row_id")).first()
        )
        in_id_range = (F.col("feed") == feed.name) & F.col("row_id").between(
            min_row_id, max_row_id
        )
        raw_df = raw_df.join(
            store.read(MERGED_ROWS).filter(in_id_range), "row_id", "anti"
        )
    return _PendingInput(feed, files_df, raw_df)
