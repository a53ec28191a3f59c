"""Ingest export files as they arrive. Each is validated, decoded and appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import FEEDS
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import null_safe_join
from tallyweave.sources.decoding import OK
from tallyweave.sources.delivered import (
    CONTENT_KEY,
    decode_files,
    deduplicate_files,
    with_verdicts,
)
from tallyweave.sources.store import Changes, TableStore, append
from tallyweave.streaming.runner import read_files_stream, start_merge_query
from tallyweave.workspace import materialize

LOAD_LOG_TABLE = "load_log"
QUARANTINE = "quarantine"
SEEN_CONTENTS_TABLE = "seen_contents"


def start_export_landing(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that loads a raw table per feed, logs every file and quarantines rejected ones.

    Resent files are detected by content, regardless of when the original arrived, and not decoded.
    """
    return start_merge_query(
        read_files_stream(spark, inbox), output, _ingest_files, every
    )


def _ingest_files(store: TableStore, files: DataFrame) -> Changes:
    deduped_df = materialize(deduplicate_files(files), "first-copies")
    seen_df = store.read_matching(SEEN_CONTENTS_TABLE, deduped_df)
    decoded = decode_files(
        files, chosen=null_safe_join(deduped_df, seen_df, CONTENT_KEY, "anti")
    ).saved()
    new_statuses_df = decoded.verdicts()
    all_statuses_df = union_all([new_statuses_df, seen_df])
    file_statuses_df = materialize(
        with_verdicts(files, all_statuses_df), "judged-files"
    )

    is_rejected = F.col("status") != OK
    is_resent = ~is_rejected & (F.col("file_id") != F.col("first_file_id"))
    load_log_df = file_statuses_df.select(
        "file_id",
        "feed",
        F.when(is_rejected, "rejected")
        .when(is_resent, "resent")
        .otherwise("loaded")
        .alias("outcome"),
        F.when(is_resent, F.col("first_file_id")).alias("original_file_id"),
        F.when(is_rejected | is_resent, 0)
        .otherwise(F.col("row_count"))
        .alias("rows_loaded"),
    )
    contents_df = files.select("file_id", "file_bytes")
    quarantine_df = (
        file_statuses_df.filter(is_rejected)
        .drop("row_count")
        .join(contents_df, "file_id")
    )
    return {
        **{feed.table: append(decoded.raw(feed)) for feed in FEEDS},
        LOAD_LOG_TABLE: append(load_log_df),
        QUARANTINE: append(quarantine_df),
        SEEN_CONTENTS_TABLE: append(new_statuses_df, found_by=CONTENT_KEY),
    }
