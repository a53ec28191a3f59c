"""Queries that backfill each streaming job from a data directory into scratch space."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, Feed
from tallyweave.plans.gl import DUPLICATE_KEY
from tallyweave.sources.delivered import FILES_TABLE, read_delivered_files
from tallyweave.sources.store import TableStore
from tallyweave.sources.tables import load_raw, table_path
from tallyweave.streaming import gateway, journal, landing, matching
from tallyweave.streaming.backfill import backfill
from tallyweave.workspace import create_scratch_path


def stream_export_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files in arrival order and return the load log."""
    files_df = read_delivered_files(spark, table_path(data_dir, FILES_TABLE))
    output = create_scratch_path(spark, "landing")
    return backfill(landing.start_export_landing, [files_df], "file_id", output).read(
        landing.LOAD_LOG_TABLE
    )


def stream_gl_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal lines after streaming deduplication."""
    store = _run_backfill(spark, data_dir, journal.start_gl_dedup, [GL], "row_id")
    return store.read(journal.JOURNAL_LINES_TABLE).select(
        "row_id", *DUPLICATE_KEY, "debit"
    )


def stream_hourly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly capture and refund totals per currency, excluding re-exported duplicates."""
    store = _run_backfill(spark, data_dir, gateway.start_hourly_settlement, [CHECKOUT])
    return store.read(gateway.HOURLY_SETTLEMENT_TABLE)


def stream_payment_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's capture and refund state after all its actions are processed."""
    store = _run_backfill(spark, data_dir, gateway.start_payment_recon, [CHECKOUT])
    return store.read(gateway.PAYMENTS_TABLE)


def stream_match_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reference's first-seen time per source and its completion time."""
    store = _run_backfill(spark, data_dir, matching.start_match_completion, FEEDS)
    return store.read(matching.COMPLETION_TABLE)


def stream_unsettled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions flagged as posted that no settlement followed within 72 hours."""
    store = _run_backfill(spark, data_dir, matching.start_unsettled_alerts, [TXN, CMS])
    return matching.read_open_alerts(store)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    feeds: Sequence[Feed],
    order: str = "exported_at",
) -> TableStore:
    tables = [load_raw(spark, data_dir, feed) for feed in feeds]
    return backfill(start_job, tables, order, create_scratch_path(spark, "stream"))
