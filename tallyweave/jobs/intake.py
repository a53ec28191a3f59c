"""Ingestion jobs that validate and load delivered files and quarantine invalid data."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FEEDS, FeedPaths
from tallyweave.jobs.reports import save_report
from tallyweave.plans.estimates import daily_key_sketches
from tallyweave.plans.ledger import ledger_entries
from tallyweave.plans.quality import unreadable_cells
from tallyweave.plans.reports import Report, MaterializeFn, presence_report
from tallyweave.session import small_splits
from tallyweave.sources.delivered import (
    validate_files,
    decode_files,
    deduplicate_files,
    read_delivered_files,
    with_verdicts,
)
from tallyweave.sources.reports import SavedReport, write_report
from tallyweave.sources.tables import read_exports

FILE_CHECK = "File_Check"
RAW_ROWS = "Raw_Rows"
REJECTED_FILES = "Rejected_Files"
QUARANTINE = "Quarantine"
KEY_SKETCHES = "Key_Sketches"


def run_file_check(spark: SparkSession, files: str, output: str) -> SavedReport:
    """Save each file's validation result and quarantine rejected files with their raw bytes."""
    files_df = read_delivered_files(spark, files)
    validated = validate_files(files_df).saved()
    quarantine_df = validated.rejected().join(
        files_df.select("file_id", "file_bytes"), "file_id"
    )
    return write_report(
        {FILE_CHECK: validated.verdicts(), QUARANTINE: quarantine_df}, output
    )


def run_file_scan(
    spark: SparkSession, files: str, output: str, feed: str
) -> SavedReport:
    """Save the rows of one feed's files, including duplicate files, and list the rejected files."""
    feed_spec = {spec.name: spec for spec in FEEDS}[feed]
    decoded = decode_files(
        read_delivered_files(spark, files).filter(F.col("feed") == feed)
    ).saved()
    tables = {RAW_ROWS: decoded.rows(feed_spec), REJECTED_FILES: decoded.rejected()}
    return write_report(tables, output)


def run_presence_from_files(
    spark: SparkSession, files: str, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the presence reconciliation of valid, deduplicated files and list the rejected files."""
    files_df = read_delivered_files(spark, files)
    decoded = decode_files(files_df, chosen=deduplicate_files(files_df)).saved()
    rejected_df = with_verdicts(files_df, decoded.rejected())

    def build_report(share: MaterializeFn) -> Report:
        return {
            **presence_report(decoded.exports(), share),
            REJECTED_FILES: rejected_df,
        }

    with small_splits(spark):
        return save_report(spark, build_report, output, format)


def run_cell_quarantine(
    spark: SparkSession, inputs: FeedPaths, output: str
) -> SavedReport:
    """Quarantine the cells that the cleaning step cannot parse."""
    return write_report(
        {QUARANTINE: unreadable_cells(read_exports(spark, inputs))}, output
    )


def run_key_sketches(
    spark: SparkSession, inputs: FeedPaths, output: str
) -> SavedReport:
    """Save daily key sketches per source, mergeable into distinct counts for any period."""
    ledger_df = ledger_entries(read_exports(spark, inputs))
    return write_report({KEY_SKETCHES: daily_key_sketches(ledger_df)}, output)
