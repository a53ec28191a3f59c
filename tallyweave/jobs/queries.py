"""Run each batch job on a data directory, writing to a scratch path, and return its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, FeedExports, Feed
from tallyweave.functions.text import recon_key
from tallyweave.jobs import close, intake, raw_tables, reports
from tallyweave.operators.rows import union_all
from tallyweave.plans.estimates import distinct_references
from tallyweave.plans.quality import file_times
from tallyweave.sources.delivered import (
    FILES_TABLE,
    decode_files,
    deduplicate_files,
    read_delivered_files,
)
from tallyweave.sources.reports import CLEAN_DATA_TABLE, SUMMARY_TABLE
from tallyweave.sources.tables import table_locations, table_path
from tallyweave.workspace import create_scratch_path

_COMMON_DATE_FORMATS = ("M/d/yyyy", "d/M/yyyy", "yyyy/M/d")


def gl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ledger report and return its summary."""
    source = table_locations(data_dir).gl
    output = create_scratch_path(spark, "gl-report")
    return reports.run_gl_report(spark, source, output).read(SUMMARY_TABLE)


def checkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the gateway report and return its summary."""
    source = table_locations(data_dir).checkout
    output = create_scratch_path(spark, "checkout-report")
    return reports.run_checkout_report(spark, source, output).read(SUMMARY_TABLE)


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the processor report and return its summary."""
    source = table_locations(data_dir).txn
    output = create_scratch_path(spark, "transaction-report")
    return reports.run_transaction_report(spark, source, output).read(SUMMARY_TABLE)


def cms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the settlement report and return its summary."""
    source = table_locations(data_dir).cms
    output = create_scratch_path(spark, "cms-report")
    return reports.run_cms_report(spark, source, output).read(SUMMARY_TABLE)


def presence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the presence reconciliation and return its source totals and pair counts."""
    output = create_scratch_path(spark, "presence-report")
    return reports.run_presence_report(spark, table_locations(data_dir), output).read(
        SUMMARY_TABLE
    )


def chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four cleaned tables and their chain reconciliation, and return its summary."""
    output = create_scratch_path(spark, "chain-report")
    clean_paths = reports.run_cleaning(
        spark, table_locations(data_dir), f"{output}/clean"
    )
    return reports.run_chain_report(spark, clean_paths, f"{output}/chain").read(
        SUMMARY_TABLE
    )


def chain_gateway_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chain report using the best gateway join key and return totals for both keys."""
    output = create_scratch_path(spark, "chain-report")
    return reports.run_gateway_key_choice(spark, table_locations(data_dir), output)


def reconciliation_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the statement reconciling monthly ledger totals to each other system."""
    output = create_scratch_path(spark, "statement")
    return reports.run_statement(spark, table_locations(data_dir), output).read(
        "Statement"
    )


def full_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all six reports and return the row count of each table."""
    return close.run_close(
        spark, table_locations(data_dir), create_scratch_path(spark, "close")
    )


def clean_data_text_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned ledger table as CSV and read it back."""
    source = table_locations(data_dir).gl
    output = create_scratch_path(spark, "text-handover")
    gl_df = reports.run_text_handover(spark, source, output).read(CLEAN_DATA_TABLE)
    return gl_df.select(
        "row_id",
        "account",
        "description",
        "description_first_14",
        "debit",
        "credit",
        "gl_date",
        "source_group",
    )


def presence_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the presence reconciliation of delivered files and return each key's match status."""
    files_path = table_path(data_dir, FILES_TABLE)
    output = create_scratch_path(spark, "presence-report")
    return intake.run_presence_from_files(spark, files_path, output).read(
        "Match_Status_All"
    )


def raw_tables_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files into new raw tables and return the rows with cells concatenated."""
    output = create_scratch_path(spark, "raw-tables")
    raw_tables.run_raw_table_load(spark, table_path(data_dir, FILES_TABLE), output)
    return union_all(
        spark.read.parquet(table_path(output, feed.table)).select(
            F.lit(feed.name).alias("feed"),
            *("file_id", "line_number", "row_id", "exported_at"),
            recon_key(*feed.cells).alias("cells"),
        )
        for feed in FEEDS
    )


def intake_time_layouts(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = _COMMON_DATE_FORMATS
) -> DataFrame:
    """Parse each workbook row's timestamp using the date format inferred for its file."""
    files_df = read_delivered_files(spark, table_path(data_dir, FILES_TABLE))
    workbooks_df = files_df.filter(F.col("feed") != CMS.name)
    decoded = decode_files(workbooks_df, chosen=deduplicate_files(workbooks_df)).saved()
    return file_times(FeedExports(*map(decoded.raw, FEEDS)), layouts)


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file, quarantine invalid ones, and return the validation results."""
    files_path = table_path(data_dir, FILES_TABLE)
    output = create_scratch_path(spark, "file-check")
    results_df = intake.run_file_check(spark, files_path, output).read(
        intake.FILE_CHECK
    )
    return results_df.select(
        "file_id", "feed", "status", "missing_columns", "available_columns"
    )


def scan_gl_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the delivered ledger workbooks, with cells as strings."""
    return _scan(spark, data_dir, GL)


def scan_checkout_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the delivered gateway workbooks, with cells as strings."""
    return _scan(spark, data_dir, CHECKOUT)


def scan_txn_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the delivered processor workbooks, with cells as strings."""
    return _scan(spark, data_dir, TXN)


def scan_cms_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the delivered settlement files, with cells as strings."""
    return _scan(spark, data_dir, CMS)


def unreadable_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the unparseable cells that cleaning would coerce to 0 or null."""
    inputs = table_locations(data_dir)
    output = create_scratch_path(spark, "cell-quarantine")
    return intake.run_cell_quarantine(spark, inputs, output).read(intake.QUARANTINE)


def approx_distinct_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily key sketches and estimate distinct references per system and month from them."""
    inputs = table_locations(data_dir)
    output = create_scratch_path(spark, "key-sketches")
    sketches_df = intake.run_key_sketches(spark, inputs, output).read(
        intake.KEY_SKETCHES
    )
    return distinct_references(sketches_df)


def _scan(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    files_path = table_path(data_dir, FILES_TABLE)
    output = create_scratch_path(spark, f"{feed.name}-scan")
    return intake.run_file_scan(spark, files_path, output, feed.name).read(
        intake.RAW_ROWS
    )
