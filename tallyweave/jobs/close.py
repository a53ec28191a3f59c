"""Period close job that writes all six reports in one restartable run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FeedPaths
from tallyweave.jobs.reports import run_chain_report, save_report
from tallyweave.operators.rows import union_all
from tallyweave.plans import reports
from tallyweave.session import run_concurrently, small_splits
from tallyweave.sources.reports import SavedReport
from tallyweave.sources.tables import fingerprint_inputs, read_exports
from tallyweave.sources.time_layouts import get_configured_layouts

SOURCE_REPORTS = FeedPaths(
    "gl_report", "checkout_report", "transaction_report", "cms_report"
)
PRESENCE_REPORT = "presence_report"
CHAIN_REPORT = "chain_report"


def run_close(
    spark: SparkSession, inputs: FeedPaths, output: str, format: str = "parquet"
) -> DataFrame:
    """Save each report to its own directory under ``output`` and return row counts per table.

    Each report is labelled with its input fingerprint and timestamp formats. A restart skips
    completed reports with a matching label and rebuilds the rest, so a close never mixes reports
    built from different inputs or formats.
    """
    exports = read_exports(spark, inputs)
    label = f"{format} from {fingerprint_inputs(spark, inputs)}, times {get_configured_layouts(spark)}"

    def is_up_to_date(report_name: str) -> bool:
        return SavedReport(spark, f"{output}/{report_name}").label == label

    independent_builders = {
        PRESENCE_REPORT: partial(reports.presence_report, exports),
        SOURCE_REPORTS.gl: partial(reports.gl_report, exports.gl),
        SOURCE_REPORTS.checkout: partial(reports.checkout_report, exports.checkout),
        SOURCE_REPORTS.txn: partial(reports.transaction_report, exports.txn),
        SOURCE_REPORTS.cms: partial(reports.cms_report, exports.cms),
    }
    pending_jobs = [
        partial(save_report, spark, build, f"{output}/{report_name}", format, label)
        for report_name, build in independent_builders.items()
        if not is_up_to_date(report_name)
    ]
    with small_splits(spark):
        run_concurrently(spark, pending_jobs)
    if not is_up_to_date(CHAIN_REPORT):
        report_paths = FeedPaths(
            *(f"{output}/{report_name}" for report_name in SOURCE_REPORTS)
        )
        run_chain_report(
            spark, report_paths, f"{output}/{CHAIN_REPORT}", format, label=label
        )
    return list_saved_tables(spark, output)


def list_saved_tables(spark: SparkSession, output: str) -> DataFrame:
    """Read back every table of a completed close and return its name and row count."""
    row_count_dfs = []
    for report_name in (*SOURCE_REPORTS, PRESENCE_REPORT, CHAIN_REPORT):
        saved_report = SavedReport(spark, f"{output}/{report_name}")
        row_count_dfs += [
            saved_report.read(table).agg(
                F.lit(report_name).alias("report"),
                F.lit(table).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in saved_report.tables
        ]
    return union_all(row_count_dfs)
