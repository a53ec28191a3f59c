"""One job per report. Each validates its inputs and replaces the previous report on success."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, Feed, FeedPaths
from tallyweave.operators.rows import require_columns, union_all
from tallyweave.operators.summaries import order_report
from tallyweave.plans import reports
from tallyweave.plans.chain import (
    CHAIN_INPUTS,
    chain_summary_by_counting,
    count_shared_gateway_keys,
)
from tallyweave.plans.checkout import clean_checkout
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import gl_report_lines
from tallyweave.plans.reports import Report
from tallyweave.plans.transactions import clean_transactions
from tallyweave.session import defaulted, run_concurrently, small_splits
from tallyweave.sources.reports import (
    CLEAN_DATA_TABLE,
    SUMMARY_TABLE,
    ReportDraft,
    SavedReport,
    read_report,
    to_text,
    write_report,
)
from tallyweave.sources.tables import read_exports, read_feed

# Let AQE size the partitions of cached DataFrames, so output file counts scale with data volume.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def save_report(
    spark: SparkSession,
    build: Callable[..., Report],
    output: str,
    format: str = "parquet",
    label: str | None = None,
) -> SavedReport:
    """Save the report returned by ``build``, caching reused DataFrames until the write ends."""
    draft = ReportDraft(spark, output, format)
    cached_dfs = []

    def materialize(df: DataFrame, table: str | None = None) -> DataFrame:
        if table:
            return draft.write(table, df)
        with defaulted(spark, _CACHED_PLAN_AQE_CONF):
            cached_dfs.append(df.persist())
        # Populate the cache eagerly; otherwise each concurrent table write would compute it.
        df.count()
        return df

    try:
        return draft.publish(build(share=materialize), label)
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def run_gl_report(
    spark: SparkSession, source: str, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the ledger report."""
    raw_df = read_feed(spark, GL, source)
    return save_report(spark, partial(reports.gl_report, raw_df), output, format)


def run_checkout_report(
    spark: SparkSession, source: str, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the gateway report."""
    raw_df = read_feed(spark, CHECKOUT, source)
    return save_report(spark, partial(reports.checkout_report, raw_df), output, format)


def run_transaction_report(
    spark: SparkSession, source: str, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the processor report."""
    raw_df = read_feed(spark, TXN, source)
    return save_report(
        spark, partial(reports.transaction_report, raw_df), output, format
    )


def run_cms_report(
    spark: SparkSession, source: str, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the report of posted settlements."""
    raw_df = read_feed(spark, CMS, source)
    return save_report(spark, partial(reports.cms_report, raw_df), output, format)


def run_presence_report(
    spark: SparkSession,
    inputs: FeedPaths,
    output: str,
    format: str = "parquet",
    overviews: bool = False,
    lenient: bool = False,
) -> SavedReport:
    """Save the presence reconciliation of the four raw exports.

    ``overviews`` adds tier sizes and source coverage. ``lenient`` accepts exports that are missing
    columns used only by the source reports.
    """
    exports = read_exports(spark, inputs, lenient)
    build = partial(reports.presence_report, exports, overviews=overviews)
    with small_splits(spark):
        return save_report(spark, build, output, format)


def run_cleaning(spark: SparkSession, inputs: FeedPaths, output: str) -> FeedPaths:
    """Save only the four cleaned tables that the chain report needs and return their paths."""
    exports = read_exports(spark, inputs)
    output_paths = FeedPaths(*(f"{output}/{feed.name}" for feed in FEEDS))
    clean_fns = (gl_report_lines, clean_checkout, clean_transactions, clean_cms)
    write_jobs = [
        partial(write_report, {CLEAN_DATA_TABLE: clean_fn(raw_df)}, path)
        for clean_fn, raw_df, path in zip(clean_fns, exports, output_paths)
    ]
    run_concurrently(spark, write_jobs)
    return output_paths


def run_chain_report(
    spark: SparkSession,
    source_reports: FeedPaths,
    output: str,
    format: str = "parquet",
    spine: str = "gl",
    match_blank_keys: bool = False,
    gateway_key: str = "way4_ref",
    label: str | None = None,
) -> SavedReport:
    """Save the chain reconciliation of the cleaned tables from the four source reports.

    ``gateway_key`` is the transaction column joined to the gateway action's reference. It is
    recorded in the report's label unless ``label`` is provided.
    """
    tables = _read_chain_inputs(spark, source_reports)
    build = partial(reports.chain_report, *tables, spine, match_blank_keys, gateway_key)
    return save_report(
        spark, build, output, format, label or f"gateway key {gateway_key}"
    )


def run_gateway_key_choice(
    spark: SparkSession, inputs: FeedPaths, output: str, gateway_key: str | None = None
) -> DataFrame:
    """Save the chain report using one gateway join key and return totals for each candidate key.

    Defaults to the key with the most values in common with the gateway's references, preferring
    the posting reference on a tie. Totals for the selected key come from the saved report. Totals
    for the other are derived from per-key counts, which avoids building a second audit trail.
    """
    clean_paths = run_cleaning(spark, inputs, f"{output}/clean")
    gl_df, txn_df, cms_df, checkout_df = _read_chain_inputs(spark, clean_paths)
    overlap_counts = count_shared_gateway_keys(txn_df, checkout_df)
    selected_key = gateway_key or max(overlap_counts, key=overlap_counts.get)
    report = run_chain_report(spark, clean_paths, output, gateway_key=selected_key)

    def get_totals(key: str) -> DataFrame:
        if key == selected_key:
            return report.read(SUMMARY_TABLE)
        return chain_summary_by_counting(
            gl_df, txn_df, cms_df, checkout_df, gateway_key=key
        )

    return union_all(
        get_totals(key).select(
            F.lit(key).alias("gateway_key"),
            "position",
            "particulars",
            F.col("value").cast("long"),
            F.lit(count).cast("long").alias("shared_keys"),
            F.lit(key == selected_key).alias("chosen"),
        )
        for key, count in overlap_counts.items()
    )


def run_statement(
    spark: SparkSession, inputs: FeedPaths, output: str, format: str = "parquet"
) -> SavedReport:
    """Save the month-end statement for sign-off, with its supporting items."""
    build = partial(reports.statement_report, read_exports(spark, inputs))
    return save_report(spark, build, output, format)


def run_text_handover(spark: SparkSession, source: str, output: str) -> SavedReport:
    """Save the cleaned ledger table as CSV for a downstream stage that only reads text."""
    gl_df = order_report(gl_report_lines(read_feed(spark, GL, source)), ["row_id"])
    return write_report({CLEAN_DATA_TABLE: to_text(gl_df)}, output, "csv")


def _read_chain_inputs(
    spark: SparkSession, source_reports: FeedPaths
) -> list[DataFrame]:
    def read_clean_table(feed: Feed) -> DataFrame:
        path = getattr(source_reports, feed.name)
        df = read_report(spark, path, CLEAN_DATA_TABLE)
        require_columns(df, CHAIN_INPUTS[feed.name], f"{CLEAN_DATA_TABLE} in {path}")
        return df

    return [read_clean_table(feed) for feed in (GL, TXN, CMS, CHECKOUT)]
