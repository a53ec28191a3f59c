"""Entry points that run each matcher on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.feeds import CHECKOUT
from tallyweave.filesystem import FileSystem
from tallyweave.matching import (
    bridges,
    cases,
    closest,
    kiosks,
    lump_sums,
    near_misses,
    postings,
    refunds,
    rules,
)
from tallyweave.plans.checkout import gateway_actions
from tallyweave.plans.queries import cms_clean, gl_clean, match_status, txn_clean
from tallyweave.sources.tables import load_raw, table_path


def near_miss_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped references."""
    return near_misses.near_miss_references(match_status(spark, data_dir))


def bridged_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status after mapping gateway order numbers to contracts."""
    return bridges.bridged_match_status(*_load_clean_tables(spark, data_dir))


def refund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each processor refund back to its original sale."""
    return refunds.refund_trace(txn_clean(spark, data_dir))


def gl_txn_rule_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match journal lines to transactions, including unmatched rows from both sides."""
    return rules.gl_txn_rule_matching(
        gl_clean(spark, data_dir), txn_clean(spark, data_dir)
    )


def lump_sum_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lump-sum journal line to the unbooked transactions that sum to it."""
    paths = [table_path(data_dir, table) for table in ("gl_batches", "txn_batches")]
    has_batches = all(map(FileSystem(spark, data_dir).exists, paths))
    batches = map(spark.read.parquet, paths) if has_batches else ()
    gl = gl_clean(spark, data_dir)
    txn = txn_clean(spark, data_dir)
    return lump_sums.lump_sum_matching(gl, txn, *batches)


def pooled_capture_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pooled kiosk capture to its transaction and contract."""
    actions = gateway_actions(load_raw(spark, data_dir, CHECKOUT))
    return kiosks.pooled_capture_resolution(actions, txn_clean(spark, data_dir))


def posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next settlement after each posted transaction and the lag between them."""
    return postings.posting_lag(*_load_txn_and_cms(spark, data_dir))


def posting_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate settlements to each contract's transactions in FIFO order."""
    return postings.posting_allocation(*_load_txn_and_cms(spark, data_dir))


def orphan_posting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a transaction and contract for each posting with a missing or unknown target."""
    return postings.orphan_posting_candidates(*_load_txn_and_cms(spark, data_dir))


def closest_pair_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and postings matched one to one, closest first."""
    return closest.closest_pair_matching(*_load_txn_and_cms(spark, data_dir))


def linked_payment_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows from all four systems into cases by shared identifiers."""
    return cases.linked_payment_cases(*_load_clean_tables(spark, data_dir))


def _load_clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    actions = gateway_actions(load_raw(spark, data_dir, CHECKOUT))
    return gl_clean(spark, data_dir), actions, *_load_txn_and_cms(spark, data_dir)


def _load_txn_and_cms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return txn_clean(spark, data_dir), cms_clean(spark, data_dir)
