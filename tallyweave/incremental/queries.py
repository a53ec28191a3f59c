"""Named queries that run each incremental job on a data directory, writing to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.incremental.ledger import run_ledger_restatement
from tallyweave.incremental.status import run_match_status_upsert
from tallyweave.incremental.transactions import run_txn_current_upsert
from tallyweave.sources.tables import table_locations
from tallyweave.workspace import create_scratch_path


def match_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match status table by upserting one month of exports at a time."""
    output = create_scratch_path(spark, "match-status")
    return run_match_status_upsert(spark, table_locations(data_dir), output)


def txn_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's latest state by upserting one month of exports at a time."""
    output = create_scratch_path(spark, "current-transactions")
    return run_txn_current_upsert(spark, table_locations(data_dir).txn, output)


def ledger_restatement(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-01"
) -> DataFrame:
    """Return the closed days whose totals are restated by late-arriving exports."""
    output = create_scratch_path(spark, "ledger")
    return run_ledger_restatement(spark, table_locations(data_dir), output, as_of)
