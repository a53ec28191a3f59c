"""Store the latest state of each transaction, so that a late posting updates the existing row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import TXN
from tallyweave.incremental.deliveries import merge_pending
from tallyweave.plans.transactions import (
    TRANSACTION_KEY,
    clean_transactions,
    has_dedup_key,
)
from tallyweave.sources.store import Changes, TableStore, upsert

CURRENT = "transactions"
QUARANTINE = "quarantine"
# Order matters: the first two columns determine which row is the latest.
_STATE_COLUMNS = (
    "exported_at",
    "row_id",
    "way4_ref",
    "is_way4_posted",
    "amount",
    "created",
)


def run_txn_current_upsert(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert new exports into the transactions table, month by month, and return the table."""
    store = TableStore(spark, output)
    merge_pending(store, [(TXN, source)], _build_changes)
    return current_transactions(store)


def merge_transactions(store: TableStore, delivery_id: str, raw: DataFrame) -> bool:
    """Merge one delivery unless it was already applied. Older rows never overwrite newer ones.

    Rows missing a contract or an authorisation number are quarantined instead.
    """
    return store.apply(delivery_id, lambda: _build_changes(store, raw))


def current_transactions(store: TableStore) -> DataFrame:
    """Return the latest row for each transaction, with its first export timestamp."""
    return store.read(CURRENT).drop("exported_at")


def _build_changes(store: TableStore, raw: DataFrame) -> Changes:
    txn_df = clean_transactions(raw)
    updates_df = txn_df.filter(has_dedup_key()).select(
        *TRANSACTION_KEY,
        *_STATE_COLUMNS,
        F.col("exported_at").alias("first_exported_at"),
    )
    merged_df = (
        updates_df.unionByName(store.read_matching(CURRENT, updates_df))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.max(F.struct(*_STATE_COLUMNS)).alias("newest"),
            F.min("first_exported_at").alias("first_exported_at"),
        )
        .select(*TRANSACTION_KEY, "newest.*", "first_exported_at")
    )
    return {
        CURRENT: upsert(merged_df, TRANSACTION_KEY),
        QUARANTINE: upsert(txn_df.filter(~has_dedup_key()), ["row_id"]),
    }
