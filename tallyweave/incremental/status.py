"""Maintain the match status table incrementally, upserting only the keys each delivery affects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FEEDS, FeedExports, FeedPaths
from tallyweave.functions.money import TOTAL_TYPE, or_zero
from tallyweave.incremental.deliveries import merge_pending
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import require_columns, union_all
from tallyweave.operators.skew import null_safe_join, salted_lookup_join
from tallyweave.plans.checkout import gateway_actions
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import DUPLICATE_KEY, journal_lines_with_references
from tallyweave.plans.ledger import (
    CHECKOUT_SOURCE,
    CMS_SOURCE,
    GL_SOURCE,
    SOURCES,
    TXN_SOURCE,
    Source,
    build_ledger,
)
from tallyweave.plans.presence import presence_flags, source_amounts, with_match_status
from tallyweave.plans.transactions import clean_transactions
from tallyweave.sources.store import Changes, TableStore, upsert
from tallyweave.workspace import materialize

STATUS = "match_status"
COUNTED_LINES = "counted_journal_lines"


def run_match_status_upsert(
    spark: SparkSession, inputs: FeedPaths, output: str
) -> DataFrame:
    """Merge new exports into the stored match status, month by month, and return that table."""
    store = TableStore(spark, output)
    merge_pending(store, list(zip(FEEDS, inputs)), _build_changes)
    return read_match_status(store)


def merge_match_status(
    store: TableStore, delivery_id: str, exports: FeedExports
) -> bool:
    """Idempotently merge one delivery of raw rows. Deliveries can be merged in any order."""
    return store.apply(delivery_id, lambda: _build_changes(store, *exports))


def read_match_status(store: TableStore) -> DataFrame:
    """Return each key's match status and the export timestamp of its latest counted row."""
    return store.read(STATUS).drop(*map(_exported_at_column_name, SOURCES))


def _build_ledger_entries(exports: FeedExports) -> tuple[DataFrame, DataFrame]:
    """Return the journal lines (not yet deduplicated) and the other sources' ledger rows."""
    for raw_df in exports:
        require_columns(raw_df, ["exported_at"])
    journal_lines = journal_lines_with_references(exports.gl).select(
        *DUPLICATE_KEY,
        "row_id",
        "exported_at",
        "amount",
        F.lit(GL_SOURCE.group).alias("report_group"),
        F.col("reference").alias("match_key"),
    )
    non_gl_dfs = {
        CHECKOUT_SOURCE: gateway_actions(exports.checkout),
        TXN_SOURCE: clean_transactions(exports.txn),
        CMS_SOURCE: clean_cms(exports.cms),
    }
    return journal_lines, build_ledger(list(non_gl_dfs.values()), list(non_gl_dfs))


def _build_changes(store: TableStore, *delivered: DataFrame) -> Changes:
    incoming_lines, non_gl_entries = _build_ledger_entries(FeedExports(*delivered))
    line_changes = _select_lines_to_upsert(
        store, dedup_keep_first(incoming_lines, DUPLICATE_KEY)
    )
    upsert_lines = line_changes.drop("displaced_key")
    entries = [
        df.withColumn("recount", F.lit(False)) for df in (upsert_lines, non_gl_entries)
    ]

    # A max export timestamp cannot be retracted, so re-aggregate the lines of keys that lose one.
    displaced_keys = line_changes.select(
        F.col("displaced_key").alias("match_key")
    ).dropna()
    if not displaced_keys.isEmpty():
        stored_lines = salted_lookup_join(
            store.read(COUNTED_LINES), displaced_keys.distinct(), ["match_key"], "semi"
        )
        entries.append(
            null_safe_join(stored_lines, upsert_lines, DUPLICATE_KEY, "anti")
        )
        entries.append(displaced_keys.withColumn("recount", F.lit(True)))

    latest_export_aggs = [
        F.max(F.when(source.owns_row(), F.col("exported_at"))).alias(
            _exported_at_column_name(source)
        )
        for source in SOURCES
    ]
    updates = (
        union_all(entries)
        .groupBy("match_key")
        .agg(
            *presence_flags(),
            *source_amounts(),
            *latest_export_aggs,
            F.max("recount").alias("recount"),
        )
    )
    status = with_match_status(_merge_with_stored_status(store, updates)).withColumns(
        {
            "last_exported_at": F.greatest(*map(_exported_at_column_name, SOURCES)),
            "has_no_rows": F.col("available_count") == 0,
        }
    )
    return {
        STATUS: upsert(status, ["match_key"], remove_if="has_no_rows"),
        COUNTED_LINES: upsert(upsert_lines, DUPLICATE_KEY),
    }


def _select_lines_to_upsert(store: TableStore, incoming_lines: DataFrame) -> DataFrame:
    """Return incoming lines that are new or replace a stored duplicate with a higher row_id."""
    stored_lines = store.read_matching(COUNTED_LINES, incoming_lines).select(
        *DUPLICATE_KEY,
        F.col("row_id").alias("rival_row_id"),
        F.col("match_key").alias("displaced_key"),
    )
    joined = null_safe_join(incoming_lines, stored_lines, DUPLICATE_KEY, "left")
    upsert_lines = joined.filter("rival_row_id is null or row_id < rival_row_id").drop(
        "rival_row_id"
    )
    return materialize(upsert_lines, "winning-lines")


def _merge_with_stored_status(store: TableStore, updates: DataFrame) -> DataFrame:
    if STATUS not in store.tables:
        return updates.drop("recount")
    updates = materialize(updates, "status-news")
    stored_status = store.read_matching(STATUS, updates).select(
        "match_key", F.struct("*").alias("stored")
    )

    def get_stored_value(source: Source, column_name: str) -> Column:
        value = F.col(f"stored.{column_name}")
        return F.when(~F.col("recount"), value) if source == GL_SOURCE else value

    merged_columns = {}
    for source in SOURCES:
        flag_col = source.flag_column
        amount_col = source.amount_column
        exported_at_col = _exported_at_column_name(source)
        merged_columns[flag_col] = F.greatest(
            flag_col, get_stored_value(source, flag_col)
        )
        merged_columns[amount_col] = (
            F.col(amount_col) + or_zero(get_stored_value(source, amount_col))
        ).cast(TOTAL_TYPE)
        merged_columns[exported_at_col] = F.greatest(
            exported_at_col, get_stored_value(source, exported_at_col)
        )
    return (
        updates.join(stored_status, "match_key", "left")
        .withColumns(merged_columns)
        .drop("stored", "recount")
    )


def _exported_at_column_name(source: Source) -> str:
    return f"{source.slug}_exported_at"
