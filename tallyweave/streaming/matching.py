"""Cross-feed streaming jobs that track fully matched references and overdue postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import CHECKOUT, CMS, GL, TXN
from tallyweave.functions.labels import count_available_sources
from tallyweave.matching.postings import (
    get_posted_transactions,
    get_dated_postings,
    with_next_posting,
)
from tallyweave.operators.rows import union_all
from tallyweave.plans.checkout import gateway_actions
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import journal_lines_with_references
from tallyweave.plans.ledger import SOURCES, build_ledger
from tallyweave.plans.transactions import clean_transactions
from tallyweave.sources.store import Changes, TableStore, append, upsert
from tallyweave.streaming.runner import read_feed_stream, start_merge_query
from tallyweave.workspace import materialize

COMPLETION_TABLE = "match_completion"
ALERTS_TABLE = "open_alerts"
POSTINGS_TABLE = "postings"
_CONTRACT_KEY = ("contract_number",)


def start_match_completion(
    spark: SparkSession,
    gl_inbox: str,
    checkout_inbox: str,
    txn_inbox: str,
    cms_inbox: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each reference's first-seen time per source and completion time.

    A reference is complete once every source has reported it.
    """
    ledger_df = build_ledger(
        [
            journal_lines_with_references(read_feed_stream(spark, GL, gl_inbox)),
            gateway_actions(read_feed_stream(spark, CHECKOUT, checkout_inbox)),
            clean_transactions(read_feed_stream(spark, TXN, txn_inbox)),
            clean_cms(read_feed_stream(spark, CMS, cms_inbox)),
        ]
    )
    first_seen = {
        f"{s.slug}_seen_at": F.min(F.when(s.owns_row(), F.col("exported_at")))
        for s in SOURCES
    }
    source_count = count_available_sources(
        ts.isNotNull().cast("int") for ts in first_seen.values()
    )
    completion_df = ledger_df.groupBy("match_key").agg(
        *(ts.alias(name) for name, ts in first_seen.items()),
        source_count.alias("available_count"),
        F.when(source_count == len(SOURCES), F.greatest(*first_seen.values())).alias(
            "completed_at"
        ),
    )
    return start_merge_query(
        completion_df,
        output,
        lambda _, updates_df: {COMPLETION_TABLE: upsert(updates_df, ["match_key"])},
        every,
    )


def start_unsettled_alerts(
    spark: SparkSession,
    txn_inbox: str,
    cms_inbox: str,
    output: str,
    every: str | None = None,
    grace_hours: int = 72,
) -> StreamingQuery:
    """Start alerting on transactions flagged as posted that have no posting within ``grace_hours``.

    An alert is opened with a due time when its transaction arrives. A posting within the grace
    period resolves it, whether that posting is ingested before the transaction or long after.
    """
    transactions_df = get_posted_transactions(
        clean_transactions(read_feed_stream(spark, TXN, txn_inbox))
    )
    transactions_df = transactions_df.withColumn(
        "due_at", F.col("start") + F.make_dt_interval(hours=F.lit(grace_hours))
    )
    postings_df = get_dated_postings(clean_cms(read_feed_stream(spark, CMS, cms_inbox)))

    def merge_batch(store: TableStore, batch_df: DataFrame) -> Changes:
        batch_df = materialize(batch_df, "alert-events")
        is_posting = F.col("posted_at").isNotNull()
        return _update_alerts(
            store,
            batch_df.filter(~is_posting).select(*transactions_df.columns),
            batch_df.filter(is_posting).select(*postings_df.columns),
        )

    return start_merge_query(
        union_all([transactions_df, postings_df]), output, merge_batch, every
    )


def read_open_alerts(store: TableStore) -> DataFrame:
    """Read the open alerts. Those whose ``due_at`` has passed are overdue."""
    return (
        store.read(ALERTS_TABLE).drop("start").withColumnRenamed("row_id", "txn_row_id")
    )


def _update_alerts(
    store: TableStore, transactions_df: DataFrame, postings_df: DataFrame
) -> Changes:
    def read_by_contract(table: str, lookup_df: DataFrame) -> list[DataFrame]:
        return [store.read_matching(table, lookup_df)] if table in store.tables else []

    candidate_alerts_df = union_all(
        [
            transactions_df.withColumn("is_new", F.lit(True)),
            *read_by_contract(ALERTS_TABLE, postings_df),
        ]
    )
    candidate_postings_df = union_all(
        [postings_df, *read_by_contract(POSTINGS_TABLE, transactions_df)]
    )
    is_settled = (F.col("posted_at") <= F.col("due_at")).eqNullSafe(True)
    alert_updates_df = (
        with_next_posting(candidate_alerts_df, candidate_postings_df)
        .filter(is_settled != F.col("is_new").isNotNull())
        .select(*transactions_df.columns, is_settled.alias("settled"))
    )
    return {
        ALERTS_TABLE: upsert(
            alert_updates_df, ["row_id"], "settled", found_by=_CONTRACT_KEY
        ),
        POSTINGS_TABLE: append(postings_df, found_by=_CONTRACT_KEY),
    }
