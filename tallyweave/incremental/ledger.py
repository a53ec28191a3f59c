"""Maintain the unified ledger incrementally and find closed days restated by late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.feeds import FEEDS, FeedExports, FeedPaths
from tallyweave.functions.money import total
from tallyweave.functions.text import recon_key
from tallyweave.functions.times import to_period, timestamp_ntz_literal
from tallyweave.incremental.deliveries import merge_pending
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.plans.checkout import PAYMENT_KEY, gateway_actions
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import DUPLICATE_KEY, clean_gl
from tallyweave.plans.ledger import CHECKOUT_SOURCE, GL_SOURCE, Source, build_ledger
from tallyweave.plans.transactions import clean_transactions
from tallyweave.sources.store import Changes, TableStore, append, upsert
from tallyweave.workspace import materialize

LEDGER = "ledger"
PAYMENTS = "payments"
ARRIVALS = "arrivals"
_ROW_KEY = ("report_group", "row_id")
_PARTITION_COLUMNS = ("report_group", "period")
# Per-row state needed to merge later batches: the deduplication key or the payment ID.
_STATE_COLUMNS = ("line_key", "payment_id")


def run_ledger_restatement(
    spark: SparkSession, inputs: FeedPaths, output: str, closed_before: str
) -> DataFrame:
    """Merge rows exported before a close, then late-arriving rows, and return the restated days.

    ``closed_before`` is the exclusive end date of the closed period, as ``yyyy-MM-dd``.
    """
    store = TableStore(spark, output)
    is_on_time = F.col("exported_at") < timestamp_ntz_literal(closed_before)
    batch_key = F.when(is_on_time, "before the close").otherwise("since the close")
    merge_pending(store, list(zip(FEEDS, inputs)), _build_changes, batch_key)
    return restated_days(store, closed_before)


def merge_ledger(store: TableStore, batch_id: str, exports: FeedExports) -> bool:
    """Merge a batch of raw rows, unless already merged. Batches may arrive in any order.

    Besides inserting rows, this deletes journal lines superseded by duplicates in the batch and
    updates ``recon_key`` on stored actions of its payments. Unaffected months are not read or
    written.
    """
    return store.apply(batch_id, lambda: _build_changes(store, *exports))


def read_ledger(store: TableStore) -> DataFrame:
    """Read the unified ledger of all rows merged so far, including each row's ``period``."""
    return store.read(LEDGER).drop(*_STATE_COLUMNS)


def restated_days(store: TableStore, closed_before: str) -> DataFrame:
    """Return closed days that have late-arriving rows, with totals before and after restatement."""
    is_late = F.col("exported_at") >= timestamp_ntz_literal(closed_before)
    restated_periods_df = store.read(ARRIVALS).filter(
        is_late & (F.col("period") < closed_before)
    )
    return (
        store.read(LEDGER)
        .filter(F.col("period").isin(_collect_periods(restated_periods_df)))
        .filter(F.col("transaction_date") < closed_before)
        .groupBy("report_group", "transaction_date")
        .agg(
            F.count_if(~is_late).alias("rows_before"),
            total("amount", ~is_late).alias("amount_before"),
            F.count("*").alias("rows_after"),
            total("amount").alias("amount_after"),
        )
        .filter("rows_after > rows_before")
    )


def _build_changes(
    store: TableStore,
    gl: DataFrame,
    checkout: DataFrame,
    txn: DataFrame,
    cms: DataFrame,
) -> Changes:
    lines_df = clean_gl(gl).withColumn("line_key", F.struct(*DUPLICATE_KEY))
    cleaned_dfs = [
        lines_df,
        gateway_actions(checkout),
        clean_transactions(txn),
        clean_cms(cms),
    ]
    batch_df = build_ledger(cleaned_dfs, also=_STATE_COLUMNS).withColumn(
        "period", to_period("transaction_date")
    )
    batch_df = materialize(batch_df, "ledger-news")
    is_gl = GL_SOURCE.owns_row()
    is_checkout = CHECKOUT_SOURCE.owns_row()

    payments_df = materialize(
        _merge_payments(store, batch_df.filter(is_checkout)), "payments"
    )
    update_dfs = [
        batch_df.filter(~is_gl & ~is_checkout).withColumn("is_displaced", F.lit(False)),
        _resolve_duplicate_lines(store, batch_df.filter(is_gl)),
        _assign_action_keys(store, batch_df.filter(is_checkout), payments_df),
    ]
    changes_df = (
        union_all(update_dfs)
        .fillna({"is_displaced": False})
        .hint("rebalance", *_PARTITION_COLUMNS)
    )
    return {
        LEDGER: upsert(
            changes_df, _ROW_KEY, "is_displaced", _PARTITION_COLUMNS, found_by=()
        ),
        PAYMENTS: upsert(payments_df.drop("outdated"), PAYMENT_KEY),
        ARRIVALS: append(
            batch_df.groupBy("period").agg(F.max("exported_at").alias("exported_at"))
        ),
    }


def _resolve_duplicate_lines(store: TableStore, lines_df: DataFrame) -> DataFrame:
    """Deduplicate incoming journal lines against stored ones, keeping the lowest ``row_id``.

    Return the lines to insert, plus the stored lines they supersede, flagged for deletion.
    """
    if LEDGER not in store.tables:
        return lines_df
    stored_df = _read_ledger_partitions(store, GL_SOURCE, lines_df).select(
        "line_key", F.struct("*").alias("rival")
    )
    joined_df = lines_df.join(stored_df, "line_key", "left")
    inserts_df = materialize(
        joined_df.filter("rival is null or row_id < rival.row_id"), "winning-lines"
    )
    deletes_df = inserts_df.filter("rival is not null").select("rival.*")
    return union_all(
        [inserts_df.drop("rival"), deletes_df.withColumn("is_displaced", F.lit(True))]
    )


def _merge_payments(store: TableStore, actions_df: DataFrame) -> DataFrame:
    """Merge each incoming payment's latest date and periods with its stored state.

    The ``outdated`` column lists the periods in which the stored ``recon_key`` is now stale.
    """
    updates_df = actions_df.groupBy(*PAYMENT_KEY).agg(
        F.max("transaction_date").alias("latest"),
        F.collect_set("period").alias("periods"),
    )
    stored_df = store.read_matching(PAYMENTS, updates_df).toDF(
        *PAYMENT_KEY, "known", "stored_in"
    )
    latest_date = F.greatest("latest", "known")
    return updates_df.join(stored_df, list(PAYMENT_KEY), "left").select(
        *PAYMENT_KEY,
        latest_date.alias("latest"),
        F.coalesce(F.array_union("periods", "stored_in"), "periods").alias("periods"),
        F.when(~latest_date.eqNullSafe(F.col("known")), F.col("stored_in")).alias(
            "outdated"
        ),
    )


def _assign_action_keys(
    store: TableStore, actions_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    def with_recon_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        joined_df = salted_lookup_join(
            df, lookup_df.select(*PAYMENT_KEY, "latest"), PAYMENT_KEY, "inner"
        )
        return joined_df.withColumn(
            "recon_key", recon_key(*PAYMENT_KEY, "latest")
        ).drop("latest")

    if LEDGER not in store.tables:
        return with_recon_key(actions_df, payments_df)
    changed_payments_df = payments_df.filter("outdated is not null")
    stored_actions_df = _read_ledger_partitions(
        store,
        CHECKOUT_SOURCE,
        changed_payments_df.select(F.explode("outdated").alias("period")),
    )
    return union_all(
        [
            with_recon_key(actions_df, payments_df),
            with_recon_key(stored_actions_df, changed_payments_df),
        ]
    )


def _read_ledger_partitions(
    store: TableStore, source: Source, periods_df: DataFrame
) -> DataFrame:
    return store.read(LEDGER).filter(
        source.owns_row() & F.col("period").isin(_collect_periods(periods_df))
    )


def _collect_periods(df: DataFrame) -> list[str]:
    return [row.period for row in df.select("period").distinct().collect()]
