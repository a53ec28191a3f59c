"""Resolve the contract for each capture that kiosks send under a single pooled reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import CAPTURE, MONEY_TYPE, TOTAL_TYPE, total
from tallyweave.functions.times import MICROS_PER_SECOND
from tallyweave.matching.closest import match_closest_pairs
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.workspace import materialize

POOLED_REFERENCE = "900-P-00000000"
_PAYMENT_KEY = ["payment_id", "lone_row_id"]


def pooled_capture_resolution(
    actions: DataFrame,
    txn: DataFrame,
    pooled_reference: str = POOLED_REFERENCE,
    within_seconds: int = 300,
) -> DataFrame:
    """Return each approved pooled capture with its payment amount and matched transaction.

    A payment's time is that of its first approved action. Its amount is the sum of its captures,
    deduplicated by amount and time. An action without a payment id is treated as its own payment.
    A payment can match a transaction of the same amount that is at most ``within_seconds`` away and
    not linked to another gateway reference. Matching is one-to-one, closest in time first.
    """
    reference = F.col("reference")
    is_capture = F.col("action_type") == CAPTURE
    fallback_key = (
        F.when(F.col("payment_id") == "", F.col("row_id"))
        .otherwise(0)
        .alias("lone_row_id")
    )
    approved = actions.filter(
        F.col("is_approved") & (reference == pooled_reference)
    ).select(
        "row_id", "payment_id", fallback_key, "action_type", "amount", "action_date_utc"
    )
    approved = materialize(approved, "pooled-actions")
    payments = (
        approved.groupBy(*approved.columns[1:])
        .agg(F.min("row_id").alias("row_id"))
        .groupBy(*_PAYMENT_KEY)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min("action_date_utc").alias("time"),
            total("amount", is_capture).alias("payment_amount"),
        )
    )
    payments = materialize(payments, "pooled-payments")

    other_refs = actions.filter(~reference.isin("", pooled_reference)).select(
        reference.alias("way4_ref")
    )
    deduped_txn = dedup_keep_first(txn, ["contract_number", "rrn_capt", "amount"])
    unmatched_txn = salted_lookup_join(
        deduped_txn, other_refs.distinct(), ["way4_ref"], "anti", made_from=txn
    )
    unmatched_txn = unmatched_txn.select(
        "row_id", "contract_number", "amount", "created"
    )
    unmatched_txn = materialize(unmatched_txn, "open-transactions")

    matcher_inputs = [
        _to_matcher_input(payments, False, "first_row_id", "payment_amount", "time"),
        _to_matcher_input(unmatched_txn, True, "row_id", "amount", "created"),
    ]
    pairs = match_closest_pairs(
        union_all(matcher_inputs), within_seconds * MICROS_PER_SECOND
    )
    pairs = pairs.select("txn_row_id", "cms_row_id").toDF("first_row_id", "txn_row_id")
    contracts = unmatched_txn.select(
        F.col("row_id").alias("txn_row_id"), "contract_number"
    )
    resolved = payments.join(
        pairs.join(contracts, "txn_row_id"), "first_row_id", "left"
    )
    return salted_lookup_join(
        approved.filter(is_capture), resolved, _PAYMENT_KEY, "inner"
    ).select(
        F.col("row_id").alias("checkout_row_id"),
        "payment_id",
        "payment_amount",
        "txn_row_id",
        "contract_number",
    )


def _to_matcher_input(
    df: DataFrame, is_posting: bool, id_col: str, amount_col: str, time_col: str
) -> DataFrame:
    """Project rows to the closest-pair matcher's schema, using the amount as the grouping key."""
    return df.filter(F.col(amount_col) > 0).select(
        F.lit(is_posting).alias("is_posting"),
        F.col(id_col).alias("row_id"),
        F.col(amount_col).cast(TOTAL_TYPE).cast("string").alias("contract_number"),
        F.lit(1).cast(MONEY_TYPE).alias("amount"),
        F.col(time_col).alias("time"),
    )
