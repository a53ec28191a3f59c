"""Clean payment gateway actions and aggregate them into payment and settlement reports.

Amounts are summed across currencies unless documented otherwise. ``row_count`` and
``total_rows`` count only actions with a non-null ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT
from tallyweave.functions.money import (
    CAPTURE,
    REFUND,
    is_approved,
    settlement_amount,
    signed_totals,
    to_amount,
    total,
)
from tallyweave.functions.text import or_empty, recon_key, strip_text
from tallyweave.functions.times import format_date, format_month, parse_timestamp
from tallyweave.operators.rows import with_derived_columns
from tallyweave.operators.skew import with_group_stats
from tallyweave.operators.summaries import kpi_table
from tallyweave.sources.tables import conform_to_feed

PAYMENT_KEY = ("reference", "payment_id")
CONTROL_COLUMNS = ("actions", "captured", "refunded")
_LABEL_COLUMNS = (
    "action_type",
    "response_description",
    "payment_method_name",
    "currency_symbol",
)


def gateway_actions(raw: DataFrame) -> DataFrame:
    """Parse actions and add signed settlement amounts. Needs no shuffle and supports streaming."""
    typed = conform_to_feed(raw, CHECKOUT).withColumns(
        {
            **{name: strip_text(name) for name in (*PAYMENT_KEY, *_LABEL_COLUMNS)},
            "amount": to_amount("amount"),
            "action_date_utc": parse_timestamp("action_date_utc"),
        }
    )
    approved = is_approved("response_description")
    return with_derived_columns(
        typed,
        {
            "action_date": format_date("action_date_utc"),
            "is_approved": approved,
            "settlement_amount": settlement_amount("action_type", approved, "amount"),
        },
    )


def with_latest_action_date(
    actions: DataFrame,
    keys: Sequence[str] = PAYMENT_KEY,
    timestamp_col: str = "action_date_utc",
) -> DataFrame:
    """Add the payment's latest action date to each row, or null if all its timestamps are null."""
    with_latest = with_group_stats(actions, keys, {"_latest": F.max(timestamp_col)})
    return with_derived_columns(
        with_latest, {"latest_action_date": format_date("_latest")}
    ).drop("_latest")


def clean_checkout(raw: DataFrame) -> DataFrame:
    """Parse all actions and build ``recon_key`` from the payment key and its latest action date."""
    actions = with_latest_action_date(gateway_actions(raw))
    return with_derived_columns(
        actions, {"recon_key": recon_key(*PAYMENT_KEY, "latest_action_date")}
    )


def is_approved_action(action_type: str) -> Column:
    """Return a predicate matching parsed actions that are approved and of the given type."""
    return F.col("is_approved") & (F.col("action_type") == action_type)


def payment_recon(actions: DataFrame) -> DataFrame:
    """Return one row per payment with its totals by sign, first currency and date range."""
    return payment_totals(actions).drop(*CONTROL_COLUMNS)


def payment_totals(actions: DataFrame) -> DataFrame:
    """Return ``payment_recon`` plus the ``CONTROL_COLUMNS`` required by ``payments_summary``."""
    latest_date = format_date(F.max("action_date_utc"))
    return actions.groupBy(*PAYMENT_KEY).agg(
        recon_key(*PAYMENT_KEY, latest_date).alias("recon_key"),
        latest_date.alias("latest_action_date"),
        F.min_by("currency_symbol", "row_id").alias("currency"),
        *signed_totals("settlement_amount"),
        F.count("action_id").alias("total_rows"),
        F.min("action_date_utc").alias("first_date"),
        F.max("action_date_utc").alias("last_date"),
        F.count("*").alias("actions"),
        total("amount", is_approved_action(CAPTURE)).alias("captured"),
        total("amount", is_approved_action(REFUND)).alias("refunded"),
    )


def unmatched_captures(payments: DataFrame) -> DataFrame:
    """Return payments that were captured and never refunded."""
    return payments.filter(_is_one_sided("capture_amount", "refund_amount"))


def unmatched_refunds(payments: DataFrame) -> DataFrame:
    """Return payments that were refunded without a capture."""
    return payments.filter(_is_one_sided("refund_amount", "capture_amount"))


def unmatched_payments(payments: DataFrame) -> DataFrame:
    """Return unmatched captures and refunds in one pass, labelled by a ``side`` column."""
    side = F.when(_is_one_sided("capture_amount", "refund_amount"), "capture").when(
        _is_one_sided("refund_amount", "capture_amount"), "refund"
    )
    return payments.withColumn("side", side).filter(F.col("side").isNotNull())


def checkout_by_action_type(actions: DataFrame) -> DataFrame:
    """Aggregate volume and settlement by action type and response."""
    return _volume_by(actions, "action_type", "response_description")


def checkout_by_payment_method(actions: DataFrame) -> DataFrame:
    """Aggregate volume and settlement by payment method."""
    return _volume_by(actions, "payment_method_name")


def checkout_daily(actions: DataFrame) -> DataFrame:
    """Aggregate daily inflows and outflows, keeping null dates so rows sum to the grand total."""
    return actions.groupBy("action_date").agg(
        F.count("action_id").alias("row_count"), *signed_totals("settlement_amount")
    )


def checkout_summary(actions: DataFrame) -> DataFrame:
    """Compute control totals, classifying captures and refunds by action type rather than sign."""
    return payments_summary(payment_totals(actions))


def payments_summary(payments: DataFrame) -> DataFrame:
    """Compute ``checkout_summary`` from the output of ``payment_totals``."""
    return kpi_table(
        payments,
        {
            "Total rows": total("actions"),
            "Approved capture amount": total("captured"),
            "Approved refund amount": total("refunded"),
            "Net settlement amount": total("captured") - total("refunded"),
            "Unmatched capture payments": F.count_if(
                _is_one_sided("capture_amount", "refund_amount")
            ),
            "Unmatched refund payments": F.count_if(
                _is_one_sided("refund_amount", "capture_amount")
            ),
        },
    )


def settlement_by_currency(actions: DataFrame) -> DataFrame:
    """Aggregate payment count and net settlement by month and method, with subtotals per currency.

    Rolled-up columns are null in subtotal rows; undated actions have the month ``''``.
    """
    currency = "currency_symbol"
    month = "month"
    method = "payment_method_name"
    grouping_sets = [
        [currency, month, method],
        [currency, month],
        [currency, method],
        [currency],
    ]
    return (
        actions.withColumn(month, or_empty(format_month("action_date")))
        .groupingSets(grouping_sets, currency, month, method)
        .agg(
            F.count_distinct(*PAYMENT_KEY).alias("payment_count"),
            total("settlement_amount").alias("net_amount"),
        )
    )


def _is_one_sided(positive_col: str, zero_col: str) -> Column:
    return (F.col(positive_col) > 0) & (F.col(zero_col) == 0)


def _volume_by(actions: DataFrame, *keys: str) -> DataFrame:
    return actions.groupBy(*keys).agg(
        F.count("action_id").alias("row_count"),
        total("amount").alias("amount"),
        total("settlement_amount").alias("settlement_amount"),
    )
