"""Trace refunds to sales. A refund's authorisation number equals its sale's capture number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import TOTAL_TYPE
from tallyweave.operators.skew import with_group_stats
from tallyweave.plans.transactions import deduplicate_payments
from tallyweave.workspace import materialize


def refund_trace(txn: DataFrame) -> DataFrame:
    """Return each refund with the first sale that shares its retrieval reference number (RRN).

    ``finding`` is the first applicable of ``no_sale``, ``other_contract``, ``before_sale``,
    ``over_refunded`` (total refunds exceed the sale) and ``traced``. RRNs are compared without
    leading zeros, which spreadsheets strip, and re-exported rows are deduplicated.
    """
    amount = F.col("amount")
    rrn = F.when(amount < 0, F.col("rrn_auth")).otherwise(F.col("rrn_capt"))
    detail_cols = ("row_id", "contract_number", "amount", "created")
    payments = deduplicate_payments(txn.filter(amount != 0)).select(
        *detail_cols, F.ltrim(rrn, F.lit("0")).alias("number")
    )
    stats = {
        "sale": F.min(
            F.when((amount > 0) & (F.col("number") != ""), F.struct(*detail_cols))
        ),
        "refunded": F.sum(F.when(amount < 0, -amount)),
    }
    sale, refunded = F.col("sale"), F.col("refunded")
    finding = (
        F.when(sale.isNull(), "no_sale")
        .when(sale["contract_number"] != F.col("contract_number"), "other_contract")
        .when(sale["created"] > F.col("created"), "before_sale")
        .when(refunded > sale["amount"], "over_refunded")
        .otherwise("traced")
    )
    traced = with_group_stats(materialize(payments, "payments"), ["number"], stats)
    return traced.filter(amount < 0).select(
        *detail_cols,
        sale["row_id"].alias("sale_row_id"),
        sale["amount"].alias("sale_amount"),
        F.when(sale.isNotNull(), refunded).cast(TOTAL_TYPE).alias("sale_refunded"),
        finding.alias("finding"),
    )
