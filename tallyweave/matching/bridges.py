"""Presence matching across the gateway's two reference types.

The gateway records some payments under an order number instead of their contract. Each of these
produces two reconciliation breaks: an order number found only in the gateway, and a contract
missing from it. The processor has both, and stores the order number as its posting reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import CONTRACT_PATTERN
from tallyweave.operators.rows import union_all
from tallyweave.plans.ledger import (
    CHECKOUT_SOURCE,
    CMS_SOURCE,
    GL_SOURCE,
    TXN_SOURCE,
    build_ledger,
)
from tallyweave.plans.presence import match_status


def map_orders_to_contracts(txn: DataFrame) -> DataFrame:
    """Map posting references that are not in contract format to their contract, if it is unique."""
    reference = F.col("way4_ref")
    contract = F.col("contract_number")
    return (
        txn.filter(
            (reference != "") & (contract != "") & ~reference.rlike(CONTRACT_PATTERN)
        )
        .groupBy(reference.alias("reference"))
        .agg(F.min(contract).alias("contract"), F.max(contract).alias("last_contract"))
        .filter("contract = last_contract")
        .drop("last_contract")
    )


def bridged_match_status(
    gl: DataFrame, actions: DataFrame, txn: DataFrame, cms: DataFrame
) -> DataFrame:
    """Compute ``match_status`` after mapping gateway order numbers to their contracts."""
    # Pre-aggregate so that the pooled reference, a hot key, enters the join as a single row.
    reference_totals = actions.groupBy("reference").agg(
        F.sum("settlement_amount").alias("amount")
    )
    gateway_ledger = reference_totals.join(
        map_orders_to_contracts(txn), "reference", "left"
    ).select(
        F.lit(CHECKOUT_SOURCE.group).alias("report_group"),
        F.coalesce("contract", "reference").alias("match_key"),
        "amount",
    )
    non_gateway_ledger = build_ledger(
        [gl, txn, cms], [GL_SOURCE, TXN_SOURCE, CMS_SOURCE]
    )
    return match_status(union_all([gateway_ledger, non_gateway_ledger]))
