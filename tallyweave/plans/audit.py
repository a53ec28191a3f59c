"""Audit reports built from the cleaned general ledger (GL)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import TOTAL_TYPE
from tallyweave.operators.ordered import nulls_last, running_sum, with_window_measures
from tallyweave.workspace import materialize


def gl_account_balances(gl: DataFrame) -> DataFrame:
    """Compute the running balance per account, in booking order with null dates last."""
    lines = materialize(
        gl.select("row_id", "account", "gl_date", "amount"), "account-lines"
    )
    order_by = [*nulls_last("gl_date"), "row_id"]
    balances = with_window_measures(
        lines, ["account"], order_by, {"balance": running_sum("amount")}
    )
    return balances.withColumn("balance", F.col("balance").cast(TOTAL_TYPE))


def gl_audit_sample(
    gl: DataFrame, interval: int | Decimal = 25_000, start: int | Decimal = 12_500
) -> DataFrame:
    """Select journal lines using systematic monetary-unit sampling.

    Absolute amounts are accumulated in file order. A line is selected if its range of the running
    total contains a sampling point: ``start`` or any multiple of ``interval`` after it. Larger
    lines are more likely to be selected, and lines of at least ``interval`` always are.
    """
    if not 0 < start <= interval:
        raise ValueError("start must lie within the first interval")

    def count_sample_points(upper_bound: Column) -> Column:
        return F.call_function("div", upper_bound + (interval - start), F.lit(interval))

    lines = materialize(gl.select("row_id", "reference", "amount"), "audit-lines")
    abs_amount = F.abs("amount")
    running_total = F.col("running_total").cast(TOTAL_TYPE)
    hits = count_sample_points(running_total) - count_sample_points(
        running_total - abs_amount
    )
    return (
        with_window_measures(
            lines, [], ["row_id"], {"running_total": running_sum(abs_amount)}
        )
        .withColumns({"running_total": running_total, "hits": hits})
        .filter(F.col("hits") > 0)
    )
