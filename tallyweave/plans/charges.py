"""Detect gateway payment exceptions and duplicate charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import AUTHORISATION, CAPTURE, REFUND, total
from tallyweave.functions.text import strip_text
from tallyweave.functions.times import MICROS_PER_SECOND, epoch_micros
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.ordered import (
    excluding_current_row,
    over_whole_group,
    running_count,
    running_max,
    with_window_measures,
)
from tallyweave.plans.checkout import is_approved_action
from tallyweave.workspace import materialize

_CHARGE_KEY = ("reference", "currency_symbol", "amount")
_TIME_SORT_COLUMNS = ("time", "row_id")


def payment_exceptions(actions: DataFrame) -> DataFrame:
    """Return payments captured beyond their authorisation, refunded beyond their capture, or in
    multiple currencies. Re-exported actions are deduplicated by ID; those without one are all kept.
    """
    trimmed = actions.withColumn("action_id", strip_text("action_id"))
    fallback_key = F.when(F.col("action_id") == "", F.col("row_id"))
    deduplicated = dedup_keep_first(trimmed, ["action_id", fallback_key])

    action_type = F.col("action_type")
    authorised, captured, refunded = (
        total("amount", action_type == kind)
        for kind in (AUTHORISATION, CAPTURE, REFUND)
    )
    currency = F.nullif("currency_symbol", F.lit(""))
    return (
        deduplicated.filter(F.col("is_approved") & (F.col("payment_id") != ""))
        .groupBy("payment_id")
        .agg(
            authorised.alias("authorised"),
            captured.alias("captured"),
            refunded.alias("refunded"),
            (captured > authorised).alias("over_captured"),
            (refunded > captured).alias("over_refunded"),
            (~F.min(currency).eqNullSafe(F.max(currency))).alias("mixed_currency"),
        )
        .filter("over_captured or over_refunded or mixed_currency")
    )


def double_charges(actions: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return captures that duplicate a recent capture under a different payment ID.

    Captures with the same reference, currency and amount are ordered by time, forming runs of
    consecutive rows with the same payment ID. Each row is compared with the capture just before
    its run, which two window passes find without a self-join.
    """
    captures = actions.filter(
        is_approved_action(CAPTURE)
        & (F.col("amount") > 0)
        & (F.col("reference") != "")
        & (F.col("payment_id") != "")
    ).select(
        "row_id",
        "payment_id",
        *_CHARGE_KEY,
        epoch_micros("action_date_utc").alias("time"),
    )
    captures = materialize(captures, "captures").filter(F.col("time").isNotNull())

    capture_measures = {
        "previous": excluding_current_row(
            running_max(F.struct(*_TIME_SORT_COLUMNS, "payment_id"))
        ),
        "captures": over_whole_group(running_count(F.lit(True))),
    }
    candidates = with_window_measures(
        captures, _CHARGE_KEY, _TIME_SORT_COLUMNS, capture_measures
    ).filter("captures > 1")
    candidates = materialize(candidates, "repeated-charges")
    is_run_start = F.col("previous.payment_id") != F.col("payment_id")
    run_measures = {"earlier": running_max(F.when(is_run_start, F.col("previous")))}
    return (
        with_window_measures(candidates, _CHARGE_KEY, _TIME_SORT_COLUMNS, run_measures)
        .filter(
            F.col("time") - F.col("earlier.time") <= within_seconds * MICROS_PER_SECOND
        )
        .select(
            "row_id",
            "reference",
            "payment_id",
            "amount",
            F.col("earlier.row_id").alias("earlier_row_id"),
            F.col("earlier.payment_id").alias("earlier_payment_id"),
        )
    )
