"""Predict which transactions will fail to post, so they can be followed up before period close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.times import timestamp_ntz_literal
from tallyweave.models.classifier import evidence, train_classifier, with_probability
from tallyweave.plans.transactions import is_not_posted, is_posted


def posting_failure_model(
    txn: DataFrame, model_path: str, train_before: str
) -> DataFrame:
    """Train on transactions created before ``train_before`` and score later ones for ``risk``."""
    labeled_df = txn.filter(is_posted() | is_not_posted()).select(
        "row_id",
        is_not_posted().cast("int").alias("not_posted"),
        "created",
        posting_features(),
    )
    is_training = F.col("created") < timestamp_ntz_literal(train_before)
    train_classifier(
        labeled_df.filter(is_training).withColumnRenamed("not_posted", "label"),
        model_path,
    )
    return with_probability(
        labeled_df.filter(~is_training).drop("created"), model_path, "risk"
    )


def posting_features() -> Column:
    """Build the features available when a transaction is created.

    References are excluded because they are assigned at posting and would leak the label.
    """
    return evidence(
        {
            "payment_type": F.lower("payment_type"),
            "hour": F.hour("created"),
            "size": F.floor(F.log2(F.abs("amount") + 1)),
            "product": F.upper(F.regexp_extract("contract_number", "[A-Za-z]", 0)),
        }
    )
