"""Predict whether a journal line matches a transaction, using past review verdicts as labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import normalize_alphanumeric
from tallyweave.functions.times import timestamp_ntz_literal
from tallyweave.models.classifier import (
    bucketize,
    evidence,
    train_classifier,
    with_probability,
)
from tallyweave.operators.rows import require_columns
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.plans.gl import journal_lines_with_references
from tallyweave.plans.transactions import clean_transactions
from tallyweave.workspace import materialize

REVIEWS_TABLE = "match_reviews"
_PAIR_ID_COLUMNS = ("review_id", "gl_row_id", "txn_row_id")


def review_match_model(
    reviews: DataFrame,
    gl_raw: DataFrame,
    txn_raw: DataFrame,
    model_path: str,
    train_before: str,
) -> DataFrame:
    """Train on the decided reviews opened before ``train_before`` and score all the others."""
    pairs = materialize(
        build_review_features(reviews, gl_raw, txn_raw), "review-evidence"
    )
    is_training = (F.col("opened_at") < timestamp_ntz_literal(train_before)) & F.col(
        "verdict"
    ).isin(0, 1)
    train_classifier(
        pairs.filter(is_training).withColumnRenamed("verdict", "label"), model_path
    )
    scoring_df = pairs.filter(~is_training.eqNullSafe(True)).select(
        *_PAIR_ID_COLUMNS, "evidence"
    )
    return with_probability(scoring_df, model_path, "score")


def build_review_features(
    reviews: DataFrame, gl_raw: DataFrame, txn_raw: DataFrame
) -> DataFrame:
    """Build reference, amount and date similarity features for each review's pair of rows."""
    columns = (*_PAIR_ID_COLUMNS, "opened_at", "verdict")
    require_columns(reviews, columns, REVIEWS_TABLE)
    lines = journal_lines_with_references(gl_raw).select(
        F.col("row_id").alias("gl_row_id"),
        "description",
        "reference",
        F.col("amount").alias("booked"),
        "gl_date",
    )
    payments = clean_transactions(txn_raw).select(
        F.col("row_id").alias("txn_row_id"),
        "contract_number",
        F.col("amount").alias("paid"),
        "created",
    )
    pairs = salted_lookup_join(
        reviews.select(*columns), payments, ["txn_row_id"], identity=["review_id"]
    )
    pairs = salted_lookup_join(
        materialize(pairs, "reviews"), lines, ["gl_row_id"], identity=["review_id"]
    )

    lag_days = F.datediff(F.col("gl_date").cast("date"), F.col("created").cast("date"))
    features_df = pairs.withColumns(
        {
            "key_fit": _reference_agreement(),
            "amount_fit": _amount_agreement(),
            "lag": bucketize(lag_days, (-2, -1, 0, 3, 7, 21)),
        }
    )
    features = {name: F.col(name) for name in ("key_fit", "amount_fit", "lag")}
    features["both_fits"] = F.concat_ws(" and ", "key_fit", "amount_fit")
    return features_df.select(*columns, evidence(features))


def _reference_agreement() -> Column:
    contract = normalize_alphanumeric("contract_number")
    reference = normalize_alphanumeric("reference")
    return (
        F.when(contract.isNull() | reference.isNull() | (contract == ""), "unknown")
        .when(normalize_alphanumeric("description").contains(contract), "named")
        .when(F.levenshtein(reference, contract, 2) >= 0, "mistyped")
        .when(reference.rlike(r"\A\d{3}[A-Z]0*[1-9]"), "other contract")
        .otherwise("no contract")
    )


def _amount_agreement() -> Column:
    booked = F.nullif("booked", F.lit(0))
    paid = F.nullif("paid", F.lit(0))
    abs_diff = F.abs(booked - paid)
    return (
        F.when(abs_diff.isNull(), "unknown")
        .when(abs_diff == 0, "equal")
        .when(booked == -paid, "opposite")
        .when(abs_diff <= 1, "within one")
        .when(abs_diff <= F.abs(paid) / 20, "close")
        .otherwise("different")
    )
