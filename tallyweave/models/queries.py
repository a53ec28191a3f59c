"""Run the models on a data directory, training on rows before ``as_of`` and scoring the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.feeds import CHECKOUT, GL, TXN
from tallyweave.models import anomalies, forecast, posting_risk, reviews
from tallyweave.plans.checkout import gateway_actions
from tallyweave.plans.gl import clean_gl
from tallyweave.plans.transactions import clean_transactions
from tallyweave.sources.tables import load_raw, table_path
from tallyweave.workspace import create_scratch_path


def review_match_model(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-01"
) -> DataFrame:
    """Predict the match probability of reviews that are undecided or opened from ``as_of`` on."""
    return reviews.review_match_model(
        spark.read.parquet(table_path(data_dir, reviews.REVIEWS_TABLE)),
        load_raw(spark, data_dir, GL),
        load_raw(spark, data_dir, TXN),
        create_scratch_path(spark, "review-model"),
        as_of,
    )


def posting_failure_model(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-01"
) -> DataFrame:
    """Predict the posting failure risk of transactions created on or after ``as_of``."""
    txn = clean_transactions(load_raw(spark, data_dir, TXN))
    return posting_risk.posting_failure_model(
        txn, create_scratch_path(spark, "posting-model"), as_of
    )


def capture_forecast(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-17"
) -> DataFrame:
    """Return two weeks of forecast and actual daily captures per currency."""
    return forecast.capture_forecast(
        gateway_actions(load_raw(spark, data_dir, CHECKOUT)), as_of
    )


def journal_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all journal lines by anomaly score, giving extra weight to manual entries."""
    return anomalies.journal_anomaly_ranking(clean_gl(load_raw(spark, data_dir, GL)))
