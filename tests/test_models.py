"""Tests that models are accurate on held-out data and free of data leakage."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, GL, TXN
from tallyweave.models import posting_risk, queries
from tallyweave.plans.queries import txn_clean
from tests.support.results import rows, run_statement
from tests.support.tables import A, parse_rows, worked_example, write_folder


def area_under_curve(predictions):
    """Compute ROC AUC from (score, label) pairs."""
    negatives = sorted(score for score, label in predictions if label == 0)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, y in predictions
        if y == 1
    ]
    return mean(doubled_ranks) / 2 / len(negatives)


def test_review_model_meets_holdout_auc_threshold(spark, large_data):
    reviews_df = spark.read.parquet(f"{large_data}/match_reviews.parquet")
    scored_df = queries.review_match_model(spark, large_data).join(
        reviews_df, "review_id"
    )
    predictions = rows(scored_df, "score", "verdict")
    assert (
        len(predictions)
        == reviews_df.filter("verdict is null or opened_at >= '2025-04-01'").count()
    )
    assert area_under_curve(predictions) >= 0.94


def test_review_model_ignores_holdout_labels_and_handles_missing_rows(spark, tmp_path):
    def score_reviews(holdout_verdict):
        history = [(3, 1, 1, 1), (3, 3, 2, 0), (3, 1, 1, None)]
        holdout = [
            (4, gl_id, txn_id, holdout_verdict)
            for gl_id, txn_id in ((1, 1), (3, 2), (4, 99))
        ]
        reviews = [
            dict(
                review_id=n,
                opened_at=datetime(2025, m, 1),
                gl_row_id=g,
                txn_row_id=t,
                verdict=v,
            )
            for n, (m, g, t, v) in enumerate(history + holdout)
        ]
        data_dir = write_folder(
            tmp_path / str(holdout_verdict), reviews=reviews, **worked_example()
        )
        return dict(
            rows(queries.review_match_model(spark, data_dir), "review_id", "score")
        )

    scores = score_reviews(0)
    assert scores == pytest.approx(score_reviews(1))
    assert scores.keys() == {2, 3, 4, 5}
    assert 1 >= scores[2] == scores[3] > scores[5] > scores[4] >= 0


def test_posting_risk_meets_holdout_auc_threshold(spark, large_data):
    scored_df = queries.posting_failure_model(spark, large_data)
    assert area_under_curve(rows(scored_df, "risk", "not_posted")) >= 0.72


def test_posting_risk_has_no_target_leakage(spark, odd_data, tmp_path):
    txn_df = txn_clean(spark, odd_data)
    is_holdout = F.col("created_date") >= "2025-04-01"
    flipped_label = F.when(is_holdout, 1 - F.col("is_way4_posted")).otherwise(
        F.col("is_way4_posted")
    )
    blank_columns = dict.fromkeys(("way4_ref", "rrn_auth", "rrn_capt"), F.lit(""))

    def predict_risks(clean_df):
        scored_df = posting_risk.posting_failure_model(
            clean_df, str(tmp_path), "2025-04-01"
        )
        return dict(rows(scored_df, "row_id", "risk"))

    perturbed_risks = predict_risks(
        txn_df.withColumns({"is_way4_posted": flipped_label, **blank_columns})
    )
    assert perturbed_risks and predict_risks(txn_df) == pytest.approx(perturbed_risks)


def test_posting_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, txn=parse_rows(TXN, ";;;;;Never seen;x;2025-04-02")
    )
    assert rows(queries.posting_failure_model(spark, data_dir)) == [(1, 1, 0.5)]


def test_forecast_outperforms_mean_baseline(spark, large_data):
    daily_totals = Counter()
    for action in run_statement("checkout_clean", large_data):
        is_capture = action["is_approved"] and action["action_type"] == "Capture"
        if is_capture and action["currency_symbol"] == "USD" and action["action_date"]:
            daily_totals[action["action_date"]] += float(action["amount"])
    baseline = mean(
        amount for day, amount in daily_totals.items() if day < "2025-04-17"
    )

    forecasts = (
        queries.capture_forecast(spark, large_data)
        .filter("currency_symbol = 'USD'")
        .collect()
    )
    actual = [daily_totals[row.action_date] for row in forecasts]
    assert [float(row.actual_amount) for row in forecasts] == pytest.approx(actual)
    error = sum(
        abs(row.forecast_amount - amount) for row, amount in zip(forecasts, actual)
    )
    assert len(forecasts) == 14 and error <= 0.6 * sum(
        abs(baseline - amount) for amount in actual
    )


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_data(spark, tmp_path):
    def make_capture(currency, days_back, amount):
        day = date(2025, 4, 17) - timedelta(days_back)
        return f";;;Capture;Approved;;{currency};{amount};{day}"

    captures = [
        make_capture("", lag, 100 * (lag % 7)) for lag in range(1, 43) if lag % 7
    ]
    captures += [make_capture("NEW", lag, 5) for lag in range(-3, 28)]
    captures += [make_capture("OLD", lag, 5) for lag in range(897, 932)]
    captures += [make_capture("NEG", lag, -5) for lag in range(1, 30)]
    data_dir = write_folder(
        tmp_path, checkout=parse_rows(CHECKOUT, *captures, make_capture("", 0, 10**9))
    )

    forecasts = sorted(rows(queries.capture_forecast(spark, data_dir)))
    assert Counter(row[0] for row in forecasts) == {"": 14, "NEG": 14, "OLD": 14}
    expected = (
        [100 * (-days_ahead % 7) for days_ahead in range(14)] + [0] * 14 + [5] * 14
    )
    assert [row[3] for row in forecasts] == pytest.approx(expected)
    assert [row[2] for row in forecasts[:2]] == [10**9, 0]


def test_injected_anomalies_rank_highest_with_manual_entries_first(
    spark, tmp_path, tiny_slices
):
    def make_line(n, account, amount, source):
        return f"{account};{A[:-4]}{n:04};;{amount};;2025-01-06;{source}"

    normal_lines = [
        make_line(n, account, base + n, source)
        for account, base in (("fees", 300), ("loans", 70_100))
        for n, source in enumerate(["Manual", "TASHEEL"] * 100)
    ]
    anomalies = [
        make_line(900, "fees", 70_123, "Manual"),
        make_line(901, "fees", 70_123, "TASHEEL"),
    ]
    data_dir = write_folder(tmp_path, gl=parse_rows(GL, *normal_lines, *anomalies))

    ranked_df = queries.journal_anomaly_ranking(spark, data_dir).orderBy("audit_rank")
    actual = rows(ranked_df, "audit_rank", "row_id", "main_reason")
    assert [row[0] for row in actual] == list(range(1, 403))
    assert [row[1:] for row in actual[:2]] == [
        (n, "amount of 65536 to 131072") for n in (401, 402)
    ]


def test_anomaly_ranking_scores_every_edge_case_line(spark, odd_data):
    scores = dict(
        rows(queries.journal_anomaly_ranking(spark, odd_data), "row_id", "score")
    )
    assert scores.keys() == {
        line["row_id"] for line in run_statement("gl_clean", odd_data)
    }
    assert min(scores.values()) >= 0
