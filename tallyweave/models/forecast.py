"""Forecast daily captures as a baseline for detecting incomplete or missing exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweave.functions.money import CAPTURE, or_zero, total
from tallyweave.plans.checkout import is_approved_action

# Prior weight, in observed days, for shrinking each day-of-month factor toward 1.
_PRIOR_DAYS = 4


def capture_forecast(
    actions: DataFrame,
    start_date: str,
    days: int = 14,
    min_history_days: int = 28,
    half_life_weeks: float = 26,
) -> DataFrame:
    """Return forecast and actual captures per currency for ``days`` days from ``start_date``.

    The forecast is the weekday mean times a day-of-month seasonal factor, since loan payments
    cluster around payday. Both are estimated from all earlier weeks in which the currency had
    captures, with missing days filled with 0. Weights halve every ``half_life_weeks`` such weeks.
    Currencies with captures on fewer than ``min_history_days`` earlier days are excluded.
    """
    start = F.lit(start_date).cast("date")
    day = F.col("day")
    daily_totals = (
        actions.filter(is_approved_action(CAPTURE))
        .groupBy("currency_symbol", F.col("action_date_utc").cast("date").alias("day"))
        .agg(total("amount").alias("amount"))
    )
    # From here on there is one row per currency and calendar day, regardless of input size.
    currency_window = Window.partitionBy("currency_symbol")
    # Weeks are numbered backward from the start date. All forecast days fall in week 0.
    week = F.greatest(F.ceil(F.datediff(start, day) / 7), F.lit(0)).cast("int")
    forecast_dates = F.sequence(start, F.date_add(start, days - 1))
    series = daily_totals.filter(day.isNotNull()).groupBy("currency_symbol")
    series = series.agg(
        F.count_if(day < start).alias("history_days"),
        F.min(day).alias("since"),
        F.sort_array(F.array_union(F.collect_set(week), F.lit([0]))).alias("weeks"),
    )
    week_start = F.date_sub(start, 7 * F.col("week"))
    week_dates = F.when(
        F.col("week") > 0, F.sequence(week_start, F.date_add(week_start, 6))
    )
    calendar = (
        series.filter(F.col("history_days") >= min_history_days)
        .select("currency_symbol", "since", F.posexplode("weeks").alias("age", "week"))
        .withColumn("day", F.explode(week_dates.otherwise(forecast_dates)))
        .filter(day >= F.least("since", start))
        .join(daily_totals, ["currency_symbol", "day"], "left")
        .withColumn("actual_amount", or_zero("amount"))
    )
    weight = F.when(day < start, F.pow(0.5, F.col("age") / half_life_weeks))

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        return or_zero(F.sum(weight * value.cast("double")).over(window))

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return F.try_divide(weighted_sum(value, window), weighted_sum(F.lit(1), window))

    actual = F.col("actual_amount")
    baseline = F.col("usual")
    weekday_window = Window.partitionBy("currency_symbol", F.dayofweek(day))
    bucket_window = Window.partitionBy("currency_symbol", _day_of_month_bucket(day))
    prior = _PRIOR_DAYS * weighted_mean(baseline, currency_window)
    seasonal_factor = F.try_divide(
        weighted_sum(actual, bucket_window) + prior,
        weighted_sum(baseline, bucket_window) + prior,
    )
    return (
        calendar.withColumn(
            "usual", F.greatest(weighted_mean(actual, weekday_window), F.lit(0.0))
        )
        .withColumn(
            "forecast_amount", F.greatest(baseline * seasonal_factor, F.lit(0.0))
        )
        .filter(day >= start)
        .select(
            "currency_symbol",
            day.cast("string").alias("action_date"),
            "actual_amount",
            "forecast_amount",
        )
    )


def _day_of_month_bucket(day: Column) -> Column:
    """Map a date to one of six buckets: days 2-6, 7-11 and so on, ending with the 27th to 1st."""
    return F.pmod(F.floor((F.dayofmonth(day) - 2) / 5), F.lit(6))
