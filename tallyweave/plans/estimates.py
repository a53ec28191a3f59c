"""Approximate health checks using bounded-size sketches, with no shuffle on the counted keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyweave.functions.text import or_empty, strip_text
from tallyweave.functions.times import format_month
from tallyweave.operators.rows import union_all
from tallyweave.operators.summaries import aggregate_rows
from tallyweave.plans.ledger import SOURCES
from tallyweave.plans.presence import PAIRS, pair_label
from tallyweave.workspace import materialize

ALL_LABEL = "All"
# 2^14 entries give a standard error of about 0.8%.
_SKETCH_BITS = 14
_MAX_TRACKED_VALUES = 10_000
_QUANTILE_ACCURACY = 10_000
# Below this limit, amounts with four decimal places round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11
_MERGE_BUCKETS = 256


def daily_key_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of non-blank keys per source and day."""
    return (
        ledger.filter(F.col("match_key") != "")
        .groupBy("report_group", "transaction_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("match_key", _SKETCH_BITS).alias("key_sketch"),
        )
    )


def distinct_references(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per source and month from daily sketches, with ``'All'`` subtotals."""
    return (
        sketches.withColumn("month", or_empty(format_month("transaction_date")))
        .cube("report_group", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("key_estimate"),
        )
        .fillna(ALL_LABEL, ["report_group", "month"])
    )


def pair_overlap(ledger: DataFrame) -> DataFrame:
    """Estimate key intersection and difference sizes for each source pair using theta sketches."""
    # Sketches ignore empty strings, so hash the keys to include the blank key in the count.
    key_hash = F.xxhash64("match_key")
    sketch_aggs = [
        F.theta_sketch_agg(F.when(source.owns_row(), key_hash), _SKETCH_BITS).alias(
            source.slug
        )
        for source in SOURCES
    ]
    partial_sketches = _group_by_merge_bucket(ledger).agg(*sketch_aggs)
    sketches = {
        source: F.theta_union_agg(source.slug, _SKETCH_BITS) for source in SOURCES
    }
    estimate = F.theta_sketch_estimate
    row_specs = [
        {
            "report_combination": F.lit(pair_label(first, second)),
            "both_estimate": estimate(
                F.theta_intersection(sketches[first], sketches[second])
            ),
            "only_first_estimate": estimate(
                F.theta_difference(sketches[first], sketches[second])
            ),
            "only_second_estimate": estimate(
                F.theta_difference(sketches[second], sketches[first])
            ),
        }
        for first, second in PAIRS
    ]
    return aggregate_rows(partial_sketches, row_specs)


def amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of non-zero absolute amounts per source. Each is an observed value."""
    abs_amounts = ledger.select(
        "report_group", F.nullif(F.abs("amount"), F.lit(0)).alias("amount")
    )
    estimates = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = materialize(
        abs_amounts.groupBy("report_group")
        .agg(F.count("amount").alias("value_count"), estimates.alias("picks"))
        .select("*", F.posexplode("picks").alias("position", "amount"))
        .select(
            "report_group",
            F.lit(list(percentiles))[F.col("position")].alias("percent"),
            "value_count",
            "amount",
        ),
        "quantiles",
    )
    if quantiles.filter(F.col("amount") >= _MAX_EXACT_DOUBLE_AMOUNT).isEmpty():
        return quantiles
    return _restore_exact_amounts(quantiles, abs_amounts)


def find_hot_keys(
    raw: DataFrame, columns: Sequence[str], min_fraction: float = 0.004
) -> DataFrame:
    """Find trimmed values that occur in at least ``min_fraction`` of the rows, in one pass.

    Counts come from frequent-items sketches, with an error of at most 0.03% of the row count.
    """
    partial_sketches = _group_by_merge_bucket(raw).agg(
        F.count("*").alias("table_rows"),
        *(
            _approx_top_k("accumulate", strip_text(name), _MAX_TRACKED_VALUES).alias(
                name
            )
            for name in columns
        ),
    )
    merged_sketch = _approx_top_k("combine", F.col("sketch"), _MAX_TRACKED_VALUES)
    return (
        partial_sketches.unpivot("table_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            _approx_top_k("estimate", merged_sketch, math.ceil(2 / min_fraction)).alias(
                "leaders"
            ),
        )
        .select(
            "column_name",
            "table_rows",
            F.inline("leaders").alias("key_value", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= min_fraction * F.col("table_rows"))
        .drop("table_rows")
    )


def hot_identifiers(checkout: DataFrame, txn: DataFrame, cms: DataFrame) -> DataFrame:
    """Find hot IDs (pooled, placeholder or blank) that inflate duplicate reports and chain joins."""
    return union_all(
        [
            find_hot_keys(checkout, ["reference", "payment_id"]),
            find_hot_keys(txn, ["contract_number", "rrn_auth", "rrn_capt", "way4_ref"]),
            find_hot_keys(cms, ["target_number"]),
        ]
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group by bucketed partition ID so sketches merge in two stages, not in a single task."""
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "lane"
    )


def _approx_top_k(step: str, column: Column, size: int) -> Column:
    return F.call_function(f"approx_top_k_{step}", column, F.lit(size))


def _restore_exact_amounts(quantiles: DataFrame, abs_amounts: DataFrame) -> DataFrame:
    """Look up the exact amounts for quantiles that lost precision in the sketch.

    There are only a few quantiles per source, so they are safe to broadcast.
    """
    join_keys = ["report_group", "nearest"]
    amount_as_double = {"nearest": F.col("amount").cast("double")}
    quantile_lookup = quantiles.withColumns(amount_as_double).drop("amount")
    return (
        abs_amounts.withColumns(amount_as_double)
        .join(F.broadcast(quantile_lookup), join_keys)
        .groupBy("report_group", "percent", "value_count")
        .agg(F.min("amount").alias("amount"))
    )
