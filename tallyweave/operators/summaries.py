"""Helpers for building summary and report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.operators.rows import union_all


def totals_by(df: DataFrame, key_col: str, amount_col: str) -> DataFrame:
    """Return ``row_count`` and ``total_amount`` grouped by ``key_col``."""
    return df.groupBy(key_col).agg(
        F.count("*").alias("row_count"), total(amount_col).alias("total_amount")
    )


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute global aggregates in one pass, returning one row per entry in ``row_specs``."""
    records = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*records).alias("_records")).select(F.inline("_records"))


def kpi_table(
    df: DataFrame,
    metrics: Mapping[str, Column],
    text_metrics: Mapping[str, Column] | None = None,
    value_type: str = TOTAL_TYPE,
) -> DataFrame:
    """Return one row per metric, with ``position``, ``particulars`` and ``value`` columns.

    ``text_metrics`` follow the numeric metrics and populate a ``value_text`` column instead.
    """
    null = F.lit(None)
    entries = [(label, value, null) for label, value in metrics.items()]
    entries += [(label, null, text) for label, text in (text_metrics or {}).items()]
    row_specs = [
        {
            "position": F.lit(position),
            "particulars": F.lit(label),
            "value": value.cast(value_type),
            **({"value_text": text.cast("string")} if text_metrics else {}),
        }
        for position, (label, value, text) in enumerate(entries, start=1)
    ]
    return aggregate_rows(df, row_specs)


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union summaries with different schemas, storing each one's name in a ``block`` column."""
    return union_all(
        df.select(F.lit(name).alias("block"), "*") for name, df in summaries.items()
    )


def order_report(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort a report for output, ascending by ``keys`` with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, keys))
