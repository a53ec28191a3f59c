"""Month-end reconciliation of the GL total to each other source's total, broken down by cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.money import TOTAL_TYPE, or_zero, total
from tallyweave.functions.text import or_empty
from tallyweave.functions.times import format_month
from tallyweave.plans.ledger import GL_SOURCE, SOURCES, Source

AGREED = "agreed"
# In order of precedence: the first matching cause is assigned.
CAUSES = (
    "no_reference",
    "only_in_gl",
    "only_in_other",
    AGREED,
    "timing",
    "amount_difference",
)
STATEMENT_LINES = ("gl_total", *CAUSES, "other_total")


def statement_items(ledger: DataFrame) -> DataFrame:
    """Compare the GL with each ``other_source`` by key and ``month``, and assign a ``cause``.

    Undated rows have the month ``''``. A source's amount is null if it lacks the key that month. A
    difference is classified as ``timing`` if the key's totals across all months match.
    """
    sums = {
        source: F.sum(F.when(source.owns_row(), F.col("amount"))) for source in SOURCES
    }
    monthly = ledger.groupBy(
        "match_key", or_empty(format_month("transaction_date")).alias("month")
    )
    monthly = monthly.agg(
        *(sums[s].cast(TOTAL_TYPE).alias(s.amount_column) for s in SOURCES)
    )
    # The window input is already aggregated to one row per key and month.
    key_totals = {
        s.slug: F.sum(s.amount_column).over(Window.partitionBy("match_key"))
        for s in SOURCES
    }

    def build_item(other: Source) -> Column:
        gl_amount = F.col(GL_SOURCE.amount_column)
        other_amount = F.col(other.amount_column)
        difference = (or_zero(other_amount) - or_zero(gl_amount)).cast(TOTAL_TYPE)
        cause_conditions = (
            F.col("match_key") == "",
            F.isnull(other.slug),
            F.isnull(GL_SOURCE.slug),
            difference == 0,
            F.col(GL_SOURCE.slug) == F.col(other.slug),
            F.lit(True),
        )
        return F.struct(
            F.lit(other.group).alias("other_source"),
            F.coalesce(*map(F.when, cause_conditions, CAUSES)).alias("cause"),
            gl_amount.alias("gl_amount"),
            other_amount.alias("other_amount"),
            difference.alias("difference"),
        )

    items = F.inline(
        F.array(*(build_item(source) for source in SOURCES if source != GL_SOURCE))
    )
    compared = monthly.withColumns(key_totals).select("month", "match_key", items)
    return compared.filter("gl_amount is not null or other_amount is not null")


def reconciliation_statement(items: DataFrame) -> DataFrame:
    """Build eight lines per source and month. ``gl_total`` and the causes sum to ``other_total``."""

    def build_line(name: str, condition: Column, amount_column: str) -> Column:
        return F.struct(
            F.lit(name).alias("line_name"),
            F.count_if(condition).alias("item_count"),
            total(amount_column, condition).alias("amount"),
        )

    lines = F.array(
        build_line(STATEMENT_LINES[0], F.isnotnull("gl_amount"), "gl_amount"),
        *(build_line(cause, F.col("cause") == cause, "difference") for cause in CAUSES),
        build_line(STATEMENT_LINES[-1], F.isnotnull("other_amount"), "other_amount"),
    )
    monthly = items.groupBy("other_source", "month").agg(lines.alias("lines"))
    return monthly.select("other_source", "month", F.inline("lines"))
