"""Presence reconciliation: identify which sources contain each payment reference.

A key is present in a source if at least one row has it. Amounts are reported but do not affect the
match status. Blank keys are treated like any other key so that totals remain complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.labels import (
    IN_ALL_SOURCES,
    count_available_sources,
    describe_match,
)
from tallyweave.functions.money import total
from tallyweave.operators.rows import union_all
from tallyweave.operators.summaries import (
    aggregate_rows,
    kpi_table,
    order_report,
    union_summaries,
)
from tallyweave.plans.ledger import (
    CHECKOUT_SOURCE,
    CMS_SOURCE,
    GL_SOURCE,
    SOURCES,
    TXN_SOURCE,
    Source,
)

# PAIR_ORDER applies to the pairwise summary; COVERAGE_ORDER to coverage and short status labels.
PAIR_ORDER = (GL_SOURCE, CMS_SOURCE, TXN_SOURCE, CHECKOUT_SOURCE)
COVERAGE_ORDER = (CMS_SOURCE, GL_SOURCE, TXN_SOURCE, CHECKOUT_SOURCE)
PAIRS = tuple(combinations(PAIR_ORDER, 2))
GRAND_TOTAL = "Grand Total"


def presence_flags(sources: Sequence[Source] = SOURCES) -> list[Column]:
    """Build one aggregate expression per source: 1 if it has a row in the group, otherwise 0."""
    return [
        F.max(s.owns_row().eqNullSafe(True).cast("int")).alias(s.flag_column)
        for s in sources
    ]


def source_amounts(sources: Sequence[Source] = SOURCES) -> list[Column]:
    """Build one aggregate expression per source that sums its amounts in the group."""
    return [total("amount", s.owns_row()).alias(s.amount_column) for s in sources]


def presence_matrix(
    ledger: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return one row per match key, with a 0/1 presence flag per source."""
    return ledger.groupBy("match_key").agg(*presence_flags(sources))


def amount_matrix(ledger: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Return one row per match key, with a total amount per source."""
    return ledger.groupBy("match_key").agg(*source_amounts(sources))


def match_status(
    ledger: DataFrame, sources: Sequence[Source] = SOURCES, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute flags, amounts, ``extra`` aggregates and match status per key in a single shuffle."""
    matrix = ledger.groupBy("match_key").agg(
        *presence_flags(sources), *source_amounts(sources), *extra
    )
    return with_match_status(matrix, sources)


def with_match_status(
    matrix: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Add ``available_count`` and a ``match_status`` description based on the presence flags."""
    flags = {source.group: source.flag_column for source in sources}
    return matrix.withColumns(
        {
            "available_count": count_available_sources(flags.values()),
            "match_status": describe_match(flags),
        }
    )


def split_match_tiers(
    status: DataFrame, sources: Sequence[Source] = SOURCES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split keys into those present in all sources, in several but not all, and in only one."""
    in_all, in_some, in_one = _tier_conditions(sources)
    return status.filter(in_all), status.filter(in_some), status.filter(in_one)


def match_summary(status: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Count keys per match tier and overall."""
    in_all, in_some, in_one = _tier_conditions(sources)
    counts = {
        IN_ALL_SOURCES: F.count_if(in_all),
        "Partial Matches": F.count_if(in_some),
        "Completely Not Matched": F.count_if(in_one),
        "Total Unique References": F.count("*"),
    }
    return kpi_table(status, counts, value_type="long").withColumnRenamed(
        "value", "key_count"
    )


def source_coverage(
    status: DataFrame, sources: Sequence[Source] = COVERAGE_ORDER
) -> DataFrame:
    """Count the keys present in and missing from each source."""
    row_specs = [
        {
            "report_group": F.lit(source.group),
            "available_count": F.count_if(is_present_in(source)),
            "not_available_count": F.count_if(~is_present_in(source)),
        }
        for source in sources
    ]
    return aggregate_rows(status, row_specs)


def pairwise_summary(
    status: DataFrame, pairs: Sequence[tuple[Source, Source]] = PAIRS
) -> DataFrame:
    """Count the keys present in both sources of each pair, and in only one of them.

    Each source has an ``only_in_`` column, which is null for pairs that exclude that source.
    """
    null_defaults = {
        f"only_in_{s.slug}": F.lit(None).cast("long") for pair in pairs for s in pair
    }
    row_specs = [
        {
            "label": F.lit(pair_label(left, right)),
            "matched_in_both": F.count_if(is_present_in(left) & is_present_in(right)),
            **null_defaults,
            f"only_in_{left.slug}": F.count_if(
                is_present_in(left) & ~is_present_in(right)
            ),
            f"only_in_{right.slug}": F.count_if(
                is_present_in(right) & ~is_present_in(left)
            ),
        }
        for left, right in pairs
    ]
    return aggregate_rows(status, row_specs)


def presence_patterns(status: DataFrame) -> DataFrame:
    """Aggregate key counts and amounts by source combination, using short status labels."""
    flags = {source.group: source.flag_column for source in COVERAGE_ORDER}
    amounts = [
        total(source.amount_column).alias(source.amount_column) for source in SOURCES
    ]
    patterns = status.groupBy(*flags.values()).agg(
        describe_match(flags, "short").alias("pattern"),
        F.count("*").alias("key_count"),
        *amounts,
    )
    return patterns.drop(*flags.values())


def source_totals(ledger: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Compute row count, amount and distinct recon key count per source, plus a grand total.

    Recon keys are nearly unique per row, so only a source bitmask is aggregated per key. It yields
    both per-source and overall distinct counts. Row counts and amounts use a global aggregation.
    """
    predicates = {s.report_name: s.owns_row() for s in sorted(sources)} | {
        GRAND_TOTAL: F.lit(True)
    }
    bitmask = sum(
        F.when(predicate, 1 << bit).otherwise(0)
        for bit, predicate in enumerate(predicates.values())
    )
    key_masks = (
        ledger.groupBy("recon_key")
        .agg(F.bit_or(bitmask).alias("scopes"))
        .select("scopes")
    )
    ledger_rows = ledger.select("report_group", "amount")
    is_ledger_row = F.isnull("scopes")
    row_specs = [
        {
            "label": F.lit(label),
            "row_count": F.count_if(is_ledger_row & predicate),
            "total_amount": total("amount", predicate),
            "unique_recon_keys": F.count_if(F.col("scopes").bitwiseAND(1 << bit) != 0),
        }
        for bit, (label, predicate) in enumerate(predicates.items())
    ]
    include_row = (F.col("row_count") > 0) | (F.col("label") == GRAND_TOTAL)
    return aggregate_rows(union_all([ledger_rows, key_masks]), row_specs).filter(
        include_row
    )


def presence_summary(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Build an ordered report of source totals followed by pairwise counts."""
    labels = [
        *sorted(source.report_name for source in SOURCES),
        GRAND_TOTAL,
        *(pair_label(*pair) for pair in PAIRS),
    ]
    sections = union_summaries(
        {"totals": source_totals(ledger), "pairs": pairwise_summary(status)}
    )
    return order_report(sections, [F.array_position(F.lit(labels), F.col("label"))])


def is_present_in(source: Source) -> Column:
    """Return a predicate matching status rows whose key is present in ``source``."""
    return F.col(source.flag_column) == 1


def pair_label(left: Source, right: Source) -> str:
    """Return the report label for a pair of sources."""
    return f"{left.group} vs {right.group}"


def _tier_conditions(sources: Sequence[Source]) -> tuple[Column, Column, Column]:
    if len(sources) < 2:
        raise ValueError("Matching needs at least two sources.")
    count = F.col("available_count")
    return count == len(sources), count.between(2, len(sources) - 1), count == 1
