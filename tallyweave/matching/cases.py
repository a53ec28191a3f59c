"""Group rows from all four systems into investigation cases linked by shared identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.components import component_roots
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.plans.ledger import (
    CHECKOUT_SOURCE,
    CMS_SOURCE,
    GL_SOURCE,
    SOURCES,
    TXN_SOURCE,
    Source,
)
from tallyweave.plans.transactions import RETRIEVAL_NUMBERS
from tallyweave.workspace import materialize

_MEMBER_KEY = ("report_group", "row_id")
_SOURCES_BY_GROUP = sorted(SOURCES, key=lambda source: source.group)


def linked_payment_cases(
    gl: DataFrame, actions: DataFrame, txn: DataFrame, cms: DataFrame
) -> DataFrame:
    """Assign each row to a case: a connected component over shared references, retrieval numbers
    and payment ids. A case is identified by its first member, ordered by source name and row id.

    Each row is keyed by one of its identifiers, its anchor. Connected components are then computed
    only over the few anchors that are linked by another identifier.
    """
    rows = materialize(
        union_all(
            [
                _extract_case_members(gl, GL_SOURCE),
                _extract_case_members(
                    actions,
                    CHECKOUT_SOURCE,
                    _prefixed_identifier("payment", "payment_id"),
                ),
                _extract_case_members(
                    txn,
                    TXN_SOURCE,
                    _prefixed_identifier("ref", "way4_ref"),
                    *map(_rrn_identifier, RETRIEVAL_NUMBERS),
                ),
                _extract_case_members(cms, CMS_SOURCE),
            ]
        ),
        "case-members",
    )
    roots = component_roots(_build_anchor_edges(rows)).withColumnRenamed(
        "node", "anchor"
    )
    members = rows.select(*_MEMBER_KEY, "anchor")
    return salted_lookup_join(
        members, _map_anchors_to_cases(members, roots), ["anchor"]
    ).drop("anchor", "root")


def _map_anchors_to_cases(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the case identifier, row count and source count for each anchor."""
    min_row_id_aggs = [
        F.min(F.when(s.owns_row(), F.col("row_id"))).alias(s.slug) for s in SOURCES
    ]
    anchors = materialize(
        members.groupBy("anchor")
        .agg(F.count("*").alias("rows"), *min_row_id_aggs)
        .join(roots, "anchor", "left")
        .withColumn("root", F.coalesce("root", "anchor")),
        "case-anchors",
    )
    min_id_by_group = {source.group: F.min(source.slug) for source in _SOURCES_BY_GROUP}
    groups_present = [
        F.when(row_id.isNotNull(), group) for group, row_id in min_id_by_group.items()
    ]
    cases = anchors.groupBy("root").agg(
        F.coalesce(*groups_present).alias("case_group"),
        F.coalesce(*min_id_by_group.values()).alias("case_row_id"),
        F.sum("rows").alias("case_rows"),
        sum(
            row_id.isNotNull().cast("int") for row_id in min_id_by_group.values()
        ).alias("case_sources"),
    )
    return salted_lookup_join(
        anchors.select("anchor", "root"), cases, ["root"], identity=["anchor"]
    )


def _extract_case_members(
    df: DataFrame, source: Source, *extra_identifiers: Column
) -> DataFrame:
    """Select each row's identifiers and anchor. A row with no identifiers gets a unique anchor."""
    identifiers = [_prefixed_identifier("ref", source.reference), *extra_identifiers]
    fallback_anchor = F.concat(
        F.lit(f"{source.slug} row:"), F.col("row_id").cast("string")
    )
    return df.select(
        F.lit(source.group).alias("report_group"),
        "row_id",
        F.coalesce(*identifiers, fallback_anchor).alias("anchor"),
        F.array(*identifiers).alias("identifiers"),
    )


def _prefixed_identifier(prefix: str, column: str) -> Column:
    return F.concat(F.lit(f"{prefix}:"), F.nullif(column, F.lit("")))


def _rrn_identifier(column: str) -> Column:
    """Return the prefixed retrieval number, or null for an all-zero placeholder."""
    return F.when(F.col(column).rlike("[^0]"), _prefixed_identifier("rrn", column))


def _build_anchor_edges(rows: DataFrame) -> DataFrame:
    """Build edges from all anchors that share an identifier to the smallest of those anchors."""
    exploded = rows.select(
        "row_id", "anchor", F.explode("identifiers").alias("identifier")
    )
    with_min_anchor = with_group_stats(
        exploded.dropna(), ["identifier"], {"smallest": F.min("anchor")}
    )
    return with_min_anchor.select("anchor", "smallest")
