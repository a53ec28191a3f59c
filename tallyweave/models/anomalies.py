"""Rank journal lines for audit by how anomalous they are for their account and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.labels import MANUAL
from tallyweave.functions.text import CONTRACT_PATTERN, strip_text
from tallyweave.operators.ordered import running_count, with_window_measures
from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.workspace import materialize

_OUTPUT_COLUMNS = (
    "row_id",
    "account",
    "source_group",
    "reference",
    "gl_date",
    "amount",
)
_PEER_GROUP_KEYS = ["peer_account", "peer_source"]
# Prior weight, in lines, for smoothing peer group frequencies toward the ledger-wide frequencies.
_PRIOR_LINES = 50


def journal_anomaly_ranking(
    gl: DataFrame, manual_weight: float = 1.5, materiality: float = 10_000
) -> DataFrame:
    """Return each cleaned line with its anomaly ``score``, ``audit_rank`` and ``main_reason``.

    Peer groups are keyed by account and source. The score sums the surprisal, in bits, of each
    feature value among the group's other lines and of the source within the account. Manual
    entries are multiplied by ``manual_weight``. Below ``materiality``, the score is scaled down
    by the log of the amount so that immaterial anomalies do not dominate the ranking.
    """
    features = _audit_features()
    lines = gl.select(
        *_OUTPUT_COLUMNS,
        strip_text("account").alias("peer_account"),
        F.lower("source_group").alias("peer_source"),
        F.array(*features).alias("traits"),
    )
    lines = materialize(lines, "line-traits")

    feature_values = [F.col("traits")[idx] for idx in range(len(features))]
    contributions = [(F.col("bits")[value], value) for value in feature_values]
    contributions.append((F.col("source_bits"), F.lit("source rare on this account")))
    top_contribution = F.greatest(
        *(
            F.struct(bits.alias("bits"), reason.alias("phrase"))
            for bits, reason in contributions
        )
    )
    weight = F.when(F.col("peer_source") == MANUAL.lower(), manual_weight).otherwise(
        1.0
    )
    weight *= F.least(
        F.log10(F.abs("amount") + 10) / math.log10(materiality + 10), F.lit(1.0)
    )
    scored = salted_lookup_join(
        lines, _compute_peer_baselines(lines), _PEER_GROUP_KEYS
    ).select(
        *_OUTPUT_COLUMNS,
        F.round(weight * sum(bits for bits, _ in contributions), 4).alias("score"),
        top_contribution["phrase"].alias("main_reason"),
    )
    order_by = [-F.col("score"), -F.abs("amount"), "row_id"]
    measures = {"audit_rank": running_count(F.lit(True))}
    return with_window_measures(
        materialize(scored, "line-scores"), [], order_by, measures
    )


def _audit_features() -> list[Column]:
    """Build the categorical audit features, with human-readable labels as values."""
    amount = F.col("amount")
    booked_at = F.col("gl_date")
    description = F.col("description")
    upper_bound = F.pow(2, F.ceil(F.log2(F.greatest(F.abs(amount), F.lit(1))))).cast(
        "long"
    )
    day = booked_at.cast("date")
    is_night = (booked_at > day.cast("timestamp_ntz")) & (F.hour(booked_at) < 6)
    return [
        F.format_string(
            "amount of %d to %d", F.shiftright(upper_bound, 1), upper_bound
        ),
        F.when(amount < 0, "credit").otherwise("debit"),
        F.when((amount != 0) & (amount % 1000 == 0), "whole thousands").otherwise(
            "uneven amount"
        ),
        F.when(day.isNull(), "undated")
        .when(F.weekday(day) > 4, "weekend")
        .otherwise("weekday"),
        F.when(is_night, "booked at night").otherwise("booked by day"),
        F.when(description == "", "no description")
        .when(description.rlike(CONTRACT_PATTERN), "names a contract")
        .otherwise("names no contract"),
    ]


def _compute_peer_baselines(lines: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed feature value, and of the source, per peer group."""
    feature_values = lines.select(
        *_PEER_GROUP_KEYS, F.posexplode("traits").alias("kind", "trait")
    )
    counts = materialize(
        feature_values.groupBy(*_PEER_GROUP_KEYS, "kind", "trait").count(),
        "trait-counts",
    )
    # The vocabulary is fixed at under 100 values, so the global frequencies are safe to broadcast.
    global_freq = F.sum("count") / F.sum(F.sum("count")).over(
        Window.partitionBy("kind")
    )
    priors = counts.groupBy("kind", "trait").agg(global_freq.alias("overall_share"))

    peer_count = F.sum("count").over(Window.partitionBy(*_PEER_GROUP_KEYS, "kind"))
    smoothed_count = F.col("count") - 1 + _PRIOR_LINES * F.col("overall_share")
    baselines = (
        counts.join(F.broadcast(priors), ["kind", "trait"])
        .withColumns(
            {
                "peers": peer_count,
                "bits": -F.log2(smoothed_count / (peer_count - 1 + _PRIOR_LINES)),
            }
        )
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.max("peers").alias("peers"),
            F.map_from_entries(F.collect_list(F.struct("trait", "bits"))).alias("bits"),
        )
    )
    baselines = with_group_stats(
        baselines, ["peer_account"], {"on_account": F.sum("peers")}, _PEER_GROUP_KEYS
    )
    source_bits = F.log2(F.col("on_account") / F.col("peers"))
    return baselines.select(*_PEER_GROUP_KEYS, "bits", source_bits.alias("source_bits"))
