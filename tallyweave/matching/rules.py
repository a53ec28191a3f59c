"""Match journal lines to transactions one-to-one, using progressively looser rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import NET_MONEY_TYPE
from tallyweave.operators.ordered import (
    over_whole_group,
    running_count,
    with_window_measures,
)
from tallyweave.operators.rows import union_all
from tallyweave.workspace import materialize


class MatchRule(NamedTuple):
    """Match rows on ``fields`` in file order. ``sole`` requires exactly one row on each side."""

    fields: tuple[str, ...]
    sole: bool = False


MATCH_RULES = (
    MatchRule(("key", "amount", "day")),
    MatchRule(("key", "amount")),
    MatchRule(("amount", "day"), sole=True),
)


def gl_txn_rule_matching(
    gl: DataFrame, txn: DataFrame, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Return matched pairs with the number of the matching rule, plus each unmatched row once.

    Blank keys, missing dates and zero amounts never match. In addition to ``key``, ``amount`` and
    ``day``, a rule may compare any column present in both inputs.
    """
    extra_cols = sorted(
        {field for rule in rules for field in rule.fields} - {"key", "amount", "day"}
    )
    unmatched = union_all(
        [
            _to_match_items(gl, True, "reference", "transaction_date", extra_cols),
            _to_match_items(txn, False, "contract_number", "created_date", extra_cols),
        ]
    )
    unmatched = materialize(unmatched, "items")
    gl_id = F.when(F.col("is_line"), F.col("row_id"))
    txn_id = F.when(~F.col("is_line"), F.col("row_id"))

    results = []
    for match_pass, rule in enumerate(rules, start=1):
        numbered = materialize(_assign_pair_numbers(unmatched, rule), "numbered-items")
        pairs = (
            numbered.filter("pair is not null")
            .groupBy(*rule.fields, "pair")
            .agg(F.max(gl_id).alias("gl_row_id"), F.max(txn_id).alias("txn_row_id"))
        )
        results.append(
            pairs.select(
                "gl_row_id",
                "txn_row_id",
                F.lit(match_pass).alias("match_pass"),
                "amount",
            )
        )
        unmatched = numbered.filter("pair is null").drop("pair")
    unmatched_result = unmatched.select(
        gl_id.alias("gl_row_id"), txn_id.alias("txn_row_id"), "amount"
    )
    return union_all([*results, unmatched_result])


def _to_match_items(
    df: DataFrame, is_line: bool, key_col: str, date_col: str, extra_cols: list[str]
) -> DataFrame:
    return df.select(
        F.lit(is_line).alias("is_line"),
        "row_id",
        F.nullif(key_col, F.lit("")).alias("key"),
        F.col("amount").cast(NET_MONEY_TYPE).alias("amount"),
        F.col(date_col).alias("day"),
        *extra_cols,
    )


def _assign_pair_numbers(unmatched: DataFrame, rule: MatchRule) -> DataFrame:
    """Assign both rows of a match the same ``pair`` number within their group; others get null."""
    if "amount" not in rule.fields:
        raise ValueError("Every rule must compare the amount.")
    is_line = F.col("is_line")
    n_lines = running_count(is_line)
    n_txns = running_count(~is_line)
    counts = {
        "line": n_lines,
        "txn": n_txns,
        "lines": over_whole_group(n_lines),
        "txns": over_whole_group(n_txns),
    }

    row_number = F.when(is_line, F.col("line")).otherwise(F.col("txn"))
    is_paired = (F.col("amount") != 0) & (row_number <= F.least("lines", "txns"))
    for field in rule.fields:
        is_paired &= F.col(field).isNotNull()
    if rule.sole:
        is_paired &= F.greatest("lines", "txns") == 1
    return with_window_measures(unmatched, rule.fields, ["row_id"], counts).select(
        *unmatched.columns, F.when(is_paired, row_number).alias("pair")
    )
