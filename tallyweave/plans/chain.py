"""Chain reconciliation: the row-level audit trail of each payment through all four systems.

    journal line --contract--> transaction --contract-----------> posting
                                           --posting reference--> gateway action

Every step is a left outer join, so duplicate keys cause fan-out. Blank keys never match unless
``match_blank_keys`` is set, which allows tying out against reports that were built that way.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, Feed
from tallyweave.functions.labels import (
    FULLY_MATCHED,
    MATCHED,
    match_flag,
    overall_status,
)
from tallyweave.functions.money import or_zero
from tallyweave.functions.text import strip_text
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import (
    JoinHotKeys,
    fan_out_join,
    find_hot_keys,
    propagate_hot_keys,
    salted_lookup_join,
)
from tallyweave.operators.summaries import kpi_table
from tallyweave.session import run_concurrently

DRIVING_TABLES = ("gl", "transactions")
# Transaction columns that can serve as the join key to the gateway reference.
GATEWAY_KEYS = ("way4_ref", "contract_number")
MATCH_FLAGS = ("transaction_match", "cms_match", "checkout_match")
# Columns required from each cleaned table.
CHAIN_INPUTS = {
    GL.name: ("row_id", "description_first_14", "debit", "credit"),
    TXN.name: ("row_id", "contract_number", "way4_ref", "amount"),
    CMS.name: ("row_id", "target_number", "settl_amount"),
    CHECKOUT.name: ("row_id", "reference", "settlement_amount"),
}

_JOIN_KEY_BY_FEED = {
    GL.name: "description_first_14",
    TXN.name: "contract_number",
    CMS.name: "target_number",
    CHECKOUT.name: "reference",
}
_SUFFIXES = {
    GL.name: "_gl",
    TXN.name: "_transaction",
    CMS.name: "_cms",
    CHECKOUT.name: "_checkout",
}
# These columns appear in several cleaned tables, so they are suffixed regardless of join order.
_ALWAYS_SUFFIXED = {"exported_at", "amount", "recon_key"}
_JOIN_KEY = "chain_key"
_EXACT_COUNT_TYPE = "decimal(38,0)"


def join_gl_transactions(
    gl: DataFrame,
    txn: DataFrame,
    spine: str = "gl",
    match_blank_keys: bool = False,
    hot_keys: JoinHotKeys | None = None,
    cms: DataFrame | None = None,
) -> DataFrame:
    """Left join journal lines and transactions on contract, with ``spine`` as the driving table.

    If given, ``cms`` is joined as in ``join_cms``, in the same tasks. It must have no hot keys.
    """
    if spine not in DRIVING_TABLES:
        raise ValueError(f"spine must be one of {DRIVING_TABLES}, not {spine!r}")
    sides = [(gl, GL), (txn, TXN)]
    (left, left_feed), (right, right_feed) = sides if spine == "gl" else sides[::-1]
    left_keyed = _prepare_join_input(left, left_feed, right.columns, match_blank_keys)
    right_keyed = _prepare_join_input(right, right_feed, left.columns, match_blank_keys)
    if cms is not None:
        joined_columns = [
            name
            for name in (*left_keyed.columns, *right_keyed.columns)
            if name != _JOIN_KEY
        ]
        cms = _prepare_join_input(cms, CMS, joined_columns, match_blank_keys)
    return _join_feed(left_keyed, right_keyed, right_feed, hot_keys, cms)


def join_cms(
    joined: DataFrame,
    cms: DataFrame,
    match_blank_keys: bool = False,
    hot_keys: JoinHotKeys | None = None,
) -> DataFrame:
    """Left join CMS postings on the transaction's contract number."""
    key = _apply_blank_key_policy(_feed_key(joined, TXN), match_blank_keys)
    postings = _prepare_join_input(cms, CMS, joined.columns, match_blank_keys)
    return _join_feed(joined.withColumn(_JOIN_KEY, key), postings, CMS, hot_keys)


def join_checkout(
    joined: DataFrame,
    checkout: DataFrame,
    on: str = "way4_ref",
    hot_keys: JoinHotKeys | None = None,
) -> DataFrame:
    """Left join gateway actions whose reference equals the transaction column ``on``."""
    key = _apply_blank_key_policy(_resolve_feed_column(joined, TXN, on))
    actions = _prepare_join_input(checkout, CHECKOUT, joined.columns)
    return _join_feed(joined.withColumn(_JOIN_KEY, key), actions, CHECKOUT, hot_keys)


def match_flags(joined: DataFrame, spine: str = "gl") -> DataFrame:
    """Add a match flag for each join and an overall status showing whether all three matched."""
    right_feeds = (TXN if spine == "gl" else GL, CMS, CHECKOUT)
    flags = {
        flag: match_flag(_feed_key(joined, feed))
        for flag, feed in zip(MATCH_FLAGS, right_feeds)
    }
    return joined.withColumns(flags).withColumn(
        "overall_status", overall_status(MATCH_FLAGS)
    )


def chain_trail(
    gl: DataFrame,
    txn: DataFrame,
    cms: DataFrame,
    checkout: DataFrame,
    spine: str = "gl",
    match_blank_keys: bool = False,
    gateway_key: str = "way4_ref",
) -> DataFrame:
    """Join all four tables and add match flags, returning one row per combination of joined rows.

    ``gateway_key`` is the transaction column that a gateway action's reference must equal.
    """
    # Keys that are hot in the joined result are hot in its inputs, which are far cheaper to scan.
    posting_ref = _apply_blank_key_policy(F.col(gateway_key))
    txn_by_contract = txn.withColumn(
        _JOIN_KEY, _apply_blank_key_policy(_feed_key(txn, TXN), match_blank_keys)
    )
    keyed_inputs = [
        gl.withColumn(
            _JOIN_KEY, _apply_blank_key_policy(_feed_key(gl, GL), match_blank_keys)
        ),
        txn_by_contract,
        cms.withColumn(
            _JOIN_KEY, _apply_blank_key_policy(_feed_key(cms, CMS), match_blank_keys)
        ),
        txn.withColumn(_JOIN_KEY, posting_ref),
        checkout.withColumn(
            _JOIN_KEY, _apply_blank_key_policy(_feed_key(checkout, CHECKOUT))
        ),
    ]
    hot_key_jobs = [partial(find_hot_keys, df, F.col(_JOIN_KEY)) for df in keyed_inputs]
    hot_gl, hot_txn, hot_cms, hot_refs, hot_checkout = run_concurrently(
        gl.sparkSession, hot_key_jobs
    )
    hot_refs |= propagate_hot_keys(txn_by_contract, hot_gl | hot_cms, posting_ref)

    first_join_hot_keys = (hot_gl, hot_txn) if spine == "gl" else (hot_txn, hot_gl)
    if hot_cms and not txn_by_contract.filter(hot_cms.holds_row()).isEmpty():
        joined = join_gl_transactions(
            gl, txn, spine, match_blank_keys, first_join_hot_keys
        )
        joined = join_cms(joined, cms, match_blank_keys, (hot_gl | hot_txn, hot_cms))
    else:
        # No transaction matches a hot CMS key (a pooled target), so those postings can be dropped.
        filtered_cms = cms.filter(~_feed_key(cms, CMS).isin(list(hot_cms.sizes)))
        joined = join_gl_transactions(
            gl, txn, spine, match_blank_keys, first_join_hot_keys, filtered_cms
        )
    joined = join_checkout(joined, checkout, gateway_key, (hot_refs, hot_checkout))
    joined = joined.withColumn(
        "txn_amount", _resolve_feed_column(joined, TXN, "amount")
    )
    return match_flags(joined, spine)


def split_overall_status(trail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the trail into fully matched rows and all remaining rows."""
    is_fully_matched = F.col("overall_status") == FULLY_MATCHED
    return trail.filter(is_fully_matched), trail.filter(~is_fully_matched)


def chain_summary(gl: DataFrame, trail: DataFrame) -> DataFrame:
    """Return the GL row count and the trail's match counts, which can exceed it due to fan-out."""
    gl_counts = gl.select(F.lit(1).alias("lines"))
    trail_counts = trail.select(
        F.lit(1).alias("trail_rows"),
        *((F.col(flag) == MATCHED).cast("int").alias(flag) for flag in MATCH_FLAGS),
        (F.col("overall_status") == FULLY_MATCHED).cast("int").alias("fully_matched"),
    )
    return _control_totals(union_all([gl_counts, trail_counts]), "long")


def chain_summary_by_counting(
    gl: DataFrame,
    txn: DataFrame,
    cms: DataFrame,
    checkout: DataFrame,
    match_blank_keys: bool = False,
    gateway_key: str = "way4_ref",
) -> DataFrame:
    """Compute ``chain_summary`` from per-key counts when the trail is too large to materialize.

    This happens when blank keys are matched, as the trail then grows cubically with the input.
    """
    txn = txn.withColumn("way4_ref", F.col(gateway_key))
    contract_counts = _count_rows_per_contract(txn, cms, checkout, gl).filter(
        F.col("lines") > 0
    )
    has_key = F.col(_JOIN_KEY) != ""
    joins_txn = (F.col("transaction_count") > 0) & (has_key | F.lit(match_blank_keys))
    lines, postings, legs, action_legs = (
        F.col(name).cast(_EXACT_COUNT_TYPE)
        for name in ("lines", "posting_count", "legs", "action_legs")
    )
    rows_per_leg = lines * F.greatest(postings, F.lit(1))
    counts = contract_counts.select(
        lines.alias("lines"),
        F.when(joins_txn, rows_per_leg * legs).otherwise(lines).alias("trail_rows"),
        F.when(joins_txn & has_key, rows_per_leg * legs).alias("transaction_match"),
        F.when(joins_txn & has_key, lines * postings * legs).alias("cms_match"),
        F.when(joins_txn, rows_per_leg * action_legs).alias("checkout_match"),
        F.when(joins_txn & has_key, lines * postings * action_legs).alias(
            "fully_matched"
        ),
    )
    return _control_totals(counts, _EXACT_COUNT_TYPE)


def count_shared_gateway_keys(txn: DataFrame, checkout: DataFrame) -> dict[str, int]:
    """Count the distinct values in each ``GATEWAY_KEYS`` column that match a gateway reference."""
    sides = [
        *((txn, name) for name in GATEWAY_KEYS),
        (checkout, _JOIN_KEY_BY_FEED[CHECKOUT.name]),
    ]
    values = union_all(
        df.select(F.lit(name), name).toDF("side", "value") for df, name in sides
    )
    presence = values.filter("value != ''").groupBy("value")
    presence = presence.agg(
        *(F.bool_or(F.col("side") == name).alias(name) for _, name in sides)
    )
    shared_counts = presence.filter(_JOIN_KEY_BY_FEED[CHECKOUT.name]).agg(
        *map(F.count_if, GATEWAY_KEYS)
    )
    return dict(zip(GATEWAY_KEYS, shared_counts.first()))


def chain_fanout_audit(
    gl: DataFrame, txn: DataFrame, cms: DataFrame, checkout: DataFrame
) -> DataFrame:
    """Compute the join fan-out of each journal line without materializing the trail."""
    is_joinable = (F.col(_JOIN_KEY) != "") & (F.col("transaction_count") > 0)
    contract_counts = _count_rows_per_contract(txn, cms, checkout).filter(is_joinable)
    posting_count = or_zero("posting_count")
    action_count = or_zero("action_count")
    trail_rows = F.col("legs") * F.greatest(posting_count, F.lit(1))
    return salted_lookup_join(
        _select_join_keys(gl, GL), contract_counts, [_JOIN_KEY]
    ).select(
        F.col("row_id").alias("gl_row_id"),
        _JOIN_KEY,
        F.coalesce(trail_rows.cast("long"), F.lit(1)).alias("trail_rows"),
        or_zero("transaction_count").alias("transaction_count"),
        posting_count.alias("posting_count"),
        action_count.alias("action_count"),
        ((posting_count > 0) & (action_count > 0)).alias("fully_matched"),
    )


def _count_rows_per_contract(
    txn: DataFrame, cms: DataFrame, checkout: DataFrame, gl: DataFrame | None = None
) -> DataFrame:
    """Count each table's rows per contract.

    A leg is one row of the left join from transactions to gateway actions.
    """
    action_counts = checkout.groupBy(
        _apply_blank_key_policy(_feed_key(checkout, CHECKOUT)).alias("way4_ref")
    ).agg(F.count("*").alias("actions"))
    txn_groups = txn.groupBy(_feed_key(txn, TXN).alias(_JOIN_KEY), "way4_ref").agg(
        F.count("*").alias("transaction_count")
    )
    txn_count = F.col("transaction_count").cast(_EXACT_COUNT_TYPE)
    partial_counts = [
        salted_lookup_join(
            txn_groups,
            action_counts,
            ["way4_ref"],
            identity=txn_groups.columns,
            made_from=txn,
        ).select(
            _JOIN_KEY,
            "transaction_count",
            F.col("actions").alias("action_count"),
            (txn_count * F.col("actions")).alias("action_legs"),
            (txn_count * F.coalesce("actions", F.lit(1))).alias("legs"),
        ),
        _select_join_keys(cms, CMS).select(_JOIN_KEY, F.lit(1).alias("posting_count")),
    ]
    if gl is not None:
        partial_counts.append(
            _select_join_keys(gl, GL).select(_JOIN_KEY, F.lit(1).alias("lines"))
        )
    unioned = union_all(partial_counts)
    sums = [
        or_zero(F.sum(name)).alias(name)
        for name in unioned.columns
        if name != _JOIN_KEY
    ]
    return unioned.groupBy(_JOIN_KEY).agg(*sums)


def _control_totals(counts: DataFrame, value_type: str) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return or_zero(F.sum(name))

    metrics = {
        "Total GL rows": sum_or_zero("lines"),
        "Transaction matched": sum_or_zero("transaction_match"),
        "CMS matched": sum_or_zero("cms_match"),
        "Checkout matched": sum_or_zero("checkout_match"),
        "Fully matched rows": sum_or_zero("fully_matched"),
        "Partial/Not matched rows": sum_or_zero("trail_rows")
        - sum_or_zero("fully_matched"),
    }
    return kpi_table(counts, metrics, value_type=value_type)


def _join_feed(
    left: DataFrame,
    right: DataFrame,
    right_feed: Feed,
    hot_keys: JoinHotKeys | None = None,
    postings: DataFrame | None = None,
) -> DataFrame:
    left_id_cols = [
        _row_id_column_name(feed)
        for feed in FEEDS
        if _row_id_column_name(feed) in left.columns
    ]
    next_join = (
        None if postings is None else (postings, F.isnotnull(_row_id_column_name(TXN)))
    )
    return fan_out_join(
        left,
        right,
        _JOIN_KEY,
        left_id_cols,
        _row_id_column_name(right_feed),
        hot_keys,
        next_join,
    ).drop(_JOIN_KEY)


def _prepare_join_input(
    df: DataFrame, feed: Feed, other_columns: list[str], match_blank_keys: bool = False
) -> DataFrame:
    """Add the join key and rename columns to avoid collisions with ``other_columns``."""
    reserved_names = _ALWAYS_SUFFIXED | {name.lower() for name in other_columns}
    renames = {
        name: name + _SUFFIXES[feed.name]
        for name in df.columns
        if name.lower() in reserved_names
    }
    keyed = df.withColumn(
        _JOIN_KEY, _apply_blank_key_policy(_feed_key(df, feed), match_blank_keys)
    )
    return keyed.withColumnsRenamed({**renames, "row_id": _row_id_column_name(feed)})


def _resolve_feed_column(df: DataFrame, feed: Feed, name: str) -> Column:
    suffixed = name + _SUFFIXES[feed.name]
    return F.col(suffixed if suffixed in df.columns else name)


def _feed_key(df: DataFrame, feed: Feed) -> Column:
    """Return the feed's join key. Only the GL key still needs trimming after cleaning."""
    key = _resolve_feed_column(df, feed, _JOIN_KEY_BY_FEED[feed.name])
    return strip_text(key) if feed is GL else key


def _apply_blank_key_policy(key: Column, match_blank_keys: bool = False) -> Column:
    return key if match_blank_keys else F.nullif(key, F.lit(""))


def _select_join_keys(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select("row_id", _feed_key(df, feed).alias(_JOIN_KEY))


def _row_id_column_name(feed: Feed) -> str:
    return f"{feed.name}_row_id"
