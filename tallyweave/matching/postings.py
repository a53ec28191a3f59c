"""Match transactions to their settlement postings.

Either table can be heavily skewed by contract, so the two are never joined on that key. Instead,
they are unioned and scanned with window aggregates partitioned by contract or amount.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import MONEY_TYPE, or_zero
from tallyweave.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_to_minute,
)
from tallyweave.operators.ordered import (
    nulls_last,
    over_whole_group,
    running_count,
    running_min,
    running_sum,
    with_window_measures,
)
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.plans.transactions import is_posted
from tallyweave.workspace import materialize

CONTRACT_KEY = ["contract_number"]


def get_posted_transactions(txn: DataFrame) -> DataFrame:
    """Transactions flagged as posted, with a ``start`` in whole minutes, as postings are timed."""
    return txn.filter(
        is_posted() & (F.col("contract_number") != "") & F.col("created").isNotNull()
    ).select(
        "row_id", "contract_number", "amount", floor_to_minute("created").alias("start")
    )


def get_dated_postings(cms: DataFrame) -> DataFrame:
    """Return postings that have a contract and a timestamp, aliased as ``posted_at``."""
    return cms.filter(
        (F.col("target_number") != "") & F.col("trans_date").isNotNull()
    ).select(
        "row_id",
        F.col("target_number").alias("contract_number"),
        F.col("trans_date").alias("posted_at"),
    )


def with_next_posting(txn: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``posted_at`` and ``cms_row_id`` of the contract's first posting at or after ``start``."""
    posting = F.struct("posted_at", F.col("row_id").alias("cms_row_id"))
    events = union_all(
        [
            txn,
            postings.select(
                "row_id",
                *CONTRACT_KEY,
                F.col("posted_at").alias("start"),
                posting.alias("posting"),
            ),
        ]
    )
    is_txn = F.col("posting").isNull()
    latest_first = [-epoch_micros("start"), is_txn]
    events = materialize(events, "posting-events")
    scanned = with_window_measures(
        events, CONTRACT_KEY, latest_first, {"next": running_min("posting")}
    )
    return scanned.filter(is_txn).select(*txn.columns, "next.*")


def posting_lag(txn: DataFrame, cms: DataFrame) -> DataFrame:
    """Return the next posting to each posted transaction's contract and the lag in minutes."""
    lag_micros = epoch_micros("posted_at") - epoch_micros("start")
    return with_next_posting(
        get_posted_transactions(txn).drop("amount"), get_dated_postings(cms)
    ).select(
        F.col("row_id").alias("txn_row_id"),
        "contract_number",
        "cms_row_id",
        F.call_function("div", lag_micros, F.lit(MICROS_PER_MINUTE)).alias(
            "lag_minutes"
        ),
    )


def union_txn_and_postings(txn: DataFrame, cms: DataFrame) -> DataFrame:
    """Transactions and postings as rows of ``is_posting``, id, contract, amount and time.

    They are written down, since reading five typed columns again is cheaper than parsing again.
    """
    columns = ("is_posting", "row_id", "contract_number", "amount", "time")
    sides = [
        txn.select(F.lit(False), "row_id", "contract_number", "amount", "created"),
        cms.select(
            F.lit(True), "row_id", "target_number", "settl_amount", "trans_date"
        ),
    ]
    return materialize(union_all(side.toDF(*columns) for side in sides), "items")


def posting_allocation(txn: DataFrame, cms: DataFrame) -> DataFrame:
    """Allocate each contract's postings to its posted transactions in FIFO order.

    Running totals turn each side's amounts into consecutive intervals. The amount allocated from a
    posting to a transaction is the overlap of their intervals. Any remainder beyond the other
    side's total has a null counterpart.
    """
    is_posting = F.col("is_posting")
    amount = F.col("amount")
    items = union_txn_and_postings(txn.filter(is_posted()), cms).filter(
        (amount > 0) & (F.col("contract_number") != "")
    )

    def select_by_side(
        if_posting: Column | str, if_transaction: Column | str
    ) -> Column:
        return F.call_function("if", is_posting, if_posting, if_transaction)

    owed = running_sum(F.when(~is_posting, amount))
    paid = running_sum(F.when(is_posting, amount))
    sums = {
        "owed": owed,
        "paid": paid,
        "all_owed": over_whole_group(owed),
        "all_paid": over_whole_group(paid),
    }
    intervals = with_window_measures(
        items, CONTRACT_KEY, [*nulls_last("time"), "row_id"], sums
    ).select(
        "is_posting",
        "row_id",
        *CONTRACT_KEY,
        (select_by_side("paid", "owed") - amount).alias("start"),
        select_by_side("paid", "owed").alias("end"),
        select_by_side("all_owed", "all_paid").alias("other_total"),
    )

    # Each overlap is emitted by the interval that ends first; its counterpart is the next to end.
    interval = F.struct("end", "start", "row_id")
    covering_measures = {
        "covering_txn": running_min(F.when(~is_posting, interval)),
        "covering_posting": running_min(F.when(is_posting, interval)),
    }
    scanned = with_window_measures(
        materialize(intervals, "intervals"),
        CONTRACT_KEY,
        [-F.col("end"), "is_posting"],
        covering_measures,
    )

    def build_allocation(partner_id: Column, partner_start: Column) -> Column:
        allocated_amount = F.col("end") - F.greatest("start", partner_start)
        return F.struct(partner_id.alias("partner"), allocated_amount.alias("size"))

    other = select_by_side("covering_txn", "covering_posting")
    overlap = F.when(
        other.isNotNull(), build_allocation(other["row_id"], other["start"])
    )
    remainder = build_allocation(F.lit(None), F.col("other_total"))
    return (
        scanned.select("*", F.inline(F.array(overlap, remainder)))
        .filter(F.col("size") > 0)
        .select(
            select_by_side("partner", "row_id").alias("txn_row_id"),
            select_by_side("row_id", "partner").alias("cms_row_id"),
            *CONTRACT_KEY,
            F.col("size").cast(MONEY_TYPE).alias("amount"),
        )
    )


def orphan_posting_candidates(
    txn: DataFrame,
    cms: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
    within_hours: int = 72,
) -> DataFrame:
    """Suggest a match for each posting whose target is blank or matches no transaction's contract.

    Candidates are transactions without postings that are within ``tolerance`` of the posting's
    amount and at most ``within_hours`` before it. They are counted without enumerating pairs: for
    each amount within tolerance, the count is the difference between the running counts at the two
    bounds of the lookback window, and the latest candidate is read at the upper bound.
    """
    unmatched = materialize(
        _filter_unmatched_contracts(union_txn_and_postings(txn, cms)), "unclaimed"
    )
    orphans = unmatched.filter("is_posting and amount != 0").select(
        "row_id",
        F.col("amount").alias("settl_amount"),
        epoch_micros("time").alias("posted"),
    )
    # The minimum of this struct is the latest transaction, with ties broken by lowest row id.
    candidate = F.struct(
        (-epoch_micros("time")).alias("age"), "row_id", "contract_number"
    )
    transactions = unmatched.filter("not is_posting").select(
        "row_id",
        "amount",
        epoch_micros(floor_to_minute("time")).alias("moment"),
        F.lit(0).alias("edge"),
        candidate.alias("candidate"),
    )
    edge = F.col("edge")
    lookback = F.when(edge < 0, within_hours * MICROS_PER_HOUR).otherwise(0)
    window_edges = (
        _join_amounts_within_tolerance(orphans, transactions, tolerance)
        .withColumn("edge", F.explode(F.lit([-1, 1])))
        .withColumn("moment", F.col("posted") - lookback)
    )
    events = union_all([transactions, materialize(window_edges, "window-edges")])
    measures = {"seen": running_count(edge == 0), "latest": running_min("candidate")}
    per_amount = (
        with_window_measures(events, ["amount"], ["moment", "edge", "row_id"], measures)
        .filter(edge != 0)
        .groupBy("row_id", "settl_amount", "amount")
        .agg(
            F.sum(edge * F.col("seen")).alias("candidates"),
            F.min(F.when(edge == 1, F.col("latest"))).alias("latest"),
        )
    )
    rank = F.struct(F.abs(F.col("amount") - F.col("settl_amount")), "latest")
    best_match = F.min(F.when(F.col("candidates") > 0, rank))["latest"]
    return per_amount.groupBy(F.col("row_id").alias("cms_row_id"), "settl_amount").agg(
        or_zero(F.sum("candidates")).alias("candidate_count"),
        best_match["row_id"].alias("txn_row_id"),
        best_match["contract_number"].alias("contract_number"),
    )


def _filter_unmatched_contracts(df: DataFrame) -> DataFrame:
    """Keep timestamped rows whose contract is blank or missing from the other side."""
    side_flags = {
        "any_posting": F.max("is_posting"),
        "all_postings": F.min("is_posting"),
    }
    return (
        with_group_stats(df, CONTRACT_KEY, side_flags)
        .filter(
            "time is not null and (contract_number = '' or any_posting = all_postings)"
        )
        .drop(*side_flags)
    )


def _join_amounts_within_tolerance(
    orphans: DataFrame, transactions: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Left join each orphan to every distinct transaction ``amount`` within ``tolerance``.

    Amounts have four decimal places, so a one-cent tolerance matches at most 201 distinct values.
    """
    band_width = max(tolerance, Decimal("0.0001"))
    bands = F.array(
        *(F.floor(F.col("amount") / band_width) + offset for offset in (-1, 0, 1))
    )
    amounts = (
        transactions.select("amount", F.explode(bands).alias("band"))
        .groupBy("band")
        .agg(F.collect_set("amount").alias("amounts"))
    )
    banded = orphans.withColumn("band", F.floor(F.col("settl_amount") / band_width))
    matching_amounts = F.filter(
        "amounts", lambda amount: F.abs(amount - F.col("settl_amount")) <= tolerance
    )
    return salted_lookup_join(banded, amounts, ["band"]).select(
        *orphans.columns, F.explode_outer(matching_amounts).alias("amount")
    )
