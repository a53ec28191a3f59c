"""Transactions and postings that are each other's closest partner, in a contract of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import MONEY_TYPE
from tallyweave.operators.ordered import running_min, with_window_measures
from tallyweave.workspace import materialize


def find_mutual_best_pairs(
    df: DataFrame, group_cols: Sequence[str], window: int
) -> DataFrame:
    """Return pairs that greedy matching is guaranteed to select, including each group's best pair.

    Rows are bucketed by time so that all pairs in a bucket are within ``window`` and every eligible
    pair shares a bucket. A row's best match in a bucket is found by sorting on amount, ascending
    and descending. Each row is replicated to O(log ``window``) buckets, so no step is quadratic in
    the group size.
    """
    is_posting = F.col("is_posting")
    sort_amount = F.col("level")
    partner = F.col("partner")
    bucketed = (
        df.select("*", F.inline(_time_buckets(F.col("time"), window)))
        .withColumn("posting_is_later", is_posting == F.col("is_later"))
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .withColumn("level", F.col("direction") * F.col("amount"))
    )
    signed_time = (
        F.when(F.col("is_later"), F.col("time"))
        .otherwise(-F.col("time"))
        .alias("nearness")
    )
    candidate = F.struct((-sort_amount).alias("depth"), signed_time, "row_id")
    # Emit each row twice: as a candidate, and as a probe sorted after all equal-amount candidates.
    bucketed = materialize(
        bucketed.withColumn("chooses", F.explode(F.lit([False, True]))), "time-cells"
    )
    measures = {
        "best_txn": running_min(F.when(~is_posting, candidate)),
        "best_posting": running_min(F.when(is_posting, candidate)),
    }
    keys = [*group_cols, "cell", "posting_is_later", "direction"]
    scanned = with_window_measures(
        bucketed, keys, ["level", "chooses"], measures, ["is_posting", "row_id"]
    )
    pair = F.struct(
        (sort_amount + partner["depth"]).cast(MONEY_TYPE).alias("amount_gap"),
        (signed_time + partner["nearness"]).alias("apart"),
        F.when(is_posting, partner["row_id"])
        .otherwise(F.col("row_id"))
        .alias("txn_row_id"),
        F.when(is_posting, F.col("row_id"))
        .otherwise(partner["row_id"])
        .alias("cms_row_id"),
    )
    best_match = F.when(is_posting, F.col("best_txn")).otherwise(F.col("best_posting"))
    return (
        scanned.withColumn("partner", best_match)
        .filter(F.col("chooses") & partner.isNotNull())
        .groupBy(*group_cols, is_posting, "row_id")
        .agg(F.min(pair).alias("choice"))
        .groupBy(*group_cols, "choice")
        .count()
        .filter("count = 2")
        .select(*group_cols, "choice.*")
    )


def _time_buckets(time: Column, window: int) -> Column:
    """Return the buckets in which a row is the earlier or the later member of a pair.

    Time is split into spans of length ``window``. Within a span, the earlier row has the lower or
    equal offset; across adjacent spans, the later row does. The bucket that two rows share is
    determined by the highest bit in which their offsets differ.
    """
    offset = F.pmod(time, F.lit(window))
    span = F.call_function("div", time - offset, F.lit(window))
    bits = F.sequence(F.lit(0), F.lit(window.bit_length()))

    def build_buckets(crosses_span: bool, is_later: bool) -> Column:
        is_higher = int(is_later != crosses_span)
        encoded_offset = 2 * offset + is_higher
        first_span = span - int(crosses_span and is_later)

        def build_entry(bit: Column) -> Column:
            high_bits = F.call_function("shiftright", encoded_offset, bit + 1)
            bucket_key = F.array(first_span, F.lit(int(crosses_span)), bit, high_bits)
            return F.struct(bucket_key.alias("cell"), F.lit(is_later).alias("is_later"))

        return F.transform(
            F.filter(bits, lambda bit: F.getbit(encoded_offset, bit) == is_higher),
            build_entry,
        )

    return F.concat(
        *(
            build_buckets(crosses, later)
            for crosses in (False, True)
            for later in (False, True)
        )
    )
