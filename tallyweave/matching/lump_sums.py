"""Match journal lines that book several payments as one lump sum.

Among thousands of payments, some subset will sum to any amount by chance. An exact sum is therefore
only meaningful within the line's candidate pool: the unbooked payments of its till batch. Subsets
of every size are considered, and the pools are searched in parallel.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.functions.text import CONTRACT_PATTERN, or_empty
from tallyweave.functions.times import MICROS_PER_DAY, epoch_micros
from tallyweave.matching import subset_sums
from tallyweave.matching.rules import MATCH_RULES, gl_txn_rule_matching
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.ordered import running_count, with_window_measures
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import null_safe_join
from tallyweave.plans.transactions import deduplicate_payments
from tallyweave.session import shuffle_partitions
from tallyweave.workspace import LoopState, materialize

cloudpickle.register_pickle_by_value(subset_sums)

_BATCH_KEYS = ["batch_id", "is_positive"]
_POOL_KEYS = [*_BATCH_KEYS, "day"]
_LINES_PER_TASK = 256
_MAX_TIME = 2**62


def lump_sum_matching(
    gl: DataFrame,
    txn: DataFrame,
    gl_batches: DataFrame | None = None,
    txn_batches: DataFrame | None = None,
    max_lag_days: int = 1,
) -> DataFrame:
    """Return each unmatched line that mentions no contract, with the transactions that sum to it.

    The batch tables map ``gl_row_id`` and ``txn_row_id`` to a ``batch_id``. A line's candidates are
    the unbooked transactions with the same batch and sign that are not known to be later than it.
    A line without a batch uses unbatched transactions from at most ``max_lag_days`` before its day.

    A line is ``explained`` if the smallest matching combination of amounts is unique, and
    ``ambiguous`` if several tie, in which case one is returned. Both produce one row per
    transaction, and each transaction is assigned to at most one line. A line is ``unexplained``,
    with a single row, if no subset of the remaining transactions matches.
    """
    gl = _with_batch_id(gl, gl_batches, "gl_row_id")
    txn = _with_batch_id(txn, txn_batches, "txn_row_id")
    lines, unbooked = _find_unmatched_items(gl, txn)
    searchable = lines.where("gl_date is not null or batch_id is not null")
    assignments = _assign_subsets(searchable, unbooked, max_lag_days)

    status = F.when(F.col("is_tied"), "ambiguous").when(~F.col("is_tied"), "explained")
    results = lines.join(assignments, "row_id", "left").select(
        F.col("row_id").alias("gl_row_id"),
        "reference",
        "gl_date",
        "batch_id",
        F.col("amount").alias("gl_amount"),
        status.otherwise("unexplained").alias("status"),
        F.explode_outer("members").alias("txn_row_id"),
    )
    details = unbooked.select("row_id", "contract_number", "amount", "created")
    details = details.toDF("txn_row_id", "contract_number", "txn_amount", "created")
    is_matched = F.col("txn_row_id").isNotNull()
    return union_all(
        [
            results.where(~is_matched),
            results.where(is_matched).join(details, "txn_row_id"),
        ]
    )


def _with_batch_id(df: DataFrame, batches: DataFrame | None, id_col: str) -> DataFrame:
    if batches is None:
        return df.withColumn("batch_id", F.lit(None).cast("long"))
    batches = batches.select(F.col(id_col).alias("row_id"), "batch_id")
    return df.drop("batch_id").join(batches, "row_id", "left")


def _find_unmatched_items(gl: DataFrame, txn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rows left after one-to-one matching per batch, deduplicating re-exported payments."""
    common_cols = ("row_id", "amount", "batch_id", or_empty("batch_id").alias("batch"))
    payments = deduplicate_payments(txn).select(
        *common_cols, "contract_number", "created", "created_date"
    )
    mentions_contract = (
        F.col("description").rlike(CONTRACT_PATTERN).alias("names_contract")
    )
    journal = gl.select(
        *common_cols, "reference", "gl_date", "transaction_date", mentions_contract
    )
    journal = materialize(journal, "journal")
    payments = materialize(payments, "payments")
    rules = [rule._replace(fields=(*rule.fields, "batch")) for rule in MATCH_RULES]
    unmatched = gl_txn_rule_matching(journal, payments, rules).where(
        "match_pass is null and amount != 0"
    )

    def filter_unmatched(df: DataFrame, id_col: str) -> DataFrame:
        df = df.join(unmatched.select(F.col(id_col).alias("row_id")), "row_id", "semi")
        signed = df.withColumns(
            {"is_positive": F.col("amount") > 0, "size": F.abs("amount")}
        )
        return materialize(signed, "open-items")

    lines = filter_unmatched(journal.where("not names_contract"), "gl_row_id")
    return lines, filter_unmatched(payments, "txn_row_id")


def _assign_subsets(
    lines: DataFrame, unbooked: DataFrame, max_lag_days: int
) -> DataFrame:
    """Assign disjoint subsets to lines. On conflict, prefer unambiguous lines, then older ones.

    A line that loses a conflict is retried against the remaining transactions.
    """
    pending = LoopState(lines, "open-lines")
    assignments = []
    rank = F.struct("is_tied", "gl_date", "row_id").alias("rank")
    while True:
        subsets = _find_smallest_subsets(pending.rows, unbooked, max_lag_days).join(
            pending.rows, "row_id"
        )
        subsets = materialize(subsets, "fitting-sets")
        ranked_members = subsets.select(rank, F.explode("members").alias("member"))
        assigned_counts = (
            dedup_keep_first(ranked_members, ["member"], ["rank"])
            .groupBy("rank.row_id")
            .count()
        )
        accepted = subsets.join(assigned_counts, "row_id").where(
            F.col("count") == F.size("members")
        )
        assignments.append(
            materialize(accepted.select("row_id", "members", "is_tied"), "sets")
        )

        pending.replace(
            subsets.join(assignments[-1], "row_id", "anti").select(*lines.columns)
        )
        if pending.rows.isEmpty():
            return union_all(assignments)
        assigned_ids = assignments[-1].select(F.explode("members").alias("row_id"))
        retry_candidates = null_safe_join(
            unbooked, pending.rows.select(*_BATCH_KEYS), _BATCH_KEYS, "semi"
        )
        unbooked = materialize(
            retry_candidates.join(assigned_ids, "row_id", "anti"), "unbooked"
        )


def _find_smallest_subsets(
    lines: DataFrame, unbooked: DataFrame, max_lag_days: int
) -> DataFrame:
    # A midnight timestamp means only the booking date is known, so cut off at the end of that day.
    booked_at = epoch_micros("gl_date")
    cutoff = F.when(
        booked_at % MICROS_PER_DAY == 0, booked_at + MICROS_PER_DAY - 1
    ).otherwise(booked_at)
    cutoff = F.coalesce(cutoff, F.lit(_MAX_TIME))
    lines = lines.withColumns({"day": F.col("gl_date").cast("date"), "until": cutoff})
    numbered = with_window_measures(
        lines, _POOL_KEYS, ["row_id"], {"place": running_count(F.lit(True))}
    )
    tasks = numbered.groupBy(
        *_POOL_KEYS, F.floor(F.col("place") / _LINES_PER_TASK).alias("task")
    ).agg(F.collect_list(F.struct("row_id", "size", "until")).alias("lines"))
    pools = null_safe_join(
        tasks,
        _build_candidate_pools(lines, unbooked, max_lag_days),
        _POOL_KEYS,
        "inner",
    )
    pools = pools.repartition(
        shuffle_partitions(lines.sparkSession), *_POOL_KEYS, "task"
    )

    line_id_type, txn_id_type = (
        df.schema["row_id"].dataType.simpleString() for df in (lines, unbooked)
    )
    schema = StructType.fromDDL(
        f"row_id {line_id_type}, members array<{txn_id_type}>, is_tied boolean"
    )
    search = partial(subset_sums.explain_pools, schema=to_arrow_schema(schema))
    return pools.select("lines", "payments").mapInArrow(search, schema)


def _build_candidate_pools(
    lines: DataFrame, unbooked: DataFrame, max_lag_days: int
) -> DataFrame:
    """Collect each pool's ``payments``, keeping as many per amount as fit in its largest line.

    This bounds the pool size by that line's amount, regardless of the size of the batch.
    """
    pools = lines.groupBy(*_POOL_KEYS).agg(F.max("size").alias("largest"))
    created_date = F.col("created").cast("date")
    has_batch = F.col("batch_id").isNotNull()
    batched = unbooked.join(pools, _BATCH_KEYS).where(
        F.coalesce(created_date <= F.col("day"), F.lit(True))
    )
    days = F.explode(F.sequence(created_date, F.date_add(created_date, max_lag_days)))
    unbatched = null_safe_join(
        unbooked.where(~has_batch).withColumn("day", days), pools, _POOL_KEYS, "inner"
    )
    candidates = materialize(
        union_all([batched, unbatched]).where("size < largest"), "candidates"
    )
    measures = {"copy": running_count(F.lit(True))}
    payment = F.struct(
        "size", F.coalesce(epoch_micros("created"), F.lit(-_MAX_TIME)), "row_id"
    )
    return (
        with_window_measures(candidates, [*_POOL_KEYS, "size"], ["created"], measures)
        .where(F.col("copy") * F.col("size") <= F.col("largest"))
        .groupBy(*_POOL_KEYS)
        .agg(F.collect_list(payment).alias("payments"))
    )
