"""Reports on reconciliation breaks (discrepancies between sources), their size and their age."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.labels import count_available_sources
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.functions.times import format_month, timestamp_ntz_literal
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.plans.ledger import GL_SOURCE, SOURCES, TXN_SOURCE, build_ledger
from tallyweave.plans.presence import (
    is_present_in,
    match_status,
    presence_flags,
    source_amounts,
)
from tallyweave.plans.transactions import is_not_posted, is_posted

ONE_CENT = Decimal("0.01")
# Inclusive upper bound of each age bucket, in days.
AGE_BUCKET_BOUNDS = (7, 30, 60, 90)


def amount_breaks(status: DataFrame, tolerance: Decimal = ONE_CENT) -> DataFrame:
    """Return keys whose totals differ across sources, which presence matching does not detect."""
    amounts = {
        source.group: F.when(is_present_in(source), F.col(source.amount_column))
        for source in SOURCES
    }
    low = F.least(*amounts.values())
    high = F.greatest(*amounts.values())

    def first_source_with(value: Column) -> Column:
        return F.coalesce(
            *(F.when(amount == value, group) for group, amount in amounts.items())
        )

    return status.filter((F.col("match_key") != "") & (high - low > tolerance)).select(
        "match_key",
        "available_count",
        first_source_with(low).alias("low_source"),
        low.alias("low_amount"),
        first_source_with(high).alias("high_source"),
        high.alias("high_amount"),
        (high - low).cast(TOTAL_TYPE).alias("spread"),
    )


def top_open_references(status: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` keys missing from each source, ranked by exposure."""
    missing_sources = F.array(
        *(F.when(~is_present_in(source), source.group) for source in SOURCES)
    )
    missing_keys = status.filter(F.col("match_key") != "").select(
        F.explode(missing_sources).alias("missing_from"),
        "match_key",
        _exposure(),
        "available_count",
    )
    # The rank filter lets each task shuffle only its local top N to the four window partitions.
    rank_window = Window.partitionBy("missing_from").orderBy(
        F.desc("exposure"), "match_key"
    )
    return (
        missing_keys.filter(F.col("missing_from").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("missing_from", "place", "match_key", "exposure", "available_count")
    )


def break_aging(ledger: DataFrame, as_of: str) -> DataFrame:
    """Aggregate count and exposure of keys missing from a source, by status and age at ``as_of``."""
    first_day = F.min(F.col("transaction_date").cast("date")).alias("first_day")
    status = match_status(ledger, extra=[first_day])
    age_days = F.datediff(F.lit(as_of).cast("date"), "first_day")
    return (
        status.filter(
            (F.col("match_key") != "") & (F.col("available_count") < len(SOURCES))
        )
        .groupBy("match_status", _age_bucket(age_days).alias("age_band"))
        .agg(F.count("*").alias("key_count"), total(_exposure()).alias("exposure"))
    )


def daily_control_totals(ledger: DataFrame) -> DataFrame:
    """Return daily totals per source, with the cumulative difference between GL and gateway."""
    difference = F.col("gl_amount") - F.col("checkout_amount")
    # An unpartitioned window is safe here: it gets one row per day regardless of payment volume.
    date_window = Window.orderBy(F.asc_nulls_last("transaction_date"))
    daily_totals = ledger.groupBy("transaction_date").agg(*source_amounts())
    return daily_totals.withColumns(
        {
            "gap": difference.cast(TOTAL_TYPE),
            "running_gap": F.sum(difference).over(date_window).cast(TOTAL_TYPE),
        }
    )


def period_cutoff_breaks(gl: DataFrame, txn: DataFrame) -> DataFrame:
    """Find timing differences: months in which a key's GL and processor totals differ even though
    they match across all months.
    """
    sources = (GL_SOURCE, TXN_SOURCE)
    monthly_totals = (
        build_ledger([gl, txn], sources)
        .filter((F.col("match_key") != "") & F.col("transaction_date").isNotNull())
        .groupBy("match_key", format_month("transaction_date").alias("month"))
        .agg(*presence_flags(sources), *source_amounts(sources))
        .withColumn(
            "difference",
            (F.col("gl_amount") - F.col("transactions_amount")).cast(TOTAL_TYPE),
        )
    )
    key_window = Window.partitionBy("match_key")
    in_gl, in_txn = (
        F.bool_or(is_present_in(source)).over(key_window) for source in sources
    )
    return (
        monthly_totals.withColumn(
            "agrees", in_gl & in_txn & (F.sum("difference").over(key_window) == 0)
        )
        .filter(F.col("agrees") & (F.col("difference") != 0))
        .select("match_key", "month", "gl_amount", "transactions_amount", "difference")
    )


def posted_flag_conflicts(txn: DataFrame, cms: DataFrame) -> DataFrame:
    """Transactions flagged as posted to a contract without postings, or as unposted on a contract
    whose postings no posted transaction accounts for.
    """
    txn_flags = txn.select(
        "contract_number", is_posted().alias("flagged"), F.lit(False).alias("seen")
    )
    postings = cms.select(
        F.col("target_number").alias("contract_number"),
        F.lit(False).alias("flagged"),
        F.lit(True).alias("seen"),
    )
    conflicting_contracts = (
        union_all([txn_flags, postings])
        .groupBy("contract_number")
        .agg(F.bool_or("flagged").alias("flagged"), F.bool_or("seen").alias("seen"))
        .filter((F.col("contract_number") != "") & (F.col("flagged") != F.col("seen")))
    )
    conflict = F.when(F.col("flagged") & is_posted(), "posted_but_absent").when(
        F.col("seen") & is_not_posted(), "unposted_but_present"
    )
    transactions = txn.select("row_id", "contract_number", "amount", "is_way4_posted")
    return (
        salted_lookup_join(
            transactions, conflicting_contracts, ["contract_number"], "inner"
        )
        .select("row_id", "contract_number", "amount", conflict.alias("conflict"))
        .filter(F.col("conflict").isNotNull())
    )


def match_status_changes(ledger: DataFrame, prior_close: str) -> DataFrame:
    """Return keys from a prior close that later exports resolved, advanced or changed in amount."""
    is_before_close = F.col("exported_at") < timestamp_ntz_literal(prior_close)

    def count_sources(condition: Column) -> Column:
        return count_available_sources(
            F.bool_or(s.owns_row() & condition).cast("int") for s in SOURCES
        )

    amount_deltas = [
        F.abs(total("amount", source.owns_row() & ~is_before_close))
        for source in SOURCES
    ]
    count_before = count_sources(is_before_close)
    count_now = count_sources(F.lit(True))
    change_kind = (
        F.when((count_now > count_before) & (count_now == len(SOURCES)), "resolved")
        .when(count_now > count_before, "advanced")
        .when(F.greatest(*amount_deltas) > 0, "amount_changed")
    )
    return (
        ledger.groupBy("match_key")
        .agg(
            count_before.alias("count_before"),
            count_now.alias("count_now"),
            change_kind.alias("change_kind"),
        )
        .filter((F.col("count_before") > 0) & F.col("change_kind").isNotNull())
    )


def late_arrivals(ledger: DataFrame) -> DataFrame:
    """Aggregate rows by source and days from business date to export, with a cumulative count."""
    delay = F.datediff(
        F.col("exported_at").cast("date"), F.col("transaction_date").cast("date")
    )
    delay_totals = ledger.groupBy("report_group", delay.alias("days_late")).agg(
        F.count("*").alias("row_count"), total("amount").alias("total_amount")
    )
    delay_window = Window.partitionBy("report_group").orderBy(
        F.asc_nulls_last("days_late")
    )
    cumulative_count = F.when(
        F.col("days_late").isNotNull(), F.sum("row_count").over(delay_window)
    )
    return delay_totals.withColumn("rows_so_far", cumulative_count)


def _exposure() -> Column:
    return F.greatest(*(F.abs(source.amount_column) for source in SOURCES)).alias(
        "exposure"
    )


def _age_bucket(age_days: Column) -> Column:
    bucket = F.when(age_days.isNull(), "undated").when(age_days < 0, "future")
    start = 0
    for end in AGE_BUCKET_BOUNDS:
        bucket = bucket.when(age_days <= end, f"{start}-{end}")
        start = end + 1
    return bucket.otherwise(f"over {AGE_BUCKET_BOUNDS[-1]}")
