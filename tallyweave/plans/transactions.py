"""Posting status and duplicate identifier checks for processor transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.feeds import TXN
from tallyweave.functions.money import to_amount, total
from tallyweave.functions.text import recon_key, strip_text
from tallyweave.functions.times import format_dates, parse_timestamp
from tallyweave.operators.duplicates import dedup_keep_first, find_duplicate_rows
from tallyweave.operators.rows import union_all, with_derived_columns
from tallyweave.operators.summaries import kpi_table, totals_by
from tallyweave.sources.tables import conform_to_feed

RETRIEVAL_NUMBERS = ("rrn_auth", "rrn_capt")
# Business key that identifies a transaction across exports.
TRANSACTION_KEY = ("contract_number", *RETRIEVAL_NUMBERS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Cast columns and derive dates and ``recon_key``. Needs no shuffle and supports streaming."""
    typed = conform_to_feed(raw, TXN).withColumns(
        {
            **{
                name: strip_text(name)
                for name in (*TRANSACTION_KEY, "way4_ref", "payment_type")
            },
            "is_way4_posted": to_amount("is_way4_posted"),
            "amount": to_amount("amount"),
            "created": parse_timestamp("created"),
        }
    )
    created_date, created_datetime = format_dates("created")
    return with_derived_columns(
        typed,
        {
            "created_date": created_date,
            "created_datetime": created_datetime,
            "recon_key": recon_key("contract_number", "rrn_capt", "way4_ref"),
        },
    )


def is_posted() -> Column:
    """Check whether the posting status is 1."""
    return F.col("is_way4_posted") == 1


def is_not_posted() -> Column:
    """Check for status 0, the default if missing. Statuses besides 0 and 1 match neither check."""
    return F.col("is_way4_posted") == 0


def has_dedup_key() -> Column:
    """Check whether a row has the key fields needed to deduplicate it across exports."""
    return (F.col("contract_number") != "") & (F.col("rrn_auth") != "")


def deduplicate_payments(txn: DataFrame) -> DataFrame:
    """Keep the first row of each payment, dropping re-exported duplicates."""
    return dedup_keep_first(txn, [*TRANSACTION_KEY, "amount", "created"])


def split_posted(txn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into posted and unposted DataFrames."""
    return txn.filter(is_posted()), txn.filter(is_not_posted())


def txn_posting_split(txn: DataFrame) -> DataFrame:
    """Return both outputs of ``split_posted`` in one pass, labelled by a ``side`` column."""
    side = F.when(is_posted(), "Posted").otherwise("Not_Posted")
    return txn.filter(is_posted() | is_not_posted()).withColumn("side", side)


def txn_by_posting_status(txn: DataFrame) -> DataFrame:
    """Aggregate count and amount by posting status."""
    return totals_by(txn, "is_way4_posted", "amount")


def txn_by_payment_type(txn: DataFrame) -> DataFrame:
    """Aggregate count and amount by payment type."""
    return totals_by(txn, "payment_type", "amount")


def txn_daily(txn: DataFrame) -> DataFrame:
    """Aggregate count and amount by creation date, excluding undated transactions."""
    return totals_by(txn, "created_date", "amount").filter(
        F.col("created_date").isNotNull()
    )


def duplicate_rrns(txn: DataFrame, column: str) -> DataFrame:
    """Return all transactions with a duplicate retrieval number in ``column``, including blanks."""
    labels = {"checked_column": F.lit(column), "rrn": F.col(column)}
    return find_duplicate_rows(txn, [column]).withColumns(labels)


def txn_duplicate_rrns(txn: DataFrame) -> DataFrame:
    """Union the ``duplicate_rrns`` results for the authorisation and capture numbers."""
    return union_all(duplicate_rrns(txn, column) for column in RETRIEVAL_NUMBERS)


def duplicate_posted_refs(txn: DataFrame) -> DataFrame:
    """Return posted transactions that share a posting reference and may have been posted twice."""
    return find_duplicate_rows(txn.filter(is_posted()), ["way4_ref"])


def txn_summary(txn: DataFrame) -> DataFrame:
    """Compute control totals and the three duplicate row counts. Only identifiers are shuffled."""
    id_columns = (*RETRIEVAL_NUMBERS, "way4_ref")
    identifiers = F.array(*RETRIEVAL_NUMBERS, F.when(is_posted(), F.col("way4_ref")))
    exploded_ids = txn.select(
        F.posexplode(identifiers).alias("kind", "identifier")
    ).dropna()
    id_counts = exploded_ids.groupBy("kind", "identifier").agg(
        F.count("*").alias("rows")
    )

    def count_duplicate_rows(column: str) -> Column:
        return total(
            "rows", (F.col("kind") == id_columns.index(column)) & (F.col("rows") > 1)
        )

    return kpi_table(
        union_all(
            [txn.select("is_way4_posted", "amount"), id_counts.select("kind", "rows")]
        ),
        {
            "Total rows": F.count_if(F.isnull("kind")),
            "Total amount": total("amount"),
            "Posted rows": F.count_if(is_posted()),
            "Posted amount": total("amount", is_posted()),
            "Not posted rows": F.count_if(is_not_posted()),
            "Not posted amount": total("amount", is_not_posted()),
            "Duplicate RRNAuth rows": count_duplicate_rows("rrn_auth"),
            "Duplicate RRNCapt rows": count_duplicate_rows("rrn_capt"),
            "Duplicate WAY4Ref rows": count_duplicate_rows("way4_ref"),
        },
    )


def txn_status_history(txn: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's posting status, based on export time.

    Each transaction is first aggregated to one row per export, so window partition size is bounded
    by the number of exports, regardless of how many duplicates there are.
    """
    per_export = (
        txn.filter(has_dedup_key())
        .groupBy(*TRANSACTION_KEY, F.col("exported_at").alias("valid_from"))
        .agg(F.max_by("is_way4_posted", "row_id").alias("is_way4_posted"))
    )
    txn_window = Window.partitionBy(*TRANSACTION_KEY).orderBy("valid_from")
    is_unchanged = F.col("is_way4_posted").eqNullSafe(
        F.lag("is_way4_posted").over(txn_window)
    )
    return (
        per_export.withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
        .select(
            *TRANSACTION_KEY,
            F.row_number().over(txn_window).alias("version_number"),
            "is_way4_posted",
            "valid_from",
            F.lead("valid_from").over(txn_window).alias("valid_to"),
        )
    )
