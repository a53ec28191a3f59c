"""Clean and summarise settlements posted to contracts (CMS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import CMS
from tallyweave.functions.money import parse_formatted_amount, total
from tallyweave.functions.text import strip_text
from tallyweave.functions.times import format_datetime, format_dates, parse_day_first
from tallyweave.operators.duplicates import find_duplicate_rows
from tallyweave.operators.rows import with_derived_columns
from tallyweave.operators.summaries import kpi_table, totals_by
from tallyweave.sources.tables import conform_to_feed


def clean_cms(raw: DataFrame) -> DataFrame:
    """Parse all postings and add ``recon_key``. Needs no shuffle and supports streaming."""
    typed = conform_to_feed(raw, CMS).withColumns(
        {
            "target_number": strip_text("target_number"),
            "settl_amount": parse_formatted_amount("settl_amount"),
            "trans_date": parse_day_first("trans_date"),
            "trans_type": strip_text("trans_type"),
        }
    )
    transaction_date, transaction_datetime = format_dates("trans_date")
    return with_derived_columns(
        typed,
        {
            "transaction_date": transaction_date,
            "transaction_datetime": transaction_datetime,
            "recon_key": F.col("target_number"),
        },
    )


def cms_by_transaction_type(cms: DataFrame) -> DataFrame:
    """Return the row count and total amount per transaction type."""
    return totals_by(cms, "trans_type", "settl_amount")


def cms_daily(cms: DataFrame) -> DataFrame:
    """Return the row count and total amount per day, excluding undated postings."""
    daily_totals = totals_by(cms, "transaction_date", "settl_amount")
    return daily_totals.filter(F.col("transaction_date").isNotNull())


def cms_duplicate_targets(cms: DataFrame) -> DataFrame:
    """Return all postings with a duplicate target number, including blanks."""
    return find_duplicate_rows(cms, ["target_number"])


def cms_summary(cms: DataFrame) -> DataFrame:
    """Compute control totals and the date range of the postings."""
    target_stats = cms.groupBy("target_number").agg(
        F.count("*").alias("postings"),
        total("settl_amount").alias("amount"),
        F.min("trans_date").alias("earliest"),
        F.max("trans_date").alias("latest"),
    )
    return kpi_table(
        target_stats,
        {
            "Total rows": total("postings"),
            "Total settlement amount": total("amount"),
            "Unique target numbers": F.count("*"),
            "Duplicate target rows": total("postings", F.col("postings") > 1),
        },
        text_metrics={
            "Earliest transaction date": format_datetime(F.min("earliest")),
            "Latest transaction date": format_datetime(F.max("latest")),
        },
    )
