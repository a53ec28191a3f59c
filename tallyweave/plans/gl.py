"""General ledger: journal lines, their duplicates and their control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import GL
from tallyweave.functions.labels import group_source
from tallyweave.functions.money import (
    TOTAL_TYPE,
    format_amount,
    net_amount,
    to_amount,
    total,
)
from tallyweave.functions.text import (
    clean_text,
    extract_reference,
    or_empty,
    recon_key,
    text_prefix,
)
from tallyweave.functions.times import format_date, parse_timestamp
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import (
    drop_blank_rows,
    drop_total_rows,
    union_all,
    with_derived_columns,
)
from tallyweave.operators.skew import with_group_stats
from tallyweave.operators.summaries import kpi_table
from tallyweave.sources.tables import conform_to_feed

# Lines equal in these columns are one line keyed in twice. The debit is not compared.
DUPLICATE_KEY = ("account", "description_first_14", "credit", "gl_date")


def journal_lines(raw: DataFrame, clean_description: bool = True) -> DataFrame:
    """Typed journal lines, without footers and empty rows but still with their duplicates.

    Presence matching trims descriptions before it looks for duplicates; the ledger report and the
    chain do not, so for them lines that differ in padding are different lines.
    """
    lines = drop_total_rows(
        drop_blank_rows(conform_to_feed(raw, GL), GL.cells), "invoice_description"
    )
    typed = lines.withColumns(
        {
            "description": (clean_text if clean_description else or_empty)(
                "description"
            ),
            "debit": to_amount("debit"),
            "credit": to_amount("credit"),
            "gl_date": parse_timestamp("gl_date"),
        }
    )
    return with_derived_columns(
        typed,
        {
            "source_group": group_source("journal_source"),
            "description_first_14": text_prefix("description"),
        },
    )


def journal_lines_with_references(
    raw: DataFrame, clean_description: bool = True
) -> DataFrame:
    """``journal_lines`` with each one's payment reference, net amount and day. Accepts a stream."""
    return with_derived_columns(
        journal_lines(raw, clean_description),
        {
            "reference": extract_reference("description"),
            "amount": net_amount("debit", "credit"),
            "transaction_date": format_date("gl_date"),
        },
    )


def clean_gl(
    raw: DataFrame, clean_description: bool = True, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """The first of each set of duplicate lines, with its reference, amount and recon key."""
    key = recon_key(
        "account", "description_first_14", format_amount("credit"), "transaction_date"
    )
    lines = journal_lines_with_references(raw, clean_description)
    return dedup_keep_first(lines, keys).withColumn("recon_key", key)


def gl_report_lines(raw: DataFrame) -> DataFrame:
    """The ledger report's clean table: lines deduplicated on their untrimmed description."""
    return dedup_keep_first(journal_lines(raw, clean_description=False), DUPLICATE_KEY)


def gl_by_source(gl: DataFrame) -> DataFrame:
    """Count, debit, credit and net of deduplicated lines per journal source group."""
    return gl.groupBy("source_group").agg(
        F.count("*").alias("row_count"),
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        net_amount(total("debit"), total("credit")).cast(TOTAL_TYPE).alias("net"),
    )


def gl_summary(lines: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Control totals of ``journal_lines`` before and after their duplicates are removed.

    If the lines that are ``kept`` are at hand, the others are only counted and not parsed.
    """
    if kept is None:
        parts = lines.groupBy(*DUPLICATE_KEY).agg(
            F.count("*").alias("copies"), F.min_by("debit", "row_id").alias("debit")
        )
    else:
        parts = union_all(
            [lines.select(F.lit(1).alias("copies")), kept.select("debit", "credit")]
        )
    before, after = total("copies"), F.count("debit")
    debit, credit = total("debit"), total("credit")
    return kpi_table(
        parts,
        {
            "Rows before duplicate removal": before,
            "Rows after duplicate removal": after,
            "Duplicate rows removed": before - after,
            "Total Debit after duplicate removal": debit,
            "Total Credit after duplicate removal": credit,
            "Net Balance after duplicate removal": net_amount(debit, credit),
        },
    )


def gl_removed_duplicates(lines: DataFrame) -> DataFrame:
    """Each line that the duplicate rule removes, beside the line that it keeps instead.

    The rule ignores the debit, so ``debit_differs`` marks the removals that lose money.
    """
    kept = {"kept_row_id": F.min("row_id"), "kept_debit": F.min_by("debit", "row_id")}
    removed = with_group_stats(lines, DUPLICATE_KEY, kept).filter(
        "row_id != kept_row_id"
    )
    differs = F.col("debit") != F.col("kept_debit")
    return removed.select(
        "row_id", "debit", "kept_row_id", "kept_debit", differs.alias("debit_differs")
    )
