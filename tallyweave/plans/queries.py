"""Cleaning, summary and reconciliation queries over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.feeds import CHECKOUT, CMS, GL, TXN
from tallyweave.plans import (
    audit,
    breaks,
    chain,
    charges,
    checkout,
    cms,
    estimates,
    gl,
    ledger,
    presence,
    quality,
    transactions,
)
from tallyweave.sources.tables import load_exports, load_raw
from tallyweave.workspace import materialize

_TRAIL_DETAIL_COLUMNS = (
    "cms_row_id",
    "checkout_row_id",
    "debit",
    "credit",
    "txn_amount",
    "settl_amount",
    "settlement_amount",
    *chain.MATCH_FLAGS,
    "overall_status",
)


def gl_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journal lines deduplicated for presence matching, with payment references."""
    return gl.clean_gl(load_raw(spark, data_dir, GL)).select(
        "row_id",
        "account",
        "description",
        "description_first_14",
        "reference",
        "debit",
        "credit",
        "amount",
        "gl_date",
        "transaction_date",
        "recon_key",
    )


def gl_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journal lines deduplicated for the GL report, with source groups."""
    return gl.gl_report_lines(load_raw(spark, data_dir, GL)).select(
        "row_id",
        "account",
        "description",
        "description_first_14",
        "invoice_description",
        "debit",
        "credit",
        "gl_date",
        "source_group",
    )


def gl_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debit, credit and net by journal source group (automatic, manual or other)."""
    return gl.gl_by_source(gl_report_lines(spark, data_dir))


def gl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GL control totals without writing a report."""
    return gl.gl_summary(_load_report_lines_with_duplicates(spark, data_dir))


def gl_removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines dropped by deduplication, flagging debits that differ from the retained line."""
    return gl.gl_removed_duplicates(_load_report_lines_with_duplicates(spark, data_dir))


def gl_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance for each account."""
    return audit.gl_account_balances(gl_clean(spark, data_dir))


def gl_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of journal lines."""
    return audit.gl_audit_sample(gl_clean(spark, data_dir))


def gl_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each GL export's line totals against its footer."""
    return quality.gl_footer_check(load_raw(spark, data_dir, GL))


def checkout_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway actions with signed settlement amounts and payment-level recon keys."""
    return checkout.clean_checkout(load_raw(spark, data_dir, CHECKOUT)).select(
        "row_id",
        *CHECKOUT.cells,
        "action_date",
        "is_approved",
        "settlement_amount",
        "latest_action_date",
        "recon_key",
    )


def payment_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute captured, refunded and net amounts per payment."""
    return checkout.payment_recon(_load_actions(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capture-only and refund-only payments."""
    return checkout.unmatched_payments(payment_recon(spark, data_dir)).select(
        *checkout.PAYMENT_KEY, "side", "capture_amount", "refund_amount"
    )


def checkout_by_action_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gateway volume and settlement by action type and response."""
    return checkout.checkout_by_action_type(_load_actions(spark, data_dir))


def checkout_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gateway volume and settlement by payment method."""
    return checkout.checkout_by_payment_method(_load_actions(spark, data_dir))


def checkout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gateway inflows and outflows by day."""
    return checkout.checkout_daily(_load_actions(spark, data_dir))


def checkout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gateway control totals without writing a report."""
    return checkout.checkout_summary(_load_actions(spark, data_dir))


def settlement_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net settlement by month and payment method, with subtotals within each currency."""
    return checkout.settlement_by_currency(_load_actions(spark, data_dir))


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were over-captured, over-refunded or processed in multiple currencies."""
    return charges.payment_exceptions(_load_actions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers charged the same amount twice within ten minutes."""
    return charges.double_charges(_load_actions(spark, data_dir))


def txn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processor transactions with typed columns and recon keys."""
    return _load_transactions(spark, data_dir).select(
        "row_id", *TXN.cells, "created_date", "created_datetime", "recon_key"
    )


def txn_posting_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions labelled as posted or unposted."""
    return transactions.txn_posting_split(_load_transactions(spark, data_dir)).select(
        "row_id", "side", "contract_number", "way4_ref", "amount", "created"
    )


def txn_by_posting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processor transaction count and amount by posting status."""
    return transactions.txn_by_posting_status(_load_transactions(spark, data_dir))


def txn_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processor transaction count and amount by payment type."""
    return transactions.txn_by_payment_type(_load_transactions(spark, data_dir))


def txn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processor transaction count and amount by day."""
    return transactions.txn_daily(_load_transactions(spark, data_dir))


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processor control totals without writing a report."""
    return transactions.txn_summary(_load_transactions(spark, data_dir))


def txn_duplicate_rrns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose authorisation or capture number is not unique."""
    return transactions.txn_duplicate_rrns(_load_transactions(spark, data_dir)).select(
        "checked_column", "row_id", "rrn", "occurrences", "contract_number", "amount"
    )


def txn_duplicate_posted_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted transactions with a duplicate posting reference."""
    return transactions.duplicate_posted_refs(
        _load_transactions(spark, data_dir)
    ).select("row_id", "way4_ref", "occurrences", "contract_number", "amount")


def txn_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's posting status history with validity intervals."""
    return transactions.txn_status_history(_load_transactions(spark, data_dir))


def cms_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posted settlements with typed columns and recon keys."""
    return cms.clean_cms(load_raw(spark, data_dir, CMS)).select(
        "row_id", *CMS.cells, "transaction_date", "transaction_datetime", "recon_key"
    )


def cms_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlement count and amount by transaction type."""
    return cms.cms_by_transaction_type(cms_clean(spark, data_dir))


def cms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlement count and amount by day."""
    return cms.cms_daily(cms_clean(spark, data_dir))


def cms_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute settlement control totals without writing a report."""
    return cms.cms_summary(cms_clean(spark, data_dir))


def cms_duplicate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings with a duplicate target number."""
    return cms.cms_duplicate_targets(cms_clean(spark, data_dir)).select(
        "row_id",
        "target_number",
        "occurrences",
        "settl_amount",
        "trans_date",
        "trans_type",
    )


def common_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned rows from all four sources, with a shared match key."""
    return ledger.common_ledger(load_exports(spark, data_dir)).select(
        "report_group",
        "row_id",
        "report_name",
        "recon_key",
        "reference",
        "match_key",
        "transaction_date",
        "amount",
    )


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment reference's match status, with presence flags and amounts per source."""
    return presence.match_status(_load_ledger_entries(spark, data_dir))


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 presence flag per reference and source."""
    return presence.presence_matrix(_load_ledger_entries(spark, data_dir))


def amount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per reference and source."""
    return presence.amount_matrix(_load_ledger_entries(spark, data_dir))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references present in all sources, in several but not all, and in only one."""
    return presence.match_summary(match_status(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references present in and missing from each source."""
    return presence.source_coverage(presence_matrix(spark, data_dir))


def pairwise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched references for each pair of sources."""
    return presence.pairwise_summary(presence_matrix(spark, data_dir))


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, amount and distinct recon key count per source, plus a grand total."""
    return presence.source_totals(common_ledger(spark, data_dir))


def presence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reference counts and amounts by source combination."""
    return presence.presence_patterns(match_status(spark, data_dir))


def chain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail from journal lines to transactions, postings and gateway actions."""
    trail = chain.chain_trail(*_load_materialized_chain_tables(spark, data_dir))
    return trail.select("gl_row_id", "txn_row_id", *_TRAIL_DETAIL_COLUMNS)


def chain_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail from transactions, including those with no GL entry."""
    trail = chain.chain_trail(
        *_load_materialized_chain_tables(spark, data_dir), spine="transactions"
    )
    return trail.select("txn_row_id", "gl_row_id", *_TRAIL_DETAIL_COLUMNS)


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain reconciliation control totals without building the audit trail."""
    return chain.chain_summary_by_counting(*_load_chain_tables(spark, data_dir))


def chain_summary_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain reconciliation control totals, allowing blank join keys to match each other."""
    return chain.chain_summary_by_counting(
        *_load_chain_tables(spark, data_dir), match_blank_keys=True
    )


def chain_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the chain's join fan-out and a single status for each journal line."""
    return chain.chain_fanout_audit(*_load_materialized_chain_tables(spark, data_dir))


def amount_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references present in multiple sources with mismatched totals."""
    return breaks.amount_breaks(match_status(spark, data_dir))


def top_open_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-value references missing from each source."""
    return breaks.top_open_references(match_status(spark, data_dir))


def break_aging(
    spark: SparkSession, data_dir: str, as_of: str = "2025-05-01"
) -> DataFrame:
    """Group references that are not fully matched into aging buckets."""
    return breaks.break_aging(_load_ledger_entries(spark, data_dir), as_of)


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per source and the cumulative difference between GL and gateway."""
    return breaks.daily_control_totals(_load_ledger_entries(spark, data_dir))


def period_cutoff_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references whose GL and processor totals match but fall in different months."""
    return breaks.period_cutoff_breaks(
        gl_clean(spark, data_dir), txn_clean(spark, data_dir)
    )


def posted_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose posted flag the settlements contradict."""
    return breaks.posted_flag_conflicts(
        txn_clean(spark, data_dir), cms_clean(spark, data_dir)
    )


def match_status_changes(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-01"
) -> DataFrame:
    """Find references from a prior close that have since been resolved, progressed or changed."""
    return breaks.match_status_changes(_load_ledger_entries(spark, data_dir), as_of)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per source to determine when a day can be closed."""
    return breaks.late_arrivals(_load_ledger_entries(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank, padded and distinct counts and max length per exported column."""
    return quality.column_profile(load_exports(spark, data_dir))


def export_calendar(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """List each feed's export dates, flagging missing or low-volume exports."""
    return quality.export_calendar(load_exports(spark, data_dir), as_of)


def match_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each processor identifier and the other sources' join keys."""
    return quality.match_key_overlap(load_exports(spark, data_dir))


def approx_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of references shared by each pair of sources."""
    return estimates.pair_overlap(_load_ledger_entries(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per source."""
    return estimates.amount_quantiles(_load_ledger_entries(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for a large share of their table's rows."""
    return estimates.hot_identifiers(
        *(load_raw(spark, data_dir, f) for f in (CHECKOUT, TXN, CMS))
    )


def _load_report_lines_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gl.journal_lines(load_raw(spark, data_dir, GL), clean_description=False)


def _load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout.gateway_actions(load_raw(spark, data_dir, CHECKOUT))


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.clean_transactions(load_raw(spark, data_dir, TXN))


def _load_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_entries(load_exports(spark, data_dir))


def _load_chain_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir)
        for load in (gl_report_lines, txn_clean, cms_clean, _load_actions)
    ]


def _load_materialized_chain_tables(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Load the chain inputs, materializing GL lines so probe queries do not recompute them."""
    gl_lines, *other_tables = _load_chain_tables(spark, data_dir)
    return [
        materialize(gl_lines.select(*chain.CHAIN_INPUTS[GL.name]), "lines"),
        *other_tables,
    ]
