"""Report builders, each returning an ordered mapping of table name to DataFrame.

Source detail tables are in file order, and aggregated tables are sorted by key, ascending. Builders
pass every DataFrame used by multiple tables through ``share``, so a job can materialize it once.
If that DataFrame is itself an unordered output table, the builder also passes the table name. The
job then writes that table first and derives the others from its files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.feeds import FeedExports
from tallyweave.operators.duplicates import find_duplicate_candidates
from tallyweave.operators.summaries import order_report
from tallyweave.plans import chain, checkout, cms, gl, presence, signoff, transactions
from tallyweave.plans.ledger import common_ledger, ledger_entries

Report = dict[str, DataFrame]
MaterializeFn = Callable[..., DataFrame]


def unshared(rows: DataFrame, table: str | None = None) -> DataFrame:
    """Return the DataFrame without materializing it, for callers that need only one table."""
    return rows


def gl_report(raw: DataFrame, share: MaterializeFn = unshared) -> Report:
    """Build the GL report: control totals, totals by journal source, and deduplicated lines."""
    lines = share(_sort_by_row_id(gl.gl_report_lines(raw)))
    return {
        "Summary": gl.gl_summary(gl.journal_lines(raw, clean_description=False), lines),
        "By_Source": order_report(gl.gl_by_source(lines), ["source_group"]),
        "Clean_Data": lines,
    }


def checkout_report(raw: DataFrame, share: MaterializeFn = unshared) -> Report:
    """Report settlement totals, payments, unmatched payments, breakdowns, and cleaned actions."""
    # Defer sorting so the actions stay partitioned by payment.
    actions = share(checkout.clean_checkout(raw))
    payment_sort_keys = ["recon_key", *checkout.PAYMENT_KEY]
    totals = share(order_report(checkout.payment_totals(actions), payment_sort_keys))
    payments = totals.drop(*checkout.CONTROL_COLUMNS)
    unmatched = checkout.unmatched_payments(payments)
    return {
        "Summary": checkout.payments_summary(totals),
        "Payment_Recon": payments,
        "Unmatched_Captures": checkout.unmatched_captures(unmatched),
        "Unmatched_Refunds": checkout.unmatched_refunds(unmatched),
        "By_Action_Type": order_report(
            checkout.checkout_by_action_type(actions),
            ["action_type", "response_description"],
        ),
        "By_Payment_Method": order_report(
            checkout.checkout_by_payment_method(actions), ["payment_method_name"]
        ),
        "Daily_Summary": order_report(
            checkout.checkout_daily(actions), ["action_date"]
        ),
        "Clean_Data": _sort_by_row_id(actions),
    }


def transaction_report(raw: DataFrame, share: MaterializeFn = unshared) -> Report:
    """Report posted and unposted totals and rows, duplicate IDs, and cleaned transactions."""
    txn = share(transactions.clean_transactions(_sort_by_row_id(raw)))
    posted, not_posted = transactions.split_posted(transactions.txn_posting_split(txn))
    by_auth, by_capt, by_ref = (
        find_duplicate_candidates(txn, [column])
        for column in ("rrn_auth", "rrn_capt", "way4_ref")
    )
    return {
        "Summary": transactions.txn_summary(txn),
        "By_Posting_Status": order_report(
            transactions.txn_by_posting_status(txn), ["is_way4_posted"]
        ),
        "By_Payment_Type": order_report(
            transactions.txn_by_payment_type(txn), ["payment_type"]
        ),
        "Daily_Summary": order_report(transactions.txn_daily(txn), ["created_date"]),
        "Not_Posted": not_posted,
        "Posted": posted,
        "Duplicate_RRNAuth": _sort_by_row_id(
            transactions.duplicate_rrns(by_auth, "rrn_auth")
        ),
        "Duplicate_RRNCapt": _sort_by_row_id(
            transactions.duplicate_rrns(by_capt, "rrn_capt")
        ),
        "Duplicate_WAY4Ref": _sort_by_row_id(
            transactions.duplicate_posted_refs(by_ref)
        ),
        "Clean_Data": txn,
    }


def cms_report(raw: DataFrame, share: MaterializeFn = unshared) -> Report:
    """Report settlement totals, breakdowns, duplicate targets, and cleaned postings."""
    postings = share(cms.clean_cms(_sort_by_row_id(raw)))
    return {
        "Summary": cms.cms_summary(postings),
        "By_Transaction_Type": order_report(
            cms.cms_by_transaction_type(postings), ["trans_type"]
        ),
        "Daily_Summary": order_report(cms.cms_daily(postings), ["transaction_date"]),
        "Duplicate_Targets": _sort_by_row_id(cms.cms_duplicate_targets(postings)),
        "Clean_Data": postings,
    }


def presence_report(
    exports: FeedExports, share: MaterializeFn = unshared, overviews: bool = False
) -> Report:
    """Report source totals, pair counts, each key's match status by tier, and the common ledger.

    If ``overviews`` is set, add two tables with counts per tier and coverage per source.
    """
    ledger = share(common_ledger(exports), "All_Clean_Data")
    status = share(order_report(presence.match_status(ledger), ["match_key"]))
    fully_matched, partially_matched, unmatched = presence.split_match_tiers(status)
    report = {
        "Summary": presence.presence_summary(ledger, status),
        "Match_Status_All": status,
        "Matched_All": fully_matched,
        "Partial_Matches": partially_matched,
        "Completely_Not_Matched": unmatched,
        "All_Clean_Data": ledger,
    }
    if overviews:
        report["Match_Summary"] = presence.match_summary(status)
        report["Source_Coverage"] = presence.source_coverage(status)
    return report


def chain_report(
    lines: DataFrame,
    txn: DataFrame,
    postings: DataFrame,
    actions: DataFrame,
    spine: str = "gl",
    match_blank_keys: bool = False,
    gateway_key: str = "way4_ref",
    share: MaterializeFn = unshared,
) -> Report:
    """Join the four cleaned source tables and report the result in full and by match status."""
    joined = chain.chain_trail(
        lines, txn, postings, actions, spine, match_blank_keys, gateway_key
    )
    joined = share(joined, "Full_Left_Join")
    fully_matched, not_fully_matched = chain.split_overall_status(joined)
    return {
        "Summary": chain.chain_summary(lines, joined),
        "Full_Left_Join": joined,
        "Fully_Matched": fully_matched,
        "Partial_Not_Matched": not_fully_matched,
    }


def statement_report(exports: FeedExports, share: MaterializeFn = unshared) -> Report:
    """Build the month-end statement and a supporting table of unreconciled items."""
    items = share(signoff.statement_items(ledger_entries(exports)))
    line_order = F.array_position(
        F.lit(list(signoff.STATEMENT_LINES)), F.col("line_name")
    )
    statement = signoff.reconciliation_statement(items)
    return {
        "Statement": order_report(statement, ["other_source", "month", line_order]),
        "Supporting_Items": items.filter(F.col("cause") != signoff.AGREED),
    }


def _sort_by_row_id(rows: DataFrame) -> DataFrame:
    return order_report(rows, ["row_id"])
