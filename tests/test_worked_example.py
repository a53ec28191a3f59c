"""Check hand-computed results to catch logic errors shared by the code and the reference SQL."""

from collections import Counter

import pytest

from tallyweave.feeds import CHECKOUT, CMS, GL, TXN
from tallyweave.plans import chain, queries
from tests.support.results import collect_multiset, rows
from tests.support.tables import A, B, C, D, parse_rows, write_folder


def load_clean_tables(spark, data_dir):
    cleaning_queries = (
        queries.gl_report_lines,
        queries.txn_clean,
        queries.cms_clean,
        queries.checkout_clean,
    )
    return [query(spark, data_dir) for query in cleaning_queries]


def test_presence_flags_depend_on_rows_not_amounts(spark, example_data):
    status_df = queries.match_status(spark, example_data).orderBy("match_key")
    unmatched_prefix = "Completely Not Matched - Available only in"
    partial_prefix = "Partial Match - Available in GL and Checkout but Not Available in"
    assert rows(status_df) == [
        (A, 1, 1, 1, 1, 100, 100, 100, 1146, 4, "Matched in All Reports"),
        (B, 1, 1, 0, 0, -40, -40, 0, 0, 2, f"{partial_prefix} Transactions and CMS"),
        (C, 0, 1, 0, 0, 0, 0, 0, 0, 1, f"{unmatched_prefix} Checkout"),
        (D, 0, 0, 1, 0, 0, 0, 25, 0, 1, f"{unmatched_prefix} Transactions"),
    ]


@pytest.mark.parametrize(
    "query, figures",
    [
        (queries.gl_summary, [3, 2, 1, 100, 40, 60]),
        (queries.checkout_summary, [4, 100, 40, 60, 1, 1]),
        (queries.txn_summary, [2, 125, 1, 100, 1, 25, 2, 0, 0]),
        (queries.cms_summary, [2, 1146, 1, 2, None, None]),
        (queries.match_summary, [1, 1, 2, 4]),
        (queries.chain_summary, [2, 4, 4, 4, 4, 1]),
    ],
)
def test_control_totals(spark, example_data, query, figures):
    assert [row[2] for row in rows(query(spark, example_data))] == figures


def test_grand_total_comes_last(spark, example_data):
    assert rows(queries.source_totals(spark, example_data))[-1] == (
        "Grand Total",
        10,
        1391,
        8,
    )


def test_gl_deduplication_can_drop_a_debit(spark, example_data):
    assert rows(queries.gl_removed_duplicates(spark, example_data)) == [
        (2, 999, 1, 100, True)
    ]


def test_daily_totals_exclude_undated_transactions(spark, example_data):
    assert rows(queries.txn_daily(spark, example_data)) == [("2024-08-29", 1, 100)]


def test_whitespace_prevents_deduplication_only_in_gl_report(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, gl=parse_rows(GL, f"1;{A};;5;0;;", f"1; {A};;5;-;;")
    )
    assert rows(queries.gl_clean(spark, data_dir), "row_id", "recon_key") == [
        (1, f"1|{A}|0.0|")
    ]
    assert queries.gl_report_lines(spark, data_dir).count() == 2


def test_negative_capture_is_refund_by_sign_but_not_by_type(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, checkout=parse_rows(CHECKOUT, f";p;{A};Capture;Approved;;;-5;")
    )
    assert rows(queries.unmatched_payments(spark, data_dir)) == [
        (A, "p", "refund", 0, 5)
    ]
    assert [row[2] for row in rows(queries.checkout_summary(spark, data_dir))] == [
        1,
        -5,
        0,
        -5,
        0,
        1,
    ]


def test_double_charge_lookback_skips_captures_of_same_payment(spark, tmp_path):
    captures = [("p1", "00:00"), ("p2", "05:00"), ("p2", "10:00"), ("p2", "10:01")]
    lines = (
        f";{payment_id};{A};Capture;Approved;;USD;5;2025-01-01 10:{mm_ss}"
        for payment_id, mm_ss in captures
    )
    data_dir = write_folder(tmp_path, checkout=parse_rows(CHECKOUT, *lines))
    actual = collect_multiset(
        queries.double_charges(spark, data_dir), "row_id", "earlier_row_id"
    )
    assert actual == Counter([(2, 1), (3, 1)])


def test_cutoff_break_requires_equal_gl_and_txn_totals(spark, tmp_path):
    gl_lines = [
        f"1;{A};;5;;2025-02-01;",
        f"1;{B};;5;;2025-02-01;",
        f"1;{C};;5;;2025-02-01;",
    ]
    data_dir = write_folder(
        tmp_path,
        gl=parse_rows(GL, *gl_lines, f"1;{C};;;5;2025-03-01;"),
        txn=parse_rows(TXN, f"{A};;;;;;5;2025-01-31", f"{B};;;;;;6;2025-01-31"),
    )
    actual = sorted(rows(queries.period_cutoff_breaks(spark, data_dir)))
    assert actual == [(A, "2025-01", 0, 5, -5), (A, "2025-02", 5, 0, 5)]


def test_blank_join_keys_fan_out_only_when_enabled(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        gl=parse_rows(GL, "1;;;5;;;", "2; ;;5;;;", f"3;{B};;5;;;"),
        txn=parse_rows(TXN, f";;;{A};1;;5;", ";;;;1;;5;"),
        cms=parse_rows(CMS, ";5;;", " ;5;;", ";5;;"),
        checkout=parse_rows(CHECKOUT, f"a;p;{A};;;;;5;", "b;q;;;;;;5;"),
    )
    tables = load_clean_tables(spark, data_dir)
    for match_blank_keys, expected in (
        (False, [3, 0, 0, 0, 0, 3]),
        (True, [3, 0, 0, 6, 0, 13]),
    ):
        trail_df = chain.chain_trail(*tables, match_blank_keys=match_blank_keys)
        summary_df = chain.chain_summary_by_counting(
            *tables, match_blank_keys=match_blank_keys
        )
        assert rows(chain.chain_summary(tables[0], trail_df)) == rows(summary_df)
        assert [row[2] for row in rows(summary_df)] == expected


def test_colliding_columns_are_suffixed_by_source(spark, example_data):
    gl_df, txn_df, cms_df, checkout_df = load_clean_tables(spark, example_data)
    gl_df = gl_df.selectExpr("*", "'x' as contract_number", "'y' as Reference")
    trail_df = chain.chain_trail(gl_df, txn_df, cms_df, checkout_df)
    assert len({name.lower() for name in trail_df.columns}) == len(trail_df.columns)
    suffixed_columns = {
        "contract_number_gl",
        "amount_transaction",
        "recon_key_cms",
        "reference_checkout",
    }
    assert suffixed_columns < set(trail_df.columns)
    assert [df.count() for df in chain.split_overall_status(trail_df)] == [4, 1]
