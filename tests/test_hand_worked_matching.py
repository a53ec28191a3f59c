"""Test matching rules on synthetic ties and boundary cases against hand-computed results."""

from collections import Counter
from decimal import Decimal

from tallyweave.feeds import CHECKOUT, CMS, GL, TXN
from tallyweave.matching import queries
from tallyweave.matching.kiosks import POOLED_REFERENCE
from tests.support.results import collect_multiset
from tests.support.tables import A, B, C, D, parse_rows, write_folder


def test_rules_match_in_file_order_and_last_rule_requires_unique_match(spark, tmp_path):
    gl_values = [
        (A, 10, 1),
        (A, 10, 1),
        (B, 20, 1),
        ("fee", 30, 2),
        ("fee", 40, 2),
        (D, 0, 1),
    ]
    txn_values = [
        (A, 10, 3),
        (A, 10, 1),
        (A, 10, 4),
        (C, 20, 1),
        (C, 30, 2),
        (D, 30, 2),
        (D, 0, 1),
    ]
    gl = [
        f"{n};{key};;{amount};;2025-01-0{day};"
        for n, (key, amount, day) in enumerate(gl_values)
    ]
    txn = [f"{key};;;;;;{amount};2025-01-0{day}" for key, amount, day in txn_values]
    data = write_folder(tmp_path, gl=parse_rows(GL, *gl), txn=parse_rows(TXN, *txn))
    matched = [(1, 2, 1, 10), (2, 1, 2, 10), (3, 4, 3, 20)]
    unmatched_gl = [(4, None, None, 30), (5, None, None, 40), (6, None, None, 0)]
    unmatched_txns = [
        (None, row_id, None, amount)
        for row_id, amount in ((3, 10), (5, 30), (6, 30), (7, 0))
    ]
    assert collect_multiset(queries.gl_txn_rule_matching(spark, data)) == Counter(
        matched + unmatched_gl + unmatched_txns
    )


def test_posting_lag_includes_postings_in_same_minute(spark, tmp_path):
    txn = [f"{A};;;;1;;5;2025-01-01 10:{time}" for time in ("00:59", "01:00", "31:00")]
    cms = [f"{A};5;1/1/25 {time};" for time in ("9:59", "10:00", "10:30", "10:30")]
    data = write_folder(
        tmp_path,
        txn=parse_rows(TXN, *txn, f"{A};;;;0;;5;2025-01-01"),
        cms=parse_rows(CMS, *cms),
    )
    actual = collect_multiset(
        queries.posting_lag(spark, data), "txn_row_id", "cms_row_id", "lag_minutes"
    )
    assert actual == Counter([(1, 2, 0), (2, 3, 29), (3, None, None)])


def test_posting_allocation_is_fifo_with_null_dates_last(spark, tmp_path):
    txn = [f"{A};;;;1;;30;", f"{A};;;;1;;100;2025-01-02", f"{A};;;;1;;50;2025-01-02"]
    cms = [
        f"{A};60;5/1/25 0:00;",
        f"{A};100;1/1/25 0:00;",
        f"{A};-5;;",
        f"{B};7;;",
        ";9;;",
    ]
    data = write_folder(
        tmp_path, txn=parse_rows(TXN, *txn, f"{B};;;;0;;7;"), cms=parse_rows(CMS, *cms)
    )
    assert collect_multiset(queries.posting_allocation(spark, data)) == Counter(
        [
            (2, 2, A, 100),
            (3, 1, A, 50),
            (1, 1, A, 10),
            (1, None, A, 20),
            (None, 4, B, 7),
        ]
    )


def test_orphan_candidates_use_inclusive_bounds_and_rank_by_amount_then_time(
    spark, tmp_path
):
    txn = [
        f"{A};;;;;;100;2025-01-01 12:00:59",
        f"{A};;;;;;100;2025-01-01 11:59:59",
        f"{B};;;;;;100.01;2025-01-04 12:00:30",
        f"{B};;;;;;99.9899;2025-01-04 11:00",
        f"{C};;;;;;100;2025-01-04 11:00",
        ";;;;;;7;2025-01-02",
        ";;;;;;7;2025-01-03",
        ";;;;;;7;2025-01-03",
    ]
    cms = [
        "typo;100;4/1/25 12:00;",
        ";7;4/1/25 12:00;",
        ";8;4/1/25 12:00;",
        ";0;4/1/25 12:00;",
    ]
    data = write_folder(
        tmp_path,
        txn=parse_rows(TXN, *txn),
        cms=parse_rows(CMS, *cms, f"{C};1;;", ";7;;"),
    )
    assert collect_multiset(queries.orphan_posting_candidates(spark, data)) == Counter(
        [(1, 100, 2, 1, A), (2, 7, 3, 7, ""), (3, 8, 0, None, None)]
    )


def test_refund_trace_assigns_first_applicable_finding(spark, tmp_path):
    sales = [f"{A};;00{rrn};;;;100;2025-01-05" for rrn in (1, 2, 3, 4)]
    refunds = [
        f"{A};1;;;;;-100;2025-01-05",
        f"{B};2;;;;;-10;2025-01-01",
        f"{A};3;;;;;-10;2025-01-04",
        f"{A};4;;;;;-60;2025-01-06",
        f"{A};4;;;;;-60;2025-01-07",
        f"{A};000;;;;;-1;2025-01-06",
    ]
    data = write_folder(tmp_path, txn=parse_rows(TXN, *sales, *refunds, refunds[0]))
    assert collect_multiset(
        queries.refund_trace(spark, data), "row_id", "sale_row_id", "finding"
    ) == Counter(
        [
            (5, 1, "traced"),
            (6, 2, "other_contract"),
            (7, 3, "before_sale"),
            (8, 4, "over_refunded"),
            (9, 4, "over_refunded"),
            (10, None, "no_sale"),
        ]
    )


def test_pooled_captures_match_by_amount_then_nearest_timestamp(spark, tmp_path):
    def make_action(
        payment_id, amount, time, action_type="Capture", response="Approved"
    ):
        return f";{payment_id};{POOLED_REFERENCE};{action_type};{response};;;{amount};2025-01-01 {time}"

    checkout = [
        make_action("split", 100, "10:00", "Authorisation"),
        *[make_action("split", 60, "11:00")] * 2,
        make_action("split", 40, "11:01"),
        make_action("", 7, "10:02"),
        make_action("", 7, "10:01"),
        make_action("late", 9, "10:05:01"),
        make_action("claimed", 11, "10:00"),
        make_action("declined", 9, "10:00", response="Declined"),
        ";;order 1;Void;Declined;;;;",
    ]
    txn = [
        f"{A};;;;;;100;2025-01-01 09:55",
        f"{B};;;{POOLED_REFERENCE};;;7;2025-01-01 10:00",
        f"{B};;;;;;7;2025-01-01 10:02",
        f"{C};;;;;;9;2025-01-01 10:00",
        f"{D};;;order 1;;;11;2025-01-01 10:00",
    ]
    data = write_folder(
        tmp_path, checkout=parse_rows(CHECKOUT, *checkout), txn=parse_rows(TXN, *txn)
    )
    assert collect_multiset(queries.pooled_capture_resolution(spark, data)) == Counter(
        [
            *((row_id, "split", Decimal(100), 1, A) for row_id in (2, 3, 4)),
            (5, "", 7, None, None),
            (6, "", 7, 2, B),
            (7, "late", 9, None, None),
            (8, "claimed", 11, None, None),
        ]
    )
