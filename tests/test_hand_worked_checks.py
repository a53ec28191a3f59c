"""Test breaks, audit trails and export checks on synthetic data against hand-computed results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tallyweave.feeds import CHECKOUT, CMS, GL, TXN
from tallyweave.jobs import reports
from tallyweave.plans import queries
from tallyweave.sources.reports import SavedReport
from tallyweave.sources.tables import table_locations
from tests.support.results import collect_multiset, rows
from tests.support.tables import A, B, C, D, parse_rows, write_folder

MARCH = datetime(2025, 3, 31, 6)
CLOSE = datetime(2025, 4, 1)
APRIL = datetime(2025, 4, 2, 6)
CENT = Decimal("0.01")


def make_exported_rows(feed, lines_by_time):
    return [
        {**row, "exported_at": ts}
        for ts, lines in lines_by_time.items()
        for row in parse_rows(feed, *lines)
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a small dataset with known reconciliation differences.

    A is in all systems with a one-cent difference. B has a two-cent difference.
    C and D appear only in the transactions feed.
    """
    gl = {
        MARCH: [
            f"1;{A};;100;;2025-03-30;",
            f"1;{B};;50;;2025-03-31;",
            ";;Total;150;;;",
        ],
        CLOSE: ["1;;;;3;;"],
        APRIL: ["1;;;;3;;", ";;Total;;4;;", ";;;;;;"],
    }
    checkout = {
        MARCH: [
            f"a1;p1;{A};Authorisation;Approved;Card;USD;100;2025-03-30",
            f"a2;p1;{A};Capture;Approved;Wallet;USD;100;2025-03-31",
        ],
        APRIL: [
            "a3;p2;x;Capture;Approved;Card;USD;8;2025-04-01",
            "a4;p2; x;Refund;Approved;Card;EUR;9;",
        ],
    }
    txn = {
        MARCH: [f"{A};1;;{A};1;;100;2025-03-30", f"{C};3;;;0;;5;2025-03-29"],
        CLOSE: [
            f"{B};2;;;0;;50;2025-04-01",
            f"{C};3;;;0;;5;2025-03-29",
            f"{C};3;;;1;;5;2025-03-29",
        ],
        APRIL: [f"{C};3;;;0;;5;2025-03-29", f"{D};;;;2;;1;2025-04-03", ";;;x;1;;2;"],
    }
    cms = {
        APRIL: [
            f"{A};99.99;31/3/25 0:00;",
            f"{B};25;1/4/25 0:00;",
            f"{B};24.98;1/4/25 0:00;",
        ]
    }
    tables = zip((GL, CHECKOUT, TXN, CMS), (gl, checkout, txn, cms))
    folder = tmp_path_factory.mktemp("hand-worked")
    return write_folder(
        folder,
        **{
            feed.name: make_exported_rows(feed, lines_by_time)
            for feed, lines_by_time in tables
        },
    )


EXPECTED = {
    queries.gl_footer_check: [
        (MARCH, 2, 150, 0, 150, 0, "balanced"),
        (CLOSE, 1, 0, 3, None, None, "no_footer"),
        (APRIL, 1, 0, 3, 0, 4, "unbalanced"),
    ],
    queries.settlement_by_currency: [
        ("USD", "2025-03", "Card", 1, 0),
        ("USD", "2025-03", "Wallet", 1, 100),
        ("USD", "2025-04", "Card", 1, 8),
        ("USD", "2025-03", None, 1, 100),
        ("USD", "2025-04", None, 1, 8),
        ("USD", None, "Card", 2, 8),
        ("USD", None, "Wallet", 1, 100),
        ("USD", None, None, 2, 108),
        *(
            ("EUR", month, method, 1, -9)
            for month in ("", None)
            for method in ("Card", None)
        ),
    ],
    queries.payment_exceptions: [("p2", 0, 8, 9, True, True, True)],
    queries.txn_status_history: [
        (A, "1", "", 1, 1, MARCH, None),
        (B, "2", "", 1, 0, CLOSE, None),
        (C, "3", "", 1, 0, MARCH, CLOSE),
        (C, "3", "", 2, 1, CLOSE, APRIL),
        (C, "3", "", 3, 0, APRIL, None),
    ],
    queries.amount_matrix: [
        (A, 100, 100, 100, 100 - CENT),
        (B, 50, 0, 50, 50 - 2 * CENT),
        (C, 0, 0, 20, 0),
        (D, 0, 0, 1, 0),
        ("x", 0, -1, 0, 0),
        ("", -3, 0, 2, 0),
    ],
    queries.presence_patterns: [
        ("Matched in All Reports", 1, 100, 100, 100, 100 - CENT),
        (
            "Available in CMS and GL and Transactions but Not Available in Checkout",
            *(1, 50, 0, 50, 50 - 2 * CENT),
        ),
        (
            "Available in GL and Transactions but Not Available in CMS and Checkout",
            1,
            -3,
            0,
            2,
            0,
        ),
        ("Available only in Transactions", 2, 0, 0, 21, 0),
        ("Available only in Checkout", 1, 0, -1, 0, 0),
    ],
    queries.chain_summary_blank_keys: [
        (1, "Total GL rows", 3),
        (2, "Transaction matched", 4),
        (3, "CMS matched", 4),
        (4, "Checkout matched", 4),
        (5, "Fully matched rows", 2),
        (6, "Partial/Not matched rows", 4),
    ],
    queries.chain_fanout_audit: [
        (1, A, 2, 1, 1, 2, True),
        (2, B, 2, 1, 2, 0, False),
        (4, "", 1, 0, 0, 0, False),
    ],
    queries.amount_breaks: [(B, 3, "CMS", 50 - 2 * CENT, "GL", 50, 2 * CENT)],
    queries.daily_control_totals: [
        ("2025-03-29", 0, 0, 20, 0, 0, 0),
        ("2025-03-30", 100, 0, 100, 0, 100, 100),
        ("2025-03-31", 50, 100, 0, 100 - CENT, -50, 50),
        ("2025-04-01", 0, 8, 50, 50 - 2 * CENT, -8, 42),
        ("2025-04-03", 0, 0, 1, 0, 0, 42),
        (None, -3, -9, 2, 0, 6, 48),
    ],
    queries.posted_flag_conflicts: [
        (3, B, 50, "unposted_but_present"),
        (5, C, 5, "posted_but_absent"),
    ],
    queries.match_status_changes: [
        (A, 3, 4, "resolved"),
        (B, 1, 3, "advanced"),
        (C, 1, 1, "amount_changed"),
    ],
    queries.late_arrivals: [
        ("GL", 0, 1, 50, 1),
        ("GL", 1, 1, 100, 2),
        ("GL", None, 1, -3, None),
        ("Checkout", 0, 1, 100, 1),
        ("Checkout", 1, 2, 8, 3),
        ("Checkout", None, 1, -9, None),
        ("Transactions", -1, 1, 1, 1),
        ("Transactions", 0, 1, 50, 2),
        ("Transactions", 1, 1, 100, 3),
        ("Transactions", 2, 1, 5, 4),
        ("Transactions", 3, 2, 10, 6),
        ("Transactions", 4, 1, 5, 7),
        ("Transactions", None, 1, 2, None),
        ("CMS", 1, 2, 50 - 2 * CENT, 2),
        ("CMS", 2, 1, 100 - CENT, 3),
    ],
    queries.match_key_overlap: [
        ("contract_number", "gl_reference", 4, 2, 2, 2),
        ("contract_number", "gl_first_14", 4, 2, 2, 2),
        ("contract_number", "checkout_reference", 4, 2, 1, 2),
        ("contract_number", "cms_target", 4, 2, 2, 3),
        ("way4_ref", "gl_reference", 2, 2, 1, 1),
        ("way4_ref", "gl_first_14", 2, 2, 1, 1),
        ("way4_ref", "checkout_reference", 2, 2, 2, 4),
        ("way4_ref", "cms_target", 2, 2, 1, 1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, data, query):
    assert collect_multiset(query(spark, data)) == Counter(EXPECTED[query])


def test_chain_from_transactions_includes_unbooked_transactions(spark, data):
    chain_df = queries.chain_from_transactions(spark, data)
    assert collect_multiset(
        chain_df, "txn_row_id", "gl_row_id", "cms_row_id", "checkout_row_id"
    ) == Counter(
        [
            *((1, 1, 1, checkout_id) for checkout_id in (1, 2)),
            *((3, 2, cms_id, None) for cms_id in (2, 3)),
            *((txn_id, None, None, None) for txn_id in (2, 4, 5, 6, 7)),
            *((8, None, None, checkout_id) for checkout_id in (3, 4)),
        ]
    )


def test_statement_classifies_differences_by_cause(spark, data, tmp_path):
    report = reports.run_statement(spark, table_locations(data), str(tmp_path))
    march_df = report.read("Statement").filter(
        "other_source = 'Transactions' and month = '2025-03'"
    )
    assert rows(march_df, "line_name", "item_count", "amount") == [
        ("gl_total", 2, 150),
        ("no_reference", 0, 0),
        ("only_in_gl", 0, 0),
        ("only_in_other", 1, 20),
        ("agreed", 1, 0),
        ("timing", 1, -50),
        ("amount_difference", 0, 0),
        ("other_total", 2, 120),
    ]
    items_df = report.read("Supporting_Items").filter("other_source = 'CMS'")
    assert collect_multiset(
        items_df, "month", "match_key", "cause", "difference"
    ) == Counter(
        [
            ("2025-03", A, "amount_difference", -CENT),
            ("2025-03", B, "amount_difference", -50),
            ("2025-04", B, "amount_difference", 50 - 2 * CENT),
            ("", "", "no_reference", 3),
        ]
    )


def test_explicit_gateway_key_overwrites_report_for_auto_selected_key(spark, tmp_path):
    data = write_folder(
        tmp_path / "data",
        gl=[{"description": A}],
        txn=[{"contract_number": A, "way4_ref": "unknown"}],
        checkout=[{"reference": A}],
    )
    for explicit_key, expected_key, checkout_id in (
        (None, "contract_number", 1),
        ("way4_ref", "way4_ref", None),
    ):
        totals_df = reports.run_gateway_key_choice(
            spark, table_locations(data), f"{data}/out", explicit_key
        )
        assert collect_multiset(totals_df.filter("chosen"), "gateway_key") == {
            (expected_key,): 6
        }
        report = SavedReport(spark, f"{data}/out")
        assert report.label == f"gateway key {expected_key}"
        assert rows(report.read("Full_Left_Join"), "checkout_row_id") == [
            (checkout_id,)
        ]


def test_export_calendar_flags_gaps_low_volume_and_stale_feeds(spark, tmp_path):
    def make_rows(*days):
        return [{"exported_at": datetime(2025, 1, day)} for day in days]

    data = write_folder(
        tmp_path, txn=make_rows(1, 2, 3, 5), gl=make_rows(*[1, 8] * 3, 15)
    )
    columns = ("feed", "export_date", "missed_before", "missed_after", "is_short")
    is_flagged = "missed_before + missed_after > 0 or is_short"
    assert collect_multiset(
        queries.export_calendar(spark, data).filter(is_flagged), *columns
    ) == Counter(
        [("txn", "2025-01-05", 1, 10, False), ("gl", "2025-01-15", 0, 0, True)]
    )
    as_of_df = queries.export_calendar(spark, data, as_of="2025-01-22").filter(
        is_flagged
    )
    assert dict(rows(as_of_df, "feed", "missed_after")) == {"txn": 17, "gl": 1}


def test_column_profile_distinguishes_null_blank_and_padded_values(spark, tmp_path):
    cells = [None, "", "\xa0", " a", "a", "A", "🧾b\t "]
    data = write_folder(tmp_path, cms=[{"trans_type": cell} for cell in cells])
    profile = rows(queries.column_profile(spark, data))
    assert len(profile) == 28 and ("gl_raw", "debit", 0, 0, 0, 0, 0, 0) in profile
    assert ("cms_raw", "trans_type", 7, 1, 2, 2, 3, 4) in profile


def test_postings_join_to_unbooked_transactions_but_not_unmatched_gl_lines(
    spark, tmp_path
):
    postings = [{"target_number": A}, {"target_number": B}]
    data = write_folder(
        tmp_path, gl=[{"description": A}], txn=[{"contract_number": B}], cms=postings
    )
    id_columns = ("gl_row_id", "txn_row_id", "cms_row_id")
    assert rows(queries.chain_from_transactions(spark, data), *id_columns) == [
        (None, 1, 2)
    ]
    assert rows(queries.chain_rows(spark, data), *id_columns) == [(1, None, None)]
