"""Tests that each query expressible in SQL exactly matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweave.catalog import QUERIES
from tallyweave.session import SLICE_ROWS_SETTING, configured
from tests.support.results import assert_matches_sql

# Tested elsewhere against brute force, round trips, error bounds or held-out accuracy.
WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_references",
    "approx_hot_keys",
    "approx_pair_overlap",
    "bridged_match_status",
    "capture_forecast",
    "closest_pair_matching",
    "export_file_check",
    "intake_time_layouts",
    "journal_anomaly_ranking",
    "linked_payment_cases",
    "lump_sum_matching",
    "pooled_capture_resolution",
    "posting_failure_model",
    "presence_report_from_files",
    "raw_tables_from_files",
    "review_match_model",
    "scan_checkout_workbooks",
    "scan_cms_text",
    "scan_gl_workbooks",
    "scan_txn_workbooks",
    "stream_export_landing",
}
# Maps each job to its reference SQL statement, which is named after the job's output.
JOB_STATEMENTS = {
    "gl_report": "gl_summary",
    "checkout_report": "checkout_summary",
    "transaction_report": "txn_summary",
    "cms_report": "cms_summary",
    "presence_report": "presence_summary",
    "chain_report": "chain_control_totals",
    "full_close_run": "close_table_sizes",
    "clean_data_text_reload": "gl_lines_as_text",
    "unreadable_cell_quarantine": "unreadable_cells",
    "match_status_upsert": "match_status_with_last_export",
    "txn_current_upsert": "current_transactions",
    "ledger_restatement": "restated_days",
    "stream_gl_dedup": "surviving_journal_lines",
    "stream_hourly_settlement": "hourly_settlement",
    "stream_payment_recon": "payment_states",
    "stream_match_completion": "match_completion",
    "stream_unsettled_alerts": "unsettled_transactions",
}
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), JOB_STATEMENTS.get(name, name), data_dir
    )


@pytest.fixture(scope="module", params=["medium_data", "odd_data", "empty_data"])
def checks(spark, request):
    """Run the selected checks concurrently on one dataset and yield their futures by query name.

    The edge-case dataset uses a small slice size to exercise the hot-key code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    settings = {SLICE_ROWS_SETTING: "4"} if request.param == "odd_data" else {}
    tests = (item for item in request.session.items if item.parent is request.node)
    cases = (test.callspec.params for test in tests if "checks" in test.fixturenames)
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_data, name):
    expected_count = 6 if name == "approx_pair_overlap" else 0
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_count
