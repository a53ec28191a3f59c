"""Streaming jobs must process each record exactly once across crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN
from tallyweave.sources.commits import CommitLog
from tallyweave.sources.store import TableStore
from tallyweave.sources.tables import load_raw
from tallyweave.streaming import gateway, journal, landing, matching, queries
from tallyweave.streaming.backfill import backfill
from tests.support.results import assert_matches_sql, rows, run_statement
from tests.support.tables import (
    A,
    B,
    write_to_inbox,
    make_files_table,
    parse_rows,
    make_edge_case_rows,
    make_raw_table,
)
from tests.support.workbooks import make_export_file


def run_with_crash_and_restart(monkeypatch, start_query, after_commit):
    """Crash a streaming query just before or just after a batch commit, then restart it."""
    commit = CommitLog.commit

    def crash_on_commit(log, content):
        if after_commit:
            commit(log, content)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "commit", crash_on_commit)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    "start, feeds, table, statement",
    [
        (
            journal.start_gl_dedup,
            [GL],
            journal.JOURNAL_LINES_TABLE,
            "surviving_journal_lines",
        ),
        (
            gateway.start_hourly_settlement,
            [CHECKOUT],
            "hourly_settlement",
            "hourly_settlement",
        ),
        (
            gateway.start_payment_recon,
            [CHECKOUT],
            gateway.PAYMENTS_TABLE,
            "payment_states",
        ),
        (
            matching.start_match_completion,
            FEEDS,
            matching.COMPLETION_TABLE,
            "match_completion",
        ),
    ],
    ids=["journal", "hourly", "payments", "completion"],
)
def test_output_matches_sql_after_restarts(
    spark, odd_data, tmp_path, monkeypatch, start, feeds, table, statement
):
    inboxes = [tmp_path / feed.name for feed in feeds]
    output = str(tmp_path / "out")
    raw_tables = [
        make_raw_table(feed, make_edge_case_rows(seed=7)[feed.name]).sort_by("row_id")
        for feed in feeds
    ]
    for row_slice, after_commit in ((slice(80), True), (slice(80, None), False)):
        for inbox, raw_table in zip(inboxes, raw_tables):
            write_to_inbox(inbox, raw_table[row_slice])
        run_with_crash_and_restart(
            monkeypatch, lambda: start(spark, *map(str, inboxes), output), after_commit
        )

    columns = list(run_statement(statement, odd_data)[0])
    assert_matches_sql(
        TableStore(spark, output).read(table).select(*columns), statement, odd_data
    )


def test_polling_query_upserts_payment_as_actions_arrive(spark, tmp_path):
    inbox, output = tmp_path / "in", f"{tmp_path}/out"
    inbox.mkdir()
    steps = [
        ("a;p;r;Refund;Approved;;;2;2025-01-05", ("r|p|2025-01-05", "refunded")),
        (
            "b;p;r;Capture;Approved;;;5;2025-01-09",
            ("r|p|2025-01-09", "captured_and_refunded"),
        ),
    ]
    query = gateway.start_payment_recon(
        spark, str(inbox), output, every="100 milliseconds"
    )
    try:
        for action, expected in steps:
            write_to_inbox(
                inbox, make_raw_table(CHECKOUT, parse_rows(CHECKOUT, action))
            )
            query.processAllAvailable()
            payments_df = TableStore(spark, output).read(gateway.PAYMENTS_TABLE)
            assert rows(payments_df, "recon_key", "payment_state") == [expected]
    finally:
        query.stop()


def test_undated_actions_are_quarantined_once(spark, tmp_path):
    undated_rows = parse_rows(CHECKOUT, "a;p;r;Capture;Approved;;USD;5;pending")
    inbox, output = tmp_path / "in", f"{tmp_path}/out"
    for _ in range(2):
        write_to_inbox(inbox, make_raw_table(CHECKOUT, undated_rows * 2))
        gateway.start_hourly_settlement(spark, str(inbox), output).awaitTermination()
    store = TableStore(spark, output)
    assert rows(store.read(gateway.QUARANTINE_TABLE), "row_id", "action_date_utc") == [
        (1, "pending")
    ]
    assert store.read(gateway.HOURLY_SETTLEMENT_TABLE).isEmpty()


def test_posting_clears_alerts_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    paths = [f"{tmp_path}/{name}" for name in ("txn", "cms", "out")]

    def ingest_and_get_alerts(txn_rows, cms_rows):
        write_to_inbox(tmp_path / "txn", make_raw_table(TXN, txn_rows))
        write_to_inbox(tmp_path / "cms", make_raw_table(CMS, cms_rows))
        run_with_crash_and_restart(
            monkeypatch, lambda: matching.start_unsettled_alerts(spark, *paths), True
        )
        return rows(
            matching.read_open_alerts(TableStore(spark, paths[-1])), "contract_number"
        )

    payments = parse_rows(
        TXN, *(f"{key};;;;1;;5;2025-03-08 10:00:59" for key in (A, B))
    )
    assert ingest_and_get_alerts([], parse_rows(CMS, f"{A};1;8/3/25 10:00;")) == []
    assert ingest_and_get_alerts(
        payments, parse_rows(CMS, f"{B};5;11/3/25 10:01;")
    ) == [(B,)]
    assert ingest_and_get_alerts([], parse_rows(CMS, f"{B};5;11/3/25 10:00;")) == []


def test_landing_deduplicates_resent_files(spark, tmp_path, monkeypatch):
    cms_file = make_export_file(CMS, parse_rows(CMS, f"{A};1;;", f"{B};2;;"))
    empty_gl_file = make_export_file(GL, [])
    inbox, output = tmp_path / "in", f"{tmp_path}/out"

    def start_query():
        return landing.start_export_landing(spark, str(inbox), output)

    write_to_inbox(
        inbox, make_files_table([("cms", cms_file), ("cms", cms_file), ("cms", None)])
    )
    run_with_crash_and_restart(monkeypatch, start_query, after_commit=True)
    second_batch = [
        ("cms", cms_file),
        ("cms", None),
        ("txn", cms_file),
        ("gl", empty_gl_file),
    ]
    write_to_inbox(inbox, make_files_table(second_batch, first_id=4))
    run_with_crash_and_restart(monkeypatch, start_query, after_commit=False)

    store = TableStore(spark, output)
    assert sorted(rows(store.read(landing.LOAD_LOG_TABLE))) == [
        (1, "cms", "loaded", None, 2),
        (2, "cms", "resent", 1, 0),
        (3, "cms", "rejected", None, 0),
        (4, "cms", "resent", 1, 0),
        (5, "cms", "rejected", None, 0),
        (6, "txn", "rejected", None, 0),
        (7, "gl", "loaded", None, 0),
    ]
    loaded_rows = rows(store.read(CMS.table), "file_id", "line_number", "target_number")
    assert sorted(loaded_rows) == [(1, 2, A), (1, 3, B)]
    quarantined_rows = rows(store.read(landing.QUARANTINE), "file_id", "status")
    assert sorted(quarantined_rows) == [
        (file_id, "unreadable") for file_id in (3, 5, 6)
    ]


def test_load_log_records_original_id_of_resent_files(spark, medium_data):
    files_df = spark.read.parquet(f"{medium_data}/export_files.parquet").orderBy(
        "file_id"
    )
    load_log = (
        queries.stream_export_landing(spark, medium_data).orderBy("file_id").collect()
    )
    original_ids = {}
    for (file_id, *content), entry in zip(
        rows(files_df, "file_id", "feed", "file_bytes"), load_log
    ):
        original_id = original_ids.setdefault(tuple(content), file_id)
        is_resent = original_id != file_id and entry.outcome != "rejected"
        assert (entry.file_id, entry.original_file_id) == (
            file_id,
            original_id if is_resent else None,
        )
    assert len(load_log) == files_df.count()


def test_backfill_rejects_non_empty_output(spark, example_data, tmp_path):
    backfill_args = (
        gateway.start_payment_recon,
        [load_raw(spark, example_data, CHECKOUT)],
        "exported_at",
    )
    backfill(*backfill_args, str(tmp_path))
    with pytest.raises(FileExistsError):
        backfill(*backfill_args, str(tmp_path))
