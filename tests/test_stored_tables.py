"""Incremental merges must give the same tables regardless of batching, order, replay or failure."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweave.feeds import CHECKOUT, GL, TXN, FeedExports
from tallyweave.incremental import ledger, status, transactions
from tallyweave.plans.ledger import common_ledger
from tallyweave.sources.commits import CommitLog
from tallyweave.sources.store import TableStore, append, upsert
from tallyweave.sources.tables import load_exports, load_raw, table_locations
from tests.support.results import (
    assert_matches_sql,
    collect_multiset,
    rows,
    run_statement,
)
from tests.support.tables import A, parse_rows, make_raw_table, write_folder


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    store, expected = TableStore(spark, str(tmp_path), max_versions=2), {}
    batches = [{1: "a", None: "b"}, {1: None}, {2: "c"}, {1: "d", None: None}]
    for step, updates in enumerate(batches):
        df = spark.createDataFrame(list(updates.items()), "key int, value string")
        change = upsert(
            df.withColumn("gone", F.isnull("value")), ["key"], remove_if="gone"
        )
        assert store.apply(f"step {step}", {"t": change}.copy)
        expected = {key: value for key, value in (expected | updates).items() if value}
        assert collect_multiset(TableStore(spark, str(tmp_path)).read("t")) == Counter(
            expected.items()
        )


def test_small_batches_avoid_full_table_scans_and_rewrites(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_versions=3, bucket_bytes=30_000)
    history_df = spark.range(50_000).withColumn("value", F.xxhash64("id"))
    store.apply("history", lambda: {"t": upsert(history_df, ["id"])})
    base_files = set(store.read("t").inputFiles())

    for key in range(8):
        updates_df = spark.range(key, key + 1, 1, 1).selectExpr(
            "id", "-1L value", "id % 2 = 0 gone"
        )
        store.apply(
            f"key {key}", {"t": upsert(updates_df, ["id"], remove_if="gone")}.copy
        )
    matched_df = store.read_matching("t", spark.createDataFrame([(0,), (1,)], "id int"))
    assert rows(matched_df) == [(1, -1)] and store.read("t").count() == 49_996
    assert len(base_files) >= 16 and len(base_files & set(matched_df.inputFiles())) <= 2
    assert base_files < set(store.read("t").inputFiles())
    assert rows(store.read_matching("t", spark.range(0))) == []


def test_commits_stay_small_and_track_all_applied_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch in range(100):
        store.apply(
            f"batch {batch}", {"t": append(spark.range(batch, batch + 1, 1, 1))}.copy
        )
    reopened = TableStore(spark, str(tmp_path))
    assert collect_multiset(reopened.read("t")) == collect_multiset(spark.range(100))
    assert len(reopened.read("t").inputFiles()) <= 16
    assert max(file.stat().st_size for file in tmp_path.glob("_commits/*.json")) < 2000
    assert [reopened.has_applied(f"batch {n}") for n in (0, 98, 99, 100)] == [
        True
    ] * 3 + [False]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.apply("a", lambda: {"t": append(spark.range(1))})
    with pytest.raises(FileExistsError):
        second_writer.apply("b", lambda: {"t": append(spark.range(5))})
    assert rows(TableStore(spark, str(tmp_path)).read("t")) == [(0,)]


def test_merge_retracts_key_and_export_time_of_superseded_line(spark, tmp_path):
    # The first two lines are duplicates by their first 14 characters but have different contracts.
    lines = [
        f"1;Rev 401-T-8000000{n};;{debit};;2025-01-01;"
        for n, debit in ((1, 5), (2, 70))
    ]
    gl = parse_rows(GL, *lines, "2;Fee;;1;;;", "2;Fee;;20;;;", "3;Fee;;300;;;")
    for row, day in zip(gl, (1, 2, 3, 9, 4)):
        row["exported_at"] = datetime(2025, 2, day)
    data_dir = write_folder(tmp_path / "data", gl=gl)
    store = TableStore(spark, f"{tmp_path}/status")
    exports = load_exports(spark, data_dir)

    def merge_rows(*row_ids):
        batch = FeedExports(
            *(raw_df.filter(F.col("row_id").isin(*row_ids)) for raw_df in exports)
        )
        return status.merge_match_status(store, str(row_ids), batch)

    assert merge_rows(2, 4, 5)
    amounts_before = dict(
        rows(status.read_match_status(store), "match_key", "gl_amount")
    )
    assert amounts_before == {"401-T-80000002": 70, "FEE": 320}
    assert merge_rows(1, 3) and not merge_rows(2, 4, 5)
    assert_matches_sql(
        status.read_match_status(store), "match_status_with_last_export", data_dir
    )


def test_interrupted_merge_leaves_table_readable_and_resumes(
    spark, odd_data, tmp_path, monkeypatch
):
    inputs = table_locations(odd_data)
    output = str(tmp_path)
    commit = CommitLog.commit

    def interrupt_second_commit(log, content):
        if content["deliveries"] == 2:
            raise KeyboardInterrupt
        commit(log, content)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "commit", interrupt_second_commit)
        status.run_match_status_upsert(spark, inputs, output)
    partial_df = status.read_match_status(TableStore(spark, output))
    assert {
        timestamp.month for (timestamp,) in rows(partial_df, "last_exported_at")
    } == {3}

    resumed_df = status.run_match_status_upsert(spark, inputs, output)
    assert_matches_sql(resumed_df, "match_status_with_last_export", odd_data)
    assert TableStore(spark, output).deliveries == 2


def test_transaction_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_data, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    raw_df = load_raw(spark, odd_data, TXN)
    for batch_id, month in (("April", 4), ("March", 3), ("March again", 3)):
        transactions.merge_transactions(
            store, batch_id, raw_df.filter(F.month("exported_at") == month)
        )
    assert_matches_sql(
        transactions.current_transactions(store), "current_transactions", odd_data
    )
    clean_rows = run_statement("txn_clean", odd_data)
    missing_key_ids = [
        (t["row_id"],)
        for t in clean_rows
        if not (t["contract_number"] and t["rrn_auth"])
    ]
    assert collect_multiset(store.read(transactions.QUARANTINE), "row_id") == Counter(
        missing_key_ids
    )


def test_later_run_merges_new_exports_from_same_month(spark, tmp_path):
    unposted, posted = parse_rows(TXN, "c;1;2;;0;;5;", "c;1;2;ref;1;;5;")
    first_exported_at = datetime(2025, 1, 2)
    unposted["exported_at"], posted["exported_at"] = first_exported_at, datetime(
        2025, 1, 20
    )
    for exported_rows, is_posted in (([unposted], 0), ([unposted, posted], 1)):
        source = table_locations(write_folder(tmp_path / "data", txn=exported_rows)).txn
        current_df = transactions.run_txn_current_upsert(
            spark, source, f"{tmp_path}/out"
        )
        assert rows(current_df, "is_way4_posted", "first_exported_at") == [
            (is_posted, first_exported_at)
        ]


def test_ledger_merge_adds_files_only_to_affected_partitions(
    spark, small_data, tmp_path
):
    def list_ledger_files():
        return set(Path(tmp_path, ledger.LEDGER).rglob("*.parquet"))

    store = TableStore(spark, str(tmp_path))
    exports = load_exports(spark, small_data)
    is_late = F.col("trans_date").startswith("03/02/25").eqNullSafe(True)
    late_exports = FeedExports(*(df.limit(0) for df in exports))._replace(
        cms=exports.cms.filter(is_late)
    )
    ledger.merge_ledger(
        store, "close", exports._replace(cms=exports.cms.filter(~is_late))
    )
    files_before = list_ledger_files()
    assert ledger.merge_ledger(store, "late", late_exports)
    files_after = list_ledger_files()
    assert not ledger.merge_ledger(store, "late", late_exports)

    assert files_before < files_after == list_ledger_files()
    affected_partitions = {file.parts[-3:-1] for file in files_after - files_before}
    assert affected_partitions == {("report_group=CMS", "period=2025-02")}
    assert_matches_batch_ledger(store, exports)


def assert_matches_batch_ledger(store, exports):
    expected_df = common_ledger(exports)
    assert collect_multiset(
        ledger.read_ledger(store), *expected_df.columns
    ) == collect_multiset(expected_df)


def write_incremental_inputs(data_dir):
    """Yield the data directory after each rewrite, adding rows a high-water mark would miss."""
    march = datetime(2025, 3, 31)
    april = datetime(2025, 4, 3)
    batches = [
        [
            (CHECKOUT, 5, march, f"a1;p1;{A};Capture;Approved;;;100;2025-03-30"),
            (GL, 5, march, "1;Rev 401-T-80000002;;70;;2025-03-01;"),
            (TXN, 5, april, f"{A};1;;;1;;100;2025-03-30"),
        ],
        # Covers a tied export time, a lagging feed, a later action and a superseding GL line.
        [
            (GL, 6, april, f"1;{A};;100;;2025-03-30;"),
            (TXN, 6, datetime(2025, 1, 9), f"{A};2;;;0;;30;2025-01-08"),
            (CHECKOUT, 6, april, f"a2;p1;{A};Refund;Approved;;;40;2025-04-02"),
            (GL, 1, april, "1;Rev 401-T-80000003;;5;;2025-03-01;"),
        ],
        [],
    ]
    tables = defaultdict(list)
    for batch in batches:
        for feed, row_id, exported_at, line in batch:
            (row,) = parse_rows(feed, line)
            tables[feed.name].append(
                {**row, "row_id": row_id, "exported_at": exported_at}
            )
        yield write_folder(data_dir, **tables)


def test_match_status_matches_sql_after_each_run(spark, tmp_path):
    for data_dir in write_incremental_inputs(tmp_path / "data"):
        merged_df = status.run_match_status_upsert(
            spark, table_locations(data_dir), f"{tmp_path}/out"
        )
        assert_matches_sql(merged_df, "match_status_with_last_export", data_dir)


def test_current_transactions_match_sql_after_each_run(spark, tmp_path):
    for data_dir in write_incremental_inputs(tmp_path / "data"):
        source = table_locations(data_dir).txn
        merged_df = transactions.run_txn_current_upsert(
            spark, source, f"{tmp_path}/out"
        )
        assert_matches_sql(merged_df, "current_transactions", data_dir)


def test_ledger_matches_full_recompute_after_each_run(spark, tmp_path):
    output = f"{tmp_path}/out"
    for data_dir in write_incremental_inputs(tmp_path / "data"):
        restated_df = ledger.run_ledger_restatement(
            spark, table_locations(data_dir), output, "2025-04-01"
        )
        assert_matches_sql(restated_df, "restated_days", data_dir)
        assert_matches_batch_ledger(
            TableStore(spark, output), load_exports(spark, data_dir)
        )


def test_skips_already_merged_files(spark, tmp_path):
    inbox = tmp_path / "txn_raw.parquet"
    output = f"{tmp_path}/out"
    first_row, second_row = parse_rows(TXN, "c;1;;;;;5;", "c;2;;;;;6;")
    inbox.mkdir()
    pq.write_table(make_raw_table(TXN, [first_row]), merged_file := inbox / "b.parquet")
    transactions.run_txn_current_upsert(spark, str(inbox), output)

    original_stat = merged_file.stat()
    merged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(merged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    pq.write_table(
        make_raw_table(TXN, [{**second_row, "row_id": 2}]), inbox / "a.parquet"
    )
    assert transactions.run_txn_current_upsert(spark, str(inbox), output).count() == 2
