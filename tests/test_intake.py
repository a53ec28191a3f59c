"""Test loading synthetic exports into raw tables and custom time formats on each ingestion path."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyweave.feeds import CMS, FEEDS, GL, TXN
from tallyweave.incremental.status import run_match_status_upsert
from tallyweave.jobs import intake, queries, raw_tables
from tallyweave.plans.checkout import clean_checkout
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import gl_report_lines
from tallyweave.plans.transactions import clean_transactions
from tallyweave.session import configured
from tallyweave.sources.store import TableStore
from tallyweave.sources.tables import load_raw, table_locations
from tallyweave.sources.time_layouts import TIME_FORMATS_SETTING
from tallyweave.streaming import journal
from tests.support.results import assert_matches_sql, collect_multiset, rows
from tests.support.tables import (
    write_to_inbox,
    parse_rows,
    make_raw_table,
    worked_example,
    write_folder,
)
from tests.support.workbooks import make_export_file

ROWS_DIFFERING_BY_DATE = parse_rows(
    GL, "1;fee;;5;;3/4/2025;", "1;fee;;5;;25/4/2025;", "1;fee;;5;;2025-04-03;"
)


def test_raw_load_resumes_without_duplicates_and_feeds_upsert(
    spark, tmp_path, monkeypatch
):
    tables = worked_example()
    output_path = f"{tmp_path}/raw"
    files = [
        (feed.name, make_export_file(feed, tables[feed.name][:1])) for feed in FEEDS
    ]
    new_files = [
        (feed.name, make_export_file(feed, tables[feed.name][1:])) for feed in FEEDS
    ]

    def load(input_files):
        data = write_folder(tmp_path / "data", files=input_files, **tables)
        return raw_tables.run_raw_table_load(
            spark, f"{data}/export_files.parquet", output_path
        )

    load(files)
    (first_row,) = rows(load_raw(spark, output_path, CMS))
    files += [files[0], ("txn", b"damaged"), *new_files]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(raw_tables, "with_verdicts", None)
        load(files)
    log_df = load(files)

    assert rows(raw_tables.get_rejected_files(log_df), "file_id", "status") == [
        (6, "unreadable")
    ]
    assert rows(log_df.filter("file_id != first_file_id"), "file_id") == [(5,)]
    postings = rows(load_raw(spark, output_path, CMS).orderBy("row_id"))
    assert postings[0] == first_row and [row[-2:] for row in postings] == [
        (4, 2),
        (10, 2),
    ]
    merged_df = run_match_status_upsert(
        spark, table_locations(output_path), f"{tmp_path}/status"
    )
    assert_matches_sql(merged_df, "match_status_with_last_export", f"{tmp_path}/data")


def test_infers_best_matching_time_format_per_file(spark, tmp_path):
    cells = [
        "3/4/2025 7:05",
        " 2025/4/3 ",
        "2/30/2025",
        "45000",
        "3/4/2025 24:00",
        "٣/4/2025",
        "3/4/25",
    ]
    files = [
        (
            "gl",
            make_export_file(
                GL, [*ROWS_DIFFERING_BY_DATE, {"invoice_description": "Total"}]
            ),
        ),
        ("txn", make_export_file(TXN, [{"created": cell} for cell in cells])),
        ("txn", make_export_file(TXN, [{"created": " 2025/3/9 2:30:59"}])),
    ]
    result_df = queries.intake_time_layouts(
        spark, write_folder(tmp_path, files=files + files[:1])
    )
    sorted_df = result_df.orderBy("file_id", "line_number")
    assert rows(sorted_df, "event_time", "layout", "is_duplicate") == [
        (datetime(2025, 4, 3), "d/M/yyyy", False),
        (datetime(2025, 4, 25), "d/M/yyyy", False),
        (datetime(2025, 4, 3), "iso", True),
        (datetime(2025, 3, 4, 7, 5), "M/d/yyyy", False),
        *[(None, None, False)] * 6,
        (datetime(2025, 3, 9, 2, 30, 59), "yyyy/M/d", False),
    ]


def test_configured_time_formats_apply_to_batch_and_streaming_ingestion(
    spark, tmp_path
):
    data = write_folder(
        tmp_path, files=[("gl", make_export_file(GL, ROWS_DIFFERING_BY_DATE))]
    )
    write_to_inbox(Path(data, "inbox"), make_raw_table(GL, ROWS_DIFFERING_BY_DATE))
    with configured(spark, {TIME_FORMATS_SETTING: "d/M/yyyy"}):
        report = intake.run_presence_from_files(
            spark, f"{data}/export_files.parquet", f"{data}/report"
        )
        journal.start_gl_dedup(
            spark, f"{data}/inbox", f"{data}/lines"
        ).awaitTermination()
    dates = sorted(rows(report.read("All_Clean_Data"), "transaction_date"))
    assert dates == [("2025-04-03",), ("2025-04-25",)]
    assert sorted(
        rows(
            TableStore(spark, f"{data}/lines").read(journal.JOURNAL_LINES_TABLE),
            "row_id",
        )
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "feed, clean, header",
    [
        *zip(
            FEEDS,
            (gl_report_lines, clean_checkout, clean_transactions, clean_cms),
            ("Source_Group", "LATEST_ACTION_DATE", "recon_key", "TRANSACTION_DATE"),
        )
    ],
)
def test_source_column_is_renamed_on_collision_with_derived_column(
    spark, example_data, feed, clean, header
):
    raw_df = load_raw(spark, example_data, feed)
    cleaned_df = clean(raw_df.selectExpr(f"'as exported' as {header}", "*"))
    assert set(rows(cleaned_df, f"{header}_1")) == {("as exported",)}
    assert collect_multiset(cleaned_df.drop(f"{header}_1")) == collect_multiset(
        clean(raw_df)
    )
