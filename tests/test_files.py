"""Tests for decoding export files. All files, valid or corrupt, are synthetic."""

import io
import random
import zipfile
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN, FeedPaths
from tallyweave.jobs import intake, queries
from tallyweave.jobs.close import run_close
from tallyweave.operators.rows import MissingColumnsError
from tallyweave.session import configured
from tallyweave.sources import folders
from tallyweave.sources.decoding import tsv_records
from tallyweave.sources.store import TableStore
from tallyweave.sources.tables import read_feed
from tallyweave.sources.time_layouts import TIME_FORMATS_SETTING
from tallyweave.sources.xlsx import iter_sheet_rows
from tallyweave.streaming import landing
from tests.support.results import assert_matches_sql, rows
from tests.support.tables import (
    write_to_inbox,
    make_files_table,
    make_edge_case_rows,
    worked_example,
    write_folder,
)
from tests.support.workbooks import RawXmlCell, make_export_file, make_workbook

SCANS = (
    queries.scan_gl_workbooks,
    queries.scan_checkout_workbooks,
    queries.scan_txn_workbooks,
    queries.scan_cms_text,
)
CMS_HEADER = "\t".join(CMS.headers)


@pytest.fixture(scope="module")
def exported(tmp_path_factory):
    """Write edge-case rows as raw tables and as two files per feed, the second delivered twice."""
    tables = {
        feed.name: [
            {column: row.get(column) or None for column in feed.cells} for row in table
        ]
        for feed, table in zip(FEEDS, make_edge_case_rows(seed=3).values())
    }
    files = []
    for feed in FEEDS:
        first = tables[feed.name][:60]
        second = tables[feed.name][60:]
        reordered = make_export_file(feed, second, ["Desk", *reversed(feed.headers)])
        files += [
            (feed.name, make_export_file(feed, first)),
            *[(feed.name, reordered)] * 2,
        ]
        files.append((feed.name, reordered[:20] + b"\xff"))
    return (
        write_folder(tmp_path_factory.mktemp("exported"), files=files, **tables),
        tables,
    )


@pytest.mark.parametrize(
    "cell, text",
    [
        (" 007\r\n", " 007\r\n"),
        (7300418017763688764, "7300418017763688764"),
        (RawXmlCell("", "<v>7.30041801776369E+18</v>"), "7300418017763690000"),
        (RawXmlCell('s="3"', "<v>10.2500</v>"), "10.25"),
        (RawXmlCell("", "<v>1E-7</v>"), "0.0000001"),
        (RawXmlCell("", "<f>SUM(A1:A2)</f><v>400.00</v>"), "400"),
        (RawXmlCell('t="str"', "<f>A1</f><v>0.50</v>"), "0.50"),
        (datetime(2025, 3, 9, 2, 29, 59, 700_000), "2025-03-09 02:30:00"),
        (RawXmlCell('s="2"', "<v>45658</v>"), "2025-01-01 00:00:00"),
        (RawXmlCell('s="2"', "<v>1E+30</v>"), ""),
        (True, "1"),
        (False, "0"),
        (RawXmlCell('t="e"', "<v>#REF!</v>"), ""),
        (RawXmlCell('s="1"', ""), ""),
        (
            RawXmlCell(
                't="inlineStr"',
                "<is><r><t>a</t></r><r><t>b</t></r><rPh><t>c</t></rPh></is>",
            ),
            "ab",
        ),
    ],
)
def test_workbook_cells_decode_to_strings(cell, text):
    content = make_workbook({"other": {}, "in": {3: [None, cell]}})
    assert list(iter_sheet_rows(content, "in")) == [(3, {2: text})]


def test_serial_dates_support_1904_date_system():
    content = make_workbook(
        {"in": {1: [RawXmlCell('s="1"', "<v>1.5</v>")]}}, date1904=True
    )
    assert list(iter_sheet_rows(content, 0)) == [(1, {1: "1904-01-02 12:00:00"})]


def test_tsv_records_skips_only_empty_lines():
    content = '\ufeff\r\na\tb\n\n \n\t\r\n""\nx\ry\t5" pipe\n"cut\toff'.encode()
    records = [list(fields.values()) for _, fields in tsv_records(content)]
    assert records == [
        ["a", "b"],
        [" "],
        ["", ""],
        [""],
        ["x\ry", '5" pipe'],
        ["cut\toff"],
    ]


@settings(database=None)
@given(
    st.lists(
        st.lists(st.text('ab"\t\r\n é', max_size=5), min_size=1, max_size=4), max_size=5
    )
)
def test_quoted_tsv_fields_round_trip(records):
    quoted = (
        ['"' + field.replace('"', '""') + '"' for field in record] for record in records
    )
    content = "\r\n".join(map("\t".join, quoted)).encode()
    assert [list(fields.values()) for _, fields in tsv_records(content)] == records


@pytest.mark.parametrize(
    "feed, scan", list(zip(FEEDS, SCANS)), ids=[feed.name for feed in FEEDS]
)
def test_scans_return_exported_rows(spark, exported, feed, scan):
    data, tables = exported
    first = tables[feed.name][:60]
    second = tables[feed.name][60:]
    expected = [
        (4 * FEEDS.index(feed) + file_number, line_number, *row.values())
        for file_number, file_rows in enumerate([first, second, second], start=1)
        for line_number, row in enumerate(file_rows, start=feed.header_row + 1)
        if any(row.values())
    ]
    assert rows(scan(spark, data).orderBy("file_id", "line_number")) == expected


def test_presence_from_files_equals_presence_from_tables(spark, exported, tmp_path):
    data, _ = exported
    report = intake.run_presence_from_files(
        spark, f"{data}/export_files.parquet", str(tmp_path)
    )
    assert_matches_sql(report.read("Match_Status_All"), "match_status", data)
    rejected = rows(report.read("Rejected_Files"), "file_id", "status")
    assert sorted(rejected) == [(file_id, "unreadable") for file_id in (4, 8, 12, 16)]


def test_columns_resolve_to_leftmost_trimmed_header(spark, tmp_path):
    text = f"{CMS_HEADER} \tTRANS_TYPE\nNA\t NA\tnull\tx\ty\tz\nN/A\t\t\t\ty\n\nshort"
    data = write_folder(tmp_path, files=[("cms", text.encode())])
    assert sorted(rows(queries.scan_cms_text(spark, data))) == [
        (1, 2, None, " NA", None, "x"),
        (1, 4, "short", None, None, None),
    ]


def test_file_check_assigns_first_applicable_status(spark, tmp_path):
    valid_file = make_export_file(TXN, worked_example()["txn"])
    padded_headers = [f" {header}".replace(" ", "\xa0") for header in GL.headers]
    malformed_workbook = make_workbook(
        {"in": {1: ["Amount"], 2: [RawXmlCell("", "<v>")]}}
    )
    cases = [
        ("GL", valid_file, "unknown_feed", None, None),
        ("txn", None, "unreadable", None, None),
        ("cms", b"", "unreadable", None, None),
        ("txn", valid_file[:-40], "unreadable", None, None),
        (
            "txn",
            valid_file.replace(b"Instalment", b"Instalmenx"),
            "unreadable",
            None,
            None,
        ),
        ("checkout", malformed_workbook, "unreadable", None, None),
        ("cms", CMS_HEADER.encode("utf-16"), "unreadable", None, None),
        ("checkout", make_workbook({"In": {}}), "missing_sheet", None, None),
        ("gl", valid_file, "missing_columns", "|".join(GL.headers), ""),
        (
            "cms",
            b"TRANS_DATE\t x\t\tNA\tx\tSETTL_AMOUNT\ttrans_type",
            "missing_columns",
            "TARGET_NUMBER|TRANS_TYPE",
            "TRANS_DATE|x|x|SETTL_AMOUNT|trans_type",
        ),
        (
            "gl",
            make_workbook({"any": {24: padded_headers}}),
            "ok",
            "",
            "|".join(GL.headers),
        ),
        ("cms", CMS_HEADER.encode("utf-8-sig"), "ok", "", "|".join(CMS.headers)),
    ]
    data = write_folder(tmp_path, files=[case[:2] for case in cases])
    report = intake.run_file_check(spark, f"{data}/export_files.parquet", f"{data}/out")

    file_check_df = report.read("File_Check").orderBy("file_id")
    actual = rows(file_check_df, "status", "missing_columns", "available_columns")
    assert actual == [case[2:] for case in cases]
    quarantined = rows(
        report.read("Quarantine").orderBy("file_id"), "feed", "file_bytes", "status"
    )
    assert quarantined == [case[:3] for case in cases if case[2] != "ok"]


def recompress_zip(content, method):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as src, zipfile.ZipFile(
        buffer, "w", method
    ) as dst:
        for name in src.namelist():
            dst.writestr(name, src.read(name))
    return buffer.getvalue()


def test_file_check_and_stream_tolerate_corrupt_files(spark, tmp_path):
    rng = random.Random(5)
    valid_file = make_export_file(TXN, worked_example()["txn"])
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    archives = [recompress_zip(valid_file, method) for method in methods]

    def make_corrupt_file():
        content = bytearray(rng.choice(archives))
        for _ in range(3):
            content[-rng.randrange(1, rng.choice([600, len(content)]))] = rng.randrange(
                256
            )
        return "txn", bytes(content)

    row_overflow_file = make_workbook(
        {TXN.sheet: {1: list(TXN.headers), 10**30: ["x"]}}
    )
    files = [
        ("txn", row_overflow_file),
        ("txn", valid_file),
        *(make_corrupt_file() for _ in range(2000)),
    ]
    data = write_folder(tmp_path, files=files)
    statuses = dict(rows(queries.export_file_check(spark, data), "file_id", "status"))
    assert len(statuses) == 2002 and (statuses[1], statuses[2]) == ("unreadable", "ok")

    write_to_inbox(tmp_path / "inbox", make_files_table(files[:200]))
    landing.start_export_landing(
        spark, f"{data}/inbox", f"{data}/landed"
    ).awaitTermination()
    assert (
        TableStore(spark, f"{data}/landed").read(landing.LOAD_LOG_TABLE).count() == 200
    )


def test_file_check_and_scans_agree_on_valid_files(spark, medium_data):
    statuses = rows(queries.export_file_check(spark, medium_data), "file_id", "status")
    scanned_ids = {
        row[0] for scan in SCANS for row in rows(scan(spark, medium_data), "file_id")
    }
    valid_ids = {file_id for file_id, status in statuses if status == "ok"}
    assert scanned_ids <= valid_ids and len(scanned_ids) > 0.8 * len(statuses)


@pytest.mark.parametrize("feed", FEEDS, ids=[feed.name for feed in FEEDS])
def test_folder_scan_preserves_row_order_and_extra_columns(spark, tmp_path, feed):
    exports = [
        [{feed.cells[0]: f"{file}.{n}", "Desk No.": "7"} for n in range(3)]
        for file in "ab"
    ]
    for name, file_rows in zip("ab", exports):
        content = make_export_file(feed, file_rows, [*feed.headers, "Desk No."])
        (tmp_path / f"{name}.{'txt' if feed is CMS else 'XLSX'}").write_bytes(content)
    raw_df = read_feed(spark, feed, str(tmp_path)).orderBy("row_id")
    expected = [tuple(row.values()) for file_rows in exports for row in file_rows]
    assert rows(raw_df, feed.cells[0], "`Desk No.`") == expected


def test_scans_arbitrary_workbooks_by_header(spark, tmp_path):
    sheets = {
        "banner": {5: ["Report"], 24: ["Id"], 26: [1]},
        "ids": {1: ["Id", "x"], 2: ["01", 2.0]},
    }
    (tmp_path / "book.xlsx").write_bytes(make_workbook(sheets))
    path = str(tmp_path)
    assert rows(
        folders.scan_with_preamble(spark, path, ["Id"]), "line_number", "Id"
    ) == [(26, "1")]
    assert rows(folders.scan_workbooks(spark, path, {"x": "n"}, sheet=1), "n") == [
        ("2",)
    ]
    assert rows(
        folders.scan_workbooks_with_text_ids(spark, path, ["Id"], "ids"), "Id", "x"
    ) == [("01", "2")]


def test_folder_scan_raises_on_unusable_file(spark, tmp_path):
    file_without_date = make_export_file(CHECKOUT, [], list(CHECKOUT.headers)[:-1])
    (tmp_path / "gateway.xlsx").write_bytes(file_without_date)
    with pytest.raises(
        MissingColumnsError, match=r"gateway.xlsx.*Action Date UTC.*'Payment ID'"
    ):
        read_feed(spark, CHECKOUT, str(tmp_path))
    with pytest.raises(folders.UnusableExportError, match="missing_sheet"):
        read_feed(spark, TXN, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [150, 2**27])
def test_tsv_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    rng, expected = random.Random(6), []
    tokens = ["a", "é", "NA", " ", '"', '"', '""', "\t", "\t", "\n", "\n", "\r\n", "\r"]
    for file_id in range(1, 13):
        headers = rng.sample([*CMS.headers, '"Desk\nNo."', "TRANS_TYPE ", ""], 7)
        body = "".join(rng.choices(tokens, k=rng.choice([0, 9, 900, 900])))
        content = ("\ufeff\n" + "\t".join(headers) + "\r\n" + body).encode()
        (tmp_path / f"{file_id:02} of 12.txt").write_bytes(content)
        positions = [
            list(map(str.strip, headers)).index(header) + 1 for header in CMS.headers
        ]
        for line_number, fields in list(tsv_records(content))[1:]:
            cells = [
                None if fields.get(pos) in ("", "NA") else fields.get(pos)
                for pos in positions
            ]
            expected += [(file_id, line_number, *cells)] * any(cells)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        raw_df = read_feed(spark, CMS, str(tmp_path))
    assert (
        rows(raw_df.orderBy("row_id"), "file_id", "line_number", *CMS.cells) == expected
    )
    assert raw_df.columns[-1] == "Desk\nNo." and len(expected) > 100


def test_large_tsv_preserves_row_order_across_splits(spark, tmp_path):
    body = "".join(f'{n}\t"1,""{n}"""\tN/A\t\r\n' for n in range(3000))
    (tmp_path / "postings.txt").write_bytes(f"{CMS_HEADER}\r\n\r\n{body}".encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        tsv_df = folders.scan_tsv(spark, str(tmp_path))
    expected = [(str(n), f'1,"{n}"', None, None) for n in range(3000)]
    assert rows(tsv_df.orderBy("row_id"), *CMS.headers) == expected


def test_rejects_tsv_with_invalid_utf8(spark, tmp_path):
    (tmp_path / "postings.txt").write_bytes(CMS_HEADER.encode() + b"\nkey\xff")
    with pytest.raises(folders.UnusableExportError, match="postings.txt: unreadable"):
        read_feed(spark, CMS, str(tmp_path))


def test_close_reads_workbooks_and_split_tsv_with_configured_time_formats(
    spark, tmp_path
):
    tables, paths = worked_example(), []
    tables["cms"] *= 200
    tables["txn"][1]["created"] = "30.08.2024"
    for feed in FEEDS:
        paths.append(tmp_path / f"{feed.name}.{'txt' if feed is CMS else 'xlsx'}")
        paths[-1].write_bytes(make_export_file(feed, tables[feed.name]))

    for time_formats, expected_days in (("", 1), ("dd.MM.yyyy", 2)):
        conf = {
            "spark.sql.files.maxPartitionBytes": "4000",
            TIME_FORMATS_SETTING: time_formats,
        }
        with configured(spark, conf):
            summary_df = run_close(
                spark, FeedPaths(*map(str, paths)), f"{tmp_path}/close"
            )
        row_counts = {
            (report, table): count for report, table, count in rows(summary_df)
        }
        assert row_counts["cms_report", "Clean_Data"] == 400
        assert row_counts["presence_report", "All_Clean_Data"] == 408
        assert row_counts["transaction_report", "Daily_Summary"] == expected_days
