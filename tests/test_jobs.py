"""Tests for batch job output and for job behavior on invalid input or failed runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallyweave.cli import main
from tallyweave.feeds import FEEDS, GL, TXN
from tallyweave.jobs import close, reports
from tallyweave.operators.rows import MissingColumnsError
from tallyweave.session import configured
from tallyweave.sources.reports import SavedReport, read_report, write_report
from tallyweave.sources.tables import load_raw, table_locations
from tallyweave.sources.time_layouts import TIME_FORMATS_SETTING
from tests.support.results import assert_matches_sql, collect_multiset, rows
from tests.support.tables import worked_example, write_folder
from tests.support.workbooks import make_export_file


@pytest.fixture(scope="module")
def closed(spark, odd_data, tmp_path_factory):
    """Run the close job, writing multiple files per table, and return its output path."""
    output = str(tmp_path_factory.mktemp("close"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        close.run_close(spark, table_locations(odd_data), output)
    return output


def read_rows_in_file_order(report, table, columns):
    """Read a saved table's rows from its Parquet files, in file name order."""
    files = sorted(Path(report.location(table)).glob("*.parquet"))
    return [
        row
        for file in files
        for row in pq.read_table(file, columns=columns).to_pylist()
    ]


def test_presence_summary_is_saved_in_display_order(spark, closed):
    summary = read_rows_in_file_order(
        SavedReport(spark, f"{closed}/presence_report"), "Summary", ["label"]
    )
    totals = [
        "CKO Transaction",
        "CMS Posted",
        "Checkout",
        "GL / Account",
        "Grand Total",
    ]
    assert [row["label"] for row in summary[:7]] == [
        *totals,
        "GL vs CMS",
        "GL vs Transactions",
    ]


def test_rerun_overwrites_report_only_on_success(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no finished"):
        read_report(spark, path, "A")
    write_report({"A": spark.range(5), "Old": spark.range(1)}, path)
    write_report({"A": spark.range(2)}, path)
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("int").alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        write_report({"A": spark.range(9), "B": failing_df}, path)
    assert SavedReport(spark, path).tables == ["A"]
    assert sorted(rows(read_report(spark, path, "A", as_text=True))) == [("0",), ("1",)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic values that are often corrupted in delimited text.
    values = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
    ]
    values += ["\x00", "\ufeffx", "\t", "null", "\u2028", "🧾" * 5000]
    df = spark.createDataFrame(
        [(value, value) for value in values], "`a.b` string, c string"
    )
    df = df.selectExpr("*", "timestamp_ntz'2024-03-10 02:23:00.000001' t", "-0.0001 d")
    assert collect_multiset(
        write_report({"T": df}, str(tmp_path), "csv").read("T")
    ) == collect_multiset(df)


def test_clean_table_preserves_extra_input_columns(spark, example_data, tmp_path):
    headers = {name: header for header, name in GL.headers.items()}
    raw_df = load_raw(spark, example_data, GL).withColumnsRenamed(headers)
    raw_df.withColumn("Cost. Centre", F.lit("north")).write.parquet(f"{tmp_path}/in")
    report = reports.run_gl_report(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    clean_df = report.read("Clean_Data").orderBy("row_id")
    assert rows(clean_df, "row_id", "`Cost. Centre`") == [(1, "north"), (3, "north")]


def test_lenient_presence_report_allows_missing_detail_columns(
    spark, example_data, tmp_path
):
    source = tmp_path / "processor.xlsx"
    required_headers = [
        header for header, name in TXN.headers.items() if name not in TXN.details
    ]
    source.write_bytes(make_export_file(TXN, worked_example()["txn"], required_headers))
    inputs = table_locations(example_data)._replace(txn=str(source))
    output = f"{tmp_path}/out"
    with pytest.raises(MissingColumnsError, match="RRNAuth"):
        reports.run_presence_report(spark, inputs, output)
    report = reports.run_presence_report(
        spark, inputs, output, overviews=True, lenient=True
    )
    assert_matches_sql(report.read("Summary"), "presence_summary", example_data)
    assert_matches_sql(report.read("Source_Coverage"), "source_coverage", example_data)


def test_load_raw_parses_configured_timestamp_formats(spark, tmp_path):
    values = ["3/10/2024 2:23", "2024-03-11", "pending"]
    data_dir = write_folder(tmp_path, txn=[{"created": value} for value in values])
    with configured(spark, {TIME_FORMATS_SETTING: "dd.MM.yyyy;M/d/yyyy H:mm"}):
        created = rows(load_raw(spark, data_dir, TXN), "created")
    assert created == [("2024-03-10 02:23:00",), ("2024-03-11 00:00:00",), ("pending",)]


def test_close_validates_all_inputs_before_writing(spark, example_data, tmp_path):
    inputs = table_locations(example_data)
    output = tmp_path / "out"
    spark.read.parquet(inputs.cms).drop("trans_date").write.parquet(
        f"{tmp_path}/undated"
    )
    with pytest.raises(MissingColumnsError, match="trans_date.*found.*target_number"):
        close.run_close(spark, inputs._replace(cms=f"{tmp_path}/undated"), str(output))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        close.run_close(spark, inputs._replace(cms=f"{tmp_path}/absent"), str(output))
    assert not output.exists()


def test_cli_builds_chain_report_from_export_files(spark, tmp_path, capsys):
    commands = ("gl-report", "checkout-report", "transaction-report", "cms-report")
    for feed, command in zip(FEEDS, commands):
        source = (
            tmp_path / f"{feed.name} export.{'txt' if feed.sheet is None else 'xlsx'}"
        )
        source.write_bytes(make_export_file(feed, worked_example()[feed.name]))
        main(
            [
                command,
                f"--source={source}",
                f"--output={tmp_path}/{feed.name}",
                "--format=csv",
            ]
        )
    input_args = [f"--{feed.name}={tmp_path}/{feed.name}" for feed in FEEDS]
    main(["chain-report", *input_args, f"--output={tmp_path}/chain"])

    summary_df = read_report(spark, f"{tmp_path}/chain", "Summary")
    assert [row[2] for row in rows(summary_df)] == [2, 4, 4, 4, 4, 1]
    assert "Full_Left_Join: " in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, example_data, capsys):
    main(["list"])
    assert "break_aging" in capsys.readouterr().out
    main(
        [
            "query",
            "--name=break_aging",
            f"--data-dir={example_data}",
            "--as-of=2024-09-30",
        ]
    )
    assert "|31-60 " in capsys.readouterr().out


def test_report_compresses_identifiers_better_than_default_parquet(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1).select(F.md5(F.col("id").cast("string")))
    df.write.parquet(f"{tmp_path}/plain")
    report = write_report({"T": df}, f"{tmp_path}/report")
    default_size, report_size = (
        sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
        for folder in (f"{tmp_path}/plain", report.location("T"))
    )
    assert report_size < 0.7 * default_size and collect_multiset(
        report.read("T")
    ) == collect_multiset(df)


def test_chosen_gateway_key_is_not_recounted(
    spark, example_data, tmp_path, monkeypatch
):
    counted_keys = []
    original_summary = reports.chain_summary_by_counting

    def summary_spy(*tables, gateway_key):
        counted_keys.append(gateway_key)
        return original_summary(*tables, gateway_key=gateway_key)

    monkeypatch.setattr(reports, "chain_summary_by_counting", summary_spy)
    totals_df = reports.run_gateway_key_choice(
        spark, table_locations(example_data), str(tmp_path)
    )
    assert_matches_sql(totals_df, "chain_gateway_key_choice", example_data)
    assert rows(totals_df.filter("NOT chosen AND position = 1"), "gateway_key") == [
        tuple(counted_keys)
    ]
