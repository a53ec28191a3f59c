"""Tests for column-level parsing and formatting functions."""

import sys
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweave.functions import labels, money, text, times
from tallyweave.session import configured

# This local time does not exist in New York because it falls in the DST gap.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 23)


def assert_parses(spark, column_fn, expected):
    df = spark.createDataFrame([(value,) for value in expected], "cell string")
    assert dict(df.select("cell", column_fn("cell")).collect()) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITESPACE + "!~aé🧾\u200b\x00\x7f", max_size=5), min_size=100
    )
)
def test_strip_text_matches_python_strip(spark, cells):
    assert_parses(
        spark, text.strip_text, {None: "", **{cell: cell.strip() for cell in cells}}
    )


def test_clean_text_preserves_consecutive_spaces(spark):
    assert_parses(spark, text.clean_text, {"\t a\xa0\xa0b\xa0": "a  b", None: ""})


def test_prefix_counts_code_points(spark):
    expected = {
        "Rev 401-T-80475676": "Rev 401-T-8047",
        "🧾" * 15: "🧾" * 14,
        " a ": " a ",
    }
    assert_parses(spark, text.text_prefix, expected)


def test_extract_reference_ignores_memo(spark):
    expected = {
        "401-t-80475676 ::receipt": "401-T-80475676",
        "Rev 1401-T-5x": "401-T-5",
        "x" * 5000 + "\n401-T-5": "401-T-5",
        "٤٠١-k-٥::x": "٤٠١-K-٥",
        "401-é-5": "401-É-5",
        "bank\xa0fee ::401-T-1": "BANK FEE",
        "straße:::x": "STRASSE",
        "::401-T-1": "",
        None: "",
    }
    assert_parses(spark, text.extract_reference, expected)


def test_build_recon_key_preserves_delimiters_for_null_parts(spark):
    assert_parses(
        spark, lambda col: text.recon_key(col, F.lit("x"), col), {None: "|x|"}
    )


def test_parses_numbers(spark, either_mode):
    valid = {
        "1e3": "1000",
        " 12\t\n": "12",
        "+.5": "0.5",
        "5.": "5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": "0",
        "1E+0000002": "100",
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999999.9999": "9999999999999999.9999",
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "1,146.00",
        "(5)",
        "inf",
        "NaN",
        "١٢",
        "\xa01",
        "\x001",
        "1d",
    ]
    invalid += ["1_000", "1e16", "9999999999999999.99995", "1e999999999", "1e", "1 2"]
    expected = {cell: Decimal(value) for cell, value in valid.items()}
    assert_parses(spark, money.try_number, expected | dict.fromkeys(invalid))
    assert_parses(spark, money.to_amount, expected | dict.fromkeys(invalid, 0))


def test_parses_formatted_amounts(spark):
    expected = {
        '"1,146.00"': 1146,
        "\u3000-2,000\xa0": -2000,
        "5.00-": 0,
        '""': 0,
        None: 0,
    }
    assert_parses(spark, money.parse_formatted_amount, expected)


def test_formats_amounts_for_keys(spark, either_mode):
    expected = {
        "40": "40.0",
        "10.25": "10.25",
        "1e7": "10000000.0",
        "0": "0.0",
        "1e-4": "0.0001",
    }
    assert_parses(
        spark, lambda col: money.format_amount(money.to_amount(col)), expected
    )


def test_parses_iso_timestamps(spark, either_mode):
    expected = {
        " 2024-02-29\n": datetime(2024, 2, 29),
        "2024-03-10 02:23": DST_GAP_TIME,
        "2024-03-10T02:23:00Z": DST_GAP_TIME,
        "2024-03-10 02:23:00.25-23:30 ": DST_GAP_TIME.replace(microsecond=250_000),
        "0001-01-01": datetime.min,
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-3-1",
        "2025-02-29",
        "2024-03-10 24:00",
        "2024-03-10T",
    ]
    invalid += [
        "2024-03-10 02:23Z",
        "2024-03-10Z",
        "2024-03-10 02:23:60",
        "now",
        "0000-01-01",
    ]
    invalid += [
        "2024-03-10 02:23:00.1234567",
        "\xa02024-03-10",
        "2024-03-10 02",
        "10/03/2024",
    ]
    assert_parses(spark, times.parse_timestamp, expected | dict.fromkeys(invalid))


def test_parses_custom_timestamp_formats(spark):
    expected = {
        "10.03.2024 02:23": DST_GAP_TIME,
        "2024-03-10 02:23": DST_GAP_TIME,
        "31.02.2024 02:23": None,
    }
    assert_parses(
        spark, lambda col: times.parse_timestamp(col, ["dd.MM.yyyy HH:mm"]), expected
    )


def test_parses_day_first_timestamps(spark, either_mode):
    expected = {
        "\u200310/3/24 2:23\xa0": DST_GAP_TIME,
        "01/01/68 0:0": datetime(2068, 1, 1),
        "1/1/69 00:00": datetime(1969, 1, 1),
        "29/02/00 23:59": datetime(2000, 2, 29, 23, 59),
    }
    invalid = [
        None,
        "",
        "31/02/24 2:23",
        "23/08/2024 2:23",
        "23/08/24 2:23:11",
        "23/08/24",
    ]
    invalid += ["23/08/24 24:00", "23/08/4 2:23", "24-08-23 02:23", "x\n23/08/24 2:23"]
    assert_parses(spark, times.parse_day_first, expected | dict.fromkeys(invalid))


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    def derive_time_fields(col):
        ts = times.parse_timestamp(col)
        truncated = times.floor_to_minute(ts), times.floor_to_hour(ts)
        return F.struct(*times.format_dates(ts), *truncated, times.epoch_micros(ts))

    before_epoch = datetime(1969, 12, 31, 23, 59)
    expected = {
        f"{ts:%Y-%m-%d %H:%M}:59.5": (
            f"{ts:%Y-%m-%d}",
            f"{ts:%Y-%m-%d %H:%M}:59",
            ts,
            ts.replace(minute=0),
            ((ts - datetime(1970, 1, 1)).total_seconds() + 59.5) * 1e6,
        )
        for ts in (DST_GAP_TIME, before_epoch)
    }
    assert_parses(spark, derive_time_fields, expected)


def test_journal_source_groups(spark):
    expected = {
        " AutoCopy ": "Auto",
        "Spreadsheet": "Manual",
        "manual ": "manual",
        None: "",
    }
    assert_parses(spark, labels.group_source, expected)


@pytest.mark.parametrize(
    "style, in_one, in_some",
    [
        (
            "long",
            "Completely Not Matched - Available only in",
            "Partial Match - Available in",
        ),
        ("short", "Available only in", "Available in"),
    ],
)
def test_match_status_labels(spark, style, in_one, in_some):
    def build_label(col):
        flags = {name: F.col(col).contains(name).cast("int") for name in "XYZ"}
        return labels.describe_match(flags, style)

    expected = {
        "XYZ": "Matched in All Reports",
        "Y": f"{in_one} Y",
        "ZX": f"{in_some} X and Z but Not Available in Y",
    }
    assert_parses(spark, build_label, expected)
