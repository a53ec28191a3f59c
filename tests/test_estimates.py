"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from tallyweave.catalog import QUERIES
from tests.support.results import rows, run_statement
from tests.support.tables import write_folder


@pytest.fixture(scope="module", params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ledger(data):
    return run_statement("common_ledger", data)


def test_approx_distinct_references(spark, data, ledger):
    keys = defaultdict(list)
    for row in ledger:
        month = (row["transaction_date"] or "")[:7]
        for group_key in product((row["report_group"], "All"), (month, "All")):
            if row["match_key"]:
                keys[group_key].append(row["match_key"])
    actual = rows(QUERIES["approx_distinct_references"](spark, data))
    assert sorted(row[:2] for row in actual) == sorted(keys)
    for group, month, count, estimate in actual:
        assert count == len(keys[group, month])
        assert estimate == pytest.approx(len(set(keys[group, month])), rel=0.05, abs=2)


def test_approx_pair_overlap(spark, data, ledger):
    keys = defaultdict(set)
    for row in ledger:
        keys[row["report_group"]].add(row["match_key"])
    actual = rows(QUERIES["approx_pair_overlap"](spark, data))
    assert len(actual) == 6
    for label, *estimates in actual:
        left, right = (keys[group] for group in label.split(" vs "))
        exact = [len(left & right), len(left - right), len(right - left)]
        assert estimates == pytest.approx(exact, abs=0.03 * len(left | right))


def test_approx_amount_quantiles(spark, data, ledger):
    amounts = defaultdict(list)
    for row in sorted(ledger, key=lambda row: abs(row["amount"])):
        if row["amount"]:
            amounts[row["report_group"]].append(abs(row["amount"]))
    actual = rows(QUERIES["approx_amount_quantiles"](spark, data))
    assert len(actual) == 20
    for group, percent, count, amount in actual:
        min_rank = bisect_left(amounts[group], amount) + 1
        max_rank = bisect_right(amounts[group], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts[group]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    large = "1234567890123456.7891"
    data = write_folder(
        tmp_path, txn=[{"amount": amount} for amount in ("0.1", large, large, "0")]
    )
    actual = dict(
        rows(QUERIES["approx_amount_quantiles"](spark, data), "percent", "amount")
    )
    assert actual == {
        25: Decimal("0.1"),
        **dict.fromkeys((50, 75, 95, 99), Decimal(large)),
    }


def test_approx_hot_keys(spark, data):
    estimates = {
        row[:2]: row[2] for row in rows(QUERIES["approx_hot_keys"](spark, data))
    }
    key_columns_by_table = {
        "checkout_clean": ["reference", "payment_id"],
        "txn_clean": ["contract_number", "rrn_auth", "rrn_capt", "way4_ref"],
        "cms_clean": ["target_number"],
    }
    for name, columns in key_columns_by_table.items():
        table = run_statement(name, data)
        for key, count in Counter(
            (c, row[c]) for row in table for c in columns
        ).items():
            if key in estimates:
                assert count >= 0.003 * len(table)
                assert abs(estimates.pop(key) - count) <= 0.001 * len(table)
            else:
                assert count < 0.005 * len(table)
    assert not estimates
