"""Tests for the physical plan properties that determine performance at scale."""

import re
from functools import partial

import pytest

from tallyweave.jobs.reports import run_presence_report, save_report
from tallyweave.plans import queries, reports
from tallyweave.session import SPLIT_SETTING
from tallyweave.sources.reports import ReportDraft
from tallyweave.sources.tables import load_exports, table_locations
from tests.support.results import physical_plan


@pytest.mark.parametrize(
    "query, keyed_shuffles",
    [
        (queries.txn_clean, 0),
        (queries.cms_clean, 0),
        (queries.gl_clean, 1),
        (queries.checkout_clean, 1),
        (queries.payment_recon, 1),
        (queries.txn_summary, 1),
        (queries.cms_duplicate_targets, 1),
        (queries.match_status, 2),
        (queries.pairwise_summary, 2),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(
    spark, small_data, query, keyed_shuffles
):
    plan = physical_plan(query(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == keyed_shuffles
    assert not re.search("Python|Arrow|Join|Cartesian|Expand", plan)


@pytest.mark.parametrize("query", [queries.gl_clean, queries.top_open_references])
def test_rank_filters_prune_before_shuffle(spark, small_data, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, small_data))
    )


def test_scans_prune_unused_columns(spark, small_data):
    plan = physical_plan(queries.presence_matrix(spark, small_data))
    for column in ("reference", "contract_number", "target_number"):
        assert f"ReadSchema: struct<{column}:string>" in plan


@pytest.mark.parametrize(
    "query", [queries.chain_rows, queries.gl_account_balances, queries.gl_audit_sample]
)
def test_skew_handling_avoids_nested_loop_and_cartesian_joins(
    spark, odd_data, tiny_slices, query
):
    assert not re.search("NestedLoop|Cartesian", physical_plan(query(spark, odd_data)))


def test_chain_contract_joins_share_partitioning(spark, small_data):
    plan = physical_plan(queries.chain_rows(spark, small_data))
    # One shuffle for each of the four tables, plus one of the joined rows for the gateway join.
    assert len(re.findall(r"Exchange hashpartitioning\(\w*chain_key", plan)) == 5


@pytest.mark.parametrize(
    "build, source, table, keyed_shuffles",
    [
        (reports.gl_report, "gl", "Summary", 0),
        (reports.checkout_report, "checkout", "Summary", 0),
        (reports.checkout_report, "checkout", "Payment_Recon", 0),
        (reports.presence_report, None, "All_Clean_Data", 2),
    ],
)
def test_report_tables_reuse_intermediate_results(
    spark, small_data, tmp_path, monkeypatch, build, source, table, keyed_shuffles
):
    plans = {}
    original_write = ReportDraft.write
    exports = load_exports(spark, small_data)

    def write_spy(draft, name, df):
        plans[name] = physical_plan(df.select("*"))
        return original_write(draft, name, df)

    monkeypatch.setattr(ReportDraft, "write", write_spy)
    raw = getattr(exports, source) if source else exports
    save_report(spark, partial(build, raw), str(tmp_path))
    uncached_plan = plans[table].split("InMemoryRelation")[0]
    assert (
        len(re.findall("Exchange (hash|range)partitioning", uncached_plan))
        == keyed_shuffles
    )
    assert not re.search(
        r"Exchange hashpartitioning\(reference.*\n.*partial_min_by", plans[table]
    )


def test_presence_summary_uses_small_splits_and_no_per_key_sums(
    spark, small_data, tmp_path, monkeypatch
):
    writes, original_write = {}, ReportDraft.write

    def write_spy(draft, name, df):
        writes[name] = physical_plan(df.select("*")), spark.conf.get(SPLIT_SETTING)
        return original_write(draft, name, df)

    monkeypatch.setattr(ReportDraft, "write", write_spy)
    run_presence_report(spark, table_locations(small_data), str(tmp_path))
    plan, split_size = writes["Summary"]
    key_aggregates = re.findall(r"Aggregate\(keys?=\[recon_key.*", plan)
    assert key_aggregates and not any("sum(" in agg for agg in key_aggregates)
    assert int(split_size) <= 2**24 and spark.conf.get(SPLIT_SETTING, None) is None


def test_transaction_report_shuffles_only_duplicate_candidates(spark, small_data):
    report = reports.transaction_report(load_exports(spark, small_data).txn)
    for table in ("Duplicate_RRNAuth", "Duplicate_RRNCapt", "Duplicate_WAY4Ref"):
        assert re.search(
            "(?s)Window.*BroadcastHashJoin.*LeftSemi", physical_plan(report[table])
        )
    id_aggregates = re.findall(
        r"Aggregate\(keys?=\[kind.*", physical_plan(report["Summary"])
    )
    assert id_aggregates and not any("sum(" in agg for agg in id_aggregates)
