"""Test quality rules against the reference SQL and hand-computed cases, using synthetic text."""

import time
from collections import Counter

import duckdb

from tallyweave.llm import quality, queries
from tallyweave.llm.quality import QualityRule
from tallyweave.statements import build_statement
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    make_words,
    make_sentence,
    read_table_rows,
)
from tests.support.results import collect_multiset, physical_plan, rows


def assert_verdicts_match_sql(spark, data_dir, glob_suffix=""):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet{glob_suffix}").create_view(
            "documents"
        )
        expected = Counter(conn.execute(build_statement("quality_verdicts")).fetchall())
    assert collect_multiset(queries.quality_verdicts(spark, data_dir)) == expected


def test_full_table_matches_sql(spark, medium_data):
    assert_verdicts_match_sql(spark, medium_data)


def test_edge_cases_match_sql(spark, tmp_path):
    make_corpus_df(spark, make_edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_verdicts_match_sql(spark, str(tmp_path), "/*.parquet")


def test_metrics_match_hand_computed_values(spark):
    docs = [
        (1, None),
        (2, "é\u00a0b  #*\n \né\u00a0b  #*\n \né\u00a0b #*"),
        (3, "a b c d e f x a b c d e f y a b c d"),
        (4, "a a a a a"),
        (5, "a a a a a a"),
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts_df = quality.evaluate_quality(
        make_corpus_df(spark, docs), report=metric_columns
    )
    assert sorted(rows(verdicts_df, "doc_id", *metric_columns)) == [
        (1, 0, 0, 0, 0, 0),
        (2, 6, 15, 6, 1, 0),
        (3, 18, 18, 0, 0, 12),
        (4, 5, 5, 0, 0, 0),
        (5, 6, 6, 0, 0, 6),
    ]


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    words = make_words("clean", 60)
    failing_text_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:8]),
        "repeated_lines": " ".join(words[:12]) + "\nsubscribe-to-the-newsletter" * 3,
        "tiny_vocabulary": "yes no " * 9,
        "odd_word_length": " ".join("".join(words)),
        "symbol_heavy": " | ".join(words),
        "few_letters": " 2025-01-01 ".join(words),
        "all_capitals": " ".join(words).upper(),
        "exclamations": "!! ".join(words),
    }
    for rule in quality.RULES:
        assert rule.rejects(
            quality.TextMetrics(text=failing_text_by_rule[rule.name].encode())
        ), rule.name
        assert not rule.rejects(
            quality.TextMetrics(text=" ".join(words).encode())
        ), rule.name


def test_orders_rules_by_marginal_rejections_per_second(spark):
    def make_delayed_predicate(seconds, predicate):
        return lambda metrics: time.sleep(seconds) or predicate(metrics["n_words"])

    rules = [
        QualityRule("slow", make_delayed_predicate(0.2, lambda n_words: n_words > 5)),
        QualityRule("echo", make_delayed_predicate(0.02, lambda n_words: n_words <= 9)),
        QualityRule(
            "other", make_delayed_predicate(0.02, lambda n_words: n_words > 15)
        ),
        QualityRule(
            "best", make_delayed_predicate(0.005, lambda n_words: n_words <= 10)
        ),
    ]
    docs_df = make_corpus_df(spark, [(n, make_sentence(n, n)) for n in range(1, 21)])
    assert [rule.name for rule in quality.order_rules(docs_df, rules)][:2] == [
        "best",
        "other",
    ]


def test_evaluation_short_circuits_on_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules, report: rules)
    rules = [
        QualityRule("empty", lambda metrics: not metrics["text"]),
        QualityRule("sparse", lambda metrics: 1 / metrics["n_words"] > 0.6),
    ]
    verdicts_df = quality.evaluate_quality(
        make_corpus_df(spark, [(1, None), (2, "one"), (3, "one two")]), rules
    )
    assert sorted(rows(verdicts_df)) == [
        (1, "empty", False),
        (2, "sparse", False),
        (3, None, True),
    ]


def test_drop_low_quality_preserves_columns_and_duplicates(spark):
    docs_df = make_corpus_df(spark, make_edge_case_documents())
    assert collect_multiset(quality.drop_low_quality(docs_df)) == collect_multiset(
        docs_df.filter("length(text) > 100")
    )


def test_drop_low_quality_does_not_shuffle(spark, small_data):
    docs_df = queries.load(spark, small_data, "documents")
    filtered_df = quality.drop_low_quality(docs_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        quality.evaluate_quality(docs_df).filter("kept"), "doc_id"
    )


def test_empty_table(spark):
    assert quality.order_rules(make_corpus_df(spark, [])) == list(quality.RULES)
    assert rows(quality.evaluate_quality(make_corpus_df(spark, []))) == []


def test_verdicts_agree_with_labels(spark, large_data):
    labels = dict(read_table_rows(large_data, "labels", "doc_id", "quality"))
    verdicts = rows(
        queries.quality_verdicts(spark, large_data), "doc_id", "base_failed", "kept"
    )
    high_quality_kept = [
        kept
        for doc_id, failed, kept in verdicts
        if labels.get(doc_id) == 1 and not failed
    ]
    low_quality_kept = [kept for doc_id, _, kept in verdicts if labels.get(doc_id) == 0]
    assert sum(high_quality_kept) > 0.995 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.1 * len(low_quality_kept)
