"""End-to-end tests of the corpus pipeline on a synthetic corpus with one case per stage."""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from tallyweave import workspace
from tallyweave.llm.licenses import scan_licenses
from tallyweave.llm.lines import remove_duplicate_lines
from tallyweave.llm.tool_calls import link_tool_calls
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    make_words,
    make_sentence,
    replace_words,
    table,
)
from tests.support.results import physical_plan, rows


def folder(spark, path, docs, items):
    make_corpus_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    table(spark, items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    body = make_sentence("body", 300)
    footer = make_sentence("footer", 8)
    item = make_sentence("item", 20)
    words = f"{body} {footer}".split()
    docs = [
        (1, f"{body}\n{footer}"),
        (2, "buy " * 50),
        (3, f"{body}\n{footer}"),
        (4, f"{make_sentence('own', 50)}\n{footer}"),
        (5, " ".join(words[:150]) + "\n" + " ".join(words[150:])),
        (6, f"{make_sentence('host', 50)} {item}"),
    ]
    data_dir = folder(spark, tmp_path, docs + make_edge_case_documents(), [(1, item)])

    current_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = ({1, 3, 4, 5, 6}, {1, 4, 5, 6}, {1, 4, 6}, {1, 4}, {1, 4})
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        stage(spark, current_df, data_dir).write.parquet(f"{data_dir}/{name}")
        current_df = spark.read.parquet(f"{data_dir}/{name}")
        assert {doc_id for (doc_id,) in rows(current_df, "doc_id")} == {
            *expected_ids,
            9004,
            9005,
            9006,
            None,
        }
        if stage is not corpus_pipeline.tokenize:
            assert current_df.schema == docs_df.schema
            assert current_df.where("n_chars != length(text)").isEmpty()

    assert current_df.count() == 7
    ((decoded,),) = rows(current_df.where("doc_id = 4"), "decoded")
    assert decoded.count("</w>") == 50


def test_near_duplicate_with_edits_in_several_lines_is_fully_removed(spark, tmp_path):
    original = [make_words(f"line {line_no}", 15 + 5 * line_no) for line_no in range(8)]
    edits = [(3,), (), (2, 11), (7,), (), (0, 20), (9, 30), (5,)]
    near_duplicate = [
        replace_words(words, *positions) for words, positions in zip(original, edits)
    ]
    texts = [
        "\n".join(map(" ".join, word_lists))
        for word_lists in (original, near_duplicate)
    ]
    data_dir = folder(
        spark, tmp_path, list(enumerate(texts)), [(1, make_sentence("item", 20))]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.filter_quality(spark, docs_df, data_dir).count() == 2
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [(0,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, folder(spark, tmp_path, [], []))
    assert (
        encoded_df.columns == ["doc_id", "ids", "decoded", "n_tokens"]
        and rows(encoded_df) == []
    )


@pytest.mark.parametrize(
    "operator",
    [
        scan_licenses,
        remove_duplicate_lines,
        lambda turns_df: link_tool_calls(turns_df, {}),
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, operator
):
    plans, original_copy = [], workspace._copy

    def copy_spy(df, purpose):
        plans.append(physical_plan(df))
        return original_copy(df, purpose)

    monkeypatch.setattr(workspace, "_copy", copy_spy)
    input_df = spark.range(2).selectExpr(
        "id doc_id", "id conv_id", "id turn", "'user' role", "'a b' text"
    )
    plans.append(physical_plan(operator(input_df)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
