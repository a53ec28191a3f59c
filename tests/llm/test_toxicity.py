"""Test segment search against brute force and check held-out accuracy. Insults are made-up words."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweave.llm import queries
from tallyweave.llm.segments import find_maximal_segments
from tallyweave.llm.toxicity import score_toxicity
from tallyweave.llm.toxicity_training import sample_labels, train_toxicity
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    make_words,
    make_sentence,
    read_table_rows,
    table,
)
from tests.support.results import collect_multiset, rows

INSULTS = ("grawlix", "zounderkite", "fopdoodle")


def find_max_scoring_segments(scores, offset=0):
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


def make_labels_df(spark, labels):
    return table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    """Train on edge-case rows plus a corpus where a third are near-duplicates of one toxic text."""
    rng = random.Random(1)
    docs = make_edge_case_documents()
    labels = [(None, 1), (9000, None), (9005, 0)] * 2
    for doc_id in range(600):
        words = (
            make_words(doc_id, 30)
            if doc_id < 400
            else [*make_words("copied", 60), f"reply{doc_id}"]
        )
        is_toxic = doc_id % 5 == 0 or doc_id >= 400
        words += rng.choices(INSULTS, k=2 * is_toxic)
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    return train_toxicity(make_corpus_df(spark, docs), make_labels_df(spark, labels))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 5]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    gains = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(gains, -1) == find_max_scoring_segments(scores)


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert set(model.lexicon.gains) == set(INSULTS) and model.lexicon.background < 0


def test_finds_all_toxic_passages_in_long_document(spark, model):
    words = make_words("calm", 50_000)
    for start in (100, 30_000, 49_994):
        words[start : start + 6] = ["Grawlix,", *INSULTS, "and", "FOPDOODLE!"]
    (scored_row,) = score_toxicity(
        make_corpus_df(spark, [(1, " ".join(words))]), model
    ).collect()
    assert [passage[:2] for passage in scored_row.passages] == [
        (100, 105),
        (30_000, 30_005),
        (49_994, 49_999),
    ]
    assert scored_row.score > 0.9 and all(
        passage.p_value < 0.05 for passage in scored_row.passages
    )


def test_same_toxic_word_scores_lower_in_longer_document(spark, model):
    docs = [
        (size, f"grawlix {make_sentence(size, size)}") for size in (10, 1000, 100_000)
    ]
    scores = [
        score
        for _, score in sorted(
            rows(score_toxicity(make_corpus_df(spark, docs), model), "doc_id", "score")
        )
    ]
    assert scores[0] > scores[1] > scores[2]


def test_edge_cases_get_minimum_score(spark, model):
    scored_rows = rows(
        score_toxicity(make_corpus_df(spark, make_edge_case_documents()), model),
        "score",
        "passages",
    )
    assert (
        scored_rows == [scored_rows[0]] * len(make_edge_case_documents())
        and 0 < scored_rows[0][0] < 0.05
    )
    assert rows(score_toxicity(make_corpus_df(spark, []), model)) == []


def test_scores_are_constant_without_labels(spark):
    docs_df = make_corpus_df(spark, [(1, "grawlix"), (2, None)])
    first, second = rows(
        score_toxicity(docs_df, train_toxicity(docs_df, make_labels_df(spark, []))),
        "score",
    )
    assert first == second and 0 < first[0] < 0.3


@pytest.mark.parametrize("bound", [50, 4000, 9000])
def test_sample_labels_selects_smallest_hashes(spark, bound):
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(5000)])
    expected_df = labels_df.orderBy(F.xxhash64("doc_id")).limit(bound)
    assert collect_multiset(
        sample_labels(labels_df.union(labels_df), bound)
    ) == collect_multiset(expected_df, "doc_id", "toxic")


def test_held_out_precision_and_recall(spark, large_data):
    labels = dict(read_table_rows(large_data, "labels", "doc_id", "toxic"))
    predictions = rows(
        queries.toxicity_scores(spark, large_data).filter("held_out"),
        "doc_id",
        "predicted",
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.85 * (true_positives + outcomes.count((1, 0)))
    assert true_positives > 0.85 * (true_positives + outcomes.count((0, 1)))
