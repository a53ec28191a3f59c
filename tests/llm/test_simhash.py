"""Test SimHash grouping against brute-force pairwise comparison, using synthetic text."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import queries, simhash
from tallyweave.llm.bit_planes import find_component_roots
from tallyweave.session import configured
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    make_words,
    find_connected_components,
    read_table_rows,
    replace_words,
)
from tests.support.results import collect_multiset, physical_plan, rows


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def expected_groups(docs):
    fingerprints = [compute_simhash(text) for _, text in docs]
    roots = groups(fingerprints, 4)
    doc_ids_by_root = {}
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        doc_ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(doc_ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    )


def make_similar_fingerprints(seed, count, bits=64):
    """Generate fingerprints, each within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64 - bits, 64), rng.randrange(8))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


def make_near_duplicates():
    words = make_words("original", 600)
    edited_docs = [
        (n, " ".join(replace_words(words, *range(0, 6 * n, 12)))) for n in range(1, 60)
    ]
    return (
        make_edge_case_documents()
        + edited_docs
        + [(70, "one two"), (71, " ONE\ttwo\n"), (72, "one two three")]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150), min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(),
)
def test_bit_sliced_comparison_matches_popcount(bucket_sizes, max_distance, seed):
    fingerprints = make_similar_fingerprints(seed, sum(bucket_sizes))
    bucket_starts = np.repeat(np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if bucket_starts[a] == bucket_starts[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    roots = find_component_roots(
        np.array(fingerprints, np.uint64), bucket_starts, max_distance
    )
    assert roots.tolist() == list(
        find_connected_components(range(len(fingerprints)), edges).values()
    )


@pytest.mark.parametrize("typical_bucket", [1024, 0.001])
def test_tiling_and_finer_bucketing_preserve_components(
    spark, tiny_slices, monkeypatch, typical_bucket
):
    monkeypatch.setattr(simhash, "_TYPICAL_BUCKET", typical_bucket)
    fingerprints = sorted(
        {
            *make_similar_fingerprints(1, 500, bits=24),
            *make_similar_fingerprints(2, 300),
        }
    )
    signed_rows = [
        (fingerprint,)
        for fingerprint in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    edges = rows(
        simhash.find_fingerprint_edges(
            spark.createDataFrame(signed_rows, "fingerprint long"), 4, 16
        )
    )
    unsigned_edges = [(member % 2**64, root % 2**64) for member, root in edges]
    assert find_connected_components(fingerprints, unsigned_edges) == groups(
        fingerprints, 4
    )


def test_groups_edge_cases_and_near_duplicates(spark, tiny_slices):
    expected = expected_groups(make_near_duplicates())
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 1})
        > 3
    )
    assert (
        collect_multiset(
            simhash.find_near_duplicate_groups(
                make_corpus_df(spark, make_near_duplicates())
            )
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_corpus_df(spark, make_near_duplicates())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    roots = groups([compute_simhash(text) for _, text in make_near_duplicates()], 4)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        roots[compute_simhash(text)] for (text,) in rows(deduplicated_df, "text")
    ) == sorted({*roots.values()})
    assert {1, 70, 9005} <= {doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")}


def test_deduplication_shuffles_text_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            simhash.drop_near_duplicates(make_corpus_df(spark, [(1, "one")]))
        )
    # One shuffle for the document rows and one for the keys of the duplicates.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_deduplication_avoids_shuffle_with_few_duplicates(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        make_corpus_df(spark, [(1, "one"), (2, "ONE"), (3, "two")])
    )
    assert "Exchange hashpartitioning" not in physical_plan(deduplicated_df)
    assert sorted(rows(deduplicated_df, "doc_id")) == [(1,), (3,)]


def test_heavily_repeated_row_is_kept_once_unless_near_duplicate(spark, tiny_slices):
    docs = [(None, None), (1, "one"), (2, "ONE")] * 100 + [(3, "two"), (4, "")]
    deduplicated_df = simhash.drop_near_duplicates(
        make_corpus_df(spark, docs).selectExpr("*", "map(1, 2) tags")
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(None, None), (1, "one"), (3, "two")]
    )


def test_empty_table(spark):
    assert rows(simhash.find_near_duplicate_groups(make_corpus_df(spark, []))) == []


def test_full_table_groups_match_brute_force(spark, medium_data):
    expected = expected_groups(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert collect_multiset(queries.near_duplicates(spark, medium_data)) == expected
