"""Compare fuzzy line deduplication against brute-force pairwise matching, using synthetic texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave import workspace
from tallyweave.llm import lines, queries
from tallyweave.llm.line_similarity import is_edit_similar, with_simhash, normalize_line
from tallyweave.llm.lines import LineMatchConfig
from tests.llm.support import (
    make_corpus_df,
    tokenize_words,
    make_words,
    make_sentence,
    find_connected_components,
    read_table_rows,
    replace_words,
)
from tests.support.results import collect_multiset, physical_plan, rows

COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def majority(hashes):
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(63, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(63) if 2 * bit_counts[bit] > len(hashes))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_similar(left, right):
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


def deduplicate_lines(docs, similarity_percent=80):
    """Deduplicate lines by brute force and return the expected rows and the similar-pair count.

    Rows with the same ID must not share lines, since their relative order is not modelled here.
    """
    unique_docs = sorted(set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0))
    first_seen = {}
    for doc_index, (_, text) in enumerate(unique_docs):
        for line_no, line in enumerate((text or "").split("\n")):
            if words := tuple(tokenize_words(line)):
                first_seen.setdefault(words, (doc_index, line_no))
    word_sets = {words: set(words) for words in first_seen}

    def is_near_duplicate(left, right):
        max_edits = max(len(left), len(right)) * (100 - similarity_percent) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and len(word_sets[left] - word_sets[right]) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_near_duplicate(a, b)
    ]
    representatives = set(
        find_connected_components(first_seen.values(), edges).values()
    )
    results = {}
    for doc_index, (doc_id, text) in enumerate(unique_docs):
        doc_lines = text.split("\n") if text else []
        retained_lines = [
            line
            for i, line in enumerate(doc_lines)
            if (doc_index, i) in representatives or not tokenize_words(line)
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
        )
    return Counter(map(results.get, docs)), len(edges)


def test_simhash_packed_counters_match_per_bit_counts(spark):
    rng = random.Random(1)
    sizes = (1, 2, 3, 6, 7, 8, 14, 15, 3000)
    hash_lists = [[rng.getrandbits(64) for _ in range(n)] for n in sizes]
    hash_lists += [[2**64 - 1] * n for n in sizes]
    signed_rows = list(
        enumerate(
            np.array(hashes, np.uint64).view(np.int64).tolist() for hashes in hash_lists
        )
    )
    df = spark.createDataFrame(
        signed_rows * 3, "number int, hashes array<long>"
    ).coalesce(1)
    assert sorted(rows(with_simhash(df, "hashes"))) == list(
        enumerate(map(majority, hash_lists))
    )


def test_normalize_line_matches_word_tokenizer_at_any_length(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aZé7漢𐐀\u0301   \t,-_🙂", k=n % 30)) for n in range(2000)
    ]
    texts += [make_sentence("endless", 100_000), "aé" * 100_000]
    normalized_df = make_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", normalize_line(F.col("text"))
    )
    assert sorted(rows(normalized_df)) == [
        (n, " ".join(tokenize_words(text))) for n, text in enumerate(texts)
    ]


def test_edit_similarity_matches_full_levenshtein(spark):
    rng, pairs = random.Random(2), []
    for _ in range(1500):
        original = [rng.randrange(-3, 3) for _ in range(rng.randrange(1, 22))]
        edited = list(original)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(2)] = [rng.randrange(5)] * rng.randrange(2)
        pairs.append((original, edited))
    pairs_df = spark.createDataFrame(pairs, "first array<long>, second array<long>")
    result_df = pairs_df.select(is_edit_similar(F.col("first"), F.col("second"), 0.8))
    assert rows(result_df) == [(is_similar(*pair),) for pair in pairs]


def test_evenly_spaced_edits_match_only_within_threshold(spark):
    originals, near_duplicates, non_duplicates = [], [], []
    for size in (*range(5, 45), 120, 400):
        first, second, third, fourth = (
            make_words(f"{prefix} {size}", size) for prefix in "abcd"
        )
        positions = range(2, size - 2, 5)
        originals += [first, second, third, fourth]
        near_duplicates.append(replace_words(first, *positions))
        near_duplicates.append(
            [word for i, word in enumerate(second) if i not in positions]
        )
        near_duplicates.append(
            [f"{word} added" if i % 4 == 3 else word for i, word in enumerate(third)]
        )
        non_duplicates.append(replace_words(fourth, 0, *positions))
    texts = [
        "\n".join(map(" ".join, word_lists))
        for word_lists in (originals, near_duplicates, non_duplicates)
    ]
    duplicates_df = lines.duplicate_lines(make_corpus_df(spark, list(enumerate(texts))))
    assert collect_multiset(duplicates_df) == Counter(
        (1, line_no) for line_no in range(len(near_duplicates))
    )


@pytest.mark.parametrize("percent", [40, 60])
def test_lower_similarity_thresholds_find_all_pairs(spark, percent):
    rng, docs = random.Random(percent), []
    for seed in range(60):
        words = make_words(seed, 2 + seed // 3)
        edited = replace_words(
            words, *rng.sample(range(len(words)), rng.randrange(len(words)))
        )
        docs.append(
            (
                seed,
                f"{' '.join(words)}\n{' '.join(edited).replace('other', f'n{seed}x')}",
            )
        )
    config = LineMatchConfig(similarity=percent / 100)
    result_df = lines.remove_duplicate_lines(make_corpus_df(spark, docs), config)
    assert collect_multiset(result_df, *COLUMNS) == deduplicate_lines(docs, percent)[0]


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each verification step."""
    pair_counts, original_verify = [], lines._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(lines, "_verified", verify_spy)
    return pair_counts


def test_lines_too_short_for_an_edit_are_not_candidates(spark, verified):
    docs = [(n, f"Page {n % 4000}\nsee note {n}\nnote {n} see") for n in range(5000)]
    duplicates_df = lines.duplicate_lines(make_corpus_df(spark, docs))
    assert collect_multiset(duplicates_df) == Counter((n, 0) for n in range(4000, 5000))
    assert verified == [0, 0]


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, verified):
    words = make_words("cloud", 200)
    docs = [(n, " ".join([*words, f"visit{n}"])) for n in range(1500)]
    duplicates_df = lines.duplicate_lines(make_corpus_df(spark, docs))
    assert collect_multiset(duplicates_df) == Counter((n, 0) for n in range(1, 1500))
    assert verified[0] <= 10 * len(docs) and verified[1] < len(docs)


def test_lines_sharing_only_common_words_are_not_candidates(spark, verified):
    rng = random.Random(4)
    common_words = [f"nevertheless{n}" for n in range(5)]
    docs = [
        (
            n,
            " ".join(
                [*rng.choices(common_words, k=140), *(f"{n}x{i}" for i in range(260))]
            ),
        )
        for n in range(40)
    ]
    assert collect_multiset(
        lines.drop_duplicate_lines(make_corpus_df(spark, docs)), "doc_id", "text"
    ) == Counter(docs)
    assert verified == [0, 0]


def test_lines_sharing_only_boilerplate_are_not_candidates(spark, verified):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(300)]
    boilerplate = "redistribution permitted without modification".split()
    docs = [
        (n, " ".join([*rng.choices(vocabulary, k=400), *boilerplate]))
        for n in range(40)
    ]
    assert rows(lines.duplicate_lines(make_corpus_df(spark, docs))) == []
    assert sum(verified) < len(docs)


def test_below_threshold_pairs_are_not_repeated_in_every_bucket(spark, monkeypatch):
    row_counts, original_join = {}, lines._meet

    def join_spy(left_df, right_df, keys, condition, how, config):
        joined_df = original_join(left_df, right_df, keys, condition, how, config)
        row_counts[how] = joined_df.count()
        return joined_df

    monkeypatch.setattr(lines, "_meet", join_spy)
    words = make_words("halves", 100)
    variants = [
        replace_words(base_words, 3 * n)
        for base_words in (words, words[50:] + words[:50])
        for n in range(30)
    ]
    duplicates_df = lines.duplicate_lines(
        make_corpus_df(spark, list(enumerate(map(" ".join, variants))))
    )
    assert collect_multiset(duplicates_df) == Counter(
        (n, 0) for n in range(60) if n % 30
    )
    assert row_counts["inner"] < 2 * 30 * 30


@pytest.fixture(scope="module")
def plans(spark):
    """Capture each checkpoint's physical plan while detecting an exact and a near duplicate."""
    captured_plans = []
    original_copy = workspace._copy

    def copy_spy(df, purpose):
        captured_plans.append(physical_plan(df))
        return original_copy(df, purpose)

    words = make_words("planned", 40)
    docs = list(enumerate(map(" ".join, (words, words, replace_words(words, 7)))))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "_copy", copy_spy)
        assert sorted(rows(lines.duplicate_lines(make_corpus_df(spark, docs)))) == [
            (1, 0),
            (2, 0),
        ]
    return captured_plans


def test_exact_duplicates_are_filtered_only_once(plans):
    assert sum("LeftAnti" in plan for plan in plans) == 1


def test_ngrams_are_ranked_after_exact_deduplication(plans):
    (ranking_plan,) = (plan for plan in plans if "AS rank_limit" in plan)
    assert "LeftAnti" in ranking_plan


def test_frequency_tables_are_not_inlined_in_plans_or_copied_into_rows(plans):
    assert max(map(len, plans)) < 50_000
    assert not re.search(r"Subquery subquery#\d+, \[id=#\d+\] AS ", "".join(plans))


def test_duplicate_row_still_matches_its_near_duplicates(spark):
    words = make_words("repeated", 40)
    docs = [(1, " ".join(words))] * 2 + [(2, " ".join(replace_words(words, 7)))]
    assert rows(lines.duplicate_lines(make_corpus_df(spark, docs))) == [(2, 0)]


def test_keeps_earliest_line_when_clusters_merge_in_second_pass(
    spark, monkeypatch, verified
):
    original_likely_pairs = lines._likely_pairs
    is_sampled = F.pmod(F.hash("from", "to"), 2) == 0
    monkeypatch.setattr(
        lines,
        "_likely_pairs",
        lambda *args: original_likely_pairs(*args).filter(is_sampled),
    )
    base_lines = [make_words(f"chain {seed}", 40) for seed in range(8)]
    variants = [
        replace_words(words, *range(5 * step))
        for step in (2, 0, 3, 1)
        for words in base_lines
    ]
    duplicates_df = lines.duplicate_lines(
        make_corpus_df(spark, list(enumerate(map(" ".join, variants))))
    )
    assert collect_multiset(duplicates_df) == Counter(
        (n, 0) for n in range(len(base_lines), len(variants))
    )
    assert all(verified)


def test_drops_only_rows_with_all_words_removed(spark):
    first_line = make_sentence(1, 9)
    second_line = make_sentence(2, 9)
    docs = [
        (1, first_line),
        (2, f"{first_line.upper()}\n--"),
        (3, f"{first_line}\n\n{second_line}"),
        (4, None),
        (5, "--"),
    ]
    docs_df = make_corpus_df(spark, docs)
    deduplicated_df = lines.drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(rows(deduplicated_df, "doc_id", "text")) == [
        docs[0],
        (3, f"\n{second_line}"),
        *docs[3:],
    ]


def test_empty_table(spark):
    assert rows(lines.remove_duplicate_lines(make_corpus_df(spark, []))) == []


def test_block_count_must_exceed_hamming_radius(spark):
    with pytest.raises(ValueError, match="cannot cover"):
        lines.duplicate_lines(make_corpus_df(spark, []), LineMatchConfig(blocks=3))


def test_deduplicated_lines_query_matches_reference(spark, small_data):
    expected, _ = deduplicate_lines(
        read_table_rows(small_data, "documents", "doc_id", "text")
    )
    assert (
        collect_multiset(queries.deduplicated_lines(spark, small_data), *COLUMNS)
        == expected
    )
