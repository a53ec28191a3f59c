"""Compare spaced-seed matching against brute-force alignment, using synthetic texts."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyweave.llm import decontamination, membership, queries
from tallyweave.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    tokenize_words,
    make_words,
    make_sentence,
    read_table_rows,
    replace_words,
    table,
)
from tests.support.results import collect_multiset, rows

COLUMNS = ("doc_id", "item_id", "first_word", "last_word", "item_first_word", "matches")


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def find_all_overlaps(docs, items, window=13, min_matches=10):
    overlaps = Counter()
    for doc_id, text in set(docs):
        doc_words = tokenize_words(text)
        for item_id, item_text in set(items):
            matches_by_offset = {}
            for item_pos, item_word in enumerate(tokenize_words(item_text)):
                for doc_pos in (
                    i for i, doc_word in enumerate(doc_words) if doc_word == item_word
                ):
                    matches_by_offset.setdefault(doc_pos - item_pos, []).append(doc_pos)
            for offset, positions in matches_by_offset.items():
                windows = [
                    [p for p in positions if start <= p < start + window]
                    for start in positions
                ]
                if hits := [
                    matches for matches in windows if len(matches) >= min_matches
                ]:
                    first = hits[0][0]
                    last = max(matches[-1] for matches in hits)
                    overlaps[
                        doc_id,
                        item_id,
                        first,
                        last,
                        first - offset,
                        max(map(len, hits)),
                    ] += 1
    return overlaps


def test_tolerates_any_three_substitutions_but_not_four(spark):
    item_words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    word_lists = (
        make_words(n, n % 7)
        + replace_words(item_words, *positions)
        + make_words(-n, n % 3)
        for n, positions in enumerate(substitutions)
    )
    docs_df = make_corpus_df(spark, list(enumerate(map(" ".join, word_lists))))
    flagged_df = flag_contamination(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert dict(rows(flagged_df, "doc_id", "contaminated")) == {
        doc_id: len(positions) == 3 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_overlaps_match_brute_force(spark, monkeypatch, huge_benchmark):
    if huge_benchmark:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(membership, "MAX_BITS", 2**12)
    passages = [make_words(f"item {n}", 8 + 3 * n) for n in range(9)]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, ""),
        (22, "la " * 15),
    ]
    items += [
        items[5],
        (None, make_sentence("no id", 30)),
        (23, make_sentence("twice", 20)),
    ]
    items += [
        (24, make_sentence("long 139", 500)[-120:]),
        (25, items[8][1]),
        (None, items[8][1]),
    ]
    docs = make_edge_case_documents() + [
        (100, "la " * 40),
        (101, " ".join(passages[8] * 2).upper()),
    ]
    for n in range(60):
        passage = replace_words(passages[n % 9], *range(n % 5, 40, 2 + n % 6))[n % 4 :]
        docs.append(
            (n, ", ".join(make_words(n, n) + passage + make_words(-n, n % 2 * 20)))
        )

    expected = find_all_overlaps(docs, items)
    assert len({doc_id for doc_id, *_ in expected}) > 25
    overlaps_df = find_overlaps(
        make_corpus_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_multiset(overlaps_df, *COLUMNS) == expected


def test_flagging_covers_all_rows_and_dropping_preserves_columns(spark):
    docs_df = make_corpus_df(spark, make_edge_case_documents())
    benchmark_df = make_benchmark_df(spark, [(4, make_sentence("twice", 20))])
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert flagged_df.count() == len(make_edge_case_documents())
    assert rows(flagged_df.filter("contaminated")) == [(9005, True, 1, 4, 0, 19)] * 2
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_multiset(docs_df.filter("not doc_id <=> 9005"))


def test_duplicate_items_are_counted_but_matched_once(spark):
    passage = make_sentence("quoted", 20)
    other_passage = make_sentence("other", 20)
    docs_df = make_corpus_df(
        spark, [(n, f"{passage} {other_passage} {passage}") for n in range(30)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, other_passage), *((n, passage) for n in range(2, 302))] * 2
    )
    assert (
        decontamination._compute_overlaps(docs_df, benchmark_df, SeedScheme()).count()
        == 3 * 30
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert collect_multiset(flagged_df) == Counter(
        (n, True, 301, 2, 0, 19) for n in range(30)
    )


def test_empty_tables(spark):
    docs = [(1, make_sentence(1, 20))]
    items = [(1, make_sentence(1, 20))]
    assert (
        rows(
            flag_contamination(
                make_corpus_df(spark, []), make_benchmark_df(spark, items)
            )
        )
        == []
    )
    flagged_df = flag_contamination(
        make_corpus_df(spark, docs), make_benchmark_df(spark, [])
    )
    assert rows(flagged_df) == [(1, False, 0, None, None, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    assert SeedScheme(8, 1, ("1111",)).context == 12
    with pytest.raises(ValueError, match="No mask survives"):
        SeedScheme(masks=SeedScheme().masks[1:])


def test_flags_documents_containing_a_benchmark_item(spark, medium_data):
    def normalize(text):
        return f" {' '.join(tokenize_words(text))} "

    items = [
        normalize(text) for (text,) in read_table_rows(medium_data, "benchmark", "text")
    ]
    docs = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    flagged_df = queries.benchmark_contamination(spark, medium_data)
    assert (
        any(expected.values())
        and dict(rows(flagged_df, "doc_id", "contaminated")) == expected
    )
