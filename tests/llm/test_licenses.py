"""Compare the license scan against brute-force signature matching, using synthetic notices."""

import random
import re
from collections import Counter

import pytest

from tallyweave.llm import queries
from tallyweave.llm.license_signatures import SIGNATURES, Signature
from tallyweave.llm.licenses import find_licenses, scan_licenses
from tests.llm.support import make_corpus_df, make_edge_case_documents, read_table_rows
from tests.support.results import collect_multiset, rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PATTERNS = [re.compile(f" (?:{signature.regex})(?= )") for signature in SIGNATURES]
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa-4.0",
        "all-rights-reserved",
    ],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "See https://www.apache.org/licenses/LICENSE-2.0 or AGPLv3": [
        "apache-2.0",
        "agpl-3.0",
    ],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Served by Apache/2.0.63 to the general public; submit licenses by mail, acc by noon.": [],
}


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_license_matches(text):
    normalized = f" {' '.join(split(text))} "
    matches = []
    for rank, pattern in enumerate(PATTERNS):
        for match in pattern.finditer(normalized):
            first = normalized.count(" ", 0, match.start())
            matches.append((first, first + match[0].count(" ") - 1, rank))
    maximal_matches = [
        (first, last, rank)
        for first, last, rank in matches
        if not any(
            a <= first and last <= b and (b - a > last - first or r < rank)
            for a, b, r in matches
        )
    ]
    return [
        (SIGNATURES[rank].label, first, last, SIGNATURES[rank].confidence)
        for first, last, rank in maximal_matches
        if not any(a <= last and first <= b and r < rank for a, b, r in maximal_matches)
    ]


def expected_summary(doc_id, text):
    words = split(text)
    signature_matches = find_license_matches(text)
    phrase_matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            base_labels,
            base_labels | {match[0] for match in signature_matches},
        )
    ]
    score = max([0.8 * bool(base_labels), *(match[3] for match in signature_matches)])
    span = (min(starts, default=None), max(starts, default=None))
    return (doc_id, len(words), len(phrase_matches), *span, *labels, score)


def test_detects_common_license_notices(spark):
    matches = rows(
        find_licenses(make_corpus_df(spark, list(enumerate(NOTICES)))).orderBy(
            "doc_id", "first_word"
        )
    )
    expected = [
        (doc_id, label)
        for doc_id, labels in enumerate(NOTICES.values())
        for label in labels
    ]
    assert [row[:2] for row in matches] == expected


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(1)
    simplified_patterns = [
        re.sub(r"\[(.).*?\]", r"\1", signature.pattern).replace("@", "v")
        for signature in SIGNATURES
    ]
    fragments = [
        *NOTICES,
        *PHRASES,
        *(pattern for pattern in simplified_patterns if "(" not in pattern),
    ]
    docs = [
        (n, rng.choice([" ", "-", ",\n"]).join(rng.choices(fragments, k=5)))
        for n in range(300)
    ]
    docs += [
        (300, "cc by " * 300),
        (301, "MIT\u00a0License; license MIT license; mit licenseé"),
    ]
    docs += [
        (None, "MIT License"),
        (302, "CC_BY"),
        (302, "CC_BY"),
        *make_edge_case_documents(),
    ]

    assert collect_multiset(scan_licenses(make_corpus_df(spark, docs))) == Counter(
        expected_summary(*doc) for doc in docs
    )
    expected = Counter(
        (doc_id, *match)
        for doc_id, text in set(docs)
        for match in find_license_matches(text)
    )
    assert collect_multiset(find_licenses(make_corpus_df(spark, docs))) == expected


def test_containment_takes_precedence_over_priority(spark):
    patterns = {
        "inner": "b",
        "left": "a b c",
        "twin": "a (?:b) c",
        "right": "c d",
        "apart": "e",
    }
    signatures = [Signature(label, pattern, 0.5) for label, pattern in patterns.items()]
    matches_df = find_licenses(make_corpus_df(spark, [(1, "a b c d e b")]), signatures)
    assert sorted(rows(matches_df, "first_word", "last_word", "label")) == [
        (0, 2, "left"),
        (4, 4, "apart"),
        (5, 5, "inner"),
    ]


def test_signature_keywords_are_required_literal_words():
    assert Signature(
        "x", "gnu (?:lesser )?general public licen[sc]e @3", 1
    ).keywords == ["public", "gnu"]
    with pytest.raises(ValueError, match="no keyword"):
        Signature("x", "one two|three four", 1).keywords
    assert (
        len({signature.pattern for signature in SIGNATURES if signature.keywords}) > 300
    )


def test_empty_table(spark):
    assert rows(scan_licenses(make_corpus_df(spark, []))) == []


def test_license_labels_query_matches_reference(spark, medium_data):
    docs = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert collect_multiset(queries.license_labels(spark, medium_data)) == Counter(
        expected_summary(*doc) for doc in docs
    )
