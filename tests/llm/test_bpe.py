"""Compare BPE encoding with chunk reuse against full-text tokenization, using synthetic texts."""

import hashlib
import json
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweave.llm import bpe, membership, queries
from tallyweave.llm.chunks import find_chunk_spans
from tallyweave.llm.codec import Codec
from tallyweave.llm.corpus import select_keyed_texts
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    make_sentence,
    read_table_rows,
)
from tests.support.results import collect_multiset, physical_plan, rows

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = (
    *(
        "the",
        "reading",
        "It",
        "'s",
        "'ll",
        "'",
        "12",
        "?!",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2000",
        "\u3000",
        "\u180e",
        "\u200b",
    ),
    *(
        "e",
        "\u0301",
        "\u0327",
        "Σ",
        "İ",
        "ß",
        "\u1100",
        "\u1161",
        "漢",
        "🙂",
        "\x00",
        "a" * 30,
    ),
)


@cache
def loaded(name):
    tokenizer_json = Path(queries.get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Codec(tokenizer_json)


def encode_and_decode(name, text):
    tokenizer, _ = loaded(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


def make_overlapping_documents():
    passage = make_sentence("shared", 300) + " <|endoftext|>It's e\u0301" + "x" * 200
    return make_edge_case_documents() + [
        (n, make_sentence(n, 7 * n) + passage[n:] + "!" * n) for n in range(12)
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60),
    st.sets(st.integers(0, 200)),
    st.booleans(),
)
@pytest.mark.parametrize("name", TOKENIZERS)
def test_assembled_ids_match_tokenizer_for_any_chunk_boundaries(
    name, fragments, boundaries, leave_gaps
):
    text, (_, codec) = "".join(fragments), loaded(name)
    boundaries = sorted(offset for offset in boundaries if offset <= len(text))
    spans = list(zip(boundaries, boundaries[1:]))[:: 1 + leave_gaps]
    chunks = [
        {"start": start, "end": end, "ids": codec.encode(text[start:end])}
        for start, end in spans
    ]
    assert (
        tuple(memoryview(bpe._assemble_token_ids(codec, text, chunks)).cast("i"))
        == encode_and_decode(name, text)[0]
    )


def test_chunk_boundaries_are_stable_when_passage_is_shifted():
    passage = make_sentence("passage", 2000)

    def split_chunks(text):
        chunks = [text[start:end] for start, end in find_chunk_spans(text, 128)]
        assert "".join(chunks) == text
        return set(chunks)

    assert len(split_chunks(passage)) > 30 and split_chunks("") == set()
    assert (
        len(split_chunks(passage) - split_chunks(f"A preface. {passage} The end.")) <= 3
    )


def test_each_duplicate_chunk_has_one_source(spark):
    duplicates_df = bpe._find_duplicate_chunks(
        select_keyed_texts(make_corpus_df(spark, make_overlapping_documents())), 32
    )
    occurrences = rows(duplicates_df, "digest", "is_source")
    source_counts = Counter(digest for digest, is_source in occurrences if is_source)
    assert source_counts == Counter({digest for digest, _ in occurrences}) and len(
        occurrences
    ) > 3 * len(source_counts)


@pytest.mark.parametrize(
    "name, filter_bits", [*zip(TOKENIZERS, (membership.MAX_BITS, 64))]
)
def test_token_ids_and_decoded_text_match_tokenizer(
    spark, tiny_slices, monkeypatch, name, filter_bits
):
    monkeypatch.setattr(membership, "MAX_BITS", filter_bits)
    docs = make_overlapping_documents()
    tokenizer_uri = Path(queries.get_tokenizer_path(name)).as_uri()
    encoded_df = bpe.encode_documents(
        make_corpus_df(spark, docs), tokenizer_uri, chunk_chars=32, round_trip=True
    )
    expected = [(doc_id, *encode_and_decode(name, text)) for doc_id, text in docs]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in rows(encoded_df)
    ) == Counter(expected)
    assert collect_multiset(bpe.decode_documents(encoded_df, tokenizer_uri)) == Counter(
        row[::2] for row in expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids, text = encode_and_decode(TOKENIZERS[0], "two words")
    df = spark.createDataFrame(
        [(1, None), (2, [None, -1, *ids, 10**6])], "doc_id long, ids array<int>"
    )
    assert sorted(rows(bpe.decode_documents(df, queries.get_tokenizer_path()))) == [
        (1, ""),
        (2, text),
    ]


def test_rejects_tokenizer_with_prepend_normalizer():
    tokenizer_config = json.loads(loaded(TOKENIZERS[1])[0].to_str())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    with pytest.raises(ValueError, match="in parts"):
        Codec(json.dumps(tokenizer_config))


def test_empty_table(spark):
    assert (
        rows(
            bpe.encode_documents(
                make_corpus_df(spark, []), queries.get_tokenizer_path()
            )
        )
        == []
    )


def test_token_digests_query_matches_reference(spark, medium_data):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter(
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(decoded))
        for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text")
        for ids, decoded in [encode_and_decode(TOKENIZERS[0], text)]
    )
    assert collect_multiset(queries.token_digests(spark, medium_data)) == expected


def test_shuffle_separates_python_stages_so_each_task_uses_one_worker(spark):
    docs_df = spark.range(3).selectExpr(
        "id doc_id", f"'{make_sentence('shared', 300)}' text"
    )
    plan = physical_plan(bpe.encode_documents(docs_df, queries.get_tokenizer_path()))
    plan_nodes = re.findall(r"MapInArrow|\bExchange", plan)
    assert plan_nodes[:3] == ["MapInArrow", "Exchange", "MapInArrow"]
