"""Test the separator scan on synthetic token files with known document lengths."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.token_counts import (
    count_document_tokens,
    aggregate_by_file,
    read_token_blocks,
)
from tests.llm.support import table
from tests.support.results import rows

SEPARATOR = 0x0100


def blocks(spark, block_rows):
    return table(
        spark, block_rows, file=pa.string(), first_token=pa.int64(), content=pa.binary()
    )


@pytest.mark.parametrize(
    "dtype, whole_files", [("<u2", False), ("<u4", False), ("<u2", True)]
)
def test_recovers_document_lengths_across_block_boundaries(
    spark, tmp_path, tiny_slices, dtype, whole_files
):
    rng = random.Random(1)
    # File name -> (document lengths, number of tokens after the last separator).
    files = {
        "many": ([rng.choice([0, 0, 1, 6, 7, 8, 40]) for _ in range(300)], 0),
        "cut off é%20+": ([6, 0, 5000], 17),
        "unseparated": ([], 21),
        "separators": ([0] * 14, 0),
        "empty": ([], 0),
    }
    expected = Counter()
    for file_index, (name, (lengths, tail_length)) in enumerate(files.items()):
        tokens = []
        for doc_index, length in enumerate(lengths + [tail_length] * bool(tail_length)):
            expected[
                file_index, doc_index, len(tokens), length, doc_index < len(lengths)
            ] += 1
            # Consecutive token IDs of 1 contain the separator's bytes, but not on a token boundary.
            tokens += [1] * length + [SEPARATOR] * (doc_index < len(lengths))
        partial_token = b"\x01" * (name == "unseparated")
        (tmp_path / f"{name}.{file_index}").write_bytes(
            np.array(tokens, dtype).tobytes() + partial_token
        )

    blocks_df = read_token_blocks(
        spark, str(tmp_path), dtype, block_tokens=7, whole_files=whole_files
    )
    counts_df = count_document_tokens(blocks_df, SEPARATOR, dtype)
    assert (
        Counter((int(file[-1]), *rest) for file, *rest in rows(counts_df)) == expected
    )
    totals = {int(file[-1]): rest for file, *rest in rows(aggregate_by_file(counts_df))}
    assert totals[1] == [4, 5023, 5000, True] and totals[3] == [14, 0, 0, False]


def test_ignores_null_and_duplicate_blocks(spark):
    content = np.array([5, SEPARATOR, 5], "<u2").tobytes()
    block_rows = [
        ("a", 3, content),
        ("a", 0, content),
        ("a", 0, content),
        ("a", 6, None),
        (None, 0, content),
    ]
    assert sorted(
        rows(count_document_tokens(blocks(spark, block_rows), SEPARATOR))
    ) == [
        ("a", 0, 0, 1, True),
        ("a", 1, 2, 2, True),
        ("a", 2, 5, 1, False),
    ]


def test_no_files(spark, tmp_path):
    assert (
        rows(count_document_tokens(read_token_blocks(spark, str(tmp_path)), SEPARATOR))
        == []
    )
