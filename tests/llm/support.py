"""Synthetic corpora and reference implementations of steps shared by several operators."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeioué", ("n", "lo", "rt", "sk"))
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    *("document", "row", "words", "lines", "fingerprint", "seed", "score", "removed"),
    *(
        "ids",
        "label",
        "n_words",
        "n_lines",
        "toxic",
        "listing",
        "host",
        "verdict",
        "message",
    ),
)


def make_words(seed, count):
    """Return a deterministic list of synthetic words."""
    return random.Random(seed).choices(VOCABULARY, k=count)


def make_sentence(seed, count):
    return " ".join(make_words(seed, count))


def replace_words(words, *positions):
    """Return a copy of ``words`` with placeholders at the given ``positions``."""
    return [f"other{i}" if i in positions else word for i, word in enumerate(words)]


def make_edge_case_documents():
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    duplicate_row = (9005, make_sentence("twice", 40))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c\n"),
        (9003, "?! --- ***"),
        (
            9004,
            "\n".join(make_sentence(f"long {line_no}", 500) for line_no in range(140)),
        ),
        duplicate_row,
        duplicate_row,
        (9006, make_sentence("one id", 30)),
        (9006, make_sentence("two texts", 30)),
        (None, make_sentence("no id", 30)),
        (None, None),
        (
            -7,
            "ÉCOLE İstanbul \u212aelvin Straße 漢字 🙂 a\u0301 \x00\x1c\x85\u00a0x\u2028y",
        ),
    ]


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def table(spark, rows, **column_types):
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return with_colliding_columns(
        spark.createDataFrame(pa.table(columns, list(column_types))).repartition(3)
    )


def make_corpus_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as a list of row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
