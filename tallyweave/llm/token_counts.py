"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator id terminating each document.
Files are split into blocks that tasks scan independently. A prefix scan then gives each block the
number of preceding documents and the start offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.ordered import (
    excluding_current_row,
    over_whole_group,
    running_max,
    running_sum,
    with_window_measures,
)
from tallyweave.session import shuffle_partitions
from tallyweave.workspace import materialize

BLOCK_TOKENS = 2**21

_BLOCK_SCHEMA = "file string, first_token long, content binary"
_SEPARATORS_SCHEMA = (
    "file string, first_token long, end_token long, separators array<long>"
)


def read_token_blocks(
    spark: SparkSession,
    path: str,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    whole_files: bool = False,
) -> DataFrame:
    """Read files under ``path`` as blocks with ``file``, ``first_token`` and binary ``content``.

    Each task reads its own byte ranges, so file size is unlimited. This requires a filesystem that
    Arrow supports: local or mounted directories, HDFS, S3, GCS or Azure. For other filesystems, set
    ``whole_files`` to read through Spark; each file must then fit in a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    width = np.dtype(dtype).itemsize
    if whole_files:
        contents = files.select(F.col("_metadata.file_path").alias("file"), "content")
        return contents.mapInArrow(
            partial(_split_files_into_blocks, width, block_tokens), _BLOCK_SCHEMA
        )
    last_token = F.floor((F.col("length") - 1) / width)
    block_starts = F.explode(F.sequence(F.lit(0), last_token, F.lit(block_tokens)))
    ranges = files.select("_metadata.file_path", block_starts).toDF(
        "file", "first_token"
    )
    repartitioned = ranges.repartition(shuffle_partitions(spark), "file", "first_token")
    return repartitioned.mapInArrow(
        partial(_read_ranges, width, block_tokens), _BLOCK_SCHEMA
    )


def count_document_tokens(
    blocks: DataFrame, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Return one row per document with its location and token count.

    The columns are ``file``, ``doc_index``, ``first_token``, ``n_tokens`` and ``terminated``.
    Document and token indices are zero-based within each file, and counts exclude the separator.
    Consecutive separators produce an empty document. Tokens after a file's last separator form a
    document with ``terminated`` false, and trailing bytes of an incomplete token are ignored. Empty
    files have no documents. Blocks with null fields are dropped, and duplicate blocks count once.
    The blocks are read once, eagerly.
    """
    blocks = blocks.select(
        "file", F.col("first_token").cast("long"), "content"
    ).dropna()
    scanned = blocks.mapInArrow(
        partial(_find_separators, np.dtype(dtype), separator), _SEPARATORS_SCHEMA
    )
    scanned = materialize(scanned.dropDuplicates(["file", "first_token"]), "separators")
    separators = F.col("separators")
    file_end = F.col("file_end")
    measures = {
        "docs_before": excluding_current_row(running_sum(F.size(separators))),
        "separator_before": excluding_current_row(
            running_max(F.try_element_at(separators, F.lit(-1)))
        ),
        "file_end": over_whole_group(running_max("end_token")),
    }
    with_offsets = with_window_measures(
        scanned, ["file"], ["first_token"], measures, ["file", "first_token"]
    )

    boundaries = F.array_prepend(separators, F.coalesce("separator_before", F.lit(-1)))
    has_trailing_tokens = (F.col("end_token") == file_end) & (
        F.element_at(boundaries, -1) + 1 < file_end
    )
    ends = F.when(has_trailing_tokens, F.array_append(separators, file_end)).otherwise(
        separators
    )
    spans = F.posexplode(
        F.arrays_zip(boundaries.alias("mark"), ends.alias("end"))
    ).alias("place", "span")
    prev_separator = F.col("span.mark")
    end = F.col("span.end")
    return (
        with_offsets.select("file", "docs_before", "file_end", spans)
        .filter(end.isNotNull())
        .select(
            "file",
            (F.col("docs_before") + F.col("place")).cast("long").alias("doc_index"),
            (prev_separator + 1).alias("first_token"),
            (end - prev_separator - 1).alias("n_tokens"),
            (end < file_end).alias("terminated"),
        )
    )


def aggregate_by_file(documents: DataFrame) -> DataFrame:
    """Aggregate ``count_document_tokens`` by file. ``is_cut_off`` marks a truncated document."""
    return documents.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest_document"),
        (~F.every("terminated")).alias("is_cut_off"),
    )


def _read_ranges(
    width: int, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, first_token in zip(*batch.to_pydict().values()):
            filesystem, path = FileSystem.from_uri(quote(file, safe=punctuation))
            with filesystem.open_input_file(path) as source:
                content = source.read_at(block_tokens * width, first_token * width)
            yield _build_block_batch(file, first_token, content)


def _split_files_into_blocks(
    width: int, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_bytes = block_tokens * width
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            buffer = memoryview(content.as_buffer())
            for start in range(0, len(buffer), block_bytes):
                yield _build_block_batch(
                    file, start // width, bytes(buffer[start : start + block_bytes])
                )


def _build_block_batch(file: str, first_token: int, content: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"file": [file], "first_token": [first_token], "content": [content]}
    )


def _find_separators(
    dtype: np.dtype, separator: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, first_token, content in zip(*batch.columns):
            buffer = content.as_buffer()
            offset = first_token.as_py()
            tokens = np.frombuffer(buffer, dtype, len(buffer) // dtype.itemsize)
            if len(tokens):
                separator_positions = np.flatnonzero(tokens == separator) + offset
                columns = [
                    [file.as_py()],
                    [offset],
                    [offset + len(tokens)],
                    [separator_positions],
                ]
                yield pa.record_batch(
                    columns, ["file", "first_token", "end_token", "separators"]
                )
