"""BPE encoding and decoding, with text duplicated across documents encoded only once.

Texts are split into content-defined chunks, and only the chunk digests are shuffled to find
duplicates. Each duplicate chunk is encoded by one task and joined back to the documents that
contain it. The remaining text is then encoded and tokens at chunk boundaries are corrected, so the
ids exactly match those of encoding the whole text. Documents without duplicate chunks are encoded
map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.filesystem import FileSystem
from tallyweave.llm.chunks import find_chunk_spans
from tallyweave.llm.codec import ID_TYPE, Codec
from tallyweave.llm.corpus import (
    DOCUMENT_TYPE,
    slice_batch_by_size,
    select_keyed_texts,
    map_text_batches,
    settled,
    broadcast_with_code,
)
from tallyweave.llm.membership import BloomFilter, broadcast_bloom_filter
from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.workspace import materialize

CHUNK_CHARS = 512

_DECODE_BATCH_TOKENS = 2**18
_CHUNK_POSITION_COLUMNS = ("document", "start")


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return the ``doc_id`` and the token ``ids`` of the full text for each row of ``docs``.

    ``tokenizer_path`` is a local path or Spark-readable URI of a ``tokenizers`` JSON file. Null
    and empty texts produce no ids, and duplicate rows are preserved. ``round_trip`` adds a
    ``decoded`` column with the text decoded from the ids in the same pass.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    texts = select_keyed_texts(docs)
    duplicate_chunks_df = settled(
        docs, partial(_find_duplicate_chunks, texts, chunk_chars), "shared-chunks"
    )
    text_hashes_df = duplicate_chunks_df.select("document.text_hash").distinct()
    bloom_filter = broadcast_bloom_filter(text_hashes_df, F.col("text_hash"))
    candidates_df = map_text_batches(
        texts,
        partial(_filter_reuse_candidates, bloom_filter),
        f"document {DOCUMENT_TYPE}, text string",
    )
    encoded_chunks_df = settled(
        docs,
        partial(_encode_duplicate_chunks, candidates_df, duplicate_chunks_df, codec),
        "encoded-chunks",
    )

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    # Force a sort-merge join. A broadcast join would run two Python operators in one task, doubling
    # the Python workers per executor. Those workers stay alive, each holding its own tokenizer.
    with_chunks_df = candidates_df.join(
        encoded_chunks_df.hint("merge"), "document", "left"
    )
    assembled_df = map_text_batches(
        with_chunks_df, partial(_encode_with_reuse, codec, round_trip), schema
    )
    return assembled_df.union(
        map_text_batches(
            texts,
            partial(_encode_without_reuse, bloom_filter, codec, round_trip),
            schema,
        )
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, skipping null and unknown ids. Return ``doc_id`` and ``text``."""
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, codec), "doc_id long, text string"
    )


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast[Codec]:
    if "://" in tokenizer_path:
        tokenizer_json = FileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    else:
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer_json = file.read()
    return broadcast_with_code(spark, Codec(tokenizer_json))


def _find_duplicate_chunks(texts: DataFrame, chunk_chars: int) -> DataFrame:
    """Return all occurrences of duplicate chunks. ``is_source`` flags one per chunk to encode."""
    schema = f"document {DOCUMENT_TYPE}, start int, end int, digest binary"
    chunks_df = materialize(
        map_text_batches(texts, partial(_split_into_chunks, chunk_chars), schema),
        "chunks",
    )
    position = F.struct(*_CHUNK_POSITION_COLUMNS)
    stats = {"uses": F.count("*"), "source": F.min(position)}
    return (
        with_group_stats(chunks_df, ["digest"], stats, _CHUNK_POSITION_COLUMNS)
        .filter("uses > 1")
        .select(*chunks_df.columns, (position == F.col("source")).alias("is_source"))
        .distinct()
    )


def _encode_duplicate_chunks(
    sharing: DataFrame, shared: DataFrame, codec: Broadcast[Codec]
) -> DataFrame:
    """Return the duplicate ``chunks`` of each ``document`` in order, with their token ids.

    The token id lookup is salted to avoid skew from chunks that appear in much of the corpus.
    """
    chunk_list = F.collect_list(F.struct("start", "end", "digest")).alias("chunks")
    sources_df = sharing.join(
        shared.filter("is_source").groupBy("document").agg(chunk_list), "document"
    )
    sources_df = sources_df.dropDuplicates(["document"])
    encoded_df = map_text_batches(
        sources_df, partial(_encode_chunks, codec), "digest binary, ids binary"
    )
    return (
        salted_lookup_join(
            shared,
            materialize(encoded_df, "chunk-ids"),
            ["digest"],
            "inner",
            _CHUNK_POSITION_COLUMNS,
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
                "chunks"
            )
        )
    )


def _split_into_chunks(chunk_chars: int, rows: pa.RecordBatch) -> dict[str, object]:
    row_indices = []
    starts = []
    ends = []
    digests = []
    for row_index, text in enumerate(rows["text"].to_pylist()):
        for start, end in find_chunk_spans(text, chunk_chars):
            row_indices.append(row_index)
            starts.append(start)
            ends.append(end)
            digests.append(xxhash.xxh3_128_digest(text[start:end].encode()))
    documents = rows["document"].take(pa.array(row_indices, pa.int64()))
    return {"document": documents, "start": starts, "end": ends, "digest": digests}


def _may_have_duplicate_chunks(
    sharers: Broadcast[BloomFilter], rows: pa.RecordBatch
) -> np.ndarray:
    mask = np.zeros(rows.num_rows, bool)
    mask[
        sharers.value.possible_members(rows["document"].field("text_hash").to_numpy())
    ] = True
    return mask


def _filter_reuse_candidates(
    sharers: Broadcast[BloomFilter], rows: pa.RecordBatch
) -> dict[str, object]:
    return dict(
        zip(
            rows.column_names,
            rows.filter(_may_have_duplicate_chunks(sharers, rows)).columns,
        )
    )


def _encode_chunks(codec: Broadcast[Codec], rows: pa.RecordBatch) -> dict[str, object]:
    encoded_chunks = [
        (chunk["digest"], codec.value.encode(text[chunk["start"] : chunk["end"]]))
        for text, chunks in zip(rows["text"].to_pylist(), rows["chunks"].to_pylist())
        for chunk in chunks
    ]
    return dict(zip(("digest", "ids"), zip(*encoded_chunks)))


def _encode_with_reuse(
    codec: Broadcast[Codec], round_trip: bool, rows: pa.RecordBatch
) -> dict[str, object]:
    texts_with_chunks = zip(rows["text"].to_pylist(), rows["chunks"].to_pylist())
    packed_ids = [
        _assemble_token_ids(codec.value, text, chunks or [])
        for text, chunks in texts_with_chunks
    ]
    return _build_output_columns(codec.value, round_trip, rows, packed_ids)


def _assemble_token_ids(codec: Codec, text: str, chunks: list[dict]) -> bytearray:
    ids, offset = bytearray(), 0
    for chunk in chunks:
        start, end = chunk["start"], chunk["end"]
        if offset < start:
            codec.append(ids, text, offset, start, codec.encode(text[offset:start]))
        codec.append(ids, text, start, end, chunk["ids"])
        offset = end
    if offset < len(text):
        codec.append(ids, text, offset, len(text), codec.encode(text[offset:]))
    return ids


def _encode_without_reuse(
    sharers: Broadcast[BloomFilter],
    codec: Broadcast[Codec],
    round_trip: bool,
    rows: pa.RecordBatch,
) -> dict[str, object]:
    non_candidates = rows.filter(~_may_have_duplicate_chunks(sharers, rows))
    packed_ids = list(map(codec.value.encode, non_candidates["text"].to_pylist()))
    return _build_output_columns(codec.value, round_trip, non_candidates, packed_ids)


def _build_output_columns(
    codec: Codec, round_trip: bool, rows: pa.RecordBatch, packed_ids: list[bytes]
) -> dict[str, object]:
    offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_TYPE.itemsize
    ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed_ids), ID_TYPE)
    )
    columns = {"doc_id": rows["document"].field("doc_id"), "ids": ids}
    return {**columns, "decoded": codec.decode(ids)} if round_trip else columns


def _decode_batches(
    codec: Broadcast[Codec], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in slice_batch_by_size(
            batch, batch["ids"].value_lengths().fill_null(0), _DECODE_BATCH_TOKENS
        ):
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "text": codec.value.decode(sub_batch["ids"]),
                }
            )
