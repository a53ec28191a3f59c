"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated and partitioned into pigeonhole buckets. A bit-sliced comparison
within each bucket emits edges spanning its matches, which are merged into connected components.
This connects every pair within the radius without materializing all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.bit_planes import find_component_roots
from tallyweave.llm.corpus import (
    DOCUMENT_TYPE,
    slice_batch_by_size,
    select_keyed_rows,
    select_keyed_texts,
    map_text_batches,
    settled,
)
from tallyweave.llm.pigeonhole import buckets, build_table_masks
from tallyweave.operators.components import component_roots
from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.workspace import materialize

SHINGLE_WORDS = 4
RADIUS = 4
# Larger buckets are split into tiles of about this size; each tile pair is compared separately.
TILE_SIZE = 8192

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_TYPICAL_BUCKET = 1024


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the hexadecimal ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the text's XXH64 shingle hashes. A text shorter than ``shingle_words`` forms a
    single shingle; null texts and texts without words have fingerprint zero. Documents are
    connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    minimum non-null ``doc_id`` in the connected component. Duplicate rows get the same result.
    """

    def with_component_ids() -> DataFrame:
        with_roots = materialize(
            _assign_component_roots(docs, shingle_words, radius), "groups"
        )
        aggregates = {"component_id": F.min("document.doc_id")}
        return with_group_stats(with_roots, ["root"], aggregates, ["document"]).drop(
            "root"
        )

    grouped = settled(docs, with_component_ids, "near-duplicates")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "document.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, preserving all columns.

    Texts are joined only against the keys of duplicates, so they are not shuffled as long as Spark
    can broadcast those keys. Repeated rows are deduplicated with a partial aggregate.
    """

    def find_duplicate_keys() -> DataFrame:
        row_counts = (
            _assign_component_roots(docs, shingle_words, radius)
            .groupBy("root", "document")
            .count()
        )
        aggregates = {"first": F.min("document")}
        return (
            with_group_stats(
                materialize(row_counts, "groups"), ["root"], aggregates, ["document"]
            )
            .withColumn("is_first", F.col("document") == F.col("first"))
            .filter(~F.col("is_first") | (F.col("count") > 1))
            .select("document", "is_first")
        )

    rows = select_keyed_rows(docs)
    duplicate_keys = settled(docs, find_duplicate_keys, "copies")
    deduped = rows.join(duplicate_keys, "document", "anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if not repeated_first_keys.isEmpty():
        deduped = deduped.union(
            rows.join(repeated_first_keys, "document", "semi").dropDuplicates(
                ["document"]
            )
        )
    return deduped.select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges that transitively connect distinct ``fingerprint`` values within ``radius``."""
    masks = _choose_table_masks(fingerprints.count(), radius)
    members = fingerprints.select("fingerprint", buckets("fingerprint", masks))
    members = with_group_stats(
        members, ["bucket"], {"size": F.count("*")}, ["fingerprint"]
    )
    n_tiles = F.ceil(F.col("size") / tile_size).cast("int")
    tile = F.pmod(F.hash("fingerprint"), n_tiles)
    other_tile = F.col("other")
    tile_pairs = (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .filter(F.col("size") > 1)
        .groupBy("bucket", F.least(tile, other_tile), F.greatest(tile, other_tile))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )
    return tile_pairs.select("members").mapInArrow(
        partial(_links, radius), "member long, leader long"
    )


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``root``, its group's min fingerprint."""
    schema = f"document {DOCUMENT_TYPE}, fingerprint long"
    fingerprints = map_text_batches(
        select_keyed_texts(docs),
        partial(_compute_batch_fingerprints, shingle_words),
        schema,
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    roots = component_roots(find_fingerprint_edges(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = salted_lookup_join(
        fingerprints, roots, ["fingerprint"], identity=["document"]
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _choose_table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return masks for the fewest tables that keep buckets small. Recall is unaffected."""
    n_blocks = radius + 1
    while n_fingerprints > _TYPICAL_BUCKET * 2 ** (64 * (n_blocks - radius) / n_blocks):
        n_blocks += 1
    return build_table_masks(64, n_blocks, radius)


def _compute_batch_fingerprints(
    shingle_words: int, rows: pa.RecordBatch
) -> dict[str, object]:
    texts = rows["text"].cast(pa.binary()).to_pylist()
    packed = b"".join(
        _compute_fingerprint(text.lower().split(), shingle_words) for text in texts
    )
    return {
        "document": rows["document"],
        "fingerprint": np.frombuffer(packed, ">i8").astype("i8"),
    }


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()


def _links(radius: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_batch_by_size(
            batch, batch["members"].value_lengths(), TILE_SIZE
        ):
            tile_pairs = rows["members"]
            members = tile_pairs.flatten().to_numpy()
            sizes = tile_pairs.value_lengths().to_numpy()
            starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
            roots = members[
                find_component_roots(members.view(np.uint64), starts, radius)
            ]
            is_non_root = members != roots
            yield pa.record_batch(
                {"member": members[is_non_root], "leader": roots[is_non_root]}
            )
