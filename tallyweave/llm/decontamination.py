"""Finding benchmark passages in training text, even where some of their words were swapped.

A spaced seed hashes the words under the ones of a mask and ignores those under its zeros. Seeds of
documents are joined with seeds of benchmark items, and the words around each hit are compared. The
masks form a lossless family, so the result is that of comparing every pair of windows. See Kucherov
et al., "Multiseed Lossless Filtration" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import (
    DOCUMENT_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    map_text_batches,
    settled,
)
from tallyweave.llm.membership import BloomFilter, broadcast_bloom_filter
from tallyweave.llm.words import TokenizedTexts, hash_word_patterns
from tallyweave.workspace import materialize

# Seeds have a fixed width, so this many take about 50 MB. More are joined through a shuffle.
MAX_BROADCAST_SEEDS = 300_000
_SEED_BATCH_SIZE = 2**16
# What stands beyond the ends of a text. The two differ, so that they never match each other.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    Raises unless, wherever the substitutions fall, one of the ``masks`` fits between them.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1111011",
        "11001111",
        "1110100011",
        "11010001011",
        "101000010111",
    )

    def __post_init__(self) -> None:
        if self.context > 62:
            raise ValueError(
                f"A window of {self.window} words is too wide for such short masks."
            )
        placed = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for swapped in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(swapped) for seed in placed):
                raise ValueError(f"No mask survives substitutions at words {swapped}.")

    @property
    def lead(self) -> int:
        """How far before its seed an overlap can start."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """The number of words around a seed that hold every window which contains it."""
        return self.lead + self.window


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """One row for each alignment of a document with an item in which they overlap.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared without case and punctuation, and
    numbered from 0. ``first_word`` and ``last_word`` are the outermost matching words of the
    document, ``item_first_word`` is where the first of them stands in the item, and ``matches``
    counts the equal words of the best window.

    A place beyond the end of either text counts as a substitution. So null and empty texts, and
    those shorter than ``window - substitutions`` words, overlap nothing. Repeated rows count once.
    """
    ids = (
        _select_benchmark_items(benchmark)
        .select("document.*")
        .distinct()
        .toDF("item_id", "item_hash")
    )
    overlaps = _compute_overlaps(docs, benchmark, scheme).join(
        ids, F.expr("item.text_hash = item_hash")
    )
    return overlaps.select(
        "document.doc_id",
        "item_id",
        "first_word",
        "last_word",
        "matches",
        "item_first_word",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """For every row of ``docs``: whether it is ``contaminated``, as ``find_overlaps`` defines it.

    ``n_items`` counts the items that it overlaps. ``item_id``, ``first_word`` and ``last_word``
    describe its earliest overlap, and are null for a clean row. An empty benchmark flags nothing.
    """
    earliest = F.min(
        F.struct("first_word", "last_word", F.col("item.doc_id").alias("item_id"))
    )

    def summarize() -> DataFrame:
        return (
            _compute_overlaps(docs, benchmark, scheme)
            .groupBy("document", "item", "copies")
            .agg(earliest.alias("earliest"))
            .groupBy("document")
            .agg(F.sum("copies").alias("n_items"), F.min("earliest").alias("earliest"))
        )

    found = settled(docs, summarize, "contamination")
    return (
        select_keyed_texts(docs)
        .join(found, "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "earliest.item_id",
            "earliest.first_word",
            "earliest.last_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """The rows of ``docs`` that overlap no item, with all their columns."""
    contaminated = settled(
        docs,
        lambda: _compute_overlaps(docs, benchmark, scheme)
        .select("document")
        .distinct(),
        "leaks",
    )
    return (
        select_keyed_rows(docs).join(contaminated, "document", "anti").select("row.*")
    )


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )


def _extract_benchmark_seeds(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """The seeds of each distinct text, under its first ``item`` and with its number of ``copies``.

    So a much-quoted text that is listed many times does not pair each quote with each listing.
    """
    first = F.min("document").alias("document")
    copies = F.count_distinct("document")
    items = (
        _select_benchmark_items(benchmark)
        .groupBy("text")
        .agg(first, copies.alias("copies"))
    )
    seeds = _extract_seeds(items, scheme, _BEYOND_ITEM).join(
        items.drop("text"), "document"
    )
    return seeds.toDF("item", "item_word", "seed", "expected", "copies")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    item_seeds = materialize(_extract_benchmark_seeds(benchmark, scheme), "seeds")
    wanted = broadcast_bloom_filter(item_seeds, F.col("seed"))
    if item_seeds.count() <= MAX_BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = _extract_seeds(
        select_keyed_texts(docs), scheme, _BEYOND_DOCUMENT, wanted
    ).join(item_seeds, "seed")
    return (
        _verified(hits, scheme)
        .groupBy(
            "document",
            "item",
            "copies",
            (F.col("word") - F.col("item_word")).alias("shift"),
        )
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max("matches").alias("matches"),
        )
        .withColumn("item_first_word", F.col("first_word") - F.col("shift"))
        .drop("shift")
    )


def _verified(hits: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Keep the hits that lie in an overlap. Bit ``i`` stands for word ``i`` of the context."""
    context = F.col("context")
    expected = F.col("expected")
    equal = _bitwise_or_all(
        [
            F.when(context[i] == expected[i], 1 << i).otherwise(0)
            for i in range(scheme.context)
        ]
    )
    # As a generator the comparison runs once, and is not copied into each test of a window.
    compared = hits.withColumn("equal", F.explode(F.array(equal)))
    windows = [
        F.col("equal").bitwiseAND((2**scheme.window - 1) << shift)
        for shift in range(scheme.lead + 1)
    ]
    needed = scheme.window - scheme.substitutions
    matched = _bitwise_or_all(
        [F.when(F.bit_count(w) >= needed, w).otherwise(0) for w in windows]
    )
    before_context = F.col("word") - scheme.lead - 1
    return compared.filter(matched != 0).withColumns(
        {
            "first_word": before_context + F.bit_count(matched.bitwiseXOR(matched - 1)),
            "last_word": before_context + F.length(F.bin(matched)),
            "matches": F.array_max(F.array(*map(F.bit_count, windows))),
        }
    )


def _extract_seeds(
    texts: DataFrame,
    scheme: SeedScheme,
    beyond: int,
    wanted: Broadcast[BloomFilter] | None = None,
) -> DataFrame:
    schema = f"document {DOCUMENT_TYPE}, word long, seed long, context array<int>"
    return map_text_batches(
        texts, partial(_extract_batch_seeds, scheme, beyond, wanted), schema
    )


def _extract_batch_seeds(
    scheme: SeedScheme,
    beyond: int,
    wanted: Broadcast[BloomFilter] | None,
    rows: pa.RecordBatch,
) -> Iterator[dict[str, object]]:
    """Lay the texts end to end, a window apart, and slide each mask over all of them at once."""
    words = TokenizedTexts.of(rows["text"])
    slots = np.arange(len(words.codes)) + (words.owners + 1) * scheme.window
    stream = np.full(
        len(slots) + (rows.num_rows + 1) * scheme.window, beyond, np.uint64
    )
    stream[slots] = words.hashes()
    positions = words.positions()
    context = np.arange(-scheme.lead, scheme.window)

    for salt, mask in enumerate(scheme.masks):
        seeds = hash_word_patterns(stream, _mask_offsets(mask), salt)[slots].view(
            np.int64
        )
        kept = wanted.value.possible_members(seeds) if wanted else np.arange(len(slots))
        kept = kept[stream[slots[kept] + len(mask) - 1] != beyond]
        for first in range(0, len(kept), _SEED_BATCH_SIZE):
            starts = kept[first : first + _SEED_BATCH_SIZE]
            around = stream[slots[starts, None] + context].astype(np.int32)
            offsets = np.arange(len(starts) + 1, dtype=np.int32) * scheme.context
            yield {
                "document": rows["document"].take(words.owners[starts]),
                "word": positions[starts],
                "seed": seeds[starts],
                "context": pa.ListArray.from_arrays(offsets, around.ravel()),
            }


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda merged, mask: merged.bitwiseOR(mask), masks)
