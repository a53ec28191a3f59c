"""Prefix and bitmap filters for line edit similarity, using only built-in Spark functions.

Both filters have no false negatives and few false positives. Similar lines share a bucket under any
``NgramOrder``, and their sketches from ``compute_sketches`` differ in few bits. See Xiao et al.,
"Ed-Join" (2008), and Sandes et al., "Bitmap Filter" (2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.line_similarity import max_edit_distance
from tallyweave.workspace import materialize

_MAX_NGRAM_SIZE = 3
# Rarity is measured in half bits and packed above the hash. An n-gram's total still fits in an int.
_HASH_BITS = 23
_NUM_SLOTS = 2**16
_FREQUENCY_SAMPLE_BYTES = 2**24
_STOCK_RUNS, _STOCK_COUNT = _NUM_SLOTS // 16, 4
_LANES = 4


@dataclass(frozen=True)
class NgramOrder:
    """A global ordering of word n-grams for prefix filtering, rarest first.

    An n-gram starts at each word, and one edit changes at most n of them. If each line's prefix
    holds its lowest-ranked n-grams, one more than the allowed edits can change, then the prefixes
    of two similar lines both contain their lowest-ranked shared n-gram. This holds for any
    ordering. Ranking rare n-grams first only reduces false positives.

    ``rarities`` and ``stock_ranks`` are scalar subqueries, each returning an array with one value
    per slot. Literals would be inlined in every plan, and Spark retains the text of past plans.
    """

    similarity: float
    rarities: Column
    stock_ranks: Column

    @classmethod
    def counted_in(cls, lines: DataFrame, similarity: float) -> NgramOrder:
        """Build the ordering from word and frequent n-gram counts in a uniform ~16 MiB sample.

        Each row of ``lines`` must have a non-empty ``wording`` and its length in ``bytes``.
        """
        ngram_size = _choose_ngram_size(similarity)
        (total_bytes,) = lines.agg(F.sum("bytes")).first()
        sample = lines.select("wording").sample(
            min(_FREQUENCY_SAMPLE_BYTES / (total_bytes or 1), 1.0), seed=0
        )
        sample = materialize(sample.distinct(), "counted")

        words = sample.select(F.explode(_split_words()).alias("word"))
        counts = _aggregate_slot_counts(
            words.select(_hash_to_slot(F.hash("word")), F.lit(1)), F.sum
        )
        counts = materialize(counts, "word-counts")
        (total,) = counts.select(F.col("total") + 1).first()
        rarities = _build_slot_lookup(
            counts, lambda n, _: _rarity_score(F.greatest(n, F.lit(0.5)) / total)
        )

        encoded = _with_word_codes(sample, rarities)
        ngrams = (
            _extract_ngrams(encoded, ngram_size)
            .groupBy("sum")
            .count()
            .filter(F.col("count") >= _STOCK_COUNT)
        )
        top_ngrams = ngrams.orderBy(F.desc("count"), "sum").limit(_STOCK_RUNS)
        counts = _aggregate_slot_counts(
            top_ngrams.select(_hash_to_slot(F.col("sum")), "count"), F.max
        )
        ranks = _build_slot_lookup(
            counts, lambda n, slot: F.when(n > 0, slot - _rarity_score(n / total))
        )
        return cls(similarity, rarities, ranks)

    def with_codes(self, lines: DataFrame) -> DataFrame:
        """Replace ``wording`` with ``codes``: word hashes offset so that rarer words sort first."""
        return _with_word_codes(lines, self.rarities)

    def with_rank_limit(self, lines: DataFrame) -> DataFrame:
        """Add ``rank_limit``, the highest n-gram rank in each line's prefix, from its ``codes``.

        A line too short to allow any edit, such as "Page 17", matches only its exact duplicates and
        gets null.
        """
        codes = F.col("codes")
        ngram_size = _choose_ngram_size(self.similarity)
        size = F.size(codes)
        sums = codes
        for start in range(2, ngram_size + 1):
            shifted = F.slice(codes, start, size)
            sums = F.zip_with(
                sums, shifted, lambda total, code: F.coalesce(total + code, total)
            )
        ranks = F.sort_array(
            F.transform(sums, partial(_ngram_rank, F.col("stock_ranks")))
        )
        max_changed = F.least(
            max_edit_distance(ngram_size * size, self.similarity), size - 1
        )
        limit = F.when(
            max_edit_distance(size + 1, self.similarity) > 0, F.get(ranks, max_changed)
        )
        # The generator keeps the subquery out of the projection that computes the codes, so its
        # result is not copied into those rows.
        encoded = lines.withColumn("codes", F.explode(F.array(codes)))
        with_lookup = encoded.withColumn("stock_ranks", self.stock_ranks)
        return with_lookup.withColumn("rank_limit", limit).drop("stock_ranks")

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``line_hash`` and ``bucket`` for each n-gram of ``codes`` up to ``rank_limit``."""
        ngrams = _extract_ngrams(lines, _choose_ngram_size(self.similarity))
        prefixes = ngrams.filter(
            _ngram_rank(self.stock_ranks, F.col("sum")) <= F.col("rank_limit")
        )
        return prefixes.select("line_hash", "bucket")


def compute_sketches(lines: DataFrame) -> DataFrame:
    """Compute a ``sketch`` for each distinct line: its ``size`` and a 256-bit XOR bitmap.

    Each word flips one bit. Each ``occurrence`` is aggregated separately, because duplicate rows
    would otherwise cancel out.
    """
    code = F.col("code")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63))
    word_lane = F.shiftright(code, 6).bitwiseAND(_LANES - 1)
    lanes = (
        F.bit_xor(bit * (word_lane == lane).cast("long")).alias(f"lane_{lane}")
        for lane in range(_LANES)
    )
    sketch = F.struct(F.count("*").cast("int").alias("size"), *lanes)
    words = lines.select("line_hash", "occurrence", F.explode("codes").alias("code"))
    sketches = words.groupBy("line_hash", "occurrence").agg(sketch.alias("sketch"))
    return sketches.drop("occurrence").distinct()


def may_be_similar(left: Column, right: Column, similarity: float) -> Column:
    """Check whether two sketches could belong to similar lines, with no false negatives.

    An edit either flips at most two bits, or flips one and changes the size by one.
    """
    max_edits = max_edit_distance(F.greatest(left["size"], right["size"]), similarity)
    size_diff = F.abs(left["size"] - right["size"])
    lanes = (f"lane_{lane}" for lane in range(_LANES))
    distance = sum(
        (F.bit_count(left[lane].bitwiseXOR(right[lane])) for lane in lanes), size_diff
    )
    return (size_diff <= max_edits) & (distance <= 2 * max_edits)


def _choose_ngram_size(similarity: float) -> int:
    """Choose an n-gram size small enough that the allowed edits cannot change every n-gram."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    return max(
        (n for n in range(2, _MAX_NGRAM_SIZE + 1) if n * (1 - similarity) < 0.999),
        default=1,
    )


def _extract_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    next_codes = (F.get("codes", F.col("place") + n) for n in range(1, ngram_size))
    ngram = [F.coalesce(code, F.lit(0)) for code in (F.col("code"), *next_codes)]
    # Lines are never empty. A non-outer posexplode would recompute the codes just to check that.
    exploded = lines.select("*", F.posexplode_outer("codes").alias("place", "code"))
    return exploded.withColumns({"sum": sum(ngram), "bucket": F.xxhash64(*ngram)})


def _with_word_codes(lines: DataFrame, rarities: Column) -> DataFrame:
    def encode_word(word: Column) -> Column:
        return F.hash(word).bitwiseAND(2**_HASH_BITS - 1) - F.get(
            "rarities", _hash_to_slot(F.hash(word))
        )

    # A lambda can only reference a subquery through a named column. The column is used just once,
    # so it is not copied into the rows.
    with_lookup = lines.withColumn("rarities", rarities)
    return with_lookup.withColumn(
        "codes", F.transform(_split_words(), encode_word)
    ).drop("wording", "rarities")


def _split_words() -> Column:
    return F.split("wording", " ")


def _ngram_rank(stock_ranks: Column, sum_of_codes: Column) -> Column:
    """Look up the rank of a frequent n-gram, falling back to the sum of its word codes."""
    # The final literal makes ranks non-nullable, so Spark sorts them as primitives.
    return F.coalesce(
        F.get(stock_ranks, _hash_to_slot(sum_of_codes)), sum_of_codes, F.lit(0)
    )


def _hash_to_slot(hash_col: Column) -> Column:
    return hash_col.bitwiseAND(_NUM_SLOTS - 1)


def _aggregate_slot_counts(
    observed: DataFrame, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Aggregate (slot, count) rows into one row with per-slot ``counts`` and their ``total``."""
    zero_counts = observed.sparkSession.range(_NUM_SLOTS, numPartitions=1).withColumn(
        "n", F.lit(0)
    )
    slots = zero_counts.union(observed).groupBy("id").agg(agg_fn("n").alias("n"))
    counts = F.sort_array(F.collect_list(F.struct("id", "n")))["n"]
    return slots.agg(counts.alias("counts"), F.sum("n").alias("total"))


def _build_slot_lookup(
    counts: DataFrame, value_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return a scalar subquery for the array of ``value_fn(count, slot)`` over all slots."""
    values = counts.select(F.transform("counts", value_fn).alias("values"))
    return materialize(values, "slots").scalar()


def _rarity_score(frequency: Column) -> Column:
    return F.shiftleft(F.rint(-2 * F.log2(frequency)).cast("int"), _HASH_BITS)
