"""SimHash and edit similarity for lines, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 63
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
WORD_PATTERN = f"{_WORD_CHAR_PATTERN}+"

# Matches words separated by single spaces, since per-match overhead exceeds the cost of scanning a
# word. A character range is cheaper than a Unicode class. The possessive group needs no
# backtracking stack, however long the line is.
_PHRASE_PATTERN = f"{_WORD_CHAR_PATTERN}(?: ?[a-z]+| ?{_WORD_CHAR_PATTERN}+)*+"
_RUN = 7
_NARROW_ONES = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, 3))
_WIDE_BITS, _STRIDE = 30, 33
_WIDE_ONES = 1 + (1 << _STRIDE)
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0x100000


def normalize_line(line: Column) -> Column:
    """Lowercase a line, strip its punctuation and join its words with single spaces."""
    return F.concat_ws(
        " ", F.regexp_extract_all(F.lower(line), F.lit(_PHRASE_PATTERN), 0)
    )


def hash_words(line: Column) -> Column:
    """Return a 64-bit hash of each word. The line must contain at least one word."""
    return F.transform(
        F.split(normalize_line(line), " "), lambda word: F.xxhash64(word)
    )


def with_simhash(df: DataFrame, hashes_col: str) -> DataFrame:
    """Replace the ``hashes_col`` array with ``fingerprint``, a majority vote on the low 63 bits.

    Rows without hashes are dropped, and duplicate rows may be merged. Votes are counted in
    generated code, with several counters packed into each long: first per chunk of seven hashes in
    3-bit counters, then across all chunks in 30-bit counters.
    """
    keys = [name for name in df.columns if name != hashes_col]
    size, start = F.size(hashes_col), F.col("start")
    chunk_starts = F.explode(
        F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(_RUN)))
    )
    chunk_cols = {
        f"hash_{n}": F.coalesce(F.get(hashes_col, start + n), F.lit(0))
        for n in range(_RUN)
    }
    narrow_counters = {
        f"run_{bit}": sum(
            F.shiftright(name, bit).bitwiseAND(_NARROW_ONES) for name in chunk_cols
        )
        for bit in range(3)
    }
    chunks = (
        df.withColumn("start", chunk_starts)
        .withColumns(chunk_cols)
        .withColumns(narrow_counters)
    )

    wide_counters = (
        F.sum(
            F.shiftright(f"run_{bit % 3}", bit - bit % 3).bitwiseAND(_RUN * _WIDE_ONES)
        )
        for bit in reversed(range(_STRIDE))
    )
    # Bias each counter so that a strict majority of votes carries into its top bit.
    num_votes = F.sum(F.least(size - start, F.lit(_RUN)))
    bias = (2 ** (_WIDE_BITS - 1) - 1 - F.shiftright(num_votes, 1)) * _WIDE_ONES
    totals = F.struct(
        F.array(*wide_counters).alias("counters"), bias.alias("head_start")
    )

    def append_majority_bits(acc: Column, counters: Column) -> Column:
        majority = F.shiftright(
            counters + F.col("head_start"), _WIDE_BITS - 1
        ).bitwiseAND(_WIDE_ONES)
        return F.shiftleft(acc, 1).bitwiseOR(majority)

    # Group by partition ID too, so that even a heavily duplicated row cannot overflow its counters.
    grouped = chunks.withColumn("task", F.spark_partition_id()).groupBy(*keys, "task")
    vote_counts = grouped.agg(totals.alias("totals")).select(
        *keys, F.inline(F.array("totals"))
    )
    fingerprint = F.aggregate("counters", F.lit(0).cast("long"), append_majority_bits)
    return vote_counts.select(*keys, fingerprint.alias("fingerprint"))


def max_edit_distance(max_len: Column, similarity: float) -> Column:
    """Return the maximum word edit distance of two similar lines, given the longer one's length."""
    return F.floor(max_len * (1 - similarity) + 1e-9).cast("int")


def is_edit_similar(left: Column, right: Column, similarity: float) -> Column:
    """Check whether two arrays of word hashes are within ``max_edit_distance`` of each other.

    Most near-duplicates are accepted in linear time, by an alignment that only substitutes words or
    edits a single span. Most unrelated lines are rejected by set difference. The rest are encoded
    as one character per word and compared by Levenshtein distance; in that encoding, two different
    words collide about once in a million times.
    """
    sizes = (F.size(left), F.size(right))
    min_len = F.least(*sizes)
    max_len = F.greatest(*sizes)
    max_edits = max_edit_distance(max_len, similarity)
    forward_eq = _elementwise_equal(left, right)
    reverse_eq = _elementwise_equal(F.reverse(left), F.reverse(right))
    common_affix_len = (
        F.array_position(forward_eq, False) + F.array_position(reverse_eq, False) - 2
    )
    distance = F.call_function(
        "levenshtein", _hashes_to_string(left), _hashes_to_string(right), max_edits
    )
    return (
        F.when(max_len - min_len > max_edits, False)
        .when(max_len - F.size(F.array_remove(forward_eq, False)) <= max_edits, True)
        .when(max_len - F.least(common_affix_len, min_len) <= max_edits, True)
        .when(F.size(F.array_except(left, right)) > max_edits, False)
        .otherwise(distance >= 0)
    )


def _elementwise_equal(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))


def _hashes_to_string(hashes: Column) -> Column:
    def to_code_point(value: Column) -> Column:
        return F.lpad(F.hex(_FIRST_SYMBOL + F.pmod(value, _SYMBOLS)), 8, "0")

    return F.decode(
        F.unhex(F.array_join(F.transform(hashes, to_code_point), "")), "UTF-32"
    )
