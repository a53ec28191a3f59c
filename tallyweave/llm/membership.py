"""Size-bounded Bloom filters that let tasks drop non-matching rows before a join."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.corpus import broadcast_with_code

# 32 MiB. A more saturated filter has more false positives, but still no false negatives.
MAX_BITS = 2**28
_BITS_PER_HASH = 128
_NUM_PROBES = 3
_LOW_32_BITS_MASK = 2**32 - 1


class BloomFilter(NamedTuple):
    """A probabilistic set of 64-bit hashes. Lookups may return false positives."""

    bitmap: np.ndarray

    def possible_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the set."""
        hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bits = ((hashes >> 32) + probe * (hashes & _LOW_32_BITS_MASK)) & (
                8 * len(self.bitmap) - 1
            )
            is_set = (self.bitmap[bits >> 3] >> (bits.astype(np.uint8) & 7)) & 1
            hits = np.flatnonzero(is_set.view(bool))
            hashes, indices = hashes[hits], indices[hits]
        return indices


def broadcast_bloom_filter(df: DataFrame, hash_col: Column) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a column of 64-bit hashes. Scans ``df`` twice."""
    num_bits = min(2 ** (_BITS_PER_HASH * (df.count() + 1)).bit_length(), MAX_BITS)
    high = F.shiftright(hash_col, 32)
    low = hash_col.bitwiseAND(_LOW_32_BITS_MASK)
    probes = F.array(
        *((high + probe * low).bitwiseAND(num_bits - 1) for probe in range(_NUM_PROBES))
    )
    nonzero_words = (
        df.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return broadcast_with_code(df.sparkSession, BloomFilter(words.view(np.uint8)))
