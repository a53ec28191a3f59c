"""Pigeonhole bucketing: fingerprints within a small Hamming distance always share a bucket.

The bits are split into ``blocks`` blocks. Fingerprints that differ in at most ``radius`` bits
differ in at most ``radius`` blocks. There is one table for each combination of matching blocks,
with their bits as the bucket key. See Manku et al., "Detecting Near-Duplicates for Web Crawling"
(2007).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_table_masks(bits: int, blocks: int, radius: int) -> list[int]:
    """Return the bitmask of each table's bucket key as a signed 64-bit integer."""
    if not 0 <= radius < blocks <= bits:
        raise ValueError(
            f"{blocks} blocks of {bits} bits cannot cover a radius of {radius}."
        )
    block_masks = [
        sum(1 << bit for bit in range(block, bits, blocks)) for block in range(blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def buckets(fingerprint_col: str, masks: list[int]) -> Column:
    """Explode a fingerprint into one ``bucket`` per table."""
    keys = (
        F.xxhash64(F.lit(mask), F.col(fingerprint_col).bitwiseAND(mask))
        for mask in masks
    )
    return F.explode(F.array(*keys)).alias("bucket")
