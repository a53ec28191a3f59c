"""Bloom filters in built-in functions, which keep hopeless rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 3
_WORD_INDEX_BITS = 20
# A broadcast row costs several times a word's size, so many words share one.
_LANE_BITS = 4


def bloom_semi_join(rows: DataFrame, others: DataFrame, hashed: Column) -> DataFrame:
    """Drop most ``rows`` whose 64-bit hash none of the ``others`` has, in built-in functions.

    However many the ``others`` are, the broadcast has at most 8 MiB of bits in 65,536 rows.
    """
    return _probe_bloom_filter(rows, others, hashed, "semi")


def bloom_anti_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """An exact anti-join on ``key`` that shuffles only the rows possibly among the ``others``."""
    doubtful, absent = (
        _probe_bloom_filter(rows, others, F.xxhash64(key), how)
        for how in ("semi", "anti")
    )
    return absent.unionByName(doubtful.join(others, key, "anti"))


def _probe_bloom_filter(
    rows: DataFrame, others: DataFrame, hashed: Column, how: str
) -> DataFrame:
    word = F.shiftright(F.xxhash64(hashed), 64 - _WORD_INDEX_BITS)
    bits = F.lit(0).cast("long")
    for probe in range(_NUM_PROBES):
        place = F.shiftright(hashed, 6 * probe).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), place)
        )
    block = F.shiftright(word, _LANE_BITS)
    own_lane = word.bitwiseAND(2**_LANE_BITS - 1).cast("int")
    placed = others.select(
        block.alias("filter_block"), own_lane.alias("lane"), bits.alias("bits")
    )
    lanes = (
        F.bit_or(F.col("bits") * (F.col("lane") == lane).cast("long"))
        for lane in range(2**_LANE_BITS)
    )
    filled = placed.groupBy("filter_block").agg(F.array(*lanes).alias("filter_words"))
    is_set = F.get(filled["filter_words"], own_lane).bitwiseAND(bits) == bits
    return rows.join(
        F.broadcast(filled), (block == filled["filter_block"]) & is_set, how
    )
