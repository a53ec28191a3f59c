"""Duplicate detection and deduplication by key. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.bloom import bloom_semi_join
from tallyweave.operators.rows import with_derived_columns
from tallyweave.operators.skew import ROW_ID, with_group_stats


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str] = ROW_ID,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans the rank filter as a group limit on both sides of the shuffle, so each task
    shuffles one row per key regardless of how many duplicates it holds.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives. Only keys are shuffled."""
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    return bloom_semi_join(df, duplicate_keys, F.xxhash64(*keys))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first, with an ``occurrences`` count."""
    duplicates = with_group_stats(df, keys, {"_copies": F.count("*")}).filter(
        "_copies > 1"
    )
    return with_derived_columns(duplicates, {"occurrences": F.col("_copies")}).drop(
        "_copies"
    )
