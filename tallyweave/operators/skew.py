"""Skew-resistant joins and windows for data in which one key holds a large share of the rows.

Blank, pooled and placeholder identifiers are typical hot keys. Adaptive query execution does not
split them in a window, in a join with an aggregate, or on the nullable side of an outer join, so
they are salted into buckets called slices.

Each operator first runs a small sampling job to detect hot keys, and falls back to a plain join
or window if there are none. Sampling only affects partitioning: every row is always processed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.session import shuffle_partitions, slice_rows

ROW_ID = ("row_id",)
# Any key beyond this limit holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_MIN_SLICES = 3


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that are too frequent for one task, each with its size in slices."""

    key: Column
    sizes: Mapping[object, int]
    slice_limit: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def __or__(self, other: HotKeys) -> HotKeys:
        return replace(self, sizes=Counter(self.sizes) | Counter(other.sizes))

    def holds_row(self) -> Column:
        """Return whether a row's key is hot."""
        return self.key.isin(list(self.sizes))

    def own_slice(self, identity: Sequence[str]) -> Column:
        """Return each row's salt, hashed from ``identity``. Keys that are not hot always get 0."""
        # Coalesce makes the salt non-nullable, so a filter inferred from a join won't recompute it.
        return F.coalesce(F.pmod(F.hash(*identity), self._slices()), F.lit(0))

    def every_slice(self) -> Column:
        """Explode each row into one copy per salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._slices() - 1))

    def _slices(self) -> Column:
        """Return the slice count for a row's key, capped at ``slice_limit``.

        Counts are rounded up to a power of two, so each row needs only a few set lookups.
        """
        keys_by_count = defaultdict(list)
        for value, size in self.sizes.items():
            keys_by_count[min(2 ** (size - 1).bit_length(), self.slice_limit)].append(
                value
            )
        counts = (
            F.when(self.key.isin(keys), count) for count, keys in keys_by_count.items()
        )
        return F.coalesce(*counts, F.lit(1))


JoinHotKeys = tuple[HotKeys, HotKeys]


def slice_limit(spark: SparkSession) -> int:
    """Return the maximum slices per key, which scales with cluster size rather than data size."""
    return _SLICES_PER_TASK * shuffle_partitions(spark)


def deterministic_sample(rows: int, identity: Sequence[str]) -> Column:
    """Return a predicate that samples about one in ``rows`` rows, the same ones on every run."""
    return F.xxhash64(*identity) <= -(2**63) + 2**64 // rows - 1


def find_hot_keys(
    rows: DataFrame, key: Column, identity: Sequence[str] = ROW_ID
) -> HotKeys:
    """Detect hot keys by sampling about one row per slice. ``identity`` uniquely identifies a row.

    The key is evaluated only for sampled rows, and at most ``MAX_HOT_KEYS`` values are collected.
    """
    spark = rows.sparkSession
    sample_counts = (
        rows.filter(deterministic_sample(slice_rows(spark), identity))
        .groupBy(key.alias("key"))
        .count()
    )
    frequent_keys = sample_counts.filter(
        F.col("key").isNotNull() & (F.col("count") >= _MIN_SLICES)
    )
    top_keys = frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    return HotKeys(key, dict(top_keys.collect()), slice_limit(spark))


def propagate_hot_keys(
    rows: DataFrame, hot_keys: HotKeys, downstream_key: Column
) -> HotKeys:
    """Estimate which ``downstream_key`` values become hot after a fan-out join.

    These are the most frequent values among the rows that already have a hot key.
    """
    if not hot_keys:
        return hot_keys
    counts_df = (
        rows.filter(hot_keys.holds_row() & downstream_key.isNotNull())
        .groupBy(downstream_key)
        .count()
    )
    counts = Counter(
        dict(counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect())
    )
    slices_per_row = sum(hot_keys.sizes.values()) / max(counts.total(), 1)
    sizes = {value: int(count * slices_per_row) for value, count in counts.items()}
    return replace(
        hot_keys, sizes={value: n for value, n in sizes.items() if n >= _MIN_SLICES}
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    identity: Sequence[str] = ROW_ID,
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key. Null keys never match.

    ``how`` is inner, left, semi or anti. Rows with a hot key are salted, and the matching lookup
    rows are replicated for each salt value. If ``rows`` is an aggregate, pass its source table as
    ``made_from`` to sample that instead and avoid computing the aggregate twice.
    """
    probe_df, probe_identity = (
        (rows, identity) if made_from is None else (made_from, ROW_ID)
    )
    hot_keys = find_hot_keys(probe_df, F.xxhash64(*keys), probe_identity)
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    replicated_df = lookup_df.withColumns(key_casts).withColumn(
        "_slice", hot_keys.every_slice()
    )
    salted_df = rows.withColumn("_slice", hot_keys.own_slice(identity))
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    identity: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Add group-level aggregates to every row in one shuffle. Key comparisons are null-safe.

    Hot groups are salted and get their aggregates from a broadcast table with one row per hot key.
    """
    hot_keys = find_hot_keys(rows, F.xxhash64(*keys), identity)
    window = Window.partitionBy(
        *keys, *([hot_keys.own_slice(identity)] if hot_keys else [])
    )
    windowed = rows.withColumns(
        {name: stat.over(window) for name, stat in stats.items()}
    )
    if not hot_keys:
        return windowed
    stats_struct = F.struct(*(stat.alias(name) for name, stat in stats.items()))
    hot_stats_df = (
        rows.filter(hot_keys.holds_row())
        .groupBy(*keys)
        .agg(stats_struct.alias("_whole"))
    )
    hot_stats = F.col("_whole")
    final_stats = {
        name: F.when(hot_stats.isNull(), F.col(name)).otherwise(hot_stats[name])
        for name in stats
    }
    joined = null_safe_join(windowed, F.broadcast(hot_stats_df), keys, "left")
    return joined.withColumns(final_stats).drop("_whole")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_identity: Sequence[str],
    right_id: str,
    hot_keys: JoinHotKeys | None = None,
    next_join: tuple[DataFrame, Column] | None = None,
) -> DataFrame:
    """Run a many-to-many left outer join where either side may be skewed. Null keys never match.

    Hot keys are salted on each side, so each pair of slices can be joined in a separate task.
    To skip sampling, pass ``hot_keys``: the suspected left and the confirmed right hot keys.
    ``next_join`` is a table without hot keys and a condition. Joined rows that meet the condition
    are then joined to that table on the same key, without being shuffled again.
    """
    if hot_keys:
        left_hot_keys = _verify_hot_keys(*hot_keys, left, left_identity)
        right_hot_keys = hot_keys[1]
    else:
        left_hot_keys = find_hot_keys(left, F.col(key), left_identity)
        right_hot_keys = find_hot_keys(right, F.col(key), [right_id])

    # Left rows with a null key are still shuffled, so spread them across partitions.
    left_salt = F.when(F.isnull(key), F.hash(*left_identity))
    left = left.withColumn(
        "_left", left_salt.otherwise(left_hot_keys.own_slice(left_identity))
    )
    right = right.withColumn("_left", left_hot_keys.every_slice())
    join_keys = [key, "_left"]
    if right_hot_keys:
        left = left.withColumn("_right", right_hot_keys.every_slice())
        right = right.withColumn("_right", right_hot_keys.own_slice([right_id]))
        join_keys.append("_right")

    # The join reuses this shuffle. A fixed partition count stops AQE from coalescing by input size.
    left = left.repartition(shuffle_partitions(left.sparkSession), *join_keys)
    # Force a sort-merge join: a compressed fact table can wrongly look small enough to broadcast.
    joined = left.join(right.hint("merge"), join_keys, "left")
    if right_hot_keys:
        # A key that is hot on the right always matches, so drop unmatched rows from empty slices.
        joined = joined.filter(
            ~right_hot_keys.holds_row().eqNullSafe(True) | F.isnotnull(right_id)
        )
    if next_join is not None:
        next_df, next_condition = next_join
        next_df = next_df.withColumn("_left", left_hot_keys.every_slice())
        if right_hot_keys:
            next_df = next_df.withColumn("_right", right_hot_keys.every_slice())
        key_aliases = {name: f"_onward{name}" for name in join_keys}
        join_conditions = [
            next_condition,
            *(F.col(name) == F.col(key_aliases[name]) for name in join_keys),
        ]
        next_df = next_df.withColumnsRenamed(key_aliases).hint("merge")
        joined = joined.join(next_df, join_conditions, "left").drop(
            *key_aliases.values()
        )
    return joined.drop("_left", "_right")


def _verify_hot_keys(
    candidates: HotKeys,
    right_hot_keys: HotKeys,
    left: DataFrame,
    identity: Sequence[str],
) -> HotKeys:
    """Verify the candidate left hot keys that are also hot on the right.

    A false positive among these would needlessly replicate many right-side rows.
    """
    if candidates.sizes.keys().isdisjoint(right_hot_keys.sizes):
        return candidates
    left_only_sizes = {
        key: size
        for key, size in candidates.sizes.items()
        if key not in right_hot_keys.sizes
    }
    confirmed = find_hot_keys(
        left.filter(right_hot_keys.holds_row()), candidates.key, identity
    )
    return replace(candidates, sizes=left_only_sizes) | confirmed
