"""Running totals, ranks and as-of lookups within groups of any size.

A plain window sorts each group in one task. Here, large groups are range-partitioned into
slices. The window runs per slice, and each result is combined with an offset aggregated from the
preceding slices. The slice boundaries and offsets are broadcast. Their number is capped by
``slice_limit`` and ``MAX_HOT_KEYS``, regardless of data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.money import or_zero
from tallyweave.operators.skew import (
    ROW_ID,
    find_hot_keys,
    null_safe_join,
    deterministic_sample,
)
from tallyweave.session import slice_rows


class WindowMeasure(NamedTuple):
    """A window aggregate framed from a group's first row to ``last_row`` (0 is the current row)."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum values up to and including the current row, treating nulls as 0."""
    return WindowMeasure(value, F.sum, _null_safe_add)


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(condition.cast("int"))


def running_min(value: Column | str) -> WindowMeasure:
    """Take the minimum non-null value up to and including the current row."""
    return WindowMeasure(value, F.min, F.least)


def running_max(value: Column | str) -> WindowMeasure:
    """Take the maximum non-null value up to and including the current row."""
    return WindowMeasure(value, F.max, F.greatest)


def excluding_current_row(measure: WindowMeasure) -> WindowMeasure:
    """Return ``measure`` with its frame ending at the previous row."""
    return measure._replace(last_row=-1)


def over_whole_group(measure: WindowMeasure) -> WindowMeasure:
    """Return ``measure`` with its frame extended to the entire group."""
    return measure._replace(last_row=Window.unboundedFollowing)


def nulls_last(column: str) -> tuple[Column, str]:
    """Return sort expressions that order ``column`` with nulls last."""
    return F.col(column).isNull(), column


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    identity: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Add ``measures`` over a window partitioned by ``keys`` and sorted ascending by ``order_by``.

    Nulls sort first. ``identity`` breaks ties, so even a long run of equal rows can be split.
    With no ``keys``, all rows form one group. ``df`` is read more than once, so materialize it if
    it is the result of a shuffle.
    """
    sort_names = [term for term in order_by if isinstance(term, str)]
    order_by = [*order_by, *(column for column in identity if column not in sort_names)]
    hot_keys = find_hot_keys(df, F.xxhash64(*keys or [F.lit(0)]), identity)
    if keys and not hot_keys:
        return _apply_windows(df, keys, order_by, measures)

    spark = df.sparkSession
    num_hot_slices = max(sum(hot_keys.sizes.values()), 1)
    max_boundaries = min(num_hot_slices, 2 * hot_keys.slice_limit)
    sample_interval = slice_rows(spark) * math.ceil(
        num_hot_slices / hot_keys.slice_limit
    )
    with_sort_key = df.withColumn("_place", F.struct(*order_by))
    skewed_df = with_sort_key.filter(hot_keys.holds_row())
    boundaries = (
        skewed_df.filter(deterministic_sample(sample_interval, identity))
        .orderBy(F.xxhash64(*identity), *keys, "_place")
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    offsets = _compute_slice_offsets(
        _assign_slices(skewed_df, boundaries, keys, max_boundaries), keys, measures
    )
    windowed = _apply_windows(
        _assign_slices(with_sort_key, boundaries, keys, max_boundaries),
        [*keys, "_slice"],
        order_by,
        measures,
    )
    combined_measures = {
        name: measure.combine(F.col(name), F.col(f"_seed_{name}"))
        for name, measure in measures.items()
    }
    return (
        null_safe_join(windowed, F.broadcast(offsets), [*keys, "_slice"], "left")
        .withColumns(combined_measures)
        .drop("_slice", *(f"_seed_{name}" for name in measures))
    )


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    columns = {}
    for name, measure in measures.items():
        frame = window.rowsBetween(Window.unboundedPreceding, measure.last_row)
        # Combining with null turns an empty sum into 0, consistent with applying a slice offset.
        columns[name] = measure.combine(
            measure.aggregate(measure.value).over(frame), F.lit(None)
        )
    return df.withColumns(columns)


def _assign_slices(
    with_sort_key: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice by binary search on its group's boundaries, or 0 if it has none."""
    if keys:
        df = null_safe_join(with_sort_key, F.broadcast(boundaries), keys, "left")
    else:
        df = with_sort_key.withColumn("_cuts", boundaries.scalar())
    df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        next_slice_expr = (
            f"if(get(_cuts, _slice + {step - 1}) <= _place, _slice + {step}, _slice)"
        )
        df = df.withColumn("_slice", F.expr(next_slice_expr))
    return df.drop("_cuts", "_place")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Compute each slice's offsets from the partial aggregates of the other slices in its group."""
    partial_aggs = sliced.groupBy(*keys, "_slice").agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(F.desc("_slice"))
    offsets = []
    for name, measure in measures.items():
        offset = measure.aggregate(name).over(preceding)
        if measure.last_row == Window.unboundedFollowing:
            offset = measure.combine(offset, measure.aggregate(name).over(following))
        offsets.append(offset.alias(f"_seed_{name}"))
    return partial_aggs.select(*keys, "_slice", *offsets)


def _null_safe_add(first: Column, second: Column) -> Column:
    return or_zero(first) + or_zero(second)
