"""Tests that generic operators match native Spark results and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyweave.operators import ordered
from tallyweave.operators.bloom import bloom_anti_join, bloom_semi_join
from tallyweave.operators.components import component_roots
from tallyweave.operators.duplicates import dedup_keep_first
from tallyweave.operators.rows import (
    MissingColumnsError,
    conform_columns,
    drop_total_rows,
)
from tallyweave.operators.skew import (
    fan_out_join,
    find_hot_keys,
    propagate_hot_keys,
    salted_lookup_join,
    with_group_stats,
)
from tallyweave.session import configured
from tests.support.results import collect_multiset, physical_plan, rows

SIZE = 3000


@pytest.fixture
def skewed(spark, tiny_slices):
    """Yield a DataFrame where half the rows share one key and a sixth have a null key.

    AQE and automatic broadcasts are disabled so joins and windows keep their shuffle partitions.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield spark.range(SIZE).selectExpr(
            "id as row_id",
            "case when id % 2 = 0 then 'hot' when id % 3 > 0 then string(id % 997) end as key",
            "nullif(hash(id) % 50, 7) as value",
        )


def max_partition_fraction(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    sizes = find_hot_keys(skewed, F.col("key")).sizes
    assert sizes.pop("hot") == pytest.approx(SIZE / 2 / 4, rel=0.2)
    assert len(sizes) < 5


def test_group_stats_spread_hot_key_across_partitions(skewed):
    stats = {
        "size": F.count("*"),
        "first": F.min_by("value", "row_id"),
        "top": F.max("value"),
    }
    result_df = with_group_stats(skewed, ["key"], stats)
    expected_df = skewed.withColumns(
        {n: s.over(Window.partitionBy("key")) for n, s in stats.items()}
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)
    assert max_partition_fraction(result_df) < 0.3 < max_partition_fraction(expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, skewed, how):
    keys = ["1", "1", "5", None, "unused", *([] if how == "anti" else ["hot", "hot"])]
    lookup_df = spark.createDataFrame(list(enumerate(keys)), "entry int, key string")
    result_df = salted_lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_multiset(result_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize(
    "left_rows, right_rows", [(SIZE, 8), (2, SIZE), (200, 30), (SIZE, 0)]
)
def test_fan_out_join_handles_skew_on_either_side(skewed, left_rows, right_rows):
    left_df = skewed.filter(F.col("row_id") < left_rows)
    right_df = skewed.filter(F.col("row_id") < right_rows).toDF(
        "partner", "key", "other"
    )
    result_df = fan_out_join(left_df, right_df, "key", ["row_id"], "partner")
    assert collect_multiset(result_df) == collect_multiset(
        left_df.join(right_df, "key", "left")
    )
    assert max_partition_fraction(result_df) < 0.3


def test_false_positive_hot_key_does_not_replicate_right_side(skewed):
    hot_keys = find_hot_keys(skewed, F.col("key"))
    right_df = skewed.toDF("partner", "key", "other")
    left_df = skewed.filter("key != 'hot'")
    result_df = fan_out_join(
        left_df, right_df, "key", ["row_id"], "partner", (hot_keys, hot_keys)
    )
    assert collect_multiset(result_df) == collect_multiset(
        left_df.join(right_df, "key", "left")
    )
    plan_lines = physical_plan(result_df).splitlines()
    (right_explode,) = [
        line for line in plan_lines if "Generate" in line and "partner" in line
    ]
    assert "hot" not in right_explode


def test_hot_keys_propagate_to_linked_keys(spark, skewed):
    links = [("hot", "a"), ("hot", "b"), ("hot", None), ("cold", "c")]
    links = spark.createDataFrame(links, "key string, onward string")
    propagated = propagate_hot_keys(
        links, find_hot_keys(skewed, F.col("key")), F.col("onward")
    )
    assert propagated.sizes.keys() == {"a", "b"}


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_window_measures_match_native_window_with_less_skew(skewed, keys):
    measures = {
        "sum": ordered.running_sum("value"),
        "rank": ordered.running_count(F.lit(True)),
        "low": ordered.running_min("row_id"),
        "previous": ordered.excluding_current_row(
            ordered.running_max(F.struct("value", "row_id"))
        ),
        "whole": ordered.over_whole_group(ordered.running_sum("value")),
    }
    result_df = ordered.with_window_measures(
        skewed, keys, [*ordered.nulls_last("value"), "row_id"], measures
    )

    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(F.asc_nulls_last("value"), "row_id")
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum("value").over(running_window)),
        F.row_number().over(running_window),
        F.min("row_id").over(running_window),
        F.max(F.struct("value", "row_id")).over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.zeroifnull(F.sum("value").over(group_window)),
    )
    assert Counter(result_df.collect()) == Counter(expected_df.collect())
    assert max_partition_fraction(result_df) < 0.4 < max_partition_fraction(expected_df)


def test_window_measures_spread_tied_rows_across_partitions(skewed):
    measures = {"rank": ordered.running_count(F.lit(True))}
    result_df = ordered.with_window_measures(
        skewed.filter("key = 'hot'"), ["key"], [F.length("key")], measures
    )
    assert sorted(rows(result_df, "rank", "row_id")) == list(
        enumerate(range(0, SIZE, 2), start=1)
    )
    assert max_partition_fraction(result_df) < 0.4


def test_dedup_keeps_first_row_regardless_of_partitioning(skewed):
    expected = collect_multiset(skewed.groupBy("key").agg(F.min("row_id")))
    deduped_df = dedup_keep_first(skewed.repartition(5, "value"), ["key"])
    assert collect_multiset(deduped_df, "key", "row_id") == expected
    assert collect_multiset(dedup_keep_first(deduped_df, ["key"])) == collect_multiset(
        deduped_df
    )


def test_connected_components_on_path_and_star_graphs(spark, tiny_slices):
    nodes = random.Random(1).sample(range(1000), 200)
    path, star = nodes[:100], nodes[100:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star), (2000, 2000)]
    roots_df = component_roots(spark.createDataFrame(edges * 2, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    assert collect_multiset(roots_df) == Counter(expected)


def test_conform_columns_normalizes_headers_and_keeps_extra_columns(spark):
    headers = ["debit", " Source. ", "GL\xa0Date", "Note", "note ", "DEBIT"]
    raw_df = spark.createDataFrame([tuple("abcdef")], headers)
    column_mapping = {"Source.": "source", "GL Date": "gl_date", "Debit": "debit"}
    conformed_df = conform_columns(raw_df, column_mapping, column_mapping.values())
    assert conformed_df.columns == [
        "debit",
        "source",
        "gl_date",
        "Note",
        "note_5",
        "DEBIT_6",
    ]
    with pytest.raises(
        MissingColumnsError, match=r"lacks the columns \['credit'\].*'Note'"
    ):
        conform_columns(raw_df, column_mapping, ["credit"])


def test_drop_total_rows_requires_exact_label_match(spark):
    df = spark.createDataFrame(
        [("Total",), ("total",), ("Total ",), (None,)], "label string"
    )
    assert rows(drop_total_rows(df, "label")) == [("total",), ("Total ",), (None,)]


def test_bloom_filter_has_bounded_broadcast_and_no_false_negatives(spark, monkeypatch):
    broadcast_row_counts = []
    original_broadcast = F.broadcast

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    numbers_df = spark.range(400_000)
    even_df = spark.range(0, 400_000, 2)
    parity = F.col("id") % 2
    counts = dict(
        rows(
            bloom_semi_join(numbers_df, even_df, F.xxhash64("id"))
            .groupBy(parity)
            .count()
        )
    )
    assert counts[0] == 200_000 and counts.get(1, 0) < 100
    assert rows(bloom_anti_join(numbers_df, even_df, "id").groupBy(parity).count()) == [
        (1, 200_000)
    ]
    assert max(broadcast_row_counts) <= 2**16
