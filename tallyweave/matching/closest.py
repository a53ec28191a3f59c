"""Greedy one-to-one matching of transactions and postings within each contract, closest first.

A typical contract is matched in one step. A contract too large for one task is sorted and split
into tiles (contiguous row ranges). Each tile emits the pairs that no row outside it can affect, and
the unmatched rows are re-tiled until they fit in one task. Tiling by amount suits high-cardinality
amounts, and tiling by time suits a few frequent ones. Greedy matching is inherently sequential, so
when neither makes enough progress the tile size grows, up to a limit. At that limit, mutual nearest
neighbours are also matched across tiles, which guarantees progress. The result is exact for any
tiling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.functions.money import MONEY_TYPE
from tallyweave.functions.times import MICROS_PER_DAY, epoch_micros
from tallyweave.matching import closest_tile
from tallyweave.matching.mutual import find_mutual_best_pairs
from tallyweave.matching.postings import union_txn_and_postings
from tallyweave.operators.ordered import (
    over_whole_group,
    running_count,
    running_max,
    running_min,
    with_window_measures,
)
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import salted_lookup_join
from tallyweave.session import shuffle_partitions, slice_rows
from tallyweave.workspace import LoopState, materialize, materialize_result

cloudpickle.register_pickle_by_value(closest_tile)

MAX_TILE_GROWTH = 16

# Group by sign so that inflows only match inflows and outflows only match outflows.
_GROUP_KEYS = ["contract_number", "is_positive"]
_ROW_KEY = ["is_posting", "row_id"]
# Fields of a stack (a row and its collapsed duplicates), in the sort order of each tiling.
_AMOUNT_SORT_COLUMNS = ("amount", "time", "row_id", "is_posting", "copies")
_TIME_SORT_COLUMNS = ("time", "amount", "row_id", "is_posting", "copies", "least_gap")
# Keep the current strategy and tile size if a pass resolves at least this many rows.
_PRODUCTIVE_PASS_ROWS = 250_000


def closest_pair_matching(
    txn: DataFrame, cms: DataFrame, within_days: int = 14
) -> DataFrame:
    """Match transactions to postings by repeatedly selecting the closest unmatched pair.

    Paired rows have the same contract and sign and are at most ``within_days`` apart. Pairs are
    ranked by amount difference, then time difference, then transaction and posting row id.
    """
    return match_closest_pairs(
        union_txn_and_postings(txn, cms), within_days * MICROS_PER_DAY
    )


def match_closest_pairs(txn_and_postings: DataFrame, window: int) -> DataFrame:
    """Run closest-pair matching on ``union_txn_and_postings`` rows. ``window`` is in microseconds.

    No task receives more than ``MAX_TILE_GROWTH`` times ``slice_rows`` rows.
    """
    rows = txn_and_postings.where(
        "contract_number != '' and amount != 0 and time is not null"
    )
    unmatched = rows.withColumns(
        {"time": epoch_micros("time"), "is_positive": F.col("amount") > 0}
    )
    strategies = _matching_strategies(slice_rows(txn_and_postings.sparkSession))
    (tile_rows, method), pairs, prev_remaining, state = next(strategies), [], None, None
    while True:
        group_sizes = unmatched.groupBy(*_GROUP_KEYS).count()
        large_groups = materialize(
            group_sizes.where(F.col("count") > tile_rows), "large-contracts"
        )
        (remaining,) = large_groups.agg(F.sum("count")).first()
        if not remaining:
            return union_all([*pairs, _match_small_contracts(unmatched, window)])
        if prev_remaining and prev_remaining - remaining < min(
            prev_remaining / 4, _PRODUCTIVE_PASS_ROWS
        ):
            tile_rows, method = next(strategies)
        run_pass = partial(
            _run_matching_pass, unmatched, large_groups, tile_rows, method, window
        )
        pairs.append(materialize_result(run_pass, "pairs"))

        still_unmatched = salted_lookup_join(
            unmatched, large_groups, _GROUP_KEYS, "semi", _ROW_KEY
        ).join(_explode_pairs_to_row_keys(pairs[-1]), _ROW_KEY, "anti")
        if state is None:
            state = LoopState(still_unmatched, "items")
        else:
            state.replace(still_unmatched)
        state.replace(_filter_matchable_in_window(state.rows, window))
        unmatched, prev_remaining = state.rows, remaining


def _matching_strategies(tile_rows: int) -> Iterator[tuple[int, str]]:
    """Yield (tile size, method) strategies, each used until it stops making enough progress."""
    max_tile_rows = MAX_TILE_GROWTH * tile_rows
    while True:
        yield from ((tile_rows, "by amount"), (tile_rows, "by time"))
        if tile_rows == max_tile_rows:
            yield tile_rows, "mutual"
        tile_rows = min(4 * tile_rows + 1, max_tile_rows)


def _run_matching_pass(
    free: DataFrame, large: DataFrame, tile_rows: int, method: str, window: int
) -> DataFrame:
    """Fully match the contracts that fit in one task, and partially match the ``large`` ones."""
    small_contract_pairs = _match_small_contracts(
        salted_lookup_join(free, large, _GROUP_KEYS, "anti", _ROW_KEY), window
    )
    candidates = materialize(
        salted_lookup_join(free, large, _GROUP_KEYS, "semi", _ROW_KEY), "contenders"
    )
    if method == "mutual":
        return small_contract_pairs.unionByName(
            _select_pair_columns(
                find_mutual_best_pairs(candidates, _GROUP_KEYS, window)
            )
        )
    stacked = materialize(_collapse_duplicates(candidates, tile_rows), "stacked-items")
    return small_contract_pairs.unionByName(
        _match_in_tiles(stacked, tile_rows, method == "by time", window)
    )


def _match_small_contracts(rows: DataFrame, window: int) -> DataFrame:
    """Match contracts that fit in one task. Those with one row on a side skip the Python UDF."""
    stack = F.struct(*_AMOUNT_SORT_COLUMNS)
    is_posting = F.col("is_posting")
    contracts = (
        rows.withColumn("copies", F.lit(1))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.collect_list(F.when(~is_posting, stack)).alias("txns"),
            F.collect_list(F.when(is_posting, stack)).alias("postings"),
        )
    )
    min_side_size = F.least(F.size("txns"), F.size("postings"))

    def build_sort_key(txn: Column, posting: Column) -> Column:
        time_gap = F.abs(txn["time"] - posting["time"])
        fields = {
            "amount_gap": F.abs(txn["amount"] - posting["amount"]).cast(MONEY_TYPE),
            "apart": time_gap,
            "txn_row_id": txn["row_id"],
            "cms_row_id": posting["row_id"],
        }
        return F.when(
            time_gap <= window,
            F.struct(*(expr.alias(name) for name, expr in fields.items())),
        )

    sort_keys = F.transform(
        "txns",
        lambda txn: F.transform(
            "postings", lambda posting: build_sort_key(txn, posting)
        ),
    )
    single_pairs = (
        contracts.where(min_side_size == 1)
        .select("contract_number", F.inline(F.array(F.array_min(F.flatten(sort_keys)))))
        .where(F.col("txn_row_id").isNotNull())
    )
    tiles = contracts.where(min_side_size > 1).select(
        "contract_number",
        F.concat("txns", "postings").alias("stacks"),
        F.slice("txns", 1, 0).alias("fences"),
    )
    return union_all(
        map(_select_pair_columns, (single_pairs, _solve(tiles, rows, window)))
    )


def _filter_matchable_in_window(rows: DataFrame, window: int) -> DataFrame:
    """Keep rows that have an unmatched row on the opposite side within the time window."""
    rows = rows.withColumn("span", _floor_div("time", window))
    bucket_bounds = rows.groupBy(*_GROUP_KEYS, "is_posting", "span").agg(
        F.array(F.min("time"), F.max("time")).alias("ends")
    )
    opposite_bounds = bucket_bounds.select(
        *_GROUP_KEYS,
        (~F.col("is_posting")).alias("is_posting"),
        F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)).alias("span"),
        "ends",
    )
    join_keys = [*_GROUP_KEYS, "is_posting", "span"]
    nearby_bounds = opposite_bounds.groupBy(*join_keys).agg(
        F.flatten(F.collect_list("ends")).alias("ends")
    )
    has_candidate = F.exists(
        "ends", lambda bound: F.abs(bound - F.col("time")) <= window
    )
    return (
        salted_lookup_join(rows, nearby_bounds, join_keys, "inner", _ROW_KEY)
        .where(has_candidate)
        .drop("span", "ends")
    )


def _collapse_duplicates(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Represent each large group of duplicates by its first row, so the group fits in a tile."""
    row_number = running_count(F.lit(True))
    duplicate_keys = [*_GROUP_KEYS, "is_posting", "amount", "time"]
    measures = {
        "place": row_number,
        "copies": over_whole_group(row_number),
        "stack_id": running_min("row_id"),
    }
    should_collapse = F.col("copies") > tile_rows // 16
    return with_window_measures(
        rows, duplicate_keys, ["row_id"], measures, _ROW_KEY
    ).withColumns(
        {
            "stack_id": F.when(should_collapse, F.col("stack_id")).otherwise(
                F.col("row_id")
            ),
            "place": F.when(should_collapse, F.col("place") - 1).otherwise(0),
            "copies": F.when(should_collapse, F.col("copies")).otherwise(1),
        }
    )


def _with_min_amount_gap(stacks: DataFrame) -> DataFrame:
    """Add ``least_gap``, the distance to the nearest opposite-side amount, below or above."""
    is_posting = F.col("is_posting")
    stacks = stacks.withColumn("least_gap", F.lit(None).cast(MONEY_TYPE))
    for sort_amount in (F.col("amount"), -F.col("amount")):
        running_maxima = {
            "txn_level": running_max(F.when(~is_posting, sort_amount)),
            "posting_level": running_max(F.when(is_posting, sort_amount)),
        }
        gap = sort_amount - F.when(is_posting, F.col("txn_level")).otherwise(
            F.col("posting_level")
        )
        # Reverse the tie-break between scans, so each side sees equal amounts on the opposite side.
        order_by = [sort_amount, is_posting == (sort_amount > 0)]
        scanned = with_window_measures(
            stacks, _GROUP_KEYS, order_by, running_maxima, _ROW_KEY
        )
        updated = scanned.withColumn("least_gap", F.least("least_gap", gap)).drop(
            *running_maxima
        )
        stacks = materialize(updated, "stacks")
    return stacks


def _match_in_tiles(
    stacked: DataFrame, tile_rows: int, by_time: bool, window: int
) -> DataFrame:
    stacks = stacked.where("place = 0")
    sort_columns = _AMOUNT_SORT_COLUMNS
    if by_time:
        stacks = _with_min_amount_gap(stacks)
        sort_columns = _TIME_SORT_COLUMNS
    indexed = with_window_measures(
        stacks,
        _GROUP_KEYS,
        sort_columns,
        {"position": running_count(F.lit(True))},
        _ROW_KEY,
    )
    indexed = materialize(
        indexed.withColumn("tile", _floor_div("position", tile_rows)), "tiles"
    )
    tile_keys = [*_GROUP_KEYS, "tile"]
    stack = F.struct(*sort_columns)

    def nearest_outside_tile(
        agg_func: Callable[..., Column], tile_order: Column
    ) -> list[Column]:
        preceding_tiles = Window.partitionBy(*_GROUP_KEYS).orderBy(tile_order)
        preceding_tiles = preceding_tiles.rowsBetween(Window.unboundedPreceding, -1)
        side_stacks = (
            F.when(F.col("is_posting") == side, stack) for side in (False, True)
        )
        return [
            agg_func(agg_func(side_stack)).over(preceding_tiles)
            for side_stack in side_stacks
        ]

    neighbours = F.array(
        *nearest_outside_tile(F.max, F.asc("tile")),
        *nearest_outside_tile(F.min, F.desc("tile")),
    )
    boundaries = indexed.groupBy(*tile_keys).agg(neighbours.alias("fences"))
    repartitioned = indexed.repartition(
        shuffle_partitions(indexed.sparkSession), *tile_keys
    )
    tiles = repartitioned.groupBy(*tile_keys).agg(F.collect_list(stack).alias("stacks"))
    return _expand_runs_to_pairs(
        _solve(tiles.join(boundaries, tile_keys), stacked, window), stacked, tile_rows
    )


def _solve(tiles: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    id_type = rows.schema["row_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"contract_number string, amount_gap {MONEY_TYPE}, txn_row_id {id_type}, txn_place bigint, "
        f"cms_row_id {id_type}, cms_place bigint, length bigint"
    )
    match_batches = partial(
        closest_tile.match_tiles, window=window, schema=to_arrow_schema(schema)
    )
    return tiles.select("contract_number", "stacks", "fences").mapInArrow(
        match_batches, schema
    )


def _expand_runs_to_pairs(
    runs: DataFrame, stacked: DataFrame, chunk_size: int
) -> DataFrame:
    """Expand run-length encoded stack matches into row pairs, splitting long runs across tasks."""
    chunk_start = F.col("first")
    last_offset = F.col("length") - 1
    pairs = (
        runs.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_offset, F.lit(chunk_size)))
        )
        .repartition("txn_row_id", "cms_row_id", chunk_start)
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    chunk_start, F.least(last_offset, chunk_start + chunk_size - 1)
                )
            ),
        )
    )
    for side, is_posting in (("txn", False), ("cms", True)):
        row_id_col = f"{side}_row_id"
        offset_col = f"{side}_place"
        members = stacked.where(F.col("is_posting") == is_posting)
        members = members.select("stack_id", "place", "row_id").toDF(
            row_id_col, offset_col, "member"
        )
        pairs = (
            pairs.withColumn(offset_col, F.col(offset_col) + F.col("step"))
            .join(members, [row_id_col, offset_col])
            .withColumn(row_id_col, F.col("member"))
            .drop("member")
        )
    return _select_pair_columns(pairs)


def _select_pair_columns(rows: DataFrame) -> DataFrame:
    return rows.select("txn_row_id", "cms_row_id", "contract_number", "amount_gap")


def _explode_pairs_to_row_keys(pairs: DataFrame) -> DataFrame:
    row_id_by_side = F.create_map(
        F.lit(False), F.col("txn_row_id"), F.lit(True), F.col("cms_row_id")
    )
    return pairs.select(F.explode(row_id_by_side).alias(*_ROW_KEY))


def _floor_div(column: str, divisor: int) -> Column:
    return F.call_function(
        "div", F.col(column) - F.pmod(F.col(column), F.lit(divisor)), F.lit(divisor)
    )
