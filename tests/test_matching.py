"""Tests comparing the matching algorithms with brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.feeds import CMS, GL, TXN
from tallyweave.matching import closest, queries
from tallyweave.matching.closest_tile import DuplicateGroup, match_tile
from tallyweave.matching.kiosks import POOLED_REFERENCE
from tallyweave.matching.mutual import find_mutual_best_pairs
from tallyweave.matching.subset_sums import find_smallest_subsets
from tallyweave.plans.ledger import SOURCES
from tallyweave.session import SLICE_ROWS_SETTING, configured
from tests.support.results import collect_multiset, rows, run_statement
from tests.support.tables import A, B, parse_rows, make_raw_table, write_folder


def match_greedily(candidates):
    """Greedily select one-to-one matches from (*rank, left_id, right_id) tuples in rank order."""
    matches = []
    matched_left = set()
    matched_right = set()
    for *rank, left_id, right_id in sorted(candidates):
        if left_id not in matched_left and right_id not in matched_right:
            matched_left.add(left_id)
            matched_right.add(right_id)
            matches.append((left_id, right_id, rank[0]))
    return matches


def expected_closest_pairs(data_dir):
    postings = defaultdict(list)
    for posting in run_statement("cms_clean", data_dir):
        if posting["target_number"] and posting["trans_date"]:
            postings[posting["target_number"]].append(posting)
    candidates = [
        (abs(t["amount"] - p["settl_amount"]), time_gap, t["row_id"], p["row_id"])
        for t in run_statement("txn_clean", data_dir)
        if t["created"]
        for p in postings[t["contract_number"]]
        if t["amount"] * p["settl_amount"] > 0
        and (time_gap := abs(t["created"] - p["trans_date"])) <= timedelta(days=14)
    ]
    return Counter(match_greedily(candidates))


def assert_closest_pairs(spark, data_dir):
    result_df = queries.closest_pair_matching(spark, data_dir)
    assert collect_multiset(
        result_df, "txn_row_id", "cms_row_id", "amount_gap"
    ) == expected_closest_pairs(data_dir)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(-5, 5), st.booleans()), max_size=25
    ),
    st.integers(0, 8),
    st.integers(0, 30),
    st.booleans(),
    st.booleans(),
)
def test_tile_matches_are_subset_of_global_matches(
    items, start, end, group_duplicates, by_time
):
    window, ids_by_key = 3, defaultdict(list)
    for row_id, item in enumerate(items):
        ids_by_key[(*item, None if group_duplicates else row_id)].append(row_id)
    groups = sorted(
        DuplicateGroup(a, t, ids[0], side, len(ids))
        for (a, t, side, _), ids in ids_by_key.items()
    )

    def with_least_gap(group):
        gaps = (
            abs(g.amount - group.amount)
            for g in groups
            if g.is_posting != group.is_posting
        )
        return group._replace(least_gap=min(gaps, default=None))

    if by_time:
        groups = sorted(map(with_least_gap, groups), key=lambda group: group.time)
    boundary_groups = [
        next(group for group in outside if group.is_posting == side)
        for outside in (groups[:start][::-1], groups[end:])
        for side in {group.is_posting for group in outside}
    ]
    ids_by_first_id = {ids[0]: ids for ids in ids_by_key.values()}
    tile_matches = [
        (
            ids_by_first_id[txn][txn_offset + i],
            ids_by_first_id[posting][posting_offset + i],
            gap,
        )
        for gap, txn, txn_offset, posting, posting_offset, n in match_tile(
            groups[start:end], boundary_groups, window
        )
        for i in range(n)
    ]
    global_matches = match_greedily(
        (abs(t[0] - p[0]), abs(t[1] - p[1]), t_id, p_id)
        for (t_id, t), (p_id, p) in product(enumerate(items), repeat=2)
        if p[2] and not t[2] and abs(t[1] - p[1]) <= window
    )
    assert Counter(tile_matches) <= Counter(global_matches)
    if not boundary_groups:
        assert bool(tile_matches) == bool(global_matches)
        assert group_duplicates or len(tile_matches) == len(global_matches)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_closest_pairs(spark, request, data):
    assert_closest_pairs(spark, request.getfixturevalue(data))


def test_closest_pairs_for_contracts_spanning_multiple_tiles(spark, tmp_path):
    rng = random.Random(2)

    def make_records(contract, count):
        times = (
            datetime(2025, 1, 1) + timedelta(rng.randrange(90)) for _ in range(count)
        )
        return [(contract, str(rng.randrange(1, 60)), time) for time in times]

    duplicate = make_records(A, 1)
    txn = make_records(A, 300) + duplicate * 150 + make_records(B, 2)
    cms = make_records(A, 280) + duplicate * 220 + make_records(B, 200)
    data_dir = write_folder(
        tmp_path,
        txn=parse_rows(
            TXN, *(f"{key};;;;;;{amount};{time}" for key, amount, time in txn)
        ),
        cms=parse_rows(
            CMS, *(f"{key};{amount};{time:%d/%m/%y} 0:0;" for key, amount, time in cms)
        ),
    )
    with configured(spark, {SLICE_ROWS_SETTING: "100"}):
        assert_closest_pairs(spark, data_dir)


def test_constant_amount_gap_does_not_increase_tile_size(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    tile_sizes = set()
    original_match = closest._match_in_tiles

    def match_spy(groups_df, tile_rows, *args):
        tile_sizes.add(tile_rows)
        return original_match(groups_df, tile_rows, *args)

    times = [
        datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(10**5))
        for _ in range(1200)
    ]
    data_dir = write_folder(
        tmp_path,
        txn=parse_rows(
            TXN, *(f"{A};;;;;;300;{time - timedelta(minutes=20)}" for time in times)
        ),
        cms=parse_rows(CMS, *(f"{A};299.50;{time:%d/%m/%y %H:%M};" for time in times)),
    )
    monkeypatch.setattr(closest, "_match_in_tiles", match_spy)
    with configured(spark, {SLICE_ROWS_SETTING: "200"}):
        assert_closest_pairs(spark, data_dir)
    assert tile_sizes == {200}


def test_increasing_amount_gaps_match_within_max_tile_size(
    spark, tmp_path, monkeypatch
):
    amounts = [n * (n + 1) // 2 + 1 for n in range(100)]
    tile_sizes = []
    original_solve = closest._solve

    def solve_spy(tiles_df, *args):
        tile_sizes.extend(size for (size,) in rows(tiles_df.selectExpr("size(stacks)")))
        return original_solve(tiles_df, *args)

    data_dir = write_folder(
        tmp_path,
        txn=parse_rows(
            TXN, *(f"{A};;;;;;{amount};2025-01-01" for amount in amounts[::2])
        ),
        cms=parse_rows(
            CMS, *(f"{A};{amount};1/1/25 0:00;" for amount in amounts[1::2])
        ),
    )
    monkeypatch.setattr(closest, "_solve", solve_spy)
    monkeypatch.setattr(closest, "MAX_TILE_GROWTH", 1)
    with configured(spark, {SLICE_ROWS_SETTING: "25"}):
        assert_closest_pairs(spark, data_dir)
    assert max(tile_sizes) <= 25


def test_mutual_best_pairs_match_brute_force(spark):
    rng, window = random.Random(8), 5
    items = [
        (
            rng.randrange(40),
            n % 2 == 1,
            n // 2,
            Decimal(rng.randrange(5)),
            rng.randrange(-12, 12),
        )
        for n in range(600)
    ]
    candidates = [
        (abs(t[3] - p[3]), abs(t[4] - p[4]), t[2], p[2])
        for t, p in product(items[::2], items[1::2])
        if t[0] == p[0] and abs(t[4] - p[4]) <= window
    ]
    best = [
        {pair[side]: pair for pair in sorted(candidates, reverse=True)}
        for side in (2, 3)
    ]
    schema = (
        "contract int, is_posting boolean, row_id long, amount decimal(20,4), time long"
    )
    result_df = find_mutual_best_pairs(
        spark.createDataFrame(items, schema), ["contract"], window
    )
    assert collect_multiset(result_df.drop("contract")) == Counter(
        {*best[0].values()} & {*best[1].values()}
    )


def expected_linked_cases(data_dir):
    keys_by_node = {
        (row["report_group"], row["row_id"]): {("reference", row["match_key"])}
        for row in run_statement("common_ledger", data_dir)
    }
    for action in run_statement("checkout_clean", data_dir):
        keys_by_node["Checkout", action["row_id"]].add(
            ("payment", action["payment_id"])
        )
    for txn in run_statement("txn_clean", data_dir):
        rrn_keys = {
            ("rrn", rrn) for rrn in (txn["rrn_auth"], txn["rrn_capt"]) if rrn.strip("0")
        }
        keys_by_node["Transactions", txn["row_id"]] |= {
            ("reference", txn["way4_ref"]),
            *rrn_keys,
        }
    nodes_by_key = defaultdict(list)
    for node, keys in keys_by_node.items():
        for kind, value in keys:
            if value:
                nodes_by_key[kind, value].append(node)

    result = {}
    for root in sorted(keys_by_node):
        component, frontier = {root}, [] if root in result else [root]
        while frontier:
            for key in keys_by_node[frontier.pop()]:
                unvisited = set(nodes_by_key.pop(key, ())) - component
                component |= unvisited
                frontier += unvisited
        summary = (*root, len(component), len({group for group, _ in component}))
        for node in component:
            result.setdefault(node, (*node, *summary))
    return Counter(result.values())


def test_linked_cases(spark, medium_data):
    assert collect_multiset(
        queries.linked_payment_cases(spark, medium_data)
    ) == expected_linked_cases(medium_data)


def test_linked_cases_on_edge_case_rows_with_hot_keys(spark, odd_data, tiny_slices):
    assert collect_multiset(
        queries.linked_payment_cases(spark, odd_data)
    ) == expected_linked_cases(odd_data)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_bridged_match_status_maps_order_numbers_to_contracts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = [
        (source.group, row.match_key, row[source.amount_column])
        for row in queries.bridged_match_status(spark, data_dir).collect()
        for source in SOURCES
        if row[source.flag_column]
    ]
    expected = [
        tuple(row.values()) for row in run_statement("bridged_source_keys", data_dir)
    ]
    assert Counter(actual) == Counter(expected)


def test_near_miss_references_with_highly_similar_keys(spark, tmp_path):
    rng, prefix = random.Random(4), "AB1" * 300
    keys = sorted(
        {"".join(rng.choices("Ab1-", k=rng.randint(1, 6))) for _ in range(250)}
    )
    orphans = [*keys[::2], f"{prefix}BA", f"{prefix}11"]
    known_keys = [*keys[1::2], f"{prefix}AB"]
    data_dir = write_folder(
        tmp_path,
        checkout=[{"reference": key} for key in orphans + known_keys[:10]],
        txn=[{"contract_number": key} for key in known_keys],
        cms=[{"target_number": key} for key in known_keys],
    )

    def normalize(key):
        return re.sub("[^A-Z0-9]", "", key.upper())

    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        edits = {
            h + char + t[skip:]
            for h, t in splits
            for char in ("", *"AB1")
            for skip in (0, 1)
        }
        return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}

    expected = [
        (orphan, key, "Checkout", int(normalize(orphan) != normalize(key)))
        for orphan in filter(normalize, orphans)
        for variants in [generate_single_edits(normalize(orphan))]
        for key in filter(normalize, known_keys[10:])
        if normalize(key) in variants
    ]
    assert collect_multiset(queries.near_miss_references(spark, data_dir)) == Counter(
        expected
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 5, 8, 20, 9999, 10_001]), max_size=9), st.data()
)
def test_smallest_subsets_match_brute_force(amounts, data):
    amounts.sort()
    subsets = [
        subset
        for n in range(1, len(amounts) + 1)
        for subset in combinations(amounts, n)
    ]
    target = data.draw(st.sampled_from([4, 17, *map(sum, subsets)]))
    solutions = [subset for subset in subsets if sum(subset) == target]
    actual = [
        tuple(amounts[i] for i in sorted({*indices}))
        for indices in find_smallest_subsets(amounts, target)
    ]
    assert sorted(actual) == sorted(
        {subset for subset in solutions if len(subset) == len(solutions[0])}
    )


def test_lump_sums_match_many_or_widely_spaced_transactions(spark, tmp_path):
    def make_payments(day, amounts):
        return [
            f"c;{day}{n};;;1;;{a};2025-01-{day} 09:{n // 2:02}"
            for n, a in enumerate(amounts)
        ]

    txn = make_payments(10, [1.5, 20, 300, 4000]) + make_payments(
        20, [7.25, *[900] * 70, 11]
    )
    gl = parse_rows(
        GL, "1;four;;4321.5;;2025-01-10;", "1;far apart;;18.25;;2025-01-20;"
    )
    result_df = queries.lump_sum_matching(
        spark, write_folder(tmp_path, gl=gl, txn=parse_rows(TXN, *txn))
    )
    expected = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 5), (2, 76)]
    assert collect_multiset(
        result_df.filter("status = 'explained'"), "gl_row_id", "txn_row_id"
    ) == Counter(expected)


def test_lump_sums_use_each_unbooked_transaction_once(spark, tmp_path):
    payments = [
        (10, "09:00"),
        (25, "10:00"),
        (7, "10:30"),
        (300, "11:00"),
        (4000, "15:00"),
    ]
    txn = parse_rows(
        TXN, *(f"c{n};{n};;;1;;{n};2025-01-02 {time}" for n, time in payments)
    )
    ineligible = parse_rows(
        TXN, f"{A};1;;;1;;50;2025-01-02 10:10", "c;2;;;1;;;", "c;3;;;1;;1;"
    )
    gl = parse_rows(
        GL,
        "1;first lump;;335;;2025-01-02 11:01;",
        "1;needs a taken part;;32;;2025-01-03;",
        "1;needs a booked part;;57;;2025-01-02;",
        "1;booked too early;;4007;;2025-01-02 14:00;",
        "1;next day;;4007;;2025-01-03;",
        "1;twin one;;17;;2025-02-02;",
        "1;twin two;;17;;2025-02-02;",
        "1;;;35;;;",
        f"1;{A};;50;;2025-01-02;",
    )
    ambiguous = parse_rows(
        TXN, *(f"c;t{n};;;1;;{n};2025-02-01" for n in (2, 3, 14, 15))
    )
    data_dir = write_folder(tmp_path, gl=gl, txn=txn + txn[:1] + ineligible + ambiguous)
    actual = collect_multiset(
        queries.lump_sum_matching(spark, data_dir), "gl_row_id", "status", "txn_row_id"
    )
    expected = [
        *((1, "explained", txn_id) for txn_id in (1, 2, 4)),
        *((5, "explained", txn_id) for txn_id in (3, 5)),
        *((gl_id, "unexplained", None) for gl_id in (2, 3, 4, 8)),
        *((6, "ambiguous", txn_id) for txn_id in (10, 13)),
        *((7, "explained", txn_id) for txn_id in (11, 12)),
    ]
    assert actual == Counter(expected)


def test_pooled_capture_resolution_equals_greedy_matching(spark, medium_data):
    actions = run_statement("checkout_clean", medium_data)
    payments = defaultdict(list)
    unique_txns = {}
    for action in actions:
        if action["is_approved"] and action["reference"] == POOLED_REFERENCE:
            payments[action["payment_id"] or action["row_id"]].append(action)
    for txn in sorted(
        run_statement("txn_clean", medium_data), key=lambda txn: txn["row_id"]
    ):
        unique_txns.setdefault(
            (txn["contract_number"], txn["rrn_capt"], txn["amount"]), txn
        )
    checkout_refs = {action["reference"] for action in actions} - {"", POOLED_REFERENCE}
    unmatched_txns = [
        t
        for t in unique_txns.values()
        if t["created"] and t["way4_ref"] not in checkout_refs
    ]

    candidates, captures = [], []
    for payment_actions in payments.values():
        first_id = min(action["row_id"] for action in payment_actions)
        time = min(
            filter(None, (action["action_date_utc"] for action in payment_actions)),
            default=None,
        )
        captured = [
            action for action in payment_actions if action["action_type"] == "Capture"
        ]
        amount = sum(
            value
            for value, _ in {(a["amount"], a["action_date_utc"]) for a in captured}
        )
        captures += [(action["row_id"], amount, first_id) for action in captured]
        for txn in unmatched_txns if time and amount > 0 else ():
            if txn["amount"] == amount and abs(txn["created"] - time) <= timedelta(
                seconds=300
            ):
                candidates.append((abs(txn["created"] - time), first_id, txn["row_id"]))
    matches = {first_id: txn_id for first_id, txn_id, _ in match_greedily(candidates)}

    result_df = queries.pooled_capture_resolution(spark, medium_data)
    expected = Counter(
        (row_id, amount, matches.get(first_id)) for row_id, amount, first_id in captures
    )
    assert (
        matches
        and collect_multiset(
            result_df, "checkout_row_id", "payment_amount", "txn_row_id"
        )
        == expected
    )


def with_unrelated_payments(data_dir, output_dir, count):
    """Mirror the lump-sum input tables, adding synthetic unbooked payments outside any batch."""
    for name in ("gl_raw", "gl_batches", "txn_batches"):
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    rng = random.Random(9)
    txn = pq.read_table(f"{data_dir}/txn_raw.parquet").to_pylist()
    for i in range(count):
        created = datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(120 * 1440))
        (row,) = parse_rows(
            TXN, f"other{i};;;;1;;{rng.randrange(2000, 300_000) / 100};{created}"
        )
        txn.append({**row, "row_id": -1 - i})
    pq.write_table(make_raw_table(TXN, txn), output_dir / "txn_raw.parquet")
    return str(output_dir)


@pytest.mark.parametrize("unrelated", [0, 100_000])
def test_lump_sum_matches_balance_with_high_precision_and_recall(
    spark, large_data, tmp_path, unrelated
):
    data_dir = with_unrelated_payments(large_data, tmp_path, unrelated)
    result_df = queries.lump_sum_matching(spark, data_dir)
    matches, labelled = defaultdict(list), set()
    columns = ("gl_row_id", "gl_amount", "reference", "txn_row_id", "txn_amount")
    for gl_id, gl_amount, reference, txn_id, txn_amount in rows(result_df, *columns):
        # The ledger happens to mark lump sums with this prefix. The matcher does not use it.
        if re.match(r"LS\d", reference):
            labelled.add((gl_id, gl_amount))
        if txn_id is not None:
            matches[gl_id, gl_amount].append((txn_id, txn_amount))

    matched_txn_ids = [txn_id for txns in matches.values() for txn_id, _ in txns]
    assert len(matched_txn_ids) == len(set(matched_txn_ids))
    for (_, gl_amount), txns in matches.items():
        assert sum((txn_amount for _, txn_amount in txns), Decimal(0)) == gl_amount
    true_positives = len(labelled & matches.keys())
    assert true_positives > 0.8 * len(labelled) and true_positives > 0.8 * len(matches)
