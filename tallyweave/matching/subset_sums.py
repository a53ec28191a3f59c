"""The sequential step of lump-sum matching: a minimum-cardinality subset-sum search per pool."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import pyarrow as pa

_AMOUNT_SCALE = 10**4
_RESIDUE_MODULUS = 10**4


def explain_pools(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Match each of a pool's ``lines`` to the smallest subset of ``payments`` that sums to it.

    Each match lists the subset's ``members`` and flags whether another of the same size exists.
    Only payments made before the line was booked are eligible. Among payments of equal amount,
    the oldest are used first.
    """
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (pool,) = batch.slice(row_idx, 1).to_pylist()
            payments, matches = (
                sorted(map(tuple, map(dict.values, pool["payments"]))),
                [],
            )
            for line in pool["lines"]:
                eligible = [
                    p for p in payments if p[0] < line["size"] and p[1] <= line["until"]
                ]
                sizes = [int(size * _AMOUNT_SCALE) for size, _, _ in eligible]
                if subsets := list(
                    islice(
                        find_smallest_subsets(sizes, int(line["size"] * _AMOUNT_SCALE)),
                        2,
                    )
                ):
                    members = [eligible[idx][2] for idx in subsets[0]]
                    matches.append(
                        dict(
                            zip(
                                schema.names,
                                (line["row_id"], members, len(subsets) > 1),
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(matches, schema)


def find_smallest_subsets(sizes: Sequence[int], target: int) -> Iterator[list[int]]:
    """Yield the indices of each distinct smallest subset of ``sizes`` that sums to ``target``.

    ``sizes`` must be sorted in ascending order. The backtracking search is exhaustive: it prunes
    only on upper and lower sum bounds, unreachable residues and memoized failures.
    """
    divisor = math.gcd(target, *sizes)
    sizes, target = [size // divisor for size in sizes], target // divisor
    prefix_sums = [0, *accumulate(sizes)]
    residues = _reachable_residues(sizes)
    # Maps (item count, sum) to the length of the longest prefix of sizes known to have no solution.
    failure_cache: dict[tuple[int, int], int] = {}

    def iter_candidates(limit: int, num_items: int, remaining: int) -> Iterator[int]:
        if (
            failure_cache.get((num_items, remaining), 0) >= limit
            or not residues[limit] >> remaining % _RESIDUE_MODULUS & 1
        ):
            return
        num_found_before = num_found
        idx = (
            bisect_left(sizes, remaining - prefix_sums[num_items - 1] + 1, 0, limit) - 1
        )
        while (
            idx >= num_items - 1
            and prefix_sums[idx + 1] - prefix_sums[idx + 1 - num_items] >= remaining
        ):
            yield idx
            idx = bisect_left(sizes, sizes[idx], 0, idx) - 1
        if num_items > 1 and num_found == num_found_before:
            failure_cache[num_items, remaining] = limit

    num_found = 0
    for num_items in range(1, len(sizes) + 1):
        if num_found or prefix_sums[num_items] > target:
            return
        selected, remaining, stack = (
            [],
            target,
            [iter_candidates(len(sizes), num_items, target)],
        )
        while stack:
            if (idx := next(stack[-1], None)) is None:
                stack.pop()
                remaining += sizes[selected.pop()] if selected else 0
            elif len(stack) == num_items:
                num_found += 1
                yield _first_occurrence_indices(sizes, [*selected, idx])
            else:
                selected.append(idx)
                remaining -= sizes[idx]
                stack.append(iter_candidates(idx, num_items - len(selected), remaining))


def _reachable_residues(sizes: Sequence[int]) -> list[int]:
    """Return a bitset of the subset sums modulo ``_RESIDUE_MODULUS`` for each prefix of sizes."""
    reachable, mask = [1], (1 << _RESIDUE_MODULUS) - 1
    for size in sizes:
        shifted = reachable[-1] << size % _RESIDUE_MODULUS
        updated = reachable[-1] | shifted & mask | shifted >> _RESIDUE_MODULUS
        reachable.append(reachable[-1] if updated == reachable[-1] else updated)
    return reachable


def _first_occurrence_indices(
    sizes: Sequence[int], descending_indices: list[int]
) -> list[int]:
    indices = [-1]
    for idx in reversed(descending_indices):
        indices.append(max(bisect_left(sizes, sizes[idx]), indices[-1] + 1))
    return indices[1:]
