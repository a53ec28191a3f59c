"""Sequential greedy closest-pair matching for the rows of a single tile."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa


class DuplicateGroup(NamedTuple):
    """Rows from one side with the same amount and time, identified by the first row's id.

    ``least_gap`` is the difference to the nearest amount on the other side. It is set when tiles
    are partitioned by time.
    """

    amount: Decimal
    time: int
    row_id: int
    is_posting: bool
    copies: int
    least_gap: Decimal | None = None


def match_tiles(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply ``match_tile`` to rows of ``contract_number``, ``stacks`` and ``fences``."""
    for batch in batches:
        runs = []
        for tile in batch.to_pylist():
            groups = [DuplicateGroup(**group) for group in tile["stacks"]]
            boundaries = [
                DuplicateGroup(**boundary) for boundary in tile["fences"] if boundary
            ]
            for run in match_tile(groups, boundaries, window):
                runs.append(dict(zip(schema.names, (tile["contract_number"], *run))))
        yield pa.RecordBatch.from_pylist(runs, schema)


def match_tile(
    groups: Sequence[DuplicateGroup], boundaries: Sequence[DuplicateGroup], window: int
) -> Iterator[tuple]:
    """Yield runs of pairs as (amount gap, txn group id, offset, posting group id, offset, length).

    Follows a nearest-neighbour chain until two groups are mutual best matches, which greedy
    matching in rank order would also pair. ``boundaries`` holds each side's nearest groups outside
    the tile. A group whose best match may lie beyond them stays unresolved, as does any group whose
    best match is unresolved.
    """
    buckets: dict[tuple[bool, int], list[DuplicateGroup]] = defaultdict(list)
    for group in sorted(groups):
        buckets[group.is_posting, group.time // window].append(group)
    matched_counts: Counter[DuplicateGroup] = Counter()
    unresolved: set[DuplicateGroup] = set()

    for start in groups:
        chain = [start]
        while chain:
            group = chain[-1]
            if group in unresolved or matched_counts[group] == group.copies:
                chain.pop()
                continue
            distance, nearest = _find_nearest_groups(group, buckets, window)
            best_match = min(nearest, key=lambda other: other.row_id, default=None)
            # Ties are broken by row id, which is only known for the first row of a group.
            is_tied = len(nearest) > 1
            if (
                best_match is None
                or best_match in unresolved
                or (is_tied and any(matched_counts[other] for other in nearest))
                or any(
                    _distance_lower_bound(group, boundary) <= distance
                    for boundary in boundaries
                )
            ):
                unresolved.add(group)
            elif len(chain) < 2 or chain[-2] != best_match:
                chain.append(best_match)
            else:
                txn, posting = (
                    (best_match, group) if group.is_posting else (group, best_match)
                )
                length = min(
                    txn.copies - matched_counts[txn],
                    posting.copies - matched_counts[posting],
                )
                if length > 1 and (
                    is_tied
                    or len(_find_nearest_groups(best_match, buckets, window)[1]) > 1
                ):
                    length = 1
                yield distance[0], txn.row_id, matched_counts[
                    txn
                ], posting.row_id, matched_counts[posting], length
                for matched in (txn, posting):
                    matched_counts[matched] += length
                    if matched_counts[matched] == matched.copies:
                        bucket = buckets[matched.is_posting, matched.time // window]
                        del bucket[bisect_left(bucket, matched)]
                chain[-2:] = [] if len(chain) > 2 else [start]


def _find_nearest_groups(
    group: DuplicateGroup, buckets: dict, window: int
) -> tuple[tuple, set[DuplicateGroup]]:
    """Return the minimum (amount gap, time gap) and the other side's available groups at it."""
    amount, time = group.amount, group.time
    min_distance, nearest = (math.inf, 0), set()
    for offset in (0, -1, 1):
        bucket = buckets.get((not group.is_posting, time // window + offset))
        for descending in (False, True) if bucket else ():
            idx = bisect_left(bucket, (amount,)) - descending
            while (
                0 <= idx < len(bucket)
                and (amount_gap := abs(bucket[idx].amount - amount)) <= min_distance[0]
            ):
                candidate_amount = bucket[idx].amount
                time_idx = bisect_left(bucket, (candidate_amount, time))
                for other in bucket[max(time_idx - 1, 0) : time_idx + 1]:
                    distance = (amount_gap, abs(other.time - time))
                    if (
                        other.amount == candidate_amount
                        and distance[1] <= window
                        and distance <= min_distance
                    ):
                        min_distance, nearest = distance, (
                            nearest if distance == min_distance else set()
                        )
                        nearest.add(
                            bucket[bisect_left(bucket, (candidate_amount, other.time))]
                        )
                idx = (
                    bisect_left(
                        bucket,
                        (candidate_amount, -math.inf if descending else math.inf),
                    )
                    - descending
                )
    return min_distance, nearest


def _distance_lower_bound(group: DuplicateGroup, boundary: DuplicateGroup) -> tuple:
    """Return a lower bound on the distance from ``group`` to a match at or beyond ``boundary``."""
    if boundary.is_posting == group.is_posting:
        return math.inf, 0
    amount_gap = abs(boundary.amount - group.amount)
    time_gap = abs(boundary.time - group.time)
    if group.least_gap is not None:
        return group.least_gap, time_gap
    return amount_gap, 0 if amount_gap else time_gap
