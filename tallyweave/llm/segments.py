"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions and its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Stack index of the nearest earlier candidate with a lower ``total_before``, or -1 if none.
    lower: int


def find_maximal_segments(
    scores: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on each side.
    ``scores`` holds ``(position, score)`` pairs for the positive scores, sorted by ascending
    position. All other positions have the negative ``background`` score.
    """
    stack: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in scores:
        first = position
        total_before = total + background * (position - prev_position - 1)
        total = total_before + score
        prev_position = position
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].total_before >= total_before:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].total_after >= total:
                break
            to_merge = stack[lower_index]
            del stack[lower_index:]
            first = to_merge.first
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        stack.append(_Candidate(first, position, total_before, total, lower_index))
    return [Segment(c.first, c.last, c.total_after - c.total_before) for c in stack]
