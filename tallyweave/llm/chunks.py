"""Content-defined chunking: a passage gets the same boundaries in every text that contains it."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np

_GEAR_TABLE_SIZE = 2**12
_GEAR_TABLE = np.frombuffer(
    hashlib.shake_128(b"gear").digest(2 * _GEAR_TABLE_SIZE), "<u2"
)


def find_chunk_spans(text: str, target_chars: int) -> list[tuple[int, int]]:
    """Return the start and end offsets of each chunk, in code points. Empty text has no chunks.

    A chunk ends where the gear hash of the last 16 characters is below a threshold, unless the
    previous candidate boundary is too close. Boundaries may fall inside words.
    """
    hashes = _GEAR_TABLE[
        np.frombuffer(text.encode("utf-32-le"), "<u4") & (_GEAR_TABLE_SIZE - 1)
    ]
    # Vectorize the rolling hash "hash = 2 * hash + gear" by doubling the window at each step.
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    candidates = np.flatnonzero(hashes[:-1] < 2**16 // target_chars) + 1
    boundaries = candidates[np.diff(candidates, prepend=0) > target_chars // 8]
    return list(pairwise([0, *boundaries.tolist(), len(text)])) if text else []
