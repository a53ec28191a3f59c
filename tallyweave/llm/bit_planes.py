"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others per machine word.

A block of 64 fingerprints is stored as 64 bit planes: plane ``b`` holds bit ``b`` of each
fingerprint, one per lane. The 64 distances accumulate in a bit-sliced counter, which a carry-save
adder updates with two XOR planes at a time. The counter is initialized to overflow exactly when a
distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 2**14


def find_component_roots(
    fingerprints: np.ndarray, group_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its group.

    Groups are contiguous, and ``group_starts`` holds the start index of each fingerprint's group.
    Matches are merged incrementally, so memory does not grow with the number of matching pairs.
    """
    roots = np.arange(len(fingerprints))
    planes = _to_bit_planes(fingerprints)
    for probe_indices, blocks, lane_masks in _iter_comparison_batches(group_starts):
        matched, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[probe_indices], blocks, lane_masks, radius
        )
        match, lane = np.nonzero(_unpack_bits(lane_masks))
        _union_sets(
            roots, probe_indices[matched][match], blocks[matched][match] * LANES + lane
        )
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _iter_comparison_batches(
    group_starts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pair each fingerprint with the blocks and lane masks covering its group's earlier members."""
    indices = np.arange(len(group_starts))
    first_blocks = group_starts // LANES
    block_counts = np.where(
        indices > group_starts, (indices - 1) // LANES - first_blocks + 1, 0
    )
    end_offsets = np.cumsum(block_counts)
    total = block_counts.sum()
    for batch_start in range(0, total, _COMPARISON_BATCH_SIZE):
        comparison_ids = np.arange(
            batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, total)
        )
        probe_indices = np.searchsorted(end_offsets, comparison_ids, "right")
        blocks = (probe_indices - 1) // LANES - (
            end_offsets[probe_indices] - 1 - comparison_ids
        )
        skip_low = np.maximum(group_starts[probe_indices] - blocks * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((blocks + 1) * LANES - probe_indices, 0).astype(
            np.uint64
        )
        yield probe_indices, blocks, (_ALL_LANES_MASK << skip_low) & (
            _ALL_LANES_MASK >> skip_high
        )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a match within Hamming ``radius``."""
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counter = [
        np.full_like(lane_masks, _ALL_LANES_MASK if initial_count >> i & 1 else 0)
        for i in range(counter_bits)
    ]
    candidates = np.arange(len(probes))
    one = np.uint64(1)
    for bit in range(0, LANES, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -((probes >> np.uint64(b)) & one)
            for b in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for i in range(1, counter_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            state = (candidates, probes, blocks, lane_masks, *counter)
            candidates, probes, blocks, lane_masks, *counter = (
                values[active] for values in state
            )
            if not len(active):
                break
    return candidates, lane_masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing all paths to the set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots[:] = next_roots
