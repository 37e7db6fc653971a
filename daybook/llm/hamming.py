"""Hamming distance search over 64-bit fingerprints split into blocks."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

from daybook.llm.texts import expand_ranges
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)


def _block_boundaries(num_blocks: int) -> list[int]:
    return [64 * block // num_blocks for block in range(num_blocks + 1)]


def pigeonhole_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``max_distance`` match on at least one.

    With ``max_distance + shared_blocks`` blocks, at least ``shared_blocks`` must be identical.
    """
    if max_distance < 0 or shared_blocks < 1 or max_distance + shared_blocks > 64:
        raise ValueError(
            "Need a distance of 0 or more, a shared block, and at most 64 blocks"
        )
    bounds = _block_boundaries(max_distance + shared_blocks)
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(block_masks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over grouped fingerprints.

    Two fingerprints within the radius differ by at most ``radius // blocks`` bits in some block.
    Each is indexed under all block values within that distance, so a query needs only one probe
    per block.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = max(4, radius // 3 + 1)
        bounds = np.array(_block_boundaries(self._blocks), np.uint64)
        self._shifts = bounds[:-1]
        self._masks = (np.uint64(1) << np.diff(bounds)) - np.uint64(1)
        exact_keys = self._keys(fingerprints, groups)
        neighbour_keys = []
        for block, mask in enumerate(self._masks.tolist()):
            flips = np.flatnonzero(
                np.bitwise_count(np.arange(mask + 1)) <= radius // self._blocks
            )
            neighbour_keys.append(exact_keys[:, [block]] ^ flips)
        keys = np.concatenate(neighbour_keys, axis=1)
        self._entries = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)
        self._filed, self._counts = np.unique(keys, return_counts=True)
        self._starts = np.cumsum(self._counts) - self._counts

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return same-group (distance, query, entry) matches within the radius, nearest first."""
        keys = self._keys(fingerprints, groups).ravel()
        buckets = np.searchsorted(self._filed, keys).clip(max=len(self._filed) - 1)
        counts = np.where(self._filed[buckets] == keys, self._counts[buckets], 0)
        probes, slots = expand_ranges(self._starts[buckets], counts)
        queries = probes // self._blocks
        entries = self._entries[slots]
        distances = np.bitwise_count(
            fingerprints[queries] ^ self._fingerprints[entries]
        )
        in_radius = distances <= self._radius
        return sorted(
            set(
                zip(*(arr[in_radius].tolist() for arr in (distances, queries, entries)))
            )
        )

    def _keys(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        values = (fingerprints[:, None] >> self._shifts & self._masks).view(np.int64)
        return (groups[:, None] * self._blocks + np.arange(self._blocks)) << 16 | values
