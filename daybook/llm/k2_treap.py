"""A K2-treap over a term-document matrix, with best-first top-k search. Runs on executors.

The matrix is stored as a quadtree. Each cell holds the highest-impact point not already held by
an ancestor, so its impact is an upper bound for its subtree. Cells are serialized level by level,
using the minimum bit width for each level: a mask of non-empty quadrants, the point's offset
within the cell, and its impact as a delta from the parent's.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from daybook.llm.texts import expand_ranges
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

RANGES_PER_STEP = 48

_LEVEL_HEADER_FORMAT = "<IB"
_POSITION_BITS = 32


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _interleave_zero_bits(count: int) -> np.ndarray:
    """Return the integers below ``count`` with a zero before each bit, for Morton encoding."""
    numbers = np.arange(count)
    return sum((numbers >> bit & 1) << 2 * bit for bit in range(count.bit_length()))


def _pack_bit_planes(values: np.ndarray, width: int) -> bytes:
    downcast = values.astype(np.min_scalar_type((1 << width) - 1))
    return b"".join(
        np.packbits(downcast & (1 << bit) != 0).tobytes() for bit in range(width)
    )


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> bytes:
    """Build a serialized treap from one or more distinct points with impacts below ``2 ** 31``."""
    grid_size = int(max(rows.max(), columns.max(), 1)) + 1
    height = (grid_size - 1).bit_length()
    interleaved = _interleave_zero_bits(grid_size)
    codes = interleaved[rows] << 1 | interleaved[columns]
    order = np.argsort(codes)
    codes = codes[order]
    priorities = impacts[order].astype(np.int64) << _POSITION_BITS | order
    chunks = [bytes([height])]
    parent_impacts = np.zeros(1, np.int64)
    cells = np.zeros(1, np.int64)
    starts = np.zeros(1, np.int64)
    for shift in range(height, -1, -1):
        max_priorities = np.maximum.reduceat(priorities, starts)
        remaining = priorities != np.repeat(
            max_priorities, np.diff(starts, append=len(priorities))
        )
        codes = codes[remaining]
        priorities = priorities[remaining]
        child_codes = codes >> max(2 * shift - 2, 0)
        starts = _run_starts(child_codes)
        children = child_codes[starts]
        parents = cells.searchsorted(children >> 2)

        max_impacts, points = np.divmod(max_priorities, 1 << _POSITION_BITS)
        deltas = np.abs(parent_impacts - max_impacts)
        offset_mask = (1 << shift) - 1
        delta_bits = int(deltas.max()).bit_length()
        chunks += [
            struct.pack(_LEVEL_HEADER_FORMAT, len(cells), delta_bits),
            _pack_bit_planes(np.bincount(parents, 1 << (children & 3), len(cells)), 4),
            _pack_bit_planes(rows[points] & offset_mask, shift),
            _pack_bit_planes(columns[points] & offset_mask, shift),
            _pack_bit_planes(deltas, delta_bits),
        ]
        if not len(children):
            break
        cells = children
        parent_impacts = max_impacts[parents]
    return b"".join(chunks)


class Paths(NamedTuple):
    """Traversal state of query terms. A document range's paths are contiguous and sorted by term.

    Attributes:
        terms: the index of each path's term in the flattened terms of all items.
        cells: the cell that covers the term's row in the range. A negative value is instead the
            bitwise complement of the column of a point in that row, found in an ancestor cell.
        impacts: the impact of that cell or point.
    """

    terms: np.ndarray
    cells: np.ndarray
    impacts: np.ndarray


class Treap:
    """A treap deserialized for traversal. Cells are numbered in level order, with the root as 0."""

    def __init__(self, serialized: bytes | memoryview):
        self._bytes = np.frombuffer(serialized, np.uint8)
        self._read = 1
        self.height = int(self._bytes[0])
        levels = []
        while self._read < len(self._bytes):
            count, delta_bits = struct.unpack_from(
                _LEVEL_HEADER_FORMAT, self._bytes, self._read
            )
            self._read += struct.calcsize(_LEVEL_HEADER_FORMAT)
            shift = self.height - len(levels)
            levels.append(
                [self._unpack(count, bits) for bits in (4, shift, shift, delta_bits)]
            )
        quadrants, self._rows, self._columns, self._drops = map(
            np.concatenate, zip(*levels)
        )
        self._quadrants = quadrants.astype(np.uint8)
        child_counts = np.bitwise_count(self._quadrants)
        self._first_child = 1 + child_counts.cumsum(dtype=np.int32) - child_counts
        self.highest = int(self._drops[0])

    def _unpack(self, count: int, width: int) -> np.ndarray:
        values = np.zeros(count, np.int32)
        size = (count + 7) // 8
        planes = self._bytes[self._read : self._read + width * size].reshape(
            width, size
        )
        self._read += planes.size
        for plane in planes[::-1]:
            values += values
            values += np.unpackbits(plane, count=count)
        return values

    def descend(
        self, paths: Paths, rows: np.ndarray, shifts: np.ndarray
    ) -> list[tuple[np.ndarray, Paths]]:
        """Advance paths into both halves of their ranges, each spanning ``2 ** shifts`` documents.

        Return (parent path indices, child paths) for the left half, then for the right.
        """
        is_point = paths.cells < 0
        cells = np.maximum(paths.cells, 0)
        quadrants = np.where(is_point, 0, self._quadrants[cells])
        bit_offsets = (rows >> shifts & 1).astype(np.uint8) * 2
        children = self._first_child[cells] + np.bitwise_count(
            quadrants & (1 << bit_offsets) - 1
        )
        quadrants >>= bit_offsets

        matched = np.flatnonzero(
            is_point | (self._rows[cells] == rows & (2 << shifts) - 1)
        )
        columns = np.where(
            is_point[matched], ~paths.cells[matched], self._columns[cells[matched]]
        )
        sides = columns >> shifts[matched] & 1

        halves = []
        for side in (0, 1):
            active = np.flatnonzero(quadrants & 1 << side != 0)
            child = children[active] + (quadrants[active] & side)
            parents = np.concatenate([matched[sides == side], active])
            order = np.argsort(parents, kind="stable")
            child_impacts = paths.impacts[active] - self._drops[child]
            impacts = np.concatenate(
                [paths.impacts[matched[sides == side]], child_impacts]
            )[order]
            next_cells = np.concatenate([~columns[sides == side], child])[order]
            parents = parents[order]
            halves.append((parents, Paths(paths.terms[parents], next_cells, impacts)))
        return halves


class _Ranges(NamedTuple):
    """Ranges of ``2 ** shifts`` documents from column ``firsts``, each with one item's paths."""

    items: np.ndarray
    firsts: np.ndarray
    shifts: np.ndarray
    bounds: np.ndarray
    path_starts: np.ndarray
    path_counts: np.ndarray

    def take(self, indices: np.ndarray) -> _Ranges:
        return _Ranges(*(column[indices] for column in self))


class _PathPool:
    """An append-only buffer holding the paths of all ranges in one search."""

    def __init__(self) -> None:
        self._table = np.empty((len(Paths._fields), 1 << 16), np.int32)
        self._used = 0

    def add(self, paths: Paths) -> int:
        start, self._used = self._used, self._used + len(paths.terms)
        if self._used > self._table.shape[1]:
            resized = np.empty((len(paths), 2 * self._used), np.int32)
            resized[:, :start] = self._table[:, :start]
            self._table = resized
        for buffer, column in zip(self._table, paths):
            buffer[start : self._used] = column
        return start

    def take(self, indices: np.ndarray) -> Paths:
        return Paths(*(column.take(indices) for column in self._table))


class TopKRanking:
    """The running top ``k`` documents for each query item, across any number of treaps.

    A document's score is the sum of weight times impact over the item's terms. ``term_items`` maps
    each term to its item and must be sorted ascending. Ties go to the smaller document id, and a
    score of 0 means no hit.
    """

    def __init__(
        self, term_items: np.ndarray, weights: np.ndarray, num_items: int, k: int
    ):
        self._owners, self._weights = term_items, weights
        self.scores = np.zeros((num_items, k), np.int64)
        self.doc_ids = np.full((num_items, k), np.iinfo(np.int64).min)
        self.ranges_opened = 0

    def search(self, treap: Treap, rows: np.ndarray, doc_ids: np.ndarray) -> None:
        """Search a treap and merge its hits into the top k.

        ``rows`` holds each term's row, or -1 if absent. ``doc_ids`` holds each column's document
        id, in ascending order. Each step splits every item's ranges with the highest upper bounds
        and prunes those that cannot beat its k-th hit. A single document's bound is its score.
        """
        pool = _PathPool()
        terms = np.flatnonzero(rows >= 0)
        root_paths = Paths(
            terms, np.zeros_like(terms), np.full(len(terms), treap.highest)
        )
        items, *stats = self._gather(pool, root_paths, self._owners[terms])
        queue = _Ranges(
            items, np.zeros_like(items), np.full(len(items), treap.height), *stats
        )
        while len(queue.items):
            order, ranks = _rank_within_groups(queue.items, -queue.bounds)
            is_selected = ranks < RANGES_PER_STEP
            selected = queue.take(order[is_selected])
            deferred = queue.take(order[~is_selected])
            halves = self._halves(treap, pool, selected, rows)
            queue = _Ranges(*map(np.concatenate, zip(*halves, deferred)))
            hits = queue.take(
                np.flatnonzero(self._may_enter(queue, doc_ids) & (queue.shifts == 0))
            )
            self._admit(hits.items, hits.bounds, doc_ids[hits.firsts])
            queue = queue.take(
                np.flatnonzero(self._may_enter(queue, doc_ids) & (queue.shifts > 0))
            )

    def _halves(
        self, treap: Treap, pool: _PathPool, ranges: _Ranges, rows: np.ndarray
    ) -> list[_Ranges]:
        self.ranges_opened += len(ranges.items)
        range_ids, path_indices = expand_ranges(ranges.path_starts, ranges.path_counts)
        paths = pool.take(path_indices)
        shifts = ranges.shifts.astype(np.int32) - 1
        children = treap.descend(paths, rows[paths.terms], shifts[range_ids])
        halves = []
        for side, (source_indices, child_paths) in enumerate(children):
            parents, *stats = self._gather(pool, child_paths, range_ids[source_indices])
            start_columns = ranges.firsts[parents] + (side << shifts[parents])
            halves.append(
                _Ranges(ranges.items[parents], start_columns, shifts[parents], *stats)
            )
        return halves

    def _gather(
        self, pool: _PathPool, paths: Paths, group_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Store paths and return each group's id, score upper bound, path offset and path count.

        A term's first path comes from its largest cell, so it has the term's maximum impact.
        """
        starts = _run_starts(group_ids)
        is_max = np.zeros(len(group_ids), bool)
        is_max[1:] = paths.terms[1:] != paths.terms[:-1]
        is_max[starts] = True
        bounds = np.add.reduceat(
            self._weights[paths.terms] * (paths.impacts * is_max), starts
        )
        counts = np.diff(starts, append=len(group_ids))
        return [group_ids[starts], bounds, pool.add(paths) + starts, counts]

    def _may_enter(self, ranges: _Ranges, doc_ids: np.ndarray) -> np.ndarray:
        kth_score = self.scores[ranges.items, -1]
        kth_doc_id = self.doc_ids[ranges.items, -1]
        return ranges.bounds + (doc_ids[ranges.firsts] < kth_doc_id) > kth_score

    def _admit(
        self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        updated = np.unique(items)
        k = self.scores.shape[1]
        scores = np.append(self.scores[updated], scores)
        doc_ids = np.append(self.doc_ids[updated], doc_ids)
        order, ranks = _rank_within_groups(
            np.append(np.repeat(updated, k), items), -scores, doc_ids
        )
        top_k = order[ranks < k].reshape(-1, k)
        self.scores[updated], self.doc_ids[updated] = scores[top_k], doc_ids[top_k]


def _rank_within_groups(
    groups: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by group and keys, and each sorted row's 0-based rank in its group."""
    order = np.lexsort([*reversed(keys), groups])
    starts = _run_starts(groups[order])
    return order, np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
