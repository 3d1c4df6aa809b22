"""An R-tree over count vectors, used for set similarity self-joins within a single task.

Each set's tokens are hashed into buckets, and the set is represented by its vector of bucket counts. The intersection
size of two sets is at most the sum of their element-wise minima. A node's upper corner bounds every vector in its
subtree, so the same bound on two corners prunes all pairs between two nodes at once. See Zhang, Li, Wang, Zhang, Xing
and Yuan, "An efficient framework for exact set similarity search using tree structure indexes" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets, parent_indices, ranges, run_offsets

GROUPS = 256
FANOUT = 8

# Number of node pairs expanded at a time, which bounds the join's memory usage.
_NODE_PAIRS_PER_BATCH = 512


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check whether an intersection size and a sum of set sizes give a Jaccard similarity of at least `min_percent`."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


class TokenSets:
    """Sets of 64-bit tokens, stored as a flat array with offsets."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.tokens = tokens
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self._numbers = np.unique(tokens, return_inverse=True)[1]

    def count_vectors(self) -> np.ndarray:
        """Return each set's vector of token counts per hash bucket."""
        flat_indices = parent_indices(self.offsets) * GROUPS + (
            self.tokens % GROUPS
        ).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(self.sizes) * GROUPS)
        return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, GROUPS)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each given pair of sets."""
        intersection_sizes = np.zeros(len(left), np.int64)
        in_left_set = np.zeros(len(self.tokens), bool)
        order = np.argsort(left, kind="stable")
        for start, stop in pairwise(run_offsets(left[order]).tolist()):
            pairs = order[start:stop]
            left_id, right_ids = left[pairs[0]], right[pairs]
            left_tokens = self._numbers[
                self.offsets[left_id] : self.offsets[left_id + 1]
            ]
            in_left_set[left_tokens] = True
            hits = in_left_set[
                self._numbers[ranges(self.offsets[right_ids], self.sizes[right_ids])]
            ]
            intersection_sizes[pairs] = np.diff(
                lengths_to_offsets(hits)[lengths_to_offsets(self.sizes[right_ids])]
            )
            in_left_set[left_tokens] = False
        return intersection_sizes


@dataclass(frozen=True)
class _Level:
    """The bounding boxes of the nodes at one tree level, limited to the bounds that the join needs."""

    upper_corner: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.least_size), FANOUT)
        return _Level(
            np.maximum.reduceat(self.upper_corner, starts),
            np.minimum.reduceat(self.least_size, starts),
            np.maximum.reduceat(self.most_size, starts),
            np.minimum.reduceat(self.first_cell, starts),
            np.maximum.reduceat(self.last_cell, starts),
        )

    def surviving(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that may still contain a similar pair of sets. Assumes `left <= right`."""
        max_overlap = np.minimum(self.most_size[left], self.most_size[right])
        size_sum = self.least_size[left] + self.least_size[right]
        in_range = (
            self.last_cell[left] >= self.first_cell[right]
        ) & meets_jaccard_threshold(max_overlap, size_sum, min_percent)
        left, right = left[in_range], right[in_range]
        overlap_bound = np.minimum(
            self.upper_corner[left], self.upper_corner[right]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = meets_jaccard_threshold(
            overlap_bound, size_sum[in_range], min_percent
        )
        return left[is_candidate], right[is_candidate]


class CountTree:
    """A bulk-loaded R-tree over non-empty sets. Each set belongs to a cell and is only paired within that cell."""

    def __init__(self, sets: TokenSets, cells: np.ndarray) -> None:
        points = sets.count_vectors()
        order = self._order = _sort_tile_order(points, sets.sizes, cells)
        self._levels = [
            _Level(
                points[order],
                sets.sizes[order],
                sets.sizes[order],
                cells[order],
                cells[order],
            )
        ]
        while len(self._levels[-1].least_size) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(self, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct set pairs whose count vectors could meet the threshold, with no false negatives."""
        root = np.zeros(1, np.int64)
        leaf_pairs = [
            (root[:0], root[:0]),
            *self._descend(len(self._levels) - 1, root, root, min_percent),
        ]
        left, right = map(np.concatenate, zip(*leaf_pairs, strict=True))
        return self._order[left[left < right]], self._order[right[left < right]]

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> Iterator[tuple]:
        left, right = self._levels[height].surviving(left, right, min_percent)
        if height == 0:
            yield left, right
            return
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        for start in range(0, len(left), _NODE_PAIRS_PER_BATCH):
            left_children = (
                left[start : start + _NODE_PAIRS_PER_BATCH, None] * FANOUT
                + left_offsets
            ).ravel()
            right_children = (
                right[start : start + _NODE_PAIRS_PER_BATCH, None] * FANOUT
                + right_offsets
            ).ravel()
            is_valid = (left_children <= right_children) & (
                right_children < len(self._levels[height - 1].least_size)
            )
            yield from self._descend(
                height - 1,
                left_children[is_valid],
                right_children[is_valid],
                min_percent,
            )


def _sort_tile_order(
    points: np.ndarray, sizes: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return the sort-tile order: split the sets into slabs by cell and size, then sort each along its widest axis."""
    order = np.lexsort((sizes, cells))
    slabs = np.arange(len(order)) // FANOUT**2
    starts = run_offsets(slabs)[:-1]
    sort_axes = (
        np.maximum.reduceat(points[order], starts)
        - np.minimum.reduceat(points[order], starts)
    ).argmax(axis=1)
    return order[np.lexsort((points[order, sort_axes[slabs]], slabs, cells[order]))]
