"""Jaccard similarity join of two blocks of sets, using a dual traversal of signature trees.

A leaf is the bitmap of a set's tokens. An internal node stores the bitwise OR of the bitmaps below
it and the range of their set sizes. The intersection of two nodes is an upper bound on the overlap
of every pair of sets below them, so a node pair that cannot reach the threshold is pruned along
with all its descendants.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from crivo.llm.batches import Ragged

FAN_OUT = 4

_CELLS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of a tree. Node ``i`` has parent ``i // FAN_OUT`` one level up."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        first_children = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, first_children),
            np.minimum.reduceat(self.smallest, first_children),
            np.maximum.reduceat(self.largest, first_children),
        )


def find_similar_sets(
    sets: Ragged, sizes: np.ndarray, threshold: Fraction, split: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and overlap of each pair that meets the threshold.

    If ``split`` is given, the sets before that index are joined with the remaining sets; otherwise
    this is a self-join. ``sets`` may omit tokens unique to one set, but ``sizes`` must still count
    them. Pruning is most effective when similar sets are adjacent.
    """
    bitmaps = _build_bitmaps(sets)
    sides = [slice(None)] * 2 if split is None else [slice(split), slice(split, None)]
    levels = [[Level(bitmaps[side], sizes[side], sizes[side]) for side in sides]]
    while max(map(len, levels[-1])) > 1:
        levels.append([level.parents() for level in levels[-1]])
    left, right, overlaps = _traverse(levels[::-1], threshold, mirrored=split is None)
    right += split or 0
    return left[left != right], right[left != right], overlaps[left != right]


def _traverse(
    levels: Sequence[Sequence[Level]], threshold: Fraction, mirrored: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Descend both trees in lockstep. At the leaves, the overlap and union bounds are exact."""
    left = right = overlaps = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in levels:
        left = (FAN_OUT * left[:, None] + left_child).ravel()
        right = (FAN_OUT * right[:, None] + right_child).ravel()
        is_valid = (
            (left < len(left_level))
            & (right < len(right_level))
            & ((left <= right) | (not mirrored))
        )
        left, right = left[is_valid], right[is_valid]

        common_bits = _common_bits(left_level.bitmaps, left, right_level.bitmaps, right)
        max_overlap = np.minimum(
            common_bits,
            np.minimum(left_level.largest[left], right_level.largest[right]),
        )
        min_size_sum = np.maximum(left_level.smallest[left], max_overlap) + np.maximum(
            right_level.smallest[right], max_overlap
        )
        is_candidate = (
            max_overlap * threshold.denominator
            >= (min_size_sum - max_overlap) * threshold.numerator
        )
        left = left[is_candidate]
        right = right[is_candidate]
        overlaps = max_overlap[is_candidate]
    return left, right, overlaps


def _build_bitmaps(sets: Ragged) -> np.ndarray:
    """Build a bitmap per set. Each shared token gets its own bit, so overlap counts are exact."""
    _, tokens, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[tokens] > 1
    bits = (np.cumsum(frequencies > 1) - 1)[tokens[is_shared]]
    bitmaps = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.int64)
    cells = sets.owners()[is_shared] * bitmaps.shape[1] + bits // 64
    np.add.at(bitmaps.ravel(), cells, 1 << (bits % 64))
    return bitmaps.view(np.uint64)


def _common_bits(
    one: np.ndarray, left: np.ndarray, other: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    chunk_size = max(_CELLS_PER_STEP // one.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(one[left[chunk]] & other[right[chunk]]).sum(
            axis=1
        )
    return counts
