"""Constant-time longest common extension (LCE) queries on a sequence.

The longest common prefix of two suffixes is as long as the string depth of their lowest common
ancestor (LCA) in the suffix tree. The tree is built as in Ukkonen, "On-line Construction of Suffix
Trees" (1995), and LCAs are found by range minimum queries over its Euler tour, as in Bender and
Farach-Colton, "The LCA Problem Revisited" (2000).

Internal nodes are numbered from 0, the root. The leaf for the suffix starting at ``i`` is ``~i``.
"""

from collections.abc import Sequence

import numpy as np

_ROOT = 0
_END_MARK = -1

Children = list[dict[int, int]]


class SuffixTree:
    """Suffix tree over n non-negative integers. Suffixes start at 0 to n; the last one is empty.

    Attributes:
        ranks: the lexicographic rank of each suffix.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        children, depths = _build_tree([*symbols, _END_MARK])
        tour = np.array(_euler_tour(children))
        leaves = np.flatnonzero(tour < 0)
        self.ranks = np.empty(len(leaves), np.int64)
        self.ranks[~tour[leaves]] = np.arange(len(leaves))

        # Only leaves are queried, so the minimum depth between consecutive leaves is sufficient.
        tour_depths = np.where(tour < 0, len(symbols), np.array(depths)[tour.clip(0)])
        self._minima = _build_sparse_table(np.minimum.reduceat(tour_depths, leaves))

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of the suffixes at each pair of distinct positions."""
        low = np.minimum(self.ranks[left], self.ranks[right])
        high = np.maximum(self.ranks[left], self.ranks[right])
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _build_tree(symbols: list[int]) -> tuple[Children, list[int]]:
    """Return each internal node's children, keyed by first symbol, and its string depth.

    ``suffix`` is the first suffix without a leaf, and ``node`` is an internal node on its path. An
    edge label is read from the suffix at the ``start`` position of the edge's child node.
    """
    children = [{}]
    depths = [0]
    starts = [0]
    suffix_links = [_ROOT]
    node, suffix = _ROOT, 0
    for end, symbol in enumerate(symbols):
        unlinked_node = None
        while suffix <= end:
            match_length = end - suffix
            edge_symbol = symbols[suffix + depths[node]]
            branch_node = node
            child = children[node].get(edge_symbol)
            if child is not None:
                if child > 0 and depths[child] <= match_length:
                    node = child
                    continue
                start = starts[child] if child > 0 else ~child
                if symbols[start + match_length] == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = node
                    break
                branch_node = children[node][edge_symbol] = len(children)
                children.append({symbols[start + match_length]: child})
                depths.append(match_length)
                starts.append(start)
                suffix_links.append(_ROOT)
            children[branch_node][symbol] = ~suffix
            if unlinked_node:
                suffix_links[unlinked_node] = branch_node
            unlinked_node = None if child is None else branch_node
            node, suffix = suffix_links[node], suffix + 1
    return children, depths


def _euler_tour(children: Children) -> list[int]:
    """Return the tree's Euler tour in lexicographic order. Clears ``children`` in place."""
    tour, stack = [], [_ROOT]
    while stack:
        node = stack.pop()
        tour.append(node)
        if node >= 0 and (node_children := children[node]):
            for symbol in sorted(node_children, reverse=True):
                stack += node, node_children[symbol]
            node_children.clear()
    return tour


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table where entry ``[k, i]`` is the minimum of ``values[i : i + 2**k]``."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        prev_row = table[level - 1]
        half = 1 << (level - 1)
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table
