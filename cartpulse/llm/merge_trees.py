"""Applies byte-pair merges with a segment tree over the ranks of adjacent pairs.

A leaf holds the rank of the pair that starts at its position, with the position in its low bits,
and each internal node holds the minimum of its children. The root is thus the leftmost pair of the
lowest rank. A merge updates three leaves, so a piece of n symbols takes O(n log n) steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from cartpulse.llm.arrays import counts_to_offsets, concat_ranges, segment_sums

_LOW_BITS = (1 << 31) - 1
_EMPTY = _NO_RANK = _LOW_BITS
_NO_MERGE = _NO_RANK << 32

# A forest with this many leaves fits in the CPU cache.
_FOREST_LEAVES = 1 << 16
# With fewer trees than this, the overhead of vectorization outweighs its benefit.
_FEW_TREES = 16


class MergeRules:
    """BPE merges as ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self.results = np.array([merged for _, _, merged in merges], np.int64)
        self._pairs = pd.Index(list(self.rank_of), dtype=np.int64)
        self._ranks = np.array([*self.rank_of.values(), _NO_RANK])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair of ids; a pair without a merge rule ranks last."""
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def apply(
        self, symbols: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece until no rule applies, and return the ids and the new counts."""
        symbols = symbols.astype(np.int64)
        starts = counts_to_offsets(counts)[:-1]
        # Each tree has an empty sentinel leaf on either side of its piece.
        heights = np.where(counts > 1, np.ceil(np.log2(counts + 2)), 0).astype(np.int64)
        for height in range(2, heights.max(initial=0) + 1):
            pieces = np.flatnonzero(heights == height)
            batch_size = max(1, _FOREST_LEAVES >> height)
            for batch in (
                pieces[i : i + batch_size] for i in range(0, len(pieces), batch_size)
            ):
                indices = concat_ranges(starts[batch], counts[batch])
                symbols[indices] = _MergeForest(
                    self, symbols[indices], counts[batch], height
                ).merged()
        is_present = symbols != _EMPTY
        return symbols[is_present].astype(np.int32), segment_sums(is_present, counts)


class _MergeForest:
    """A batch of equal-height segment trees, one per piece, stored level by level."""

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, counts: np.ndarray, height: int
    ) -> None:
        self._rules = rules
        self._places = indices = concat_ranges(
            (np.arange(len(counts)) << height) + 1, counts
        )
        positions = np.arange(len(counts) << height)
        self._before = positions - 1
        self._after = positions + 1
        self._symbols = np.full(len(positions), _EMPTY)
        self._symbols[indices] = symbols
        level = np.full(len(positions), _NO_MERGE)
        level[indices] = (
            rules.ranks(symbols, self._symbols[indices + 1]) << 32 | indices
        )
        self._levels = [level]
        for _ in range(height):
            self._levels.append(level := np.minimum(level[::2], level[1::2]))

    def merged(self) -> np.ndarray:
        """Apply all merges and return the symbols, each at the position of its leftmost input."""
        roots = self._levels[-1]
        while len(active_trees := np.flatnonzero(roots < _NO_MERGE)) >= _FEW_TREES:
            self._merge_once_in_each(roots[active_trees])
        for tree in active_trees.tolist():
            self._finish(tree)
        return self._symbols[self._places]

    def _merge_once_in_each(self, roots: np.ndarray) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        leaves = self._levels[0]
        left = roots & _LOW_BITS
        right = next_pos[left]
        symbols[left], symbols[right] = self._rules.results[roots >> 32], _EMPTY
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

        starts = np.concatenate([prev_pos[left], left])
        leaves[starts] = (
            self._rules.ranks(symbols[starts], symbols[next_pos[starts]]) << 32 | starts
        )
        leaves[right] = _NO_MERGE
        nodes = np.concatenate([starts, right])
        for child_level, parent_level in pairwise(self._levels):
            min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = min_keys

    def _finish(self, tree: int) -> None:
        """Apply all remaining merges of one tree using scalar operations."""
        arrays = (
            self._symbols,
            self._before,
            self._after,
            self._rules.results,
            *self._levels,
        )
        symbols, prev_pos, next_pos, merged_ids, *levels, roots = map(
            memoryview, arrays
        )
        while (root := roots[tree]) < _NO_MERGE:
            left = root & _LOW_BITS
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[root >> 32], _EMPTY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for node in (prev_pos[left], left, right):
                pair = symbols[node] << 32 | symbols[next_pos[node]]
                min_key = self._rules.rank_of.get(pair, _NO_RANK) << 32 | node
                for level in levels:
                    if level[node] == min_key:
                        break
                    level[node] = min_key
                    min_key = min(min_key, level[node ^ 1])
                    node >>= 1
                else:
                    roots[tree] = min_key
