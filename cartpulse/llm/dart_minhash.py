"""Computes weighted MinHash signatures of texts with DartMinHash (Christiani, 2020).

Each element has a (weight, rank) plane in which hashing generates pseudorandom points, called
darts, at a rate of one per unit area. A dart hits a weighted set if its weight is below the
element's weight in that set. Each dart maps to one signature coordinate, which keeps the hit with
the lowest rank. The probability that two sets match in a coordinate therefore equals their weighted
Jaccard similarity.

Each plane is divided into regions that double in size along both axes, and each region into cells
of unit area. Only cells that can contain low-rank hits are visited, so a signature of k coordinates
takes O(k log k + elements) time rather than O(k * elements).
"""

from __future__ import annotations

import math
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartpulse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_by_size,
    split_words,
    segment_sums,
)

# Maps a 16-bit hash to a cell's dart count using the inverse CDF of a Poisson(1) distribution.
_POISSON_TABLE = np.searchsorted(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12))),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Sized so that the working arrays roughly fit in the CPU cache.
_DARTS_PER_BATCH = 1 << 17


class WeightedSets(NamedTuple):
    """Non-empty sets in CSR layout: 64-bit elements sorted per set, positive weights and offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def similarity(self, index_a: int, index_b: int) -> float:
        """Return the exact weighted Jaccard similarity of the sets at the two indices."""
        a, b = (slice(self.offsets[i], self.offsets[i + 1]) for i in (index_a, index_b))
        positions = np.searchsorted(self.elements[b][:-1], self.elements[a])
        min_weights = np.minimum(self.weights[a], self.weights[b][positions])
        intersection = min_weights @ (self.elements[a] == self.elements[b][positions])
        return intersection / (
            self.weights[a].sum() + self.weights[b].sum() - intersection
        )


def count_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` lowercased words, weighted by count.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words = split_words(texts)
    vocab = (
        pc.utf8_lower(words.distinct)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
    # Zero padding between texts completes the shingles of short texts.
    starts = counts_to_offsets(words.counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.places]
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(words.counts - shingle_size + 1, 1)
    shingles = rolling_hashes[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts, append=len(shingles))
    return WeightedSets(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature row per set, with a hash of the lowest-rank hit in each coordinate."""
    sizes = np.diff(sets.offsets)
    total_weights = segment_sums(sets.weights, sizes)
    min_ranks = np.full((len(sizes), num_hashes), np.inf)
    # This many hits fill every coordinate for about 7 in 8 sets. The rest retry with twice as many.
    num_hits = math.ceil(num_hashes * (math.log(num_hashes) + 2))
    while len(pending := np.flatnonzero(np.isinf(min_ranks).any(axis=1))):
        for batch in (
            pending[part]
            for part in slice_by_size(sizes[pending] + num_hits, _DARTS_PER_BATCH)
        ):
            indices = concat_ranges(sets.offsets[batch], sizes[batch])
            rows = np.repeat(batch, sizes[batch])
            targets = _DartTargets(
                rows,
                sets.elements[indices],
                sets.weights[indices],
                num_hits / total_weights[rows],
            )
            _throw_darts(targets, min_ranks)
        num_hits *= 2
    return mix64(min_ranks.view(np.uint64))


class _DartTargets(NamedTuple):
    """Set elements, each with its signature row and the weight and rank limits for a hit."""

    row: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    max_rank: np.ndarray

    def where(self, mask: np.ndarray) -> _DartTargets:
        return self if mask.all() else self._make(values[mask] for values in self)


def _throw_darts(targets: _DartTargets, min_ranks: np.ndarray) -> None:
    """Update ``min_ranks`` in place with the hits from every region that overlaps a target."""
    for weight_level in count():
        targets = active_targets = targets.where(targets.weight > 2**weight_level - 1)
        if not len(targets.row):
            return
        for rank_level in count():
            active_targets = active_targets.where(
                active_targets.max_rank > 2**rank_level - 1
            )
            if not len(active_targets.row):
                break
            _throw_darts_in_region(active_targets, weight_level, rank_level, min_ranks)


def _throw_darts_in_region(
    targets: _DartTargets, weight_level: int, rank_level: int, min_ranks: np.ndarray
) -> None:
    # The region starts at (width - 1, height - 1). Its grid has ``height`` columns, ``width`` rows.
    width, height = 2**weight_level, 2**rank_level
    x_limit = (targets.weight - (width - 1)) * (height / width)
    y_limit = (targets.max_rank - (height - 1)) * (width / height)
    num_cols = np.minimum(np.ceil(x_limit), height).astype(np.int64)
    num_rows = np.minimum(np.ceil(y_limit), width).astype(np.int64)

    target_idx = get_parent_indices(num_cols)
    cell_col = concat_ranges(0, num_cols)
    parent_idx = get_parent_indices(num_rows[target_idx])
    cell_row = concat_ranges(0, num_rows[target_idx])
    target_idx = target_idx[parent_idx]
    cell_col = cell_col[parent_idx]
    cell_id = (cell_col * width + cell_row) << 12 | weight_level << 6 | rank_level
    seeds = mix64(
        targets.element[target_idx] ^ (cell_id + 1).view(np.uint64) * GOLDEN_GAMMA
    )

    dart_counts = _POISSON_TABLE[(seeds >> np.uint64(48)).view(np.int64)]
    cell_idx = get_parent_indices(dart_counts)
    darts = mix64(
        seeds[cell_idx] + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    x = cell_col[cell_idx] + (darts.view(np.int64) & 0xFFFFFF) * 2.0**-24
    y = cell_row[cell_idx] + (darts >> np.uint64(24)).view(np.int64) * 2.0**-40
    target_idx = target_idx[cell_idx]
    hit_idx = np.flatnonzero((x < x_limit[target_idx]) & (y < y_limit[target_idx]))

    num_hashes = min_ranks.shape[1]
    coordinate = (darts[hit_idx] * GOLDEN_GAMMA >> np.uint64(32)).view(
        np.int64
    ) * num_hashes >> 32
    ranks = (height - 1) + y[hit_idx] * (height / width)
    np.minimum.at(
        min_ranks.reshape(-1),
        targets.row[target_idx[hit_idx]] * num_hashes + coordinate,
        ranks,
    )
