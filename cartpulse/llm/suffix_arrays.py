"""Task-local steps of repeat detection: splitting texts into segments and scanning their suffixes.

A *window* is a string of the minimum repeat length. Its *anchor* (minimizer) is the lowest hash
among its substrings of half that length, so equal windows have equal anchors, and adjacent windows
usually share one. A *segment* is the text covered by a run of windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartpulse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_runs,
)

# Sentinel used when there is no preceding byte (start of a string) or the preceding bytes differ.
DIVERSE = -1

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset, size in bytes and anchor."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        """Filter the segments by a boolean mask."""
        return self._make(values[mask] for values in self)

    def contents(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the bytes of each segment."""
        matrix, mask = _to_padded_matrix(
            data, offsets[self.text] + self.start, self.size
        )
        return to_binary_array(matrix[mask], self.size)


class Repeats(NamedTuple):
    """The ``length`` and ``count`` of each repeat, and all occurrences grouped by repeat."""

    length: np.ndarray
    count: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return short strings as rows of a matrix wider than the longest, plus a validity mask."""
    width = int(sizes.max(initial=0)) + 1
    matrix = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return matrix, np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    width = next(width for width in (8, 4, 2, 1) if width <= length)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    words = (words.astype(np.uint64) + GOLDEN_GAMMA) * GOLDEN_GAMMA
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for shift in (*range(0, length - width, width), length - width):
        hashes += words[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _find_anchor_runs(
    data: np.ndarray, window: int, hashes_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of windows with the same anchor."""
    positions, anchors = [], []
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        min_hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window],
            window - hashes_per_window + 1,
        )
        covered = 1
        while step := min(covered, hashes_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        # Chunks overlap by one window, which is reported by the earlier chunk.
        run_starts = find_runs(min_hashes)[0][1 if chunk_start else 0 :]
        positions.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])
    return np.concatenate(positions), mix64(np.concatenate(anchors)).view(np.int64)


def split_into_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Assign every window of every text to exactly one segment, at most 1.5 windows long."""
    if len(data) < window:
        return Segments(*np.zeros((4, 0), np.int64))
    hashes_per_window = window // 2 + 1
    run_starts, anchors = _find_anchor_runs(data, window, hashes_per_window)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    counts[starts >= window_ends[text_idx]] = 0

    # Only periodic text keeps the same anchor for more than ``hashes_per_window`` windows.
    segments_per_run = -(-counts // hashes_per_window)
    run_idx = get_parent_indices(segments_per_run)
    offset_in_run = hashes_per_window * concat_ranges(0, segments_per_run)
    starts = starts[run_idx] + offset_in_run
    text_idx = text_idx[run_idx]
    sizes = np.minimum(counts[run_idx] - offset_in_run, hashes_per_window) + window - 1
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return Segments(text_idx, starts - offsets[text_idx], sizes, anchors)


def split_by_window(
    segments: Segments,
    mask: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
) -> Segments:
    """Split the selected segments into one per window, using the window's hash as the anchor."""
    if not mask.any():
        return segments
    counts = segments.size[mask] - window + 1
    text_idx = np.repeat(segments.text[mask], counts)
    start = concat_ranges(segments.start[mask], counts)
    anchor = mix64(_hash_substrings(data, window)[offsets[text_idx] + start]).view(
        np.int64
    )
    window_segments = Segments(text_idx, start, np.full(len(text_idx), window), anchor)
    return Segments(*map(np.append, segments.where(~mask), window_segments))


def left_diverse_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).

    For each sorted suffix, ``lcp`` holds the length of its longest common prefix with the next one
    (0 for the last) and ``preceding_bytes`` holds the byte to its left. An interval's prefix cannot
    be extended to the right. If its suffixes also differ on the left, it is a maximal repeat, and
    its length, first suffix index and suffix count are yielded.
    """
    stack = []
    depth, interval_start, left_byte = 0, 0, DIVERSE
    for index, (next_lcp, child_byte) in enumerate(zip(lcp, preceding_bytes)):
        child_start = index
        while next_lcp < depth:
            if left_byte != child_byte:
                child_byte = DIVERSE
            if child_byte == DIVERSE:
                yield depth, interval_start, index + 1 - interval_start
            child_start = interval_start
            depth, interval_start, left_byte = stack.pop()
        if next_lcp > depth:
            stack.append((depth, interval_start, left_byte))
            depth = next_lcp
            interval_start = child_start
            left_byte = child_byte
        elif left_byte != child_byte:
            left_byte = DIVERSE


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of short suffixes, and each one's LCP length with its successor."""
    padded = np.multiply(*_to_padded_matrix(data, starts, sizes))
    order = np.lexsort((sizes, padded.view(f"S{padded.shape[1]}").ravel()))
    padded, sizes = padded[order], sizes[order]
    mismatches = padded[:-1] != padded[1:]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[:-1], sizes[1:]))
    return order, lcp


def find_maximal_repeats(
    strings: pa.Array, has_duplicate: np.ndarray, window: int
) -> Repeats:
    """Find the maximal repeats of at least ``window`` bytes.

    The strings must be distinct, short and at least one window long. A string flagged in
    ``has_duplicate`` counts as a repeat in its entirety, even if it occurs in no other string.
    """
    data, offsets = flatten_bytes(strings)
    counts = np.diff(offsets) - window + 1
    # Add only the first suffix of a duplicate: its other suffixes could all be extended to the left.
    string_idx = np.append(get_parent_indices(counts), np.flatnonzero(has_duplicate))
    starts = np.append(concat_ranges(offsets[:-1], counts), offsets[:-1][has_duplicate])

    # Skip suffixes whose first window has a unique hash: they cannot be in a deep enough interval.
    hashes = _hash_substrings(data, window)[starts]
    hash_order = np.argsort(hashes)
    _, hash_counts = find_runs(hashes[hash_order])
    suffixes = hash_order[np.repeat(hash_counts > 1, hash_counts)]

    sizes = offsets[string_idx[suffixes] + 1] - starts[suffixes]
    order, lcp = _sort_suffixes(data, starts[suffixes], sizes)
    suffixes = suffixes[order]
    string_idx = string_idx[suffixes]
    starts = starts[suffixes]
    offset = starts - offsets[string_idx]
    lcp[lcp < window] = 0
    preceding_bytes = np.where(offset > 0, data[starts - 1].astype(np.int64), DIVERSE)

    intervals = left_diverse_intervals(lcp.tolist(), preceding_bytes.tolist())
    length, interval_starts, count = np.fromiter(intervals, (np.int64, 3)).T
    occurrence_idx = concat_ranges(interval_starts, count)
    is_original = suffixes[occurrence_idx] < counts.sum()
    count = np.bincount(get_parent_indices(count)[is_original], minlength=len(count))
    return Repeats(
        length,
        count,
        string_idx[occurrence_idx[is_original]],
        offset[occurrence_idx[is_original]],
    )
