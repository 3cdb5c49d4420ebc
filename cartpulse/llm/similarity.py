"""Similarity settings and task-local steps for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    concat_ranges,
    slice_by_size,
    segment_sums,
)
from cartpulse.llm.dart_minhash import count_shingles, compute_signatures

# Shingles and DartMinHash darts use far more memory than the source texts.
TEXT_BLOCK_BYTES = 1 << 20

_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the LSH parameters for candidate generation.

    With the defaults, the false negative rate is about 1 in 7,000 for pairs at the threshold, and
    1 in three million at 0.85. Pairs below the threshold are never linked. A lower threshold needs
    more or shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def coordinates(self) -> int:
        """The signature length, with one byte stored per coordinate."""
        return self.bands * self.band_size

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the MinHash signature of each text."""
        signatures = compute_signatures(
            count_shingles(texts, self.shingle_words), self.coordinates
        )
        return [
            to_binary_array(
                signatures.astype(np.uint8), np.full(len(texts), self.coordinates)
            )
        ]

    def shingles(self, nodes: pa.Array, labels: pa.Array, texts: pa.Array) -> tuple:
        """Return one row per shingle of each text, with weights normalized per text."""
        shingle_sets = count_shingles(texts, self.shingle_words)
        sizes = np.diff(shingle_sets.offsets)
        weights = shingle_sets.weights / np.repeat(
            segment_sums(shingle_sets.weights, sizes), sizes
        )
        return (
            np.repeat(nodes, sizes),
            np.repeat(labels, sizes),
            shingle_sets.elements.view(int),
            weights,
        )

    def screen(
        self, tiles: pa.Array, signatures: pa.Array, *columns: pa.Array
    ) -> tuple:
        """Return the rows in each tile's candidate pairs, with the candidates of each probe row.

        A pair is kept only in its first matching band, and only if its signature similarity is at
        most four standard deviations below the threshold.
        """
        tile, band, node, label, is_active, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in (tiles, *columns)
        )
        signature_matrix = flatten_bytes(signatures)[0].reshape(-1, self.coordinates)
        expected_matches = self.threshold * self.coordinates
        min_matches = expected_matches - 4 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )

        probe_rows = np.flatnonzero(is_probe)
        build_rows = np.flatnonzero(~is_probe)
        starts = np.searchsorted(tile[build_rows], tile[probe_rows])
        counts = np.searchsorted(tile[build_rows], tile[probe_rows], "right") - starts
        candidate_pairs = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
            a = np.repeat(probe_rows[batch], counts[batch])
            b = build_rows[concat_ranges(starts[batch], counts[batch])]
            should_compare = (label[a] != label[b]) & (
                ~is_active[b] | (node[a] < node[b])
            )
            pairs = np.stack([a[should_compare], b[should_compare]])
            matches = signature_matrix.take(pairs[0], axis=0) == signature_matrix.take(
                pairs[1], axis=0
            )
            is_candidate = matches.sum(axis=1, dtype=np.uint16) >= min_matches
            band_matches = (
                matches[is_candidate]
                .reshape(-1, self.bands, self.band_size)
                .all(axis=2)
            )
            pairs = pairs[:, is_candidate]
            candidate_pairs.append(
                pairs[:, band_matches.argmax(axis=1) == band[pairs[0]]]
            )

        a, b = np.concatenate(candidate_pairs, axis=1)
        rows = np.flatnonzero(np.bincount(np.append(a, b)))
        candidates = to_list_array(node[b], np.bincount(a, minlength=len(tile))[rows])
        return tile[rows], node[rows], label[rows], candidates

    def verify(
        self,
        _: pa.Array,
        nodes: pa.Array,
        labels: pa.Array,
        candidates: pa.Array,
        texts: pa.Array,
    ) -> np.ndarray:
        """Return edges connecting the labels of similar pairs, skipping pairs already connected."""
        shingle_sets = count_shingles(texts, self.shingle_words)
        label = labels.to_pylist()
        row_by_node = {node: row for row, node in enumerate(nodes.to_pylist())}
        components = _UnionFind()
        for a, candidate_nodes in enumerate(candidates.to_pylist()):
            for b in map(row_by_node.get, candidate_nodes):
                is_disconnected = components.lowest(label[a]) != components.lowest(
                    label[b]
                )
                if is_disconnected and shingle_sets.similarity(a, b) >= self.threshold:
                    components.join(label[a], label[b])
        return components.stars()


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to one star per connected component, rooted at its lowest label."""
    components = _UnionFind()
    for batch in batches:
        for edge in zip(batch["source"].to_pylist(), batch["target"].to_pylist()):
            components.join(*edge)
    yield pa.record_batch(list(components.stars()), names=["source", "target"])


class _UnionFind:
    """Union-find over a bounded number of labels."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def lowest(self, label: int) -> int:
        while (parent := self._parent.get(label)) is not None:
            self._parent[label] = self._parent.get(parent, parent)
            label = parent
        return label

    def join(self, left: int, right: int) -> None:
        low, high = sorted((self.lowest(left), self.lowest(right)))
        if low != high:
            self._parent[high] = low

    def stars(self) -> np.ndarray:
        labels = list(self._parent)
        return np.array([[self.lowest(label) for label in labels], labels], np.int64)
