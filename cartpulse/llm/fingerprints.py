"""Fingerprints texts using polynomial prefix hashes (Karp and Rabin, 1987).

Prefix sums of ``code point * base ** position``, modulo a prime, give the hash of any span in
constant time. Two spans can therefore be compared in O(1), and the longest common extension of two
positions is found by binary search. Two primes give a 62-bit hash, which makes accidental
collisions negligible but does not protect against adversarial input.

Each operator is a single scan with no shuffle. Positions are 0-based code point offsets, and null
text is treated as empty. Rows are processed independently and in full, regardless of id or length,
so equal texts get equal results and empty input produces empty output. Output columns replace
existing columns with the same names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartpulse.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_bytes,
    get_lengths,
    counts_to_offsets,
    get_parent_indices,
)
from cartpulse.llm.blocks import with_block_columns
from cartpulse.llm.columns import sanitize_text

# The two largest primes below 2 ** 31, each with an arbitrary base larger than any code point.
MODULI = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 911_382_323))

# This many ``code point * power`` terms can be summed in 63 bits without modular reduction.
_ROW_BYTES = 2048

# The prefix sums use 16 bytes per code point.
_BLOCK_BYTES = 1 << 20
_MATCH_SCHEMA = "struct<fingerprint:string, common_prefix:bigint, common_suffix:bigint, likeness:double>"


class _ModularPowers:
    """Powers of a base modulo a prime, using one small lookup table per digit of the exponent."""

    def __init__(self, base: int, prime: int) -> None:
        def build_table(factor: int) -> np.ndarray:
            products = accumulate(
                [factor] * (_ROW_BYTES - 1), lambda acc, x: acc * x % prime, initial=1
            )
            return np.fromiter(products, np.int64)

        self._prime = prime
        self._low, self._middle, self._high = (
            build_table(pow(base, _ROW_BYTES**n, prime)) for n in range(3)
        )

    def __getitem__(self, exponents: np.ndarray) -> np.ndarray:
        rows, low = np.divmod(exponents, _ROW_BYTES)
        upper = (
            self._middle[rows % _ROW_BYTES]
            * self._high[rows // _ROW_BYTES]
            % self._prime
        )
        return self._low[low] * upper % self._prime


_PRIME_FIELDS = [
    (p, _ModularPowers(base, p), _ModularPowers(pow(base, -1, p), p))
    for p, base in MODULI
]


class PrefixHashes:
    """Prefix hash arrays for a block of texts. Positions index into the concatenated texts.

    Each prefix sum is stored in two parts: the sum of all preceding rows and the sum within its row.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)[:-1]
        self.ends = self.starts + self.lengths
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        # A leading zero makes the prefix sums exclusive.
        digits = np.zeros((len(code_points) // _ROW_BYTES + 1, _ROW_BYTES), np.uint32)
        digits.ravel()[1 : len(code_points) + 1] = code_points + 1
        self._sums = []
        for prime, powers, _ in _PRIME_FIELDS:
            local_sums = digits * powers[np.arange(_ROW_BYTES)]
            np.cumsum(local_sums, axis=1, out=local_sums)
            row_factors = powers[np.arange(0, digits.size, _ROW_BYTES)]
            preceding_sums = counts_to_offsets(
                local_sums[:, -1] % prime * row_factors % prime
            )
            self._sums.append((preceding_sums, row_factors, local_sums.ravel()))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent content hash for each span."""
        hashes = np.zeros(len(starts), np.int64)
        bounds = np.stack([starts, starts + lengths])
        rows = bounds // _ROW_BYTES
        for (preceding_sums, row_factors, local_sums), (prime, _, inverses) in zip(
            self._sums, _PRIME_FIELDS
        ):
            start_sums, end_sums = (
                preceding_sums[rows] + local_sums[bounds] % prime * row_factors[rows]
            )
            hashes = (
                hashes << 31
                | (end_sums - start_sums) % prime * inverses[starts + 1] % prime
            )
        return hashes

    def fingerprints(self) -> pa.Array:
        """Return the length and hash of each full text, encoded as 24 hex digits."""
        pairs = zip(
            self.lengths.tolist(), self.span_hashes(self.starts, self.lengths).tolist()
        )
        return pa.array(
            [f"{length:08x}{value:016x}" for length, value in pairs], pa.string()
        )

    def positions(self, text_idx: np.ndarray, offsets: pa.Array) -> np.ndarray:
        """Convert per-text offsets to block positions, clipped to each text. Null is treated as 0."""
        return self.starts[text_idx] + np.clip(
            offsets.fill_null(0).to_numpy(), 0, self.lengths[text_idx]
        )


def _binary_search_lengths(
    predicate: Callable[[np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search for the largest length within each limit that passes ``predicate``."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = predicate(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _longest_common_extensions(
    a: PrefixHashes,
    starts_a: np.ndarray,
    b: PrefixHashes,
    starts_b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    return _binary_search_lengths(
        lambda n: a.span_hashes(starts_a, n) == b.span_hashes(starts_b, n), limits
    )


def _compare_texts(a: PrefixHashes, b: PrefixHashes) -> pa.Array:
    min_len = np.minimum(a.lengths, b.lengths)
    max_len = np.maximum(a.lengths, b.lengths)
    prefix_len = _longest_common_extensions(a, a.starts, b, b.starts, min_len)
    suffix_len = _binary_search_lengths(
        lambda n: a.span_hashes(a.ends - n, n) == b.span_hashes(b.ends - n, n), min_len
    )
    common_len = np.minimum(prefix_len + suffix_len, min_len)
    similarity = np.divide(
        common_len, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    return to_struct_array(
        fingerprint=b.fingerprints(),
        common_prefix=prefix_len,
        common_suffix=suffix_len,
        likeness=similarity,
    )


def with_fingerprints(
    docs_df: DataFrame, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare ``text`` with each of ``compare_cols``.

    Each compared column gets a ``<name>_match`` struct with its ``fingerprint``, the lengths
    ``common_prefix`` and ``common_suffix``, and ``likeness``: the fraction of the longer text that
    they cover. ``likeness`` is 1 if and only if the texts are equal, including when both are empty.
    """

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> list[pa.Array]:
        hashes = PrefixHashes(texts)
        return [
            hashes.fingerprints(),
            *(_compare_texts(hashes, PrefixHashes(other)) for other in other_texts),
        ]

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}_match` {_MATCH_SCHEMA}" for name in compare_cols),
        ]
    )
    inputs = [sanitize_text(name) for name in ("text", *compare_cols)]
    return with_block_columns(
        docs_df, inputs, compute_fingerprints, schema, _BLOCK_BYTES
    )


def with_span_hashes(docs_df: DataFrame, spans_col: str = "spans") -> DataFrame:
    """Add ``span_hashes``, with one hash per (``start``, ``end``) span in the array ``spans_col``.

    Spans with equal content get equal hashes regardless of position, so the hashes can serve as
    join keys across documents. Spans are clipped to the text. A null bound is treated as 0 and a
    null array as empty.
    """

    def hash_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list[pa.Array]:
        hashes = PrefixHashes(texts)
        counts = get_lengths(starts)
        start, end = (
            hashes.positions(get_parent_indices(counts), offsets.flatten())
            for offsets in (starts, ends)
        )
        return [
            to_list_array(hashes.span_hashes(start, np.maximum(end - start, 0)), counts)
        ]

    inputs = [sanitize_text(), col(spans_col)["start"], col(spans_col)["end"]]
    return with_block_columns(
        docs_df, inputs, hash_spans, "span_hashes array<bigint>", _BLOCK_BYTES
    )


def with_common_extensions(
    docs_df: DataFrame, other_col: str, pairs_col: str = "pairs"
) -> DataFrame:
    """Add ``extensions``, the longest common extension lengths of ``text`` and ``other_col``.

    ``pairs_col`` is an array of the (``start``, ``other_start``) positions to compare from.
    Positions are clipped to the text. A null position is treated as 0 and a null array as empty.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, starts: pa.Array, other_starts: pa.Array
    ) -> list[pa.Array]:
        a = PrefixHashes(texts)
        b = PrefixHashes(other_texts)
        counts = get_lengths(starts)
        rows = get_parent_indices(counts)
        starts_a = a.positions(rows, starts.flatten())
        starts_b = b.positions(rows, other_starts.flatten())
        limits = np.minimum(a.ends[rows] - starts_a, b.ends[rows] - starts_b)
        return [
            to_list_array(
                _longest_common_extensions(a, starts_a, b, starts_b, limits), counts
            )
        ]

    inputs = [
        sanitize_text(),
        sanitize_text(other_col),
        col(pairs_col)["start"],
        col(pairs_col)["other_start"],
    ]
    return with_block_columns(
        docs_df, inputs, compute_extensions, "extensions array<bigint>", _BLOCK_BYTES
    )
