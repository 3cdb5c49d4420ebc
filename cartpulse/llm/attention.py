"""A small causal self-attention network over subword ids, with manual backpropagation in NumPy.

A single attention head with a learned position bias attends over a window of embeddings. Its output
predicts the class of the next subword, and the subword's probability within that class comes from
corpus counts (Goodman, 2001). This class-based softmax gives a normalized distribution over the
full vocabulary and is cheap enough to train on and score every token of a corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartpulse.llm.arrays import (
    get_lengths,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)

# Sized so that a batch fits in the CPU cache.
_BATCH_TOKENS = 2048
# Scoring prepares and aggregates several batches at once to amortize NumPy call overhead.
SCORING_BATCH_TOKENS = 16 * _BATCH_TOKENS
_CACHE_LINE_BYTES = 64
# Logits up to this magnitude keep float32 sums of exponentials finite and positive.
_MAX_LOGIT = 60.0
# Attention logits this far below the max add nothing to a float32 sum, and underflow is very slow.
_MIN_ATTENTION_LOGIT = -80.0
# exp2 is cheaper than exp, so logits are scaled by this factor.
_LOG2_E = math.log2(math.e)
# Embeddings are updated with plain SGD, which needs a higher learning rate than Adam.
_EMBEDDING_LEARNING_RATE = 60.0
# Gradients grow with the embeddings, so without clipping one large update could cause divergence.
_MAX_EMBEDDING_GRADIENT = 1.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Windows after a text's first repeat ``overlap`` tokens as context."""

    width: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")


class Weights(NamedTuple):
    """Views of the non-embedding parameters. The key projection is folded into ``query``."""

    query: np.ndarray
    value: np.ndarray
    position: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Batch(NamedTuple):
    """One row per window, with its text index, input tokens, targets and loss mask (``counted``).

    ``targets`` are the next-token labels of the trailing inputs; earlier inputs are context only.
    """

    text: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def iter_window_batches(
    ids: pa.ListArray,
    end_id: int,
    window: int,
    overlap: int,
    batch_tokens: int = _BATCH_TOKENS,
) -> Iterator[Batch]:
    """Yield sliding-window batches in which each token, including EOS, is a target exactly once.

    ``end_id`` serves as both BOS and EOS. Tokens past the end of a text are never attended to.
    """
    lengths = get_lengths(ids)
    stream = np.insert(
        ids.flatten().to_numpy(), counts_to_offsets(lengths)[:-1], end_id
    )
    stream = np.pad(stream, (0, window + 1), constant_values=end_id)
    stream = sliding_window_view(stream, window + 1)
    stride = window - overlap
    batch_size = max(1, batch_tokens // window)
    num_later = np.maximum(-(-(lengths + 1 - window) // stride), 0)
    first_windows = (np.arange(len(lengths)), 0, 0)
    later_windows = (
        get_parent_indices(num_later),
        stride * concat_ranges(1, num_later),
        overlap,
    )
    for text_idx, offsets, context_len in (first_windows, later_windows):
        starts, ends = (
            counts_to_offsets(lengths + 1)[text_idx] + offsets,
            lengths[text_idx] + 1 - offsets,
        )
        loss_mask = np.arange(context_len, window) < ends[:, None]
        for rows in (
            slice(row, row + batch_size) for row in range(0, len(starts), batch_size)
        ):
            tokens = stream[starts[rows]]
            inputs = tokens[:, :-1].astype(int)
            targets = tokens[:, context_len + 1 :].astype(int)
            yield Batch(text_idx[rows], inputs, targets, loss_mask[rows])


@cache
def _ones(size: int, dtype: np.dtype) -> np.ndarray:
    return np.ones(size, dtype)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]) @ _ones(values.shape[-1], values.dtype)


def _repeat_along_rows(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Repeat one value per row to match ``like``. Faster than broadcasting for short rows."""
    return values.repeat(like.shape[-1]).reshape(like.shape)


def _empty_aligned(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that no SIMD load spans two lines."""
    nbytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(nbytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:nbytes]
        .view(dtype)
        .reshape(shape)
    )


def _buffer_view(buffer: np.ndarray, *shape: int) -> np.ndarray:
    return buffer.ravel()[: math.prod(shape)].reshape(shape)


def _project_rows(rows: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Multiply all windows by a square matrix in a single matmul. ``out`` must be contiguous."""
    np.matmul(rows.reshape(-1, len(matrix)), matrix, out=out.reshape(-1, len(matrix)))
    return out


def _matrix_gradient(
    inputs: np.ndarray, d_outputs: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    return np.add.reduce(np.matmul(inputs.swapaxes(1, 2), d_outputs, out=buffer))


def _softmax_numerators_inplace(
    logits: np.ndarray, mask: np.ndarray | float = 0.0, min_logit: float = -math.inf
) -> None:
    """Convert base-2 logits in place to the numerators of a softmax over the last axis.

    ``mask`` is ``-inf`` where the caller ignores the result. If any logit is extreme, each row's
    maximum is subtracted for numerical stability and the logits are clipped at ``min_logit``.
    """
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits += mask
        # With many short rows, it is faster to transpose before taking the maxima.
        logits -= _repeat_along_rows(
            logits.reshape(-1, logits.shape[-1]).T.copy().max(axis=0), logits
        )
        logits.clip(min_logit, 0, out=logits)
    np.exp2(logits, out=logits)


class AttentionNetwork:
    """Language model for a vocabulary with the given token ``counts``. The last id is EOS.

    Subwords of the same ``kind`` and similar frequency share a class. The untrained network
    approximates a unigram model. All trainable values are stored in the flat ``parameters`` array.
    """

    def __init__(
        self,
        counts: np.ndarray,
        kind: np.ndarray,
        shape: NetworkConfig = NetworkConfig(),
    ) -> None:
        self.shape, self.end_id = shape, len(counts) - 1
        width = shape.width
        window = shape.window
        num_classes = shape.classes
        probs = (counts + 0.01) / (counts + 0.01).sum()
        order = np.lexsort((-probs, kind))
        self.class_of = np.empty(len(counts), int)
        self.class_of[order] = (
            np.cumsum(probs[order]) - probs[order] / 2
        ) * num_classes
        self.class_of = np.minimum(self.class_of, num_classes - 1)
        class_probs = np.bincount(self.class_of, probs, num_classes)
        self._log_share_in_class = np.log10(probs / class_probs[self.class_of])

        projection_shape = (width, width)
        self._layout = [
            projection_shape,
            projection_shape,
            (window, window),
            (width, num_classes),
            (num_classes,),
        ]
        self._bounds = counts_to_offsets(
            [math.prod(dims) for dims in self._layout]
        ).tolist()
        num_params = self._bounds[-1] + len(counts) * width
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.15, num_params).astype(np.float32)
        )
        distance = np.subtract.outer(np.arange(window), np.arange(window))
        self.weights.position[:] = -0.5 * np.abs(distance - 1)
        self.weights.bias[:] = np.log(class_probs + 1e-9)

    @property
    def weights(self) -> Weights:
        """The non-embedding weights, as views into the start of ``parameters``."""
        specs = zip(self._bounds, self._bounds[1:], self._layout)
        return Weights(
            *(self.parameters[start:end].reshape(dims) for start, end, dims in specs)
        )

    @property
    def embeddings(self) -> np.ndarray:
        """The embedding matrix, one row per token id, as a view into the end of ``parameters``."""
        return self.parameters[self._bounds[-1] :].reshape(-1, self.shape.width)

    def score(self, ids: pa.ListArray) -> np.ndarray:
        """Return the log10 probability of each token sequence, including a final EOS."""
        scores, config = np.zeros(len(ids)), self.shape
        for batch in iter_window_batches(
            ids, self.end_id, config.window, config.overlap, SCORING_BATCH_TOKENS
        ):
            np.add.at(
                scores,
                batch.text,
                _row_sums(self.log_probabilities(batch) * batch.counted),
            )
        return scores

    def class_odds(self, batch: Batch) -> np.ndarray:
        """Return the unnormalized class probabilities for each target."""
        return ClassPredictor(self).class_odds(batch)

    def log_probabilities(
        self, batch: Batch, odds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each target's log10 probability given its context, reusing ``odds`` if passed."""
        odds = self.class_odds(batch) if odds is None else odds
        target_class_probs = odds.take(self.target_places(batch)) / _row_sums(odds)
        class_log_probs = np.log10(target_class_probs + 1e-37).reshape(
            batch.targets.shape
        )
        return class_log_probs + self._log_share_in_class.take(batch.targets)

    def gradients(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed loss (in nats) w.r.t. the weights and input embeddings."""
        return _BatchRunner(self, batch.targets.shape).gradients(batch)

    def target_places(self, batch: Batch) -> np.ndarray:
        """Return the index of each target's class in the flattened :meth:`class_odds`."""
        class_ids = self.class_of.take(batch.targets.ravel())
        num_classes = self.shape.classes
        return np.arange(0, len(class_ids) * num_classes, num_classes) + class_ids


class _BatchRunner:
    """Runs forward and backward passes in preallocated buffers, for targets of shape ``size``.

    Reusing the buffers keeps them in the CPU cache. Each batch overwrites the previous result.
    """

    def __init__(self, network: AttentionNetwork, size: tuple[int, int]) -> None:
        self.size, self._network = size, network
        self._weights = network.weights
        self._embeddings = network.embeddings
        (batch_size, target_len), alloc = size, partial(
            _empty_aligned, network.parameters.dtype
        )
        width = network.shape.width
        window = network.shape.window
        num_classes = network.shape.classes
        self._is_visible = np.tri(window, dtype=np.float32)[-target_len:]
        self._mask = np.where(self._is_visible, 0, -np.inf).astype(np.float32)
        self._query, self._value, self._square = alloc(3, width, width)
        self._position = alloc(target_len, window)
        self._bias = alloc(target_len, num_classes)
        self._output = alloc(width, num_classes)
        self._output_back = alloc(num_classes, width)

        self._embedded, self._d_embedded, self._d_keys = alloc(
            3, batch_size, window, width
        )
        self._own = self._embedded[:, -target_len:]
        self._keys = alloc(batch_size, width, window)
        self._queries, self._d_hidden = alloc(2, *size, width)
        self._attention = alloc(*size, window)
        scratch = alloc(*size, max(window, num_classes))
        # Arrays with non-overlapping lifetimes share a buffer.
        self._context = _buffer_view(self._d_embedded, *size, width)
        self._hidden = _buffer_view(self._d_keys, *size, width)
        self._d_logits = _buffer_view(scratch, *size, num_classes)
        self._d_scores = _buffer_view(scratch, *size, window)
        window_grads = alloc(batch_size, width, max(width, num_classes))
        self._d_outputs = _buffer_view(window_grads, batch_size, width, num_classes)
        self._d_squares = _buffer_view(window_grads, batch_size, width, width)
        self._read_weights()

    def _read_weights(self) -> None:
        weights = self._weights
        self._value[:], self._bias[:] = weights.value, _LOG2_E * weights.bias
        np.multiply(_LOG2_E, weights.query, out=self._query)
        np.multiply(_LOG2_E, weights.output, out=self._output)
        np.multiply(
            np.exp(weights.position[-self.size[1] :]),
            self._is_visible,
            out=self._position,
        )
        # Hidden activations lie in [-1, 1], so the weights alone bound the output logits.
        self._is_moderate = (
            abs(self._output).sum(axis=0) + abs(self._bias[0])
        ).max() < _MAX_LOGIT

    def forward(self, inputs: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """Write unnormalized class probabilities to ``odds``; return the attention normalizer."""
        embedded = self._embedded
        attention = self._attention
        hidden = self._hidden
        # In its default mode, take() would write to a temporary array first.
        self._embeddings.take(inputs, axis=0, out=embedded, mode="clip")
        self._keys[:] = embedded.swapaxes(1, 2)
        np.matmul(self._own, self._query, out=self._queries)
        np.matmul(self._queries, self._keys, out=attention)
        _softmax_numerators_inplace(attention, self._mask, _MIN_ATTENTION_LOGIT)
        attention *= self._position
        context = np.matmul(attention, embedded, out=self._context)
        scale = _repeat_along_rows(1 / (_row_sums(attention) + 1e-30), context)
        context *= scale
        _project_rows(context, self._value, hidden)
        np.tanh(np.add(hidden, self._own, out=hidden), out=hidden)
        np.matmul(hidden, self._output, out=odds)
        odds += self._bias
        if self._is_moderate:
            np.exp2(odds, out=odds)
        else:
            _softmax_numerators_inplace(odds)
        return scale

    def gradients(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`AttentionNetwork.gradients` with the network's current weights."""
        weights = self._weights
        embedded = self._embedded
        attention = self._attention
        context = self._context
        hidden = self._hidden
        d_logits = self._d_logits
        self._read_weights()
        scale = self.forward(batch.inputs, d_logits)
        loss_mask = batch.counted.ravel().astype(d_logits.dtype)
        d_logits *= _repeat_along_rows(loss_mask / _row_sums(d_logits), d_logits)
        d_logits.ravel()[self._network.target_places(batch)] -= loss_mask
        d_output = _matrix_gradient(hidden, d_logits, self._d_outputs)
        d_bias = np.add.reduce(np.add.reduce(d_logits))
        self._output_back[:] = weights.output.T
        d_hidden = np.matmul(d_logits, self._output_back, out=self._d_hidden)
        d_hidden *= np.subtract(1, np.multiply(hidden, hidden, out=hidden), out=hidden)
        d_value = _matrix_gradient(context, d_hidden, self._d_squares)

        self._square[:] = weights.value.T
        d_context = _project_rows(d_hidden, self._square, hidden)
        d_context *= scale
        context *= d_context
        d_scores = np.matmul(d_context, self._keys, out=self._d_scores)
        d_scores -= _repeat_along_rows(_row_sums(context), d_scores)
        d_scores *= attention
        d_position = np.zeros(weights.position.shape, d_scores.dtype)
        np.add.reduce(d_scores, out=d_position[-self.size[1] :])

        d_embedded = np.matmul(
            attention.swapaxes(1, 2), d_context, out=self._d_embedded
        )
        self._queries *= 1 / _LOG2_E
        d_embedded += np.matmul(
            d_scores.swapaxes(1, 2), self._queries, out=self._d_keys
        )
        d_queries = np.matmul(d_scores, embedded, out=self._queries)
        d_query = _matrix_gradient(self._own, d_queries, self._d_squares)
        self._square[:] = weights.query.T
        d_hidden += _project_rows(d_queries, self._square, hidden)
        d_embedded[:, -self.size[1] :] += d_hidden
        d_weights = Weights(d_query, d_value, d_position, d_output, d_bias)
        return np.concatenate([grad.ravel() for grad in d_weights]), d_embedded


class ClassPredictor:
    """Runs inference, reusing buffers across batches. The network must not change between calls."""

    def __init__(self, network: AttentionNetwork) -> None:
        self._network = network
        self._pass_for = lru_cache(1)(partial(_BatchRunner, network))

    def class_odds(self, batch: Batch) -> np.ndarray:
        """Compute :meth:`AttentionNetwork.class_odds` in chunks that fit in the CPU cache."""
        config = self._network.shape
        odds = _empty_aligned(
            self._network.parameters.dtype, *batch.targets.shape, config.classes
        )
        chunk_size = max(1, _BATCH_TOKENS // config.window)
        for start in range(0, len(odds), chunk_size):
            chunk = odds[start : start + chunk_size]
            self._pass_for(chunk.shape[:2]).forward(
                batch.inputs[start : start + chunk_size], chunk
            )
        return odds


class Trainer:
    """Trains a network in place, using Adam for the weights and sparse SGD for the embeddings."""

    def __init__(self, network: AttentionNetwork, learning_rate: float) -> None:
        self._network, self._rate = network, learning_rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0
        self._pass_for = lru_cache(1)(partial(_BatchRunner, network))
        self._uses = np.zeros(len(network.embeddings), np.int32)
        # View pairs of floats as complex numbers so that each scatter update covers two values.
        dtype = network.parameters.dtype
        is_odd = network.shape.width % 2
        packed = network.embeddings.view(
            dtype if is_odd else np.result_type(dtype, np.complex64)
        )
        self._units = packed.ravel()
        self._places = np.arange(packed.size).reshape(packed.shape)

    def learn(self, ids: pa.ListArray) -> None:
        """Train for one epoch on the given token sequences."""
        network = self._network
        for batch in iter_window_batches(
            ids, network.end_id, network.shape.window, overlap=0
        ):
            d_weights, d_embedded = self._pass_for(batch.targets.shape).gradients(batch)
            self._steps += 1
            self._mean = 0.9 * self._mean + 0.1 * d_weights
            self._square = 0.99 * self._square + 0.01 * d_weights**2
            step_size = (
                self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
            )
            update = step_size * self._mean / (np.sqrt(self._square) + 1e-3)
            network.parameters[: len(update)] -= update
            self._move_embeddings(batch.inputs.ravel(), d_embedded)

    def _move_embeddings(self, inputs: np.ndarray, d_embedded: np.ndarray) -> None:
        """Update each embedding with its mean clipped gradient, so frequent ids don't overshoot."""
        self._uses[inputs] = 0
        np.add.at(self._uses, inputs, np.int32(1))
        rates = (
            _EMBEDDING_LEARNING_RATE * self._rate / self._uses.take(inputs)
        ).astype(np.float32)
        d_embedded.clip(
            -_MAX_EMBEDDING_GRADIENT, _MAX_EMBEDDING_GRADIENT, out=d_embedded
        )
        d_embedded *= _repeat_along_rows(rates, d_embedded)
        indices = self._places.take(inputs, axis=0)
        np.subtract.at(
            self._units, indices.ravel(), d_embedded.ravel().view(self._units.dtype)
        )
