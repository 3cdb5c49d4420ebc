"""Converts the predictions of a subword language model into word-level probabilities.

Generating a word from subwords incurs a much higher loss than selecting it from a vocabulary, so
subword and word-level scores are not comparable. Here the network predicts the class of the next
word (the class of its first subword), and the word's probability within that class comes from
corpus counts. Each class also has one unknown word with a count of 1. The result is a normalized
distribution over all words and the end token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartpulse.llm.arrays import to_list_array, get_lengths
from cartpulse.llm.attention import (
    SCORING_BATCH_TOKENS,
    AttentionNetwork,
    Batch,
    ClassPredictor,
    iter_window_batches,
)

# Interpolation weight. The remainder goes to the class priors, so no word gets zero probability.
_NETWORK_WEIGHT = 0.9


class WordPredictor:
    """Scores words using a network and per-id counts of piece and word starts in the training data.

    A word's probability is its count divided by ``total``, multiplied by the lift of its class in
    the given context. A word without subwords, such as a lone no-break space, has no class or lift.
    """

    def __init__(
        self,
        network: AttentionNetwork,
        piece_start_counts: np.ndarray,
        word_start_counts: np.ndarray,
        num_tokens: int,
    ) -> None:
        num_classes = network.shape.classes
        self.network = network
        self.total = num_tokens + num_classes + 1
        pieces_per_class = (
            np.bincount(network.class_of, piece_start_counts, num_classes) + 1
        )
        words_per_class = (
            np.bincount(network.class_of, word_start_counts, num_classes) + 1
        )
        # At word boundaries the network also predicts pieces that never start a word, such as marks.
        self._begins_word = (words_per_class / pieces_per_class).astype(np.float32)
        self._lift = _NETWORK_WEIGHT * words_per_class.sum() / pieces_per_class

    def score(
        self, ids: pa.ListArray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 subword probability and log10 word lift, computed in one pass.

        ``is_word_start`` has one flag per id. The end token counts as a word.
        """
        network, shape = self.network, self.network.shape
        # Pack each flag into the lowest bit of its id to keep the two aligned during windowing.
        shifted_ids = 2 * ids.flatten().to_numpy().astype(np.int32)
        packed_ids = to_list_array(shifted_ids + is_word_start, get_lengths(ids))
        subword_log_probs, log_lifts = np.zeros((2, len(ids)))
        predictor = ClassPredictor(network)
        packed_end_id = 2 * network.end_id + 1
        for batch in iter_window_batches(
            packed_ids, packed_end_id, shape.window, shape.overlap, SCORING_BATCH_TOKENS
        ):
            start_indices = np.flatnonzero(
                (batch.targets & 1).astype(bool) & batch.counted
            )
            batch = batch._replace(inputs=batch.inputs >> 1, targets=batch.targets >> 1)
            odds = predictor.class_odds(batch)
            log_probs = network.log_probabilities(batch, odds) * batch.counted
            np.add.at(subword_log_probs, batch.text, log_probs.sum(axis=1))
            text_indices = batch.text.take(start_indices // batch.targets.shape[1])
            np.add.at(
                log_lifts,
                text_indices,
                np.log10(self.lifts(batch, odds, start_indices)),
            )
        return subword_log_probs, log_lifts

    def lifts(
        self, batch: Batch, odds: np.ndarray, start_indices: np.ndarray
    ) -> np.ndarray:
        """Return the lift over the prior for the words starting at the given flat target indices."""
        num_classes = self.network.shape.classes
        classes = self.network.class_of.take(batch.targets.take(start_indices))
        normalizer = (odds.reshape(-1, num_classes) @ self._begins_word).take(
            start_indices
        )
        network_lift = (
            odds.take(start_indices * num_classes + classes)
            / normalizer
            * self._lift.take(classes)
        )
        return network_lift + (1 - _NETWORK_WEIGHT)
