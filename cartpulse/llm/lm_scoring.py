"""Trains a self-attention language model on a corpus, and scores documents with it.

Texts are tokenized once, and their subword ids are materialized. Training runs for a single epoch:
the corpus is split into a few phases, in each of which every task trains a copy of the network on
its partition, and Spark averages the parameter updates. Only the network and a bounded list of
frequent words are collected to the driver. Texts are scored at the subword and word levels, and a
word unigram model provides a baseline for the word-level score.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cartpulse.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    get_lengths,
    counts_to_offsets,
    slice_by_size,
)
from cartpulse.llm.attention import AttentionNetwork, NetworkConfig, Trainer
from cartpulse.llm.blocks import BLOCK_BYTES, with_block_columns
from cartpulse.llm.columns import sanitize_text
from cartpulse.llm.corpus import read_table
from cartpulse.llm.scratch import small_batches
from cartpulse.llm.tokenizer import BpeTokenizer
from cartpulse.llm.word_predictions import WordPredictor
from cartpulse.llm.word_unigrams import (
    FREQUENT_STATS_SCHEMA,
    WORD_BLOCK_BYTES,
    WordUnigrams,
    count_words,
    compute_frequent_stats,
    lookup_frequent_indices,
    split_lowercase_words,
)
from cartpulse.sources.workspace import materialize, drop_scratch_tables

# (share of the corpus in 32nds, learning rate) for each phase. Early phases are short, so that the
# model replicas converge on a common direction before they train independently for long.
_TRAINING_SCHEDULE = ((1, 0.02), (3, 0.015), (8, 0.008), (20, 0.003))

_PARAMETERS_PER_ROW = 16
_SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "base_score",
    "word_score",
    "score",
    "n_subwords",
)

_PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, and the word counts of its corpus."""

    tokenizer: BpeTokenizer
    predictor: WordPredictor
    words: WordUnigrams

    @property
    def network(self) -> AttentionNetwork:
        """The network used for both subword-level and word-level scores."""
        return self.predictor.network


def train_language_model(
    docs: DataFrame, tokenizer: BpeTokenizer, config: NetworkConfig = NetworkConfig()
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    Null text is treated as empty, duplicate rows each count, and other columns are ignored. Empty
    input yields a roughly uniform distribution over subwords. The counts are exact; the network
    weights also depend slightly on how the rows are partitioned.
    """
    unigrams = count_words(docs)
    encoded = _encode_documents(docs.select("text"), lit(True), tokenizer, unigrams)
    model = _train_on_encoded(encoded, tokenizer, unigrams, config)
    drop_scratch_tables(encoded)
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its scores: log10 probabilities of the full text and its end token.

    ``score`` is the network's score over ``n_subwords`` ids, which encode every word in full.
    ``word_score`` (network) and ``base_score`` (add-one unigram model) both cover ``n_tokens``
    words, of which ``n_known`` occur in training; only these two scores are comparable. The end
    token is included in every metric, and is the only token of a null or empty text. Rows are
    scored independently, regardless of id or length, so duplicates get the same scores and empty
    input gives empty output. Other columns are preserved unless a new column has the same name.
    """
    return _score_encoded(
        _encode_documents(docs, lit(False), model.tokenizer, model.words), model
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    tokenizer: BpeTokenizer,
    config: NetworkConfig = NetworkConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Run :func:`train_language_model` on a subset and :func:`score_texts` on all, encoding once."""
    unigrams = count_words(docs.where(is_training))
    encoded = _encode_documents(docs, is_training, tokenizer, unigrams)
    model = _train_on_encoded(encoded, tokenizer, unigrams, config)
    return model, _score_encoded(encoded, model)


def score_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Score every document with a language model trained on six of seven folds.

    ``score`` and ``base_score`` cover the same words; ``subword_score`` covers their subwords.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", fold.eqNullSafe(2).alias("held_out"))
    model, scored = train_and_score(
        docs, ~col("held_out"), BpeTokenizer(tokenizer_path)
    )
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.words.tokens).cast("long").alias("train_tokens"),
    )
    score_cols = (col("word_score").alias("score"), col("score").alias("subword_score"))
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", *score_cols, "n_subwords"
    )


def _pack_ids(ids: pa.ListArray, vocabulary_size: int) -> pa.Array:
    """Pack lists of ids into byte strings, with as few bytes per id as the vocabulary allows."""
    dtype = np.min_scalar_type(vocabulary_size)
    return to_binary_array(
        ids.flatten().to_numpy().astype(dtype), dtype.itemsize * get_lengths(ids)
    )


def _unpack_ids(subwords: pa.Array, vocabulary_size: int) -> pa.ListArray:
    (data, offsets), dtype = flatten_bytes(subwords), np.min_scalar_type(
        vocabulary_size
    )
    return to_list_array(data.view(dtype), np.diff(offsets) // dtype.itemsize)


def _iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in slice_by_size(get_lengths(batch["subwords"]), BLOCK_BYTES):
            yield batch[block_slice]


def _encode_words(words: pa.Array, tokenizer: BpeTokenizer) -> pa.Array:
    """Encode each word as packed ids, using tokenizer copies so the original caches nothing."""
    chunks = [pa.array([], pa.large_binary())]
    for block_slice in slice_by_size(get_lengths(words), 1 << 20):
        ids = copy.copy(tokenizer).encode_words(words[block_slice])
        chunks.append(_pack_ids(ids, tokenizer.vocabulary_size))
    return pa.concat_arrays(chunks)


def _encode_subwords(
    words: TokenizedTexts,
    indices: np.ndarray,
    cached_ids: pa.Array,
    tokenizer: BpeTokenizer,
) -> tuple[pa.Array, pa.Array]:
    """Return each text's packed ids, and a one-byte flag per id that marks word starts.

    ``indices`` holds the index of each distinct word in ``cached_ids``, or -1 for a cache miss.
    """
    indices, misses = indices.copy(), np.flatnonzero(indices < 0)
    indices[misses] = len(cached_ids) + np.arange(len(misses))
    encoded = pa.concat_arrays(
        [cached_ids, _encode_words(words.distinct.take(misses), tokenizer)]
    ).take(indices)
    data, offsets = flatten_bytes(encoded.take(words.places))
    sizes = np.diff(offsets[counts_to_offsets(words.counts)])
    id_bytes = np.min_scalar_type(tokenizer.vocabulary_size).itemsize
    word_starts = np.zeros(len(data) // id_bytes + 1, np.uint8)
    word_starts[offsets // id_bytes] = 1
    return to_binary_array(data, sizes), to_binary_array(
        word_starts[:-1], sizes // id_bytes
    )


def _encode_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer: BpeTokenizer,
    unigrams: WordUnigrams,
) -> DataFrame:
    """Materialize each row's ``subwords``, frequent-word base score terms and other columns."""
    # Pre-encode the frequent words so that every task starts with their ids cached.
    frequent = unigrams.frequent
    cached_ids = _encode_words(frequent["word"], tokenizer)

    def encode(texts: pa.Array) -> tuple:
        words = split_lowercase_words(texts)
        indices = lookup_frequent_indices(words, frequent)
        subwords = _encode_subwords(words, indices[:-1], cached_ids, tokenizer)
        return *subwords, *compute_frequent_stats(words, indices, frequent)

    passthrough = (
        struct("*").withField("score", lit(0.0)).dropFields("text").alias("others")
    )
    df = docs.select("text", passthrough, is_training.alias("is_training"))
    schema = f"subwords binary, word_starts binary, {FREQUENT_STATS_SCHEMA}"
    df = with_block_columns(df, [sanitize_text()], encode, schema, WORD_BLOCK_BYTES)
    with small_batches(docs.sparkSession):
        return materialize(
            df.drop("text").withColumn("row", monotonically_increasing_id())
        )


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    predictor = model.predictor

    def score_block(
        subwords: pa.Array, word_starts: pa.Array
    ) -> tuple[np.ndarray, ...]:
        ids = _unpack_ids(subwords, predictor.network.end_id)
        return (
            *predictor.score(ids, flatten_bytes(word_starts)[0]),
            get_lengths(ids) + 1,
        )

    inputs = [col("subwords"), col("word_starts")]
    schema = "score double, lift double, n_subwords bigint"
    scored = with_block_columns(encoded.drop("rare_words"), inputs, score_block, schema)
    result = col("others")
    for name in _SCORE_COLUMNS:
        result = result.withField(name, col(name))
    scored = model.words.with_base_scores(
        scored.drop("subwords", "word_starts"), encoded
    )
    count_score = col("log_known_counts") - col("n_tokens") * log10(
        lit(predictor.total)
    )
    scored = scored.withColumn("word_score", count_score + col("lift"))
    return scored.select(result.alias("result")).select("result.*")


def _train_on_encoded(
    encoded: DataFrame,
    tokenizer: BpeTokenizer,
    unigrams: WordUnigrams,
    config: NetworkConfig,
) -> LanguageModel:
    train_df = encoded.where("is_training").select("subwords", "word_starts")
    continuations, piece_starts, word_starts = _count_subword_positions(
        train_df, tokenizer.is_final
    )
    # Classify each id by whether it usually starts a piece and whether it ends one.
    token_types = 2 * (piece_starts > continuations) + np.append(
        tokenizer.is_final, True
    )
    network = AttentionNetwork(continuations + piece_starts, token_types, config)
    bucket = pmod(xxhash64("subwords"), sum(share for share, _ in _TRAINING_SCHEDULE))
    first_bucket = 0
    for share, learning_rate in _TRAINING_SCHEDULE:
        phase_df = train_df.where(
            bucket.between(first_bucket, first_bucket + share - 1)
        ).select("subwords")
        network.parameters += _compute_mean_update(phase_df, network, learning_rate)
        first_bucket += share
    predictor = WordPredictor(network, piece_starts, word_starts, unigrams.tokens)
    return LanguageModel(tokenizer, predictor, unigrams)


def _sum_over_partitions(
    df: DataFrame, aggregator: _PartitionAggregator, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-partition matrices from ``aggregator``. All-zero rows are not shuffled."""
    names = [f"value_{i}" for i in range(shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = aggregator(batches)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], names=["row", *names]
        )

    partials = df.mapInArrow(
        aggregate_partition, ", ".join(["row bigint", *(f"{n} double" for n in names)])
    )
    with small_batches(df.sparkSession):
        row_indices, *columns = partials.groupBy("row").sum(*names).toArrow().columns
    sums = np.zeros(shape)
    sums.T[:, row_indices.to_numpy()] = [column.to_numpy() for column in columns]
    return sums


def _count_subword_positions(texts: DataFrame, is_final: np.ndarray) -> np.ndarray:
    """Count piece continuations, piece starts and word starts for each id and the end token."""
    vocab_size = len(is_final)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((vocab_size + 1, 3))
        for block in _iter_text_blocks(batches):
            ids = (
                _unpack_ids(block["subwords"], vocab_size)
                .flatten()
                .to_numpy()
                .astype(int)
            )
            starts_piece = np.roll(is_final.take(ids), 1)
            position_counts = np.bincount(
                2 * ids + starts_piece, minlength=2 * vocab_size
            )
            counts[:vocab_size, :2] += position_counts.reshape(-1, 2)
            counts[:vocab_size, 2] += np.bincount(
                ids, flatten_bytes(block["word_starts"])[0], vocab_size
            )
            counts[vocab_size, 1:] += len(block)
        return counts

    return _sum_over_partitions(texts, count_partition, (vocab_size + 1, 3)).T


def _compute_mean_update(
    texts: DataFrame, network: AttentionNetwork, learning_rate: float
) -> np.ndarray:
    """Train a network replica per partition, and average the updates weighted by token count."""
    n_params = len(network.parameters)
    # Append the token count to the parameter updates so that both are summed in one aggregation.
    shape = (n_params // _PARAMETERS_PER_ROW + 1, _PARAMETERS_PER_ROW)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        replica, n_tokens = copy.deepcopy(network), 0
        trainer = Trainer(replica, learning_rate)
        for block in _iter_text_blocks(batches):
            ids = _unpack_ids(block["subwords"], network.end_id)
            trainer.learn(ids)
            n_tokens += len(ids.flatten()) + len(ids)
        update = np.zeros(shape)
        update.ravel()[: n_params + 1] = np.append(
            replica.parameters - network.parameters, 1
        )
        return n_tokens * update

    sums = _sum_over_partitions(texts, train_partition, shape).ravel()
    return (sums[:n_params] / max(sums[n_params], 1)).astype(np.float32)
