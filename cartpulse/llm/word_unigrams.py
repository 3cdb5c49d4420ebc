"""A corpus-wide word unigram model with add-one smoothing, the base for language-model scores.

Texts are lowercased (ASCII only) and split on ASCII whitespace. Each task holds the counts of a
bounded number of frequent words in memory; all other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    zeroifnull,
)

from cartpulse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    get_lengths,
    slice_by_size,
    split_words,
    segment_sums,
)
from cartpulse.llm.columns import sanitize_text
from cartpulse.llm.scratch import compact_scratch_storage, small_batches
from cartpulse.llm.tokenizer import MAX_CACHE_KEY_BYTES, REMEMBERED_WORDS
from cartpulse.operators.joins import lookup
from cartpulse.sources.workspace import materialize

# End-of-text sentinel. It is counted like a word but can never occur in a text.
END_TOKEN = ""

WORD_BLOCK_BYTES = 8 << 20
# A task merges and flushes its buffered per-block counts whenever they reach this size.
_HELD_COUNTS_BYTES = 16 << 20
FREQUENT_STATS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, log_known_counts double, "
    "rare_words array<string>"
)


@dataclass(frozen=True)
class WordUnigrams:
    """Materialized ``counts`` of all words, the in-memory ``frequent`` subset, and corpus totals."""

    counts: DataFrame
    frequent: pa.RecordBatch
    tokens: int
    distinct_tokens: int

    def with_base_scores(self, df: DataFrame, frequent_stats: DataFrame) -> DataFrame:
        """Add rare words to the materialized :func:`compute_frequent_stats` sums, and add ``base_score``.

        ``df`` and ``frequent_stats`` contain the same rows, uniquely keyed by the ``row`` column.
        """
        rare_words = frequent_stats.select("row", explode("rare_words").alias("word"))
        rare_stats = (
            lookup(rare_words, self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("more"),
                F.sum(log10(col("count") + 1)).alias("more_logs"),
                F.sum(log10("count")).alias("more_known_logs"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("more_logs")
        log_total = log10(lit(self.tokens + self.distinct_tokens + 1))
        return df.join(rare_stats, "row", "left").withColumns(
            {
                "n_known": col("n_known") + zeroifnull("more"),
                "log_known_counts": col("log_known_counts")
                + zeroifnull("more_known_logs"),
                "base_score": log_counts - col("n_tokens") * log_total,
            }
        )


def count_words(docs: DataFrame) -> WordUnigrams:
    """Count all words in the corpus, including one end token per text."""
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_partial_counts, "word string, count bigint")
    # Counts are pre-aggregated per task, so another aggregation before the shuffle would gain little.
    totals = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with compact_scratch_storage(docs.sparkSession), small_batches(docs.sparkSession):
        counts = materialize(totals)
    num_tokens, num_distinct = counts.agg(F.sum("count"), count("*")).first()
    return WordUnigrams(
        counts, _collect_frequent_words(counts), num_tokens or 0, num_distinct
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts into words, as done for counting."""
    return split_words(pc.ascii_lower(texts))


def lookup_frequent_indices(
    words: TokenizedTexts, frequent: pa.RecordBatch
) -> np.ndarray:
    """Return the index in ``frequent`` of each distinct word, then of the end token; -1 if absent."""
    # Build the hash table on the block's words: it is smaller and faster than one on frequent words.
    tokens = _append_end_token(words.distinct)
    token_indices = pc.index_in(frequent["word"], tokens).fill_null(-1).to_numpy()
    frequent_indices = np.full(len(tokens), -1)
    matched_rows = np.flatnonzero(token_indices >= 0)
    frequent_indices[token_indices[matched_rows]] = matched_rows
    return frequent_indices


def compute_frequent_stats(
    words: TokenizedTexts, frequent_indices: np.ndarray, frequent: pa.RecordBatch
) -> tuple:
    """Return each text's token count, frequent-token count and log-count sums, and rare tokens.

    ``frequent_indices`` comes from :func:`lookup_frequent_indices`. There are two log-count sums:
    the first with add-one smoothing and the second without.
    """
    vocab, token_indices, lengths = _with_end_tokens(words)
    counts = np.append(frequent["count"].to_numpy(), 0)[frequent_indices]
    is_frequent = (counts > 0).take(token_indices)
    num_frequent = segment_sums(is_frequent, lengths)
    rare_words = to_list_array(
        vocab.take(token_indices[~is_frequent]), lengths - num_frequent
    )
    log_counts = (np.log10(counts + 1), np.log10(np.maximum(counts, 1)))
    return (
        lengths,
        num_frequent,
        *(segment_sums(values.take(token_indices), lengths) for values in log_counts),
        rare_words,
    )


def _append_end_token(vocab: pa.Array) -> pa.Array:
    return pa.concat_arrays([vocab, pa.array([END_TOKEN], vocab.type)])


def _with_end_tokens(words: TokenizedTexts) -> TokenizedTexts:
    token_indices = np.insert(
        words.places, np.cumsum(words.counts), len(words.distinct)
    )
    return TokenizedTexts(
        _append_end_token(words.distinct), token_indices, words.counts + 1
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's token counts, pre-aggregated over as many blocks as fit in the buffer."""
    buffer = []
    for batch in batches:
        for block_slice in slice_by_size(get_lengths(batch["text"]), WORD_BLOCK_BYTES):
            vocab, token_indices, _ = _with_end_tokens(
                split_lowercase_words(batch["text"][block_slice])
            )
            buffer.append(
                pa.record_batch({"word": vocab, "count": np.bincount(token_indices)})
            )
            if sum(counts.nbytes for counts in buffer) >= _HELD_COUNTS_BYTES:
                yield _merge_counts(pa.concat_batches(buffer))
                buffer = []
    if buffer:
        yield _merge_counts(pa.concat_batches(buffer))
    # Python workers are reused, and Arrow would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def _merge_counts(counts: pa.RecordBatch) -> pa.RecordBatch:
    words = counts["word"].dictionary_encode()
    sums = np.zeros(len(words.dictionary), np.int64)
    np.add.at(sums, words.indices.to_numpy(), counts["count"].to_numpy())
    return pa.record_batch({"word": words.dictionary, "count": sums})


def _collect_frequent_words(counts: DataFrame) -> pa.RecordBatch:
    """Collect up to ``REMEMBERED_WORDS`` of the most frequent short words, with their counts."""
    short_words = counts.where(octet_length("word") <= MAX_CACHE_KEY_BYTES)
    frequency_bucket = floor(8 * log2("count"))
    cumulative_words, selected_buckets = 0, []
    for bucket, num_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + num_words) <= REMEMBERED_WORDS:
            selected_buckets.append(bucket)
    table = short_words.where(frequency_bucket.isin(selected_buckets)).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
