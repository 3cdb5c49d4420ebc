"""Test network invariants, gradients and held-out gain, and check base scores by brute force."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartpulse.llm import word_unigrams
from cartpulse.llm.attention import (
    AttentionNetwork,
    NetworkConfig,
    Trainer,
    iter_window_batches,
)
from cartpulse.llm.lm_scoring import (
    score_documents,
    score_texts,
    train_and_score,
    train_language_model,
)
from cartpulse.llm.word_predictions import WordPredictor
from cartpulse.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.task_costs import sum_shuffle_writes, collect_task_metrics

MODEL_SHAPE = NetworkConfig(width=8, window=8, overlap=3, classes=4)
END_TOKEN_ID = 9


def to_arrow_id_lists(*id_lists):
    return pa.array(id_lists, pa.list_(pa.int32()))


@pytest.fixture
def network():
    return AttentionNetwork(np.arange(1.0, 11), np.zeros(10), MODEL_SHAPE)


def test_windows_count_each_token_once_with_context():
    id_lists = [list(range(100 * size, 101 * size)) for size in range(30)]
    counted_ids = [[] for _ in id_lists]
    for batch in iter_window_batches(
        to_arrow_id_lists(*id_lists),
        END_TOKEN_ID,
        MODEL_SHAPE.window,
        MODEL_SHAPE.overlap,
    ):
        for row, pos in np.argwhere(batch.counted):
            seen = counted_ids[batch.text[row]]
            context = batch.inputs[
                row, : MODEL_SHAPE.window - batch.targets.shape[1] + pos + 1
            ]
            assert context.tolist() == [END_TOKEN_ID, *seen][-len(context) :]
            assert len(context) > min(len(seen), MODEL_SHAPE.overlap)
            seen.append(batch.targets[row, pos])
    assert counted_ids == [[*ids, END_TOKEN_ID] for ids in id_lists]


def test_predictions_are_normalized_and_causal(network):
    (batch,) = iter_window_batches(
        to_arrow_id_lists(*([3, 1, 4, n, 9 - n] for n in range(10))), END_TOKEN_ID, 8, 3
    )
    log_probs = network.log_probabilities(batch)
    assert (10 ** log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :3], axis=0).max() < 1e-6


def test_gradients_match_finite_differences(network):
    network.parameters = 3 * network.parameters.astype(np.float64)
    ids = to_arrow_id_lists([3, 1, 4, 1, 5, 8, 2, 6, 5, 3, 5], [2, 7])
    d_weights = 0
    d_embeddings = np.zeros_like(network.embeddings)
    for batch in iter_window_batches(
        ids, END_TOKEN_ID, MODEL_SHAPE.window, MODEL_SHAPE.overlap
    ):
        batch_d_weights, batch_d_inputs = network.gradients(batch)
        d_weights += batch_d_weights
        np.add.at(d_embeddings, batch.inputs, batch_d_inputs)
    for index, gradient in enumerate([*d_weights, *d_embeddings.ravel()]):
        before = network.score(ids).sum()
        network.parameters[index] += 1e-7
        numerical_gradient = (before - network.score(ids).sum()) * math.log(10) / 1e-7
        assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = random.Random(0)
    train, test = (
        [rng.choices(range(9), k=3) * 5 for _ in range(n)] for n in (20_000, 100)
    )
    network = AttentionNetwork(
        np.ones(10), np.zeros(10), NetworkConfig(window=16, classes=10)
    )
    Trainer(network, 0.02).learn(to_arrow_id_lists(*train))
    assert network.score(to_arrow_id_lists(*test)).mean() / 16 > 0.7 * math.log10(1 / 9)


def test_gradient_clipping_bounds_embedding_updates(network):
    network.weights.output[:] *= 1000
    before = network.embeddings.copy()
    Trainer(network, 0.02).learn(to_arrow_id_lists([3, 1, 4, 1, 5]))
    assert 0 < np.abs(network.embeddings - before).max() < 2


@pytest.mark.parametrize("shift", [-200, 200])
def test_scores_are_invariant_to_logit_shift(network, shift):
    ids = to_arrow_id_lists([3, 1, 4, 1, 5])
    before = network.score(ids)
    network.weights.bias[:] += shift
    assert network.score(ids) == pytest.approx(before, rel=1e-4)


def test_peaked_attention_matches_reference_without_underflow(network):
    network.weights.query[:] *= 30_000
    ids = [3, 1, 4, 1, 5, 8, 2]
    (batch,) = iter_window_batches(
        to_arrow_id_lists(ids), END_TOKEN_ID, MODEL_SHAPE.window, MODEL_SHAPE.overlap
    )
    with np.errstate(under="raise"):
        (odds,) = network.class_odds(batch)

    def softmax(logits):
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    query, value, position, output, bias = network.weights
    embedded = network.embeddings[[END_TOKEN_ID, *ids]].astype(float)
    attention = softmax(
        np.where(np.tri(8), embedded @ query @ embedded.T + position, -np.inf)
    )
    expected = softmax(np.tanh(attention @ embedded @ value + embedded) @ output + bias)
    assert odds / odds.sum(axis=1, keepdims=True) == pytest.approx(expected, rel=1e-4)


def test_batched_scores_match_individual_scores(network):
    rng = random.Random(0)
    id_lists = [rng.choices(range(9), k=size) for size in (0, 30_000, 7, 8, 2000, 1)]
    individual_scores = [network.score(to_arrow_id_lists(ids))[0] for ids in id_lists]
    assert network.score(to_arrow_id_lists(*id_lists)) == pytest.approx(
        individual_scores, rel=1e-6
    )


def test_training_steps_reuse_buffers():
    trainer = Trainer(AttentionNetwork(np.ones(10), np.zeros(10)), 0.02)
    ids = to_arrow_id_lists(*[[3, 1, 4] * 10] * 128)
    trainer.learn(ids)
    tracemalloc.start()
    try:
        trainer.learn(ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1 << 20


@pytest.mark.parametrize("width", [7, 8])
def test_embedding_update_uses_mean_gradient(width):
    network = AttentionNetwork(
        np.arange(1.0, 11), np.zeros(10), NetworkConfig(width, 8, 3, 4)
    )
    ids = to_arrow_id_lists([3, 1, 4, 1, 5], [1, 1])
    expected = network.embeddings.copy()
    (batch,) = iter_window_batches(ids, END_TOKEN_ID, 8, 0)
    _, gradients = network.gradients(batch)
    for token_id in np.unique(batch.inputs):
        expected[token_id] -= 0.6 * gradients[batch.inputs == token_id].clip(
            -1, 1
        ).mean(axis=0)
    Trainer(network, 0.01).learn(ids)
    assert network.embeddings == pytest.approx(expected, abs=1e-6)


def test_word_counts_are_aggregated_per_task_before_shuffle(spark, tmp_path):
    df = documents(
        spark, [(n, " ".join(map(str, range(n, n + 500)))) for n in range(20)]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        metrics = collect_task_metrics(
            spark, tmp_path, lambda: word_unigrams.count_words(df.coalesce(1))
        )
    assert 520 <= sum_shuffle_writes(metrics, "Records") < 600


def test_partial_counts_are_flushed_at_memory_limit(monkeypatch):
    monkeypatch.setattr(word_unigrams, "_HELD_COUNTS_BYTES", 100)
    batches = [pa.record_batch({"text": [f"A a {n}", ""]}) for n in range(10)]
    parts = [part.to_pydict() for part in word_unigrams._partial_counts(iter(batches))]
    counts = sum(
        (Counter(dict(zip(part["word"], part["count"]))) for part in parts), Counter()
    )
    assert 1 < len(parts) < len(batches)
    assert counts == {
        "a": 20,
        word_unigrams.END_TOKEN: 20,
        **dict.fromkeys("0123456789", 1),
    }


def test_token_ids_match_library_for_frequent_and_rare_words(
    spark, tokenizer, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(word_unigrams, "REMEMBERED_WORDS", 20)
    texts = [
        "",
        "\xa0",
        "ünï \xa0 " + "long" * 40,
        *(generate_text(n).lower() for n in range(10)),
    ]
    model, scored_df = train_and_score(
        documents(spark, [*enumerate(texts)]), lit(True), tokenizer
    )
    ids = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    rows = sorted(scored_df.collect(), key=lambda row: row.doc_id)
    assert 0 < len(model.words.frequent) < model.words.distinct_tokens
    assert [row.n_subwords for row in rows] == [len(token_ids) + 1 for token_ids in ids]
    assert [row.score for row in rows] == pytest.approx(
        model.network.score(to_arrow_id_lists(*ids))
    )


def test_base_scores_match_brute_force(
    spark, tokenizer, without_broadcast, monkeypatch
):
    monkeypatch.setattr(word_unigrams, "REMEMBERED_WORDS", 50)
    train = [*EDGE_CASE_ROWS, *((n, generate_text(n, 300).title()) for n in range(300))]
    unseen = generate_text("fresh", 300)
    rows = [
        *EDGE_CASE_ROWS,
        (1, unseen),
        (2, " ".join(word[::-1] for word in unseen.split())),
        (3, "ünï"),
    ]
    model = train_language_model(documents(spark, train), tokenizer)
    df = documents(spark, rows)
    scored_rows = score_texts(df.withColumn("body", df["text"]), model).collect()

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert model.words.tokens == counts.total() and 0 < len(model.words.frequent) <= 50
    assert len(scored_rows) == len(rows)
    assert_extra_columns_preserved(scored_rows, "score")
    for row in scored_rows:
        freqs = [counts[token] for token in tokenize(row.body)]
        assert (row.n_tokens, row.n_known) == (len(freqs), sum(map(bool, freqs)))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in freqs)
        )
        assert -math.inf < row.score < 0

    # Unseen prose should beat the subword unigram baseline and score far higher than noise.
    train_ids = (
        tokenizer.encode(pa.array([text or "" for _, text in train]))
        .flatten()
        .to_numpy()
    )
    probs = (np.bincount(train_ids, minlength=tokenizer.vocabulary_size) + 0.01) / len(
        train_ids
    )
    baseline = np.log10(
        probs[tokenizer.encode(pa.array([unseen])).flatten().to_numpy()]
    ).mean()
    mean_scores = {row.doc_id: row.score / row.n_subwords for row in scored_rows}
    assert mean_scores[1] > baseline + 0.2 and mean_scores[1] > mean_scores[2] + 1


def test_held_out_rows_do_not_leak_into_training(spark, tokenizer):
    df = documents(spark, [(n, generate_text(n)) for n in range(20)]).coalesce(1)
    is_training = col("doc_id") < 10
    model, scored_df = train_and_score(df, is_training, tokenizer)
    reference_model = train_language_model(df.where(is_training), tokenizer)
    assert model.words.tokens == reference_model.words.tokens == 10 * 61
    assert np.allclose(model.network.parameters, reference_model.network.parameters)
    assert all(
        (row.n_known == row.n_tokens) == (row.doc_id < 10)
        for row in scored_df.collect()
    )


def test_model_beats_baseline_on_held_out_documents(spark, tmp_path):
    # Synthetic prose, plus words that consist of a no-break space and so have no subwords.
    texts = (generate_text(n, 100).replace(" ", " or ") + " \xa0" for n in range(300))
    rows = list(enumerate([*texts, None, "\xa0"]))
    df = documents(spark, rows).select("doc_id", "text")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    scored_rows = score_documents(spark, str(tmp_path)).collect()
    assert len(scored_rows) == len(rows) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_word_probabilities_are_normalized_and_context_dependent(network):
    counts = np.arange(10.0, 0, -1)
    predictor = WordPredictor(
        network, counts + np.arange(10), counts, int(counts.sum())
    )
    sample_ids = [
        np.flatnonzero(network.class_of == c)[0] for c in range(MODEL_SHAPE.classes)
    ]
    smoothed_counts = np.bincount(network.class_of, counts) + 1

    def predict_class_probs(*context):
        (batch,) = iter_window_batches(
            to_arrow_id_lists(*([*context, n] for n in sample_ids)), END_TOKEN_ID, 8, 3
        )
        positions = 8 * np.arange(len(sample_ids)) + len(context)
        lifts = predictor.lifts(batch, network.class_odds(batch), positions)
        return lifts * smoothed_counts / predictor.total

    # The missing probability mass belongs to the unknown word with no subwords.
    assert predict_class_probs(3, 1).sum() == pytest.approx(
        1 - 1 / predictor.total, abs=1e-5
    )
    assert np.abs(predict_class_probs(3, 1) - predict_class_probs(7, 1)).max() > 1e-4


def test_handles_empty_input(spark, tokenizer, no_documents):
    model = train_language_model(no_documents, tokenizer)
    assert score_texts(no_documents, model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "the end")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(
        -3 * math.log10(tokenizer.vocabulary_size), rel=0.05
    )
