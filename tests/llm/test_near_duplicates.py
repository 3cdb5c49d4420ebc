"""Test MinHash against exact similarity, and duplicate classes against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cartpulse.llm import bucket_search, near_duplicates
from cartpulse.llm.arrays import mix64
from cartpulse.llm.dart_minhash import WeightedSets, compute_signatures
from cartpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from cartpulse.session import session_settings
from tests.llm.brute_force import reference_duplicate_classes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_hot_row,
    replace_words,
)


def make_near_duplicate_rows():
    rng = random.Random(0)
    base = generate_text("base", 200)
    chain = generate_text("chain", 200)
    variants = [
        replace_words(base, rng.sample(range(200), n % 8), f"c{n}") for n in range(48)
    ]
    transitive = [
        replace_words(chain, range(5, 5 + 30 * n, 10)) for n in (3, 0, 5, 1, 4, 2)
    ]
    shared_prefix = [
        f"{generate_text('passage', 120)} {generate_text(n, 10 + n)}" for n in range(30)
    ]
    at_threshold = [generate_text("edge", num_words) for num_words in (104, 84, 67)]
    others = [
        "ho " * 100,
        "ho " * 90,
        "ho " * 30,
        base.upper(),
        base,
        "short",
        "short too",
    ]
    return [
        *enumerate(
            [*variants[::-1], *transitive, *shared_prefix, *at_threshold, *others]
        ),
        *EDGE_CASE_ROWS,
    ]


def test_classes_match_brute_force_with_small_tiles(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(bucket_search, "_TILE_SIDE", 4)
    actual = near_duplicate_classes(
        documents(spark, make_near_duplicate_rows())
    ).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_classes(
        make_near_duplicate_rows()
    )


def test_prunes_boilerplate_candidates_without_missing_duplicates(spark, monkeypatch):
    templated = [
        f"{generate_text('template', 170)} {generate_text(-n, 5 + n % 150)}"
        for n in range(300)
    ]
    rows = [*make_near_duplicate_rows(), *enumerate(templated[::-1], 1000)]
    original_fn = bucket_search._seated
    max_open_counts = []

    def record_max_open(members_df):
        max_open_counts.append(members_df.groupBy().max("open").first()[0])
        return original_fn(members_df)

    monkeypatch.setattr(bucket_search, "_MANY_OPEN", 12)
    monkeypatch.setattr(bucket_search, "_seated", record_max_open)
    actual = near_duplicate_classes(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_classes(rows)
    assert len(max_open_counts) > 2 and max(max_open_counts) < len(templated) / 10


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_finds_connected_components_across_batches_and_tasks(
    spark, monkeypatch, links_per_task
):
    edges = [(label, label + 3) for label in range(60)]
    random.Random(0).shuffle(edges)
    monkeypatch.setattr(bucket_search, "_LINKS_PER_TASK", links_per_task)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
        merges = dict(bucket_search._find_label_merges(edges_df).collect())
    classes = [
        {merges.get(label, label) for label in range(chain, 63, 3)}
        for chain in range(3)
    ]
    assert [len(labels) for labels in classes] == [1, 1, 1] and len(
        set.union(*classes)
    ) == 3


def test_keeps_one_row_per_duplicate_class(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9500, generate_text("no id")),
        (5, replace_words(generate_text("one id"), {0})),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual) == [
        -(2**62),
        5,
        9001,
        9004,
        9005,
        9006,
        9007,
        9500,
    ]
    assert {(row.doc_id, row.text) for row in actual} <= set(rows) - {
        (9007, generate_text("one id"))
    }
    assert_extra_columns_preserved(actual)


def test_hot_row_is_deduplicated_before_join(spark, without_broadcast, monkeypatch):
    text_counts = []

    def record_text_count(nodes, texts, similarity):
        text_counts.append(texts.count())
        return bucket_search.BucketSearch(nodes, texts, similarity)

    monkeypatch.setattr(near_duplicates, "BucketSearch", record_text_count)
    rows = [(1, generate_text(1)), (3, replace_words(generate_text(2), {0}))]
    actual = drop_near_duplicates(
        with_hot_row(documents(spark, rows), 2, generate_text(2), 5000)
    ).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == [
        (1, generate_text(1)),
        (2, generate_text(2)),
    ]
    assert text_counts == [3]
    assert_extra_columns_preserved(actual)


def test_handles_empty_input(no_documents):
    assert near_duplicate_classes(no_documents).collect() == []


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (5, 1000), (300, 0.01), (20_000, 3)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = np.sort(mix64(np.arange(size, dtype=np.uint64)))
    weights = scale * rng.exponential(size=(2, size))
    sets = WeightedSets(
        np.tile(elements, 2), weights.ravel(), np.array([0, size, 2 * size])
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    first, second = compute_signatures(sets, 4096)
    assert sets.similarity(0, 1) == pytest.approx(jaccard)
    assert (first == second).mean() == pytest.approx(jaccard, abs=0.03)
    single_set = WeightedSets(elements, weights[1], np.array([0, size]))
    assert (compute_signatures(single_set, 4096)[0] == second).all()
