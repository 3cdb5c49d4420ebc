"""Test product embeddings against a NumPy reference and check their shuffle volume."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from cartpulse.models.embeddings import embed_products
from tests.shops import ADD, at, make_df, collect_tuples
from tests.task_costs import (
    generate_cart_additions,
    sum_shuffle_writes,
    collect_task_metrics,
)

pytestmark = pytest.mark.usefixtures("without_broadcast")


def test_embeddings_match_numpy_reference_for_small_and_large_baskets(spark):
    baskets = [range(300), [7], *([n, n + 1, n + 5] for n in range(0, 200, 2))]
    events_df = make_df(
        spark,
        [(at(), p, f"s{n}", ADD) for n, basket in enumerate(baskets) for p in basket],
    )
    init_columns = (xxhash64("id", lit(f"axis_{n}")) / 2.0**63 for n in range(32))
    vectors = np.array(spark.range(300).select(*init_columns).collect())
    incidence = np.array([np.isin(np.arange(300), basket) for basket in baskets], float)
    basket_sizes = incidence.sum(axis=1, keepdims=True)
    item_counts = incidence.sum(axis=0)
    for _ in range(3):
        weights = 1 / (np.linalg.norm(vectors, axis=1) * np.sqrt(item_counts))
        vectors = incidence.T @ (
            (incidence * weights) @ vectors * (basket_sizes > 1) / basket_sizes
        )

    actual = collect_tuples(embed_products(events_df))
    assert {item for item, *_ in actual} == {
        item for basket in baskets[2:] for item in basket
    }
    for item, count, embedding in actual:
        assert count == item_counts[item]
        assert embedding == pytest.approx(
            vectors[item] / np.linalg.norm(vectors[item]), abs=1e-4
        )


def test_total_shuffle_is_less_than_one_vector_per_event(spark, tmp_path):
    events_df = generate_cart_additions(spark, 40_000, shoppers=10_000, products=500)
    task_metrics = collect_task_metrics(
        spark, tmp_path, lambda: embed_products(events_df).collect()
    )
    assert sum_shuffle_writes(task_metrics, "Bytes") < 40_000 * 32 * 8
