"""Test co-occurring pairs and frequent itemsets against brute-force counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from cartpulse.operators.cooccurrence import CoOccurrence, frequent_sets
from cartpulse.plans.baskets import Baskets, find_frequent_itemsets, frequent_cart_sets
from tests.brute_force import (
    reference_connected_components,
    load_daily_baskets,
    reference_frequent_itemsets,
)
from tests.shops import ADD, at, collect_multiset, get_io_bytes, make_df, collect_tuples

_rng = random.Random(5)
GROUPS = [
    sorted(_rng.sample(range(-3, 17), _rng.choice([1, 2, 3, 4, 9, 12])))
    for _ in range(40)
]


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(GROUPS) for item in items
    ]
    return make_df(spark, rows, "basket bigint, item bigint")


@pytest.mark.parametrize("block_size", [1, 4, 256])
@pytest.mark.parametrize("min_shared", [2, 3, 7])
def test_pairs_and_occurrences_match_brute_force(members, min_shared, block_size):
    all_occurrences = [
        (n, *pair) for n, items in enumerate(GROUPS) for pair in combinations(items, 2)
    ]
    counts = Counter(row[1:] for row in all_occurrences)
    cooccurrence = CoOccurrence(members, ["basket"], min_shared, block_size)
    pairs_df = cooccurrence.pairs()
    assert collect_multiset(pairs_df) == Counter(
        (*pair, n) for pair, n in counts.items() if n >= min_shared
    )
    occurrences = collect_multiset(
        cooccurrence.occurrences(pairs_df), "basket", "item_a", "item_b"
    )
    assert occurrences == Counter(
        row for row in all_occurrences if counts[row[1:]] >= min_shared
    )


@pytest.mark.usefixtures("without_broadcast")
def test_large_group_is_counted_without_pair_explosion(spark, members):
    # Generating all pairs for this group would produce 20 billion rows.
    large_group_df = spark.range(-3, 200_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    counts = Counter(pair for items in GROUPS for pair in combinations(items, 2))
    pairs_df = CoOccurrence(members.union(large_group_df), ["basket"], 2).pairs()
    assert collect_multiset(pairs_df) == Counter(
        (*pair, n + 1) for pair, n in counts.items()
    )


def test_leading_pairs_preserve_nearest_neighbors_and_connected_components(spark):
    groups = [
        *GROUPS[:12],
        range(-3, 120),
        range(10, 130),
        range(0, 140, 2),
        range(115, 140),
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(groups) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    cooccurrence = CoOccurrence(
        make_df(spark, rows, "basket bigint, item bigint"), ["basket"], 2, 12
    )
    item_counts_df = make_df(spark, item_counts.items(), "item bigint, size bigint")
    leading_pairs = collect_tuples(
        cooccurrence.leading_pairs(item_counts_df, leaders=3)
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    all_pairs = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert (
        set(leading_pairs) <= set(all_pairs) and len(leading_pairs) < len(all_pairs) / 2
    )

    def get_top_two_neighbors(pairs, item):
        neighbors = ((a + b - item, n) for a, b, n in pairs if item in (a, b))
        return sorted(
            (-n / (item_counts[item] + item_counts[other] - n), other)
            for other, n in neighbors
        )[:2]

    def get_components(pairs):
        return reference_connected_components(
            item_counts,
            [
                (a, b)
                for a, b, n in pairs
                if 2 * n >= max(item_counts[a], item_counts[b])
            ],
        )

    assert all(
        get_top_two_neighbors(leading_pairs, item)
        == get_top_two_neighbors(all_pairs, item)
        for item in item_counts
    )
    assert get_components(leading_pairs) == get_components(all_pairs)


def test_cost_scales_linearly_for_two_identical_large_baskets(spark):
    def measure_pairs_and_bytes_written(num_products):
        df = spark.range(2 * num_products).selectExpr(
            "id % 2 AS email", "id div 2 AS product_id"
        )
        io_before = get_io_bytes(spark)
        pair_count = Baskets(df, ["email"]).pairs(leaders=4).count()
        return pair_count, (get_io_bytes(spark) - io_before)[1]

    (_, small_run_bytes), (pair_count, large_run_bytes) = map(
        measure_pairs_and_bytes_written, (2_000, 20_000)
    )
    assert pair_count == 4 * 20_000 - 10 and large_run_bytes < 12 * small_run_bytes


def test_rejects_min_shared_of_one(members):
    with pytest.raises(ValueError, match="min_shared"):
        CoOccurrence(members, ["basket"], 1)


@pytest.mark.parametrize("block_size", [6, 256])
def test_frequent_sets_of_every_size(members, block_size):
    actual = collect_tuples(frequent_sets(members, ["basket"], 4, block_size))
    expected = reference_frequent_itemsets(list(map(set, GROUPS)), 4)
    assert max(map(len, expected)) >= 4
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_frequent_cart_sets(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected = reference_frequent_itemsets(load_daily_baskets(data_dir), 5)
    assert collect_multiset(frequent_cart_sets(spark, data_dir)) == Counter(
        (",".join(map(str, items)), len(items), count)
        for items, count in expected.items()
    )


def test_relative_min_support_raises_count_threshold(spark):
    baskets = [(9, 10)] * 4 + [(3, 4)] * 3 + [(5,)] * 3
    events_df = make_df(
        spark,
        [(at(days=n), p, "a", ADD) for n, basket in enumerate(baskets) for p in basket],
    )
    assert collect_tuples(
        find_frequent_itemsets(events_df, min_baskets=2, one_basket_in=3)
    ) == [("9,10", 2, 4)]
