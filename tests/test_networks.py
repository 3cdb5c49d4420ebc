"""Check the graph jobs against exact single-machine reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from cartpulse.operators.graph import (
    compute_bipartite_core,
    connected_components,
    pagerank,
)
from cartpulse.plans.baskets import next_product_transitions
from cartpulse.plans.networks import (
    product_families,
    product_pagerank,
    shopper_product_core,
)
from cartpulse.registry import load_equivalent_sql
from tests.brute_force import (
    reference_connected_components,
    reference_k_core_edges,
    load_daily_baskets,
    reference_pagerank,
    fetch_sql_rows,
)
from tests.shops import collect_multiset, make_df, collect_tuples
from tests.task_costs import sum_shuffle_writes, collect_task_metrics


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def data_dir(request):
    if request.param == "awkward_shop":
        request.getfixturevalue("without_broadcast")
    return request.getfixturevalue(request.param)


def test_product_pagerank(spark, data_dir):
    nodes = [
        node
        for (node,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT product_id FROM additions"
        )
    ]
    transitions = fetch_sql_rows(
        data_dir, load_equivalent_sql(next_product_transitions)
    )
    expected = reference_pagerank(
        nodes, [(source, target, share) for source, target, _, share in transitions]
    )
    scores = dict(collect_tuples(product_pagerank(spark, data_dir)))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_handles_rank_sink_and_dangling_and_isolated_nodes(spark):
    edges = [(1, 2, 1.0), (2, 1, 1.0), (3, 1, 0.75), (3, 4, 0.25)]
    edges += [(source, 3, 1.0) for source in (5, 6, 7)]
    nodes = list(range(1, 9))
    scores_df = pagerank(
        make_df(spark, zip(nodes), "node bigint"),
        make_df(spark, edges, "source bigint, target bigint, share double"),
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_pagerank(nodes, edges), rel=1e-3
    )


@pytest.mark.usefixtures("without_broadcast")
def test_pagerank_shuffles_edges_once(spark, tmp_path):
    nodes_df = spark.range(500).toDF("node")
    scores = []
    edges_df = (
        nodes_df.toDF("source")
        .crossJoin(nodes_df.toDF("target"))
        .withColumn("share", lit(1 / 500))
    )
    task_metrics = collect_task_metrics(
        spark,
        tmp_path,
        lambda: scores.extend(collect_tuples(pagerank(nodes_df, edges_df))),
    )
    assert dict(scores) == pytest.approx(dict.fromkeys(range(500), 1 / 500))
    assert sum_shuffle_writes(task_metrics, "Records") < 1.5 * 500**2


def test_product_families(spark, data_dir):
    baskets = load_daily_baskets(data_dir)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    edges = [
        pair
        for pair, n in pair_counts.items()
        if n >= 2 and 10 * n >= max(map(item_counts.get, pair))
    ]
    components = reference_connected_components(item_counts, edges)
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert collect_multiset(product_families(spark, data_dir)) == Counter(expected)


def test_connected_components_on_long_path_star_and_single_edge(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1050)),
        (-1, -2),
    ]
    components = defaultdict(set)
    edges_df = make_df(spark, edges, "source bigint, target bigint")
    for node, label in collect_tuples(connected_components(edges_df)):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2},
        set(range(300)),
        set(range(1000, 1050)),
    ]


def test_shopper_product_core(spark, data_dir):
    query = "SELECT email, product_id FROM log WHERE action = 'add_to_cart'"
    edges = {edge for edge in fetch_sql_rows(data_dir, query) if None not in edge}
    degrees, core_degrees = (
        Counter(item for _, item in edge_set)
        for edge_set in (edges, reference_k_core_edges(edges, 5))
    )
    expected = Counter(
        (item, core_degree, degrees[item]) for item, core_degree in core_degrees.items()
    )
    assert collect_multiset(shopper_product_core(spark, data_dir)) == expected


@pytest.mark.parametrize("with_square", [False, True])
def test_k_core_prunes_entire_pendant_path(spark, with_square):
    path_edges = {(n, n) for n in range(1, 5)} | {(n + 1, n) for n in range(1, 4)}
    edges = path_edges | ({(0, 0), (0, 1), (1, 0)} if with_square else set())
    core = compute_bipartite_core(
        make_df(spark, edges, "a bigint, b bigint"), "a", "b", 2
    )
    for side in "ab":
        assert (
            sorted(collect_tuples(core[side], side, "core_degree"))
            == [(0, 2), (1, 2)] * with_square
        )
