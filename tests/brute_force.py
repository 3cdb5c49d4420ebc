"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from cartpulse.registry import with_shared_views
from tests.sql_comparison import run_sql


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows as tuples."""
    table = run_sql(data_dir, with_shared_views(query))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def load_daily_baskets(data_dir: str) -> list[set[int]]:
    """Return the set of products added per shopper and day."""
    query = "SELECT list(product_id) FROM baskets GROUP BY email, event_day"
    return [set(items) for (items,) in fetch_sql_rows(data_dir, query)]


def reference_frequent_itemsets(
    baskets: Sequence[set[int]], min_count: int
) -> dict[tuple, int]:
    """Return support counts for itemsets of two or more items in at least ``min_count`` baskets."""
    basket_ids_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item[item].add(basket_id)
    support_counts = {}
    stack = [((item,), basket_ids) for item, basket_ids in basket_ids_by_item.items()]
    while stack:
        itemset, basket_ids = stack.pop()
        for item, item_basket_ids in basket_ids_by_item.items():
            if (
                item > itemset[-1]
                and len(common_ids := basket_ids & item_basket_ids) >= min_count
            ):
                support_counts[(*itemset, item)] = len(common_ids)
                stack.append(((*itemset, item), common_ids))
    return support_counts


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_pagerank(
    nodes: Sequence[int], edges: Iterable[tuple[int, int, float]]
) -> dict:
    """Compute PageRank with a damping factor of 0.85 by solving the linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transition = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition[node_index[target], node_index[source]] = weight
    transition[:, transition.sum(axis=0) == 0] = 1 / num_nodes
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def reference_k_core_edges(edges: set[tuple], k: int) -> set[tuple]:
    """Return a bipartite graph's k-core edges by repeatedly pruning nodes of degree below ``k``."""
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = {
            (a, b) for a, b in edges if left_degrees[a] >= k and right_degrees[b] >= k
        }
        if remaining_edges == edges:
            return edges
        edges = remaining_edges
