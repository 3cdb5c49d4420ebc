"""Product graph analytics: PageRank, style families (connected components) and the k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from cartpulse.operators.events import filter_cart_additions
from cartpulse.operators.graph import (
    compute_bipartite_core,
    connected_components,
    pagerank,
)
from cartpulse.operators.joins import lookup
from cartpulse.plans.baskets import Baskets, compute_transition_probabilities
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData


def compute_product_pagerank(log: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for every added product, weighting edges by transition probability."""
    nodes = (
        filter_cart_additions(log, "event_time")
        .select(col("product_id").alias("node"))
        .distinct()
    )
    edges = compute_transition_probabilities(log).withColumnsRenamed(
        {"from_product": "source", "to_product": "target", "probability": "share"}
    )
    return pagerank(nodes, edges, damping).withColumnRenamed("node", "product_id")


@job
def product_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score products by their centrality in the graph of consecutive cart additions."""
    return compute_product_pagerank(ShopData(spark, data_dir).tracking_log, damping)


def find_product_families(
    log: DataFrame, min_baskets: int = 2, one_basket_in: int = 10
) -> DataFrame:
    """Assign each added product to a family: a connected component labeled by its lowest id.

    Two products share an edge if they co-occur in at least ``min_baskets`` daily baskets, with
    confidence of at least ``1 / one_basket_in`` in both directions. The confidence threshold keeps
    bestsellers from connecting the whole graph.
    """
    baskets = Baskets.per_day(log)
    is_edge = col("pair_count") * one_basket_in >= greatest("count_a", "count_b")
    # leaders=1 preserves connectivity: any edge implies one between the least frequent products
    # of its endpoints' equivalence classes, and those products connect to both endpoints.
    edges = baskets.pairs_with_counts(min_baskets, leaders=1).where(is_edge)
    components = connected_components(
        edges.withColumnsRenamed({"product_a": "source", "product_b": "target"})
    )
    families = components.groupBy("label").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    memberships = lookup(components, families, "label").withColumnRenamed(
        "node", "product_id"
    )
    return (
        baskets.product_counts()
        .join(memberships, "product_id", "left")
        .select(
            "product_id",
            coalesce("family_id", "product_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


@job
def product_families(
    spark: SparkSession, data_dir: str, min_baskets: int = 2, one_basket_in: int = 10
) -> DataFrame:
    """Group products into style families using connected components of same-day co-occurrence."""
    return find_product_families(
        ShopData(spark, data_dir).tracking_log, min_baskets, one_basket_in
    )


def find_k_core_products(log: DataFrame, k: int = 5) -> DataFrame:
    """Return products in the ``k``-core of the bipartite shopper-product graph of additions."""
    edges = filter_cart_additions(log).select("email", "product_id").distinct()
    return compute_bipartite_core(edges, "email", "product_id", k)["product_id"].select(
        "product_id",
        col("core_degree").alias("core_users"),
        col("degree").alias("all_users"),
    )


@job
def shopper_product_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return products left after iteratively pruning shoppers and products with degree < ``k``."""
    return find_k_core_products(ShopData(spark, data_dir).tracking_log, k)
