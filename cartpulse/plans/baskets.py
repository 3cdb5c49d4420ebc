"""Product associations: market basket analysis, audience similarity and add-to-cart transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    desc,
    inline,
    size,
    struct,
    zeroifnull,
)

from cartpulse.functions.times import utc_day
from cartpulse.operators.cooccurrence import CoOccurrence, frequent_sets
from cartpulse.operators.events import filter_cart_additions
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.operators.numbering import deduplicate_with_surrogate_key
from cartpulse.operators.ranking import get_top_k_per_group
from cartpulse.operators.timelines import get_consecutive_product_pairs
from cartpulse.plans.shoppers import SESSION_GAP_SECONDS
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize


class Baskets:
    """Product baskets, materialized as distinct ``(basket, product_id)`` pairs in ``rows``.

    Input rows are grouped into baskets by the non-null ``key`` columns. ``total`` is the number of
    baskets, and ``largest`` is the maximum basket size.
    """

    def __init__(self, df: DataFrame, key: list[str]) -> None:
        self.key = ["basket"]
        with_basket_id = deduplicate_with_surrogate_key(
            df.select(*key, "product_id"), key, "basket"
        )
        self.rows = materialize(with_basket_id.select("basket", "product_id"))
        self._members = self.rows.withColumnRenamed("product_id", "item")
        sizes = self.rows.groupBy("basket").count()
        self.total, self.largest = sizes.agg(
            count("*"), zeroifnull(F.max("count"))
        ).first()

    @classmethod
    def per_day(cls, log: DataFrame) -> Baskets:
        """Build one basket of cart additions per shopper and UTC day."""
        additions = filter_cart_additions(log, "event_time").withColumn(
            "day", utc_day("event_time")
        )
        return cls(additions, ["email", "day"])

    def product_counts(self) -> DataFrame:
        """Return the ``basket_count`` for each ``product_id``."""
        return self.rows.groupBy("product_id").agg(count("*").alias("basket_count"))

    def pairs(self, min_baskets: int = 2, leaders: int | None = None) -> DataFrame:
        """Count shared baskets as ``pair_count`` for each pair with ``product_a < product_b``.

        If ``leaders`` is set, return only the :meth:`CoOccurrence.leading_pairs` by basket count.
        """
        cooccurrence = CoOccurrence(
            self._members, self.key, min_baskets, size_bound=self.largest
        )
        item_counts = self.product_counts().toDF("item", "size")
        pairs = (
            cooccurrence.pairs()
            if leaders is None
            else cooccurrence.leading_pairs(item_counts, leaders)
        )
        return pairs.toDF("product_a", "product_b", "pair_count")

    def pairs_with_counts(
        self, min_baskets: int = 2, leaders: int | None = None
    ) -> DataFrame:
        """Return :meth:`pairs` with each product's basket count as ``count_a`` and ``count_b``."""
        pairs = self.pairs(min_baskets, leaders)
        for side in "ab":
            join_key = f"product_{side}"
            skew = SkewedKey(
                self.rows.withColumnRenamed("product_id", join_key), join_key
            )
            pairs = skew.lookup(
                pairs, self.product_counts().toDF(join_key, f"count_{side}")
            )
        return pairs.select(
            "product_a", "product_b", "pair_count", "count_a", "count_b"
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return itemsets of two or more sorted ``product_ids``, with their ``basket_count``."""
        itemsets = frequent_sets(
            self._members, self.key, min_baskets, size_bound=self.largest
        )
        return itemsets.toDF("product_ids", "basket_count")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions by swapping the columns ending in ``_a`` and ``_b``."""
    suffix_map = {"_a": "_b", "_b": "_a"}
    swapped_cols = [
        col(name[:-2] + suffix_map.get(name[-2:], name[-2:])).alias(name)
        for name in pairs.columns
    ]
    return pairs.select(inline(array(struct(*pairs.columns), struct(*swapped_cols))))


def compute_pair_lift(log: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute ``lift`` for pairs in daily baskets: observed over expected count if independent."""
    baskets = Baskets.per_day(log)
    marginal_product = col("count_a").cast("double") * col("count_b")
    lift = col("pair_count") * float(baskets.total) / marginal_product
    return baskets.pairs_with_counts(min_baskets).withColumn("lift", lift)


@job
def products_added_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Return product pairs that shoppers added to the cart on the same day, with their lift."""
    return compute_pair_lift(ShopData(spark, data_dir).tracking_log, min_baskets)


def find_similar_by_audience(
    log: DataFrame, products: DataFrame, k: int = 3, min_shared: int = 2
) -> DataFrame:
    """Find each catalog product's top ``k`` neighbors by Jaccard similarity of cart audiences."""
    additions = filter_cart_additions(log).select("email", "product_id")
    catalog = products.select("product_id")
    catalog_additions = SkewedKey(log, "product_id").lookup(
        additions, catalog, "left_semi"
    )
    shared_count = col("pair_count")
    # Request k + 1 because a product may itself be among the top candidates.
    pairs = Baskets(catalog_additions, ["email"]).pairs_with_counts(
        min_shared, leaders=k + 1
    )
    candidates = symmetrize_pairs(pairs).select(
        col("product_a").alias("product_id"),
        col("product_b").alias("similar_id"),
        shared_count.alias("shared_count"),
        (shared_count / (col("count_a") + col("count_b") - shared_count)).alias(
            "similarity"
        ),
    )
    top_k = get_top_k_per_group(
        candidates, ["product_id"], [desc("similarity"), "similar_id"], k
    )
    return top_k.select(
        "product_id", "rank", "similar_id", "shared_count", "similarity"
    )


@job
def similar_products(
    spark: SparkSession, data_dir: str, k: int = 3, min_shared: int = 2
) -> DataFrame:
    """For each catalog product, return the products with the most similar audiences."""
    shop = ShopData(spark, data_dir)
    return find_similar_by_audience(shop.tracking_log, shop.products, k, min_shared)


def compute_transition_probabilities(
    log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute transition counts and probabilities for consecutive cart additions in a session."""
    additions = filter_cart_additions(log, "event_time")
    transitions = get_consecutive_product_pairs(
        additions, SkewedKey(additions, "email").is_hot
    )
    counts = materialize(
        transitions.where(col("seconds") <= gap_seconds)
        .groupBy("from_product", "to_product")
        .agg(count("*").alias("transition_count"))
    )
    outgoing_totals = counts.groupBy("from_product").agg(
        F.sum("transition_count").alias("leaving")
    )
    probability = (col("transition_count") / col("leaving")).alias("probability")
    return lookup(counts, outgoing_totals, "from_product").select(
        *counts.columns, probability
    )


@job
def next_product_transitions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the products added directly after each product, with transition probabilities."""
    return compute_transition_probabilities(
        ShopData(spark, data_dir).tracking_log, gap_seconds
    )


def find_frequent_itemsets(
    log: DataFrame, min_baskets: int = 5, one_basket_in: int = 100_000
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` daily baskets with support >= ``1 / one_basket_in``."""
    baskets = Baskets.per_day(log)
    min_support_count = (baskets.total + one_basket_in - 1) // one_basket_in
    return baskets.frequent_sets(max(min_baskets, min_support_count)).select(
        array_join(col("product_ids").cast("array<string>"), ",").alias("product_ids"),
        size("product_ids").alias("set_size"),
        "basket_count",
    )


@job
def frequent_cart_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    one_basket_in: int = 100_000,
) -> DataFrame:
    """Return sets of two or more products often added together, such as outfits and bundles."""
    return find_frequent_itemsets(
        ShopData(spark, data_dir).tracking_log, min_baskets, one_basket_in
    )
