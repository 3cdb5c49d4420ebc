"""Personalized recommendations from taste clusters: groups of products added by the same shoppers.

Clusters are found by label propagation for bipartite modularity (Barber, 2007). Shoppers and
products are alternately assigned the cluster most over-represented among their cart additions. A
product's score is its share of its cluster's additions, times the shopper's additions in that
cluster. All additions are used and no product pairs are generated, so the cost scales only with the
number of additions.

To keep shuffles small, shoppers get a numeric surrogate key and rankings are packed into pages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    xxhash64,
)

from cartpulse.functions.times import utc_day_start
from cartpulse.models.reports import publish_report
from cartpulse.operators.events import filter_cart_additions
from cartpulse.operators.expansion import numbered_copies
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.operators.numbering import deduplicate_with_surrogate_key
from cartpulse.operators.popularity import popularity_order
from cartpulse.operators.ranking import (
    get_top_k_per_group,
    with_global_row_number,
    with_rank_in_group,
)
from cartpulse.registry import job
from cartpulse.session import estimate_task_count
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    drop_scratch_tables,
)

# Modularity resolution: a cluster must be this many times as frequent as expected by chance.
# Otherwise, bestsellers would merge all clusters into one.
_RESOLUTION = 4.0
# Pseudo-count of additions given to every shopper for the global bestseller ranking.
_PRIOR_ADDITIONS = 2

_PAGE_SIZE = 32


class Recommender:
    """Recommends the top ``k`` products for each shopper, based on cart additions.

    If ``catalog`` is given, additions of products outside it are ignored.
    """

    def __init__(
        self,
        additions: DataFrame,
        k: int = 10,
        sweeps: int = 3,
        catalog: DataFrame | None = None,
    ) -> None:
        self._k, self._sweeps = k, sweeps
        pairs = filter_cart_additions(additions).select("email", "product_id")
        keyed_pairs = materialize(
            deduplicate_with_surrogate_key(pairs, ["email"], "shopper")
        )
        self._emails = materialize(keyed_pairs.select("shopper", "email").distinct())
        edges = keyed_pairs.select("shopper", "product_id")
        if catalog is not None:
            edges = lookup(
                edges, catalog.select("product_id"), "product_id", "left_semi"
            )
        self._added, self._total = materialize_with_count(edges)
        drop_scratch_tables(keyed_pairs)

        num_tasks = estimate_task_count(edges.sparkSession, self._total)
        self._keys = {
            column: SkewedKey(self._added, column, num_tasks)
            for column in edges.columns
        }
        degree = count("*").alias("additions")
        self._degrees = {
            c: materialize(self._added.groupBy(c).agg(degree)) for c in self._keys
        }
        self._bestseller_pages = _paginate_rankings(
            with_global_row_number(
                self._degrees["product_id"], popularity_order("additions")
            ),
            "position",
        )
        top_k = self._best_unseen(self._bestseller_offers(1))
        self.bestsellers = materialize(
            top_k.selectExpr("email", "product_id", "score AS share")
        )

    def tastes(self) -> DataFrame:
        """Return each ``product_id`` with its ``additions`` count and ``taste`` cluster label."""
        labels = self._degrees["product_id"].withColumn("taste", col("product_id"))
        for dst_col, src_col in [
            ("shopper", "product_id"),
            ("product_id", "shopper"),
        ] * self._sweeps:
            previous_labels = labels
            labels = materialize(self._adopted(labels, dst_col, src_col))
            drop_scratch_tables(previous_labels)
        return labels

    def _adopted(self, labels: DataFrame, dst_col: str, src_col: str) -> DataFrame:
        """Propagate cluster labels from the ``src_col`` nodes to the ``dst_col`` nodes."""
        src_labels = _with_taste_totals(labels).select(
            src_col, "taste", "taste_additions"
        )
        votes = self._keys[src_col].lookup(self._added, src_labels).drop(src_col)
        expected_count = col("additions") * (
            col("taste_additions") / max(self._total, 1)
        )
        gain = struct(col("count") - _RESOLUTION * expected_count, xxhash64("taste"))

        def select_best_label(votes: DataFrame, degrees: DataFrame) -> DataFrame:
            counts = (
                votes.groupBy(dst_col, "taste", "taste_additions")
                .count()
                .join(degrees, dst_col)
            )
            return counts.groupBy(dst_col, "additions").agg(
                max_by("taste", gain).alias("taste")
            )

        return self._keys[dst_col].gathered(
            select_best_label, votes, self._degrees[dst_col]
        )

    def recommend(self) -> DataFrame:
        """Return each shopper's top ``k`` products, excluding those already added."""
        labels = self.tastes()
        rankings = with_rank_in_group(
            _with_taste_totals(labels),
            SkewedKey(labels, "taste"),
            popularity_order("additions"),
        )
        pages = _paginate_rankings(rankings, "rank", "taste", "taste_additions")
        shopper_clusters = self._keys["product_id"].lookup(self._added, labels)
        shopper_clusters = materialize(
            shopper_clusters.groupBy("shopper", "taste").count()
        )
        candidates = self._in_reach(shopper_clusters, pages, "taste").selectExpr(
            "shopper",
            "count AS weight",
            "taste_additions AS total",
            "products",
            "counts",
        )
        return self._best_unseen(
            candidates.union(self._bestseller_offers(_PRIOR_ADDITIONS))
        )

    def _bestseller_offers(self, weight: int) -> DataFrame:
        """Generate candidates from the global ranking, with the same ``weight`` for all shoppers."""
        shopper_counts = self._degrees["shopper"].withColumnRenamed(
            "additions", "count"
        )
        scoring_cols = (
            lit(weight).alias("weight"),
            lit(max(self._total, 1)).alias("total"),
        )
        candidates = self._in_reach(shopper_counts, self._bestseller_pages)
        return candidates.select("shopper", *scoring_cols, "products", "counts")

    def _in_reach(
        self, shopper_counts: DataFrame, pages: DataFrame, *group_cols: str
    ) -> DataFrame:
        """Join each shopper to the top ``count + k`` products of each ranking, one row per page.

        If a shopper added n of a ranking's products, the top ``k`` unseen are in the first n + k.
        """
        max_rank = col("count") + self._k
        page_counts = shopper_counts.withColumn("pages", ceil(max_rank / _PAGE_SIZE))
        joined = lookup(
            numbered_copies(page_counts, "pages", "page"), pages, [*group_cols, "page"]
        )
        length = least(max_rank - (col("page") - 1) * _PAGE_SIZE, lit(_PAGE_SIZE)).cast(
            "int"
        )
        return joined.withColumns(
            {c: F.slice(c, 1, length) for c in ("products", "counts")}
        )

    def _best_unseen(self, candidates: DataFrame) -> DataFrame:
        """Return each shopper's top ``k`` candidates, excluding products already added."""
        key_cols = ["shopper", "product_id"]
        score = (col("weight") * col("counts") / col("total")).alias("score")

        def select_top_k(candidates: DataFrame, emails: DataFrame) -> DataFrame:
            entries = inline(arrays_zip("products", "counts"))
            scores = (
                candidates.select("shopper", "weight", "total", entries)
                .select("shopper", col("products").alias("product_id"), score)
                .groupBy(*key_cols)
                .agg(
                    F.max("score").alias("score"),
                    bool_or(isnull("score")).alias("added"),
                )
                .where("NOT added")
            )
            top_k = get_top_k_per_group(
                scores, ["shopper"], popularity_order("score"), self._k
            )
            return top_k.join(emails, "shopper").select(
                "email", "rank", "product_id", "score"
            )

        # Union in the already added products with a null weight; the null score marks them for exclusion.
        seen = self._added.selectExpr(
            "shopper", "array(product_id) products", "array(0L) counts"
        )
        combined = candidates.unionByName(seen, allowMissingColumns=True)
        return self._keys["shopper"].gathered(select_top_k, combined, self._emails)


def _paginate_rankings(
    rankings: DataFrame, rank_col: str, *group_cols: str
) -> DataFrame:
    """Materialize rankings as one row per ``page``, with ``products`` and ``counts`` arrays."""
    entries = sort_array(collect_list(struct(rank_col, "product_id", "additions")))
    page = ceil(col(rank_col) / _PAGE_SIZE).alias("page")
    pages = rankings.groupBy(*group_cols, page).agg(entries.alias("entries"))
    array_exprs = ("entries.product_id AS products", "entries.additions AS counts")
    return materialize(pages.selectExpr(*group_cols, "page", *array_exprs))


def _with_taste_totals(labels: DataFrame) -> DataFrame:
    totals = labels.groupBy("taste").agg(F.sum("additions").alias("taste_additions"))
    return lookup(labels, totals, "taste")


def hit_rate_report(
    recommendations: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Count shoppers with a hit in the held-out additions, for the model and for the baseline."""
    key_cols = ["email", "product_id"]
    is_from_model = col("of_model")
    predictions = recommendations.select(*key_cols, lit(True).alias("of_model"))
    predictions = predictions.union(baseline.select(*key_cols, lit(False)))

    def flag_hits(df: DataFrame) -> DataFrame:
        product_flags = df.groupBy(*key_cols).agg(
            bool_or(is_from_model).alias("by_model"),
            bool_or(~is_from_model).alias("by_baseline"),
            bool_or(is_from_model.isNull()).alias("added"),
        )
        recommended = product_flags.where(isnotnull("by_model"))
        return recommended.groupBy("email").agg(
            bool_or(col("added") & col("by_model")).alias("model_hit"),
            bool_or(col("added") & col("by_baseline")).alias("baseline_hit"),
        )

    actuals = held_out.select(*key_cols, lit(None))
    shopper_hits = SkewedKey(held_out, "email").gathered(
        flag_hits, predictions.union(actuals)
    )
    return shopper_hits.agg(
        count("*").alias("shoppers"),
        count_if("model_hit").alias("model_hits"),
        count_if("baseline_hit").alias("baseline_hits"),
    )


@job
def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2024, 12, 30),
    k: int = 10,
    sweeps: int = 3,
) -> DataFrame:
    """Recommend catalog products each shopper hasn't added, and evaluate on held-out additions."""
    shop = ShopData(spark, data_dir)
    additions = filter_cart_additions(shop.tracking_log, "event_time")
    is_held_out = col("event_time") >= utc_day_start(held_out_from)

    model = Recommender(additions.where(~is_held_out), k, sweeps, shop.products)
    recommendations = materialize(model.recommend())
    report = hit_rate_report(
        recommendations, model.bestsellers, additions.where(is_held_out)
    )
    publish_report(report, output_dir, "recommendation_hits")
    return recommendations
