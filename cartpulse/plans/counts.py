"""All-time event counts per product, rebuilt from the log or updated incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cartpulse import schemas
from cartpulse.operators.events import ADD_TO_CART, filter_by_actions
from cartpulse.operators.popularity import (
    count_by_product,
    popularity_order,
    rank_counts,
    merge_counts,
)
from cartpulse.operators.ranking import with_rank
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.workspace import resolve_output_folder

MERGED_COUNTS_SCHEMA = (
    "product_id bigint, previous_count bigint, added_count bigint, event_count bigint"
)


def get_all_time_counts(shop: ShopData) -> DataFrame:
    """Count events per product, including events that have expired from the log."""
    history = shop.history()
    return merge_counts(count_by_product(history.events), history.archive)


def get_counts_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the published counts table in an output folder."""
    return FolderTable(spark, f"{folder}/counts", schemas.RANKED_COUNTS)


@job
def rebuild_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the published counts from the stored log, for recovery or a backfill."""
    counts_table = get_counts_table(spark, resolve_output_folder(spark, output_dir))
    counts_table.replace(rank_counts(get_all_time_counts(ShopData(spark, data_dir))))
    return counts_table.read()


def rank_catalog_products(
    log: DataFrame, products: DataFrame, actions: Sequence[str]
) -> DataFrame:
    """Rank catalog products by event count for ``actions``, omitting those with no such events."""
    counts = count_by_product(filter_by_actions(log, actions))
    catalog_counts = counts.join(
        products.select("product_id", "name", "price"), "product_id"
    )
    return with_rank(catalog_counts, popularity_order()).select(
        "rank", "product_id", "name", "price", col("event_count").alias("add_count")
    )


@job
def cart_addition_ranking(
    spark: SparkSession, data_dir: str, actions: Sequence[str] = (ADD_TO_CART,)
) -> DataFrame:
    """Rank catalog products, counting only cart additions by default."""
    shop = ShopData(spark, data_dir)
    return rank_catalog_products(shop.tracking_log, shop.products, actions)


class IncrementalCounts:
    """Persisted counts that are updated incrementally without reprocessing history.

    Each increment's name is committed together with the updated counts. Merges are therefore
    idempotent, even if an increment is replayed out of order or after a crash.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FolderTable(spark, path, MERGED_COUNTS_SCHEMA)

    def start_from(self, log: DataFrame) -> None:
        """Initialize ``previous_count`` from the log, unless it is already initialized."""
        self._add(log, "previous_count", Batch("history"))

    def merge(self, increment_name: str, events: DataFrame) -> None:
        """Add the event counts to ``added_count``, unless this increment was already merged."""
        self._add(events, "added_count", Batch(f"increment:{increment_name}"))

    def read(self) -> DataFrame:
        """Return the current counts, where ``event_count = previous_count + added_count``."""
        return self._table.read()

    def _add(self, events: DataFrame, count_col: str, batch: Batch) -> None:
        counts = count_by_product(events).withColumn(count_col, col("event_count"))
        combined = self.read().unionByName(counts, allowMissingColumns=True)
        sums = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns[1:]
        ]
        self._table.replace(combined.groupBy("product_id").agg(*sums), batch)
