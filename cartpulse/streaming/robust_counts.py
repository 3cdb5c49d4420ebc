"""Streaming popularity metrics that are robust to repeated clicks and fake product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from cartpulse import schemas
from cartpulse.operators.events import filter_not_null, is_addition
from cartpulse.operators.popularity import count_by_product
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable, KeyedTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.workspace import materialize_with_metrics, resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource

SHOPPER_COUNTS_SCHEMA = "product_id bigint, shopper_count bigint"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_shopper_counts_output(events: DataFrame, table: KeyedTable) -> Output:
    """Build an output that upserts the exact count of distinct shoppers who added each product.

    State is keyed by product and email, which spreads a hot product's state across all partitions.
    Deduplication uses an aggregation because, unlike streaming ``dropDuplicates``, it combines a
    shopper's duplicates before the shuffle. The state is never evicted, so it is stored in RocksDB
    rather than on the heap.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable on replay.
    deduplicated_df = (
        filter_not_null(events.where(is_addition()), "product_id", "email")
        .withColumn("batch_time", current_timestamp())
        .groupBy("product_id", "email")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(shoppers_df: DataFrame, batch: Batch) -> None:
        increments_df = shoppers_df.where("is_new").select(
            "product_id", lit(1).alias("shopper_count")
        )
        combined_df = increments_df.unionByName(
            table.read(increments_df.select("product_id").distinct())
        )
        total = F.sum("shopper_count").alias("shopper_count")
        table.upsert(combined_df.groupBy("product_id").agg(total), batch)

    return Output(
        "shopper_counts",
        deduplicated_df.drop("email"),
        write_batch,
        "update",
        _ROCKSDB_STATE_CONF,
    )


@job
def stream_distinct_shoppers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Maintain a running count of distinct shoppers per product."""
    output_path = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{output_path}/shopper_counts", SHOPPER_COUNTS_SCHEMA, ["product_id"]
    )
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(build_shopper_counts_output(run.events(), table))
    return table.read()


class ProductHeavyHitters:
    """Tracks a stream's most frequent product ids in at most ``counters`` stored rows.

    This is a mergeable Misra-Gries summary (Agarwal et al., PODS 2012). Each batch's exact counts
    are added to the counters. On overflow, all are decremented by the (``counters`` + 1)-th largest
    count. Regardless of message order, estimates never exceed the true count and undercount by at
    most total / (``counters`` + 1).
    """

    def __init__(self, spark: SparkSession, path: str, counters: int = 2000) -> None:
        self.table = FolderTable(spark, path, schemas.COUNTS)
        self._counters = counters

    def output(self, events: DataFrame) -> Output:
        """Build the streaming output that updates the summary."""
        return Output(
            "heavy_products",
            filter_not_null(events.select("product_id"), "product_id"),
            self.add,
        )

    def add(self, events: DataFrame, batch: Batch) -> None:
        """Merge a batch of events into the summary. Product ids must be non-null."""
        manifest = self.table.manifest()
        if manifest.includes(batch):
            return
        count_col = col("event_count")
        batch_counts_df = count_by_product(events).withColumn("new_events", count_col)
        combined_df = batch_counts_df.unionByName(
            self.table.read(), allowMissingColumns=True
        )
        merged_df, metrics = materialize_with_metrics(
            combined_df.groupBy("product_id").agg(
                F.sum(count_col).alias("event_count"),
                F.sum("new_events").alias("new_events"),
            ),
            events=F.sum("new_events"),
            ids=count("*"),
        )
        if metrics["ids"] > self._counters:
            top_counts_df = merged_df.orderBy(count_col.desc()).limit(
                self._counters + 1
            )
            merged_df = merged_df.withColumn(
                "event_count", count_col - top_counts_df.agg(F.min(count_col)).scalar()
            )
        total = manifest.properties.get("total", 0) + (metrics["events"] or 0)
        self.table.replace(merged_df.where(count_col > 0), batch, {"total": total})

    def above(self, share: float) -> DataFrame:
        """Return every product with at least ``share`` of events. May include false positives."""
        error_bound = 1 / (self._counters + 1)
        if share <= error_bound:
            raise ValueError(
                f"{self._counters} counters cannot find a share of {share}"
            )
        total = self.table.manifest().properties.get("total", 0)
        return (
            self.table.read()
            .where(col("event_count") >= (share - error_bound) * total)
            .withColumnRenamed("event_count", "estimated_count")
            .withColumn("total_count", lit(total).cast("long"))
        )


@job
def approx_heavy_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    share: float = 0.005,
    counters: int = 2000,
) -> DataFrame:
    """Estimate the stream's most popular products, with state bounded at any id cardinality."""
    output_path = resolve_output_folder(spark, output_dir)
    heavy_hitters = ProductHeavyHitters(
        spark, f"{output_path}/heavy_products", counters
    )
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(heavy_hitters.output(run.events()))
    return heavy_hitters.above(share)
