"""Streaming jobs that update the home page's trending and recent sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse import schemas
from cartpulse.operators.events import filter_not_null, filter_signed_in
from cartpulse.operators.joins import materialize_for_size_estimate
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    count_by_product,
    build_trending_section,
)
from cartpulse.operators.recency import recency_to_events, get_latest_products
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable, KeyedTable
from cartpulse.sources.shop import CurrentDimensions, ShopData
from cartpulse.sources.targets import Batch, TargetTable
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource

TRENDING_SCHEMA = f"rank int, {schemas.PRODUCTS}, event_count bigint"
RECENT_SCHEMA = "email string, rank int, product_id bigint, last_seen timestamp"


def build_trending_output(
    events: DataFrame,
    dimensions: CurrentDimensions,
    table: TargetTable,
    k: int = SECTION_SIZE,
) -> Output:
    """Build an output that overwrites the trending section after each batch.

    Only the aggregated counts are joined to the current catalog.
    """

    def write_batch(counts_df: DataFrame, batch: Batch) -> None:
        table.replace(build_trending_section(counts_df, dimensions.products, k), batch)

    return Output("trending", count_by_product(events), write_batch, mode="complete")


@job
def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Update the trending section from the message stream, enriched with catalog details."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    run = source.open(shop, output_path)
    table = FolderTable(spark, f"{output_path}/trending", TRENDING_SCHEMA)
    run.feed(build_trending_output(run.events(), shop, table, k))
    return table.read()


def build_recent_output(
    events: DataFrame, table: KeyedTable, k: int = SECTION_SIZE
) -> Output:
    """Build an output that upserts the recent products of the shoppers in each batch.

    Last-seen timestamps never decrease, so a product evicted from a shopper's list can only return
    through a new event. The ``k`` stored rows are therefore the only history a batch needs.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_df = recency_to_events(
            table.read(
                materialize_for_size_estimate(batch_df.select("email").distinct())
            )
        )
        table.upsert(get_latest_products(batch_df.unionByName(existing_df), k), batch)

    signed_in_df = filter_not_null(events, "email").select(
        "email", "product_id", "event_time"
    )
    return Output("recent", signed_in_df, write_batch)


@job
def stream_recent_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Update each shopper's latest products from the stream, bootstrapping from the stored log."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{output_path}/recent", RECENT_SCHEMA, ["email"])
    if not table.exists():
        table.upsert(get_latest_products(filter_signed_in(shop.tracking_log), k))
    run = source.open(shop, output_path)
    run.feed(build_recent_output(run.events(), table, k))
    return table.read()
