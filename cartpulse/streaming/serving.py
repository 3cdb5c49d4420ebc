"""Serves page requests from the event log and counts maintained by the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartpulse.operators.events import EVENT_COLUMNS
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    count_by_product,
    rank_counts,
    merge_counts,
    build_trending_section,
)
from cartpulse.plans.counts import get_all_time_counts, get_counts_table
from cartpulse.plans.history import SHOWROOM_EMAIL
from cartpulse.plans.storefront import build_recent_section
from cartpulse.plans.upkeep import get_or_create_log
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch, TargetTable
from cartpulse.sources.workspace import materialize, resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource

_HISTORY_BATCH = Batch("history")


def serve_home_page(
    serving_data: ShopData,
    products: DataFrame,
    email: str | None,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Build a visitor's page: trending from the published counts, and recent from a key lookup.

    Neither section scans the log. Anonymous visitors get only the trending section.
    """
    counts_df = (
        get_counts_table(serving_data.spark, serving_data.data_dir).read().drop("rank")
    )
    trending_df = build_trending_section(counts_df, products, k).selectExpr(
        "'trending' AS section", "*"
    )
    recent_df = build_recent_section(serving_data.events_of(email), products, email, k)
    recent_df = recent_df.withColumn("section", lit("recent"))
    return trending_df.unionByName(recent_df, allowMissingColumns=True)


def build_storefront_output(
    events: DataFrame, log: TargetTable, counts_table: TargetTable
) -> Output:
    """Build an output that appends each batch to the log and merges it into the counts.

    Both writes are idempotent: each table skips batches it has already committed.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        log.append(batch_df, batch)
        counts_table.replace(
            rank_counts(merge_counts(count_by_product(batch_df), counts_table.read())),
            batch,
        )

    return Output("log", events.select(*EVENT_COLUMNS), write_batch)


@job
def serve_storefront(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    email: str = SHOWROOM_EMAIL,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Update the home page's serving tables and return one visitor's page before and after.

    The log and counts are bootstrapped from the stored history, and every message is added to both.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    log = get_or_create_log(shop, output_path)
    serving_data = ShopData(spark, output_path)
    counts_table = get_counts_table(spark, output_path)
    if not counts_table.manifest().includes(_HISTORY_BATCH):
        counts_table.replace(
            rank_counts(get_all_time_counts(serving_data)), _HISTORY_BATCH
        )

    def build_page(label: str) -> DataFrame:
        sections_df = serve_home_page(serving_data, shop.products, email, k)
        return sections_df.select(lit(label).alias("moment"), "*")

    before_df = materialize(build_page("before"))
    run = source.open(shop, output_path)
    run.feed(build_storefront_output(run.events(), log, counts_table))
    return before_df.union(build_page("after"))
